"""Removal of lines that several documents share, with an index of lines that grows by batches.

The index keeps levelled runs. A run lists line keys in sorted order with the number
of documents that have the line and the largest doc_id among them. Each new
batch is merge-joined with the runs: lines that no run has become a run of level 0, so that a
key stands in one run only, and what the batch adds to known lines is kept apart. ``fanout``
runs of a level are compacted into one run of the next, so that n batches leave about log(n) runs.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.tables import map_batches, stored
from gemtrail.session import read_table

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """A digest per line of the stripped line with A-Z in lower case; None for lines shorter than that."""
    lines = (text or "").encode().lower().decode().split("\n")
    keys = (line.strip(BLANKS) for line in lines)
    return [hashlib.md5(key.encode(), usedforsecurity=False).digest() if len(key) >= min_chars else None for key in keys]


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key): the keys of each row's lines, each once. Lines of rows without doc_id are left out."""

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        ids, keys = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            own = set(line_keys(text.as_py(), min_chars)) - {None}
            ids += [doc_id] * len(own)
            keys += own
        return {"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())}

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, each, "doc_id bigint, key binary")


class LineRuns:
    """The levelled runs of (key, n_docs, last_doc); a run never changes once written."""

    def __init__(self, fanout: int = 4) -> None:
        self.fanout = fanout
        self.levels: dict[int, list[DataFrame]] = defaultdict(list)
        self.repeats: list[DataFrame] = []  # rows of later batches whose keys the runs had

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels.values() for run in level]

    def merged(self) -> DataFrame | None:
        """One row per line key with its counts over all batches; None before the first."""
        return _merge([*self._runs(), *self.repeats]) if self._runs() else None

    def _told(self, lines: DataFrame) -> DataFrame:
        """``lines`` with ``known``: true where a run has the key, else null."""
        runs = self._runs()
        if not runs:
            return lines.withColumn("known", F.lit(None).cast("boolean"))
        keys = reduce(DataFrame.unionByName, [run.select("key") for run in runs]).withColumn("known", F.lit(True))
        return lines.join(keys.hint("merge"), "key", "left")

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose key no run has."""
        return self._told(lines).where("known is null").drop("known")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key) rows; a document's lines must all come in one batch."""
        own = lines.distinct().groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        told = stored(self._told(own).sortWithinPartitions("key"), "line_runs")
        self.repeats.append(told.where("known").drop("known"))
        self._keep(told.where("known is null").drop("known"), 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full = self.levels.pop(level)
            self._keep(stored(_merge(full).sortWithinPartitions("key"), "line_runs"), level + 1)


def _merge(runs: list[DataFrame]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, runs)
    return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share, but for one copy.

    A line's key is the line without white space around it and with A-Z in lower
    case. Keys of at least ``min_chars`` characters found in ``min_docs`` documents
    lose all their lines except in the largest doc_id that has them. The columns
    of ``docs`` come back with ``text`` shortened, and n_lines (before) and n_dropped,
    which replace columns of these names. A null text is one empty line and comes back empty. Rows
    with the same doc_id count as one document; rows without doc_id neither count nor lose lines.
    """
    lines = stored(document_lines(docs, min_chars), "line_dedup")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    shared = runs.merged().where(F.col("n_docs") >= min_docs)
    drops = (
        lines.join(shared, "key")
        .where("doc_id <> last_doc")
        .groupBy(F.col("doc_id").alias("_drop_doc"))
        .agg(F.collect_set("key").alias("_drop"))
    )
    kept = docs.drop("n_lines", "n_dropped")
    names = kept.columns
    joined = kept.join(drops, F.col("doc_id").cast("long") == F.col("_drop_doc"), "left").drop("_drop_doc")

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        texts, before, dropped = [], [], []
        for text, drop in zip(batch["text"], batch["_drop"], strict=True):
            text, gone = text.as_py() or "", set(drop.as_py() or ())
            all_lines = text.split("\n")
            if gone:
                stay = [x for x, key in zip(all_lines, line_keys(text, min_chars), strict=True) if key not in gone]
                text = "\n".join(stay)
            texts.append(text)
            before.append(len(all_lines))
            dropped.append(len(all_lines) - len(stay) if gone else 0)
        own = {name: batch[name] for name in names}
        return own | {"text": pa.array(texts, pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_batches(joined, each, f"{schema}, n_lines bigint, n_dropped bigint")


def line_dedup_at(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to shared lines, and the digest of what stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)
