"""Exact de-duplication against an index of the distinct texts seen so far.

The index is a minimal perfect hash per range of SHA-256 digests. A slot holds
the full digest and its winner: how many rows have the text and the largest
doc_id among them. A lookup compares the digest's bytes with its slot, so a text that was
never indexed is told apart with certainty; such texts are grouped on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.perfect_hash import PerfectHash
from gemtrail.llm.tables import stored
from gemtrail.session import read_table

RANGE_KEYS = 50_000  # digests in a range of the index, about
PIECE_ROWS = 200_000  # rows that one task looks up in a range, about

INDEX = "range int, slots int, seeds binary, digests binary, winners array<bigint>, sizes array<bigint>"


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each whole text in UTF-8; a null text counts as empty."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def distinct_digests(rows: DataFrame) -> DataFrame:
    """(digest, winner, size): the largest doc_id and the number of rows of each digest."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("size"))


def _range(ranges: int):
    return F.pmod(F.conv(F.substring(F.hex("digest"), 1, 12), 16, 10).cast("long"), F.lit(ranges)).cast("int")


def _keys(digests: np.ndarray) -> np.ndarray:
    """Bytes 8 to 15 of each digest as a number."""
    return digests.reshape(-1, 32)[:, 8:16].copy().view("<u8").ravel()


def _build(table: pa.Table) -> pa.Table:
    digests = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)
    keys = _keys(digests)
    found = PerfectHash.build(keys)
    order = np.argsort(found.slot(keys))
    return pa.table(
        {
            "range": table["range"][:1],
            "slots": pa.array([len(keys)], pa.int32()),
            "seeds": pa.array([found.seeds.tobytes()], pa.binary()),
            "digests": pa.array([digests[order].tobytes()], pa.binary()),
            "winners": pa.array([table["winner"].take(order).to_pylist()], pa.list_(pa.int64())),
            "sizes": pa.array([table["size"].take(order).to_pylist()], pa.list_(pa.int64())),
        }
    )


def build_index(distinct: DataFrame, ranges: int) -> DataFrame:
    """One row per digest range with its perfect hash and slots, from ``distinct_digests``."""
    ranged = distinct.select(_range(ranges).alias("range"), "*")
    return ranged.groupBy("range").applyInArrow(_build, INDEX)


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint8).reshape(-1, 32)
    winners = sizes = pa.nulls(len(digests), pa.int64())
    if index.num_rows and len(digests):
        entry = {name: index[name][0].as_py() for name in ("slots", "seeds", "digests")}
        slot = PerfectHash(np.frombuffer(entry["seeds"], np.uint32), entry["slots"]).slot(_keys(digests))
        held = np.frombuffer(entry["digests"], np.uint8).reshape(-1, 32)
        slot = np.clip(slot, 0, len(held) - 1)  # a stranger's slot may lie outside
        at = pa.array(slot, mask=(held[slot] != digests).any(axis=1))
        winners, sizes = (index[name][0].values.take(at) for name in ("winners", "sizes"))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "digest": rows["digest"],
            "keep_id": winners,
            "group_size": sizes,
        }
    )


def look_up(rows: DataFrame, index: DataFrame, ranges: int) -> DataFrame:
    """(doc_id, digest, keep_id, group_size) of ``text_digests`` rows; group_size is null for strangers.

    A range in which one text has very many rows is dealt to several tasks,
    each with its own copy of the range's slots.
    """
    ranged = rows.select(_range(ranges).alias("range"), "*")
    pieces = ranged.groupBy("range").agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).cast("int").alias("pieces"))
    dealt = ranged.join(pieces, "range").withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int"))
    copies = index.join(pieces, "range").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    schema = "doc_id bigint, digest binary, keep_id bigint, group_size bigint"
    return (
        dealt.select("range", "piece", "doc_id", "digest")
        .groupBy("range", "piece")
        .cogroup(copies.select("range", "piece", "slots", "seeds", "digests", "winners", "sizes").groupBy("range", "piece"))
        .applyInArrow(_look_up, schema)
    )


def exact_dedup(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which row of equal texts stays, for every row of ``docs``.

    ``history`` holds the rows (doc_id, text) that the index is built on; by
    default it is ``docs`` itself. Returned are doc_id, keep_id (the row that
    stays), group_size, kept and text_sha256. Texts found in the history keep
    the history's winner; the others are grouped among themselves, and their
    largest doc_id stays. A null text counts as empty. A null doc_id loses to
    any other; a group of null ids only has a null keep_id and its rows stay.
    Rows that repeat a winning doc_id all stay. Other columns are ignored.
    """
    rows = stored(text_digests(docs), "exact_dedup")
    past = rows if history is None else text_digests(history)
    distinct = stored(distinct_digests(past), "exact_dedup")
    ranges = max(1, -(-distinct.count() // RANGE_KEYS))
    found = stored(look_up(rows, build_index(distinct, ranges), ranges), "exact_dedup")
    strangers = found.where("group_size is null").select("doc_id", "digest")
    own = distinct_digests(strangers).select("digest", F.col("winner").alias("keep_id"), F.col("size").alias("group_size"))
    both = found.where("group_size is not null").unionByName(strangers.join(own, "digest"))
    return both.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_dedup_at(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents: the row with the largest doc_id of each text stays."""
    return exact_dedup(read_table(spark, root, "documents"))
