"""Documents that quote benchmark items word by word.

Each task keeps suffix arrays over the words of its own documents, a few
megabytes of text at a time, and looks up every suffix of every benchmark item
in them. So documents are never shuffled, however many share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.suffix_array import SuffixArray
from gemtrail.llm.tables import map_batches, stored
from gemtrail.llm.words import MARKS, words_of
from gemtrail.session import read_table

WINDOW = 10
BLOCK_BYTES = 8 << 20  # benchmark text that is sent to every task at once, about

HITS = "n_words bigint, starts array<bigint>, ends array<bigint>, items array<string>"


@dataclass
class Phrases:
    """The distinct windows of some benchmark items, and the items that each occurs in."""

    words: np.ndarray  # a row of word hashes for each phrase
    sizes: np.ndarray
    items: np.ndarray  # item numbers, those of phrase i from bounds[i] to bounds[i + 1]
    bounds: np.ndarray
    names: np.ndarray


def phrases_of(names: list[str], texts: list[str | None], window: int) -> Phrases:
    """Every run of ``window`` words of an item, or all its words if it has fewer."""
    words = words_of(pa.array(texts, pa.string()), lower=True, apart=MARKS)
    hashes, counts = words.hashes(), np.diff(words.bounds)
    windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + words.bounds[item]
    sizes = np.minimum(counts[item], window)
    columns = np.arange(window)
    inside = columns < sizes[:, None]
    rows = np.where(inside, hashes[np.where(inside, start[:, None] + columns, 0)], 0) if len(item) else np.zeros((0, window), np.uint64)
    keyed, phrase = np.unique(np.column_stack([sizes.astype(np.uint64), rows]), axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([phrase.ravel(), item]), axis=0)
    bounds = np.searchsorted(pairs[:, 0], np.arange(len(keyed) + 1))
    return Phrases(keyed[:, 1:], keyed[:, 0].astype(np.int64), pairs[:, 1], bounds, np.array(names, object))


def _spread(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` up to its ``stop``, and which pair each comes from."""
    sizes = stop - first
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[source], source


def _lists(owner: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """A list for each of ``rows`` rows of the ``values`` that it owns; owners ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _find_in(phrases: Phrases):
    def find(batch: pa.RecordBatch) -> dict[str, object]:
        words = words_of(batch["text"], lower=True, apart=MARKS)
        total, rows = len(words.start), batch.num_rows
        places, text, item = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        change = np.zeros(total + 1, np.int64)
        if total and len(phrases.sizes):
            suffixes = SuffixArray(words.hashes(), words.bounds, phrases.words.shape[1])
            places, phrase = _spread(*suffixes.find(phrases.words, phrases.sizes))
            places = suffixes.order[places]
            np.add.at(change, places, 1)
            np.add.at(change, places + phrases.sizes[phrase], -1)
            seen = np.unique(words.text[places] * len(phrases.sizes) + phrase)
            text, phrase = np.divmod(seen, len(phrases.sizes))
            item, source = _spread(phrases.bounds[phrase], phrases.bounds[phrase + 1])
            seen = np.unique(text[source] * len(phrases.names) + phrases.items[item])
            text, item = np.divmod(seen, len(phrases.names))
        hit = np.cumsum(change)[:total] > 0
        # a match is a longest run of words that phrases cover; it ends with its text
        begins, ends = hit.copy(), hit.copy()
        begins[1:] &= ~hit[:-1] | (words.text[1:] != words.text[:-1])
        ends[:-1] &= ~hit[1:] | (words.text[1:] != words.text[:-1])
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        owner = words.text[start]
        return {
            "row": batch["row"],
            "n_words": np.diff(words.bounds),
            "starts": _lists(owner, pa.array(start - words.bounds[owner], pa.int64()), rows),
            "ends": _lists(owner, pa.array(end + 1 - words.bounds[owner], pa.int64()), rows),
            "items": _lists(text, pa.array(phrases.names[item], pa.string()), rows),
        }

    return find


def _searched(docs: DataFrame, columns: list[str], phrases: Phrases) -> DataFrame:
    """(row, n_words, starts, ends, items): ``columns`` of each document as one struct, and its matches."""
    rows = docs.select(F.struct(*columns).alias("row"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, _find_in(phrases), f"row {rows.schema['row'].dataType.simpleString()}, {HITS}")


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark's phrases, those of about BLOCK_BYTES of text at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield phrases_of([item.item_id for item in part], [item.text for item in part], window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The verbatim matches of benchmark items (item_id, text) in every document (doc_id, text).

    Words are runs of digits, ASCII letters and characters beyond ASCII, in
    lower case. An item matches where ``window`` of its words in a row occur, or
    all of them if it has fewer. Returned are doc_id, n_words, starts and ends
    (in words) of the longest runs that such occurrences cover, and items, the ids found, as
    sorted text. A null text has no words, and an item without words matches nothing; items with
    the same id are one item, and a null id counts as empty text. Other columns are ignored. A
    large benchmark is searched in blocks, with one pass over the documents for each.
    """
    every = list(_blocks(benchmark, window))
    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if len(every) > 1:
        rows = stored(rows, "benchmark_matches")  # so that rows keep their numbers
    found = reduce(DataFrame.unionByName, [_searched(rows, ["number", "doc_id"], phrases) for phrases in every])
    if len(every) > 1:
        inside = F.flatten(F.collect_list(F.flatten(F.zip_with("starts", "ends", lambda a, b: F.sequence(a, b - 1)))))
        word = F.array_sort(F.array_distinct(inside))
        found = found.groupBy("row").agg(F.max("n_words").alias("n_words"), word.alias("hit"), F.flatten(F.collect_list("items")).alias("items"))
        found = found.withColumn("starts", F.array_except("hit", F.transform("hit", lambda at: at + 1))).withColumn(
            "ends", F.transform(F.array_except("hit", F.transform("hit", lambda at: at - 1)), lambda at: at + 1))
    return found.select("row.doc_id", "n_words", "starts", "ends", F.array_sort(F.array_distinct("items")).alias("items"))


def remove_quoting(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that match no benchmark item (see ``benchmark_matches``)."""
    for phrases in _blocks(benchmark, window):
        docs = _searched(docs, docs.columns, phrases).where(F.size("items") == 0).select("row.*")
    return docs


def decontamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words quote benchmark items, and a digest of the items' ids."""
    hit = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda total, words: total + words)
    return benchmark_matches(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def decontamination_at(spark: SparkSession, root: str) -> DataFrame:
    """All documents searched for all benchmark items."""
    return decontamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
