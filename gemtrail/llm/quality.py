"""Quality rules: plain text statistics, and how much a text resembles trusted ones.

Words, their endings and word pairs are hashed into a fixed number of buckets. Over the corpus and
over the trusted documents the buckets have multinomial distributions; a text's score is
the mean log-likelihood ratio of its features between the two. Texts that
score far below trusted ones are rejected; how far those range is taken from trusted
documents that the distributions were not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.tables import map_batches, stored
from gemtrail.llm.words import Words, join_hashes, mix, slices, words_of
from gemtrail.session import read_table

BUCKETS = 1 << 16
PRIOR = 0.1  # features added to the trusted ones, as a share of them
MAX_TRUSTED = 10_000  # trusted documents that the target distribution is learned from, at most
JUDGES = 3  # one trusted document in so many sets the threshold instead of being learned from
SPREADS = 5.0  # the threshold lies so many times the distance from median to lower sixth below the median
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[list(characters.encode())] = 1
    return out


_SYMBOLS = _table("#*$%&|<>")
_STARTS = np.where((np.arange(256) & 0xC0) == 0x80, 0, 1)  # every character has one such byte


def _features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, of its last three bytes, and of every pair of neighbours."""
    pair = words.text[1:] == words.text[:-1]
    pairs = join_hashes(hashes[:-1], hashes[1:])[pair]
    size = np.minimum(words.end - words.start, 3)
    bucket = np.concatenate([hashes, mix(words.load(words.end - size, size)), pairs]) % np.uint64(BUCKETS)
    return bucket.astype(np.int64), np.concatenate([words.text, words.text, words.text[1:][pair]])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in three-word windows found twice or more in it."""
    covered = np.zeros(len(hashes) + 2, bool)
    if len(hashes) >= 3:
        inside = np.flatnonzero(words.text[2:] == words.text[:-2])
        window = join_hashes(join_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])[inside]
        window = join_hashes(window, words.text[inside].astype(np.uint64))
        _, which, count = np.unique(window, return_inverse=True, return_counts=True)
        again = inside[count[which] > 1]
        for k in range(3):
            covered[again + k] = True
    return _sums(covered[: len(hashes)], words.bounds)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def count_features(docs: DataFrame) -> DataFrame:
    """(bucket, corpus, trusted): feature counts over all rows and over those with ``trusted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                words = words_of(batch["text"].slice(start, stop - start), lower=True)
                bucket, text = _features(words, words.hashes())
                trusted = batch["trusted"].slice(start, stop - start).to_numpy(zero_copy_only=False)[text]
                counts[0] += np.bincount(bucket, minlength=BUCKETS)
                counts[1] += np.bincount(bucket[trusted.astype(bool)], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "corpus": counts[0], "trusted": counts[1]})

    per_task = docs.select("text", "trusted").mapInArrow(run, "bucket bigint, corpus bigint, trusted bigint")
    return per_task.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket.

    Some features dealt out as in the corpus are added to the trusted ones, so that a bucket that
    trusted documents lack counts against a text, however rare it is in the corpus.
    """
    held = np.zeros((2, BUCKETS))
    for row in counts.collect():
        held[:, row["bucket"]] = row["corpus"], row["trusted"]
    if not held[1].any():
        return np.zeros(BUCKETS)
    corpus = (held[0] + 1) / (held[0] + 1).sum()
    trusted = held[1] / held[1].sum()
    return np.log((trusted + PRIOR * corpus) / (1 + PRIOR)) - np.log(corpus)


def measure(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with the text statistics and ``ratio``, the mean log ratio (0 for a text without words)."""
    held = docs.sparkSession.sparkContext.broadcast(ratios)
    others = [name for name in docs.columns if name not in (*STATISTICS, "ratio", "text")]

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        parts = []
        for start, stop in slices(batch["text"]):
            column = batch["text"].slice(start, stop - start)
            words = words_of(column, lower=False)
            hashes = words.hashes()
            n = np.diff(words.bounds)
            chars = np.concatenate([[0], np.cumsum(_STARTS[words.data])])
            symbols = _sums(_SYMBOLS[words.data], words.byte_bounds)
            lines = np.array([_repeated_lines(text.as_py()) for text in column])
            bucket, text = _features(low := words_of(column, lower=True), low.hashes())
            size = np.bincount(text, minlength=len(n))
            score = np.bincount(text, held.value[bucket], minlength=len(n)) / np.maximum(size, 1)
            in_words = _sums(chars[words.end] - chars[words.start], words.bounds)
            parts.append((n, in_words, symbols, lines, _repeated_words(words, hashes), score))
        made = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return {name: batch[name] for name in others} | dict(zip((*STATISTICS, "ratio"), made, strict=True))

    schema = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others]
    return map_batches(docs, each, ", ".join([*schema, *(f"{name} bigint" for name in STATISTICS), "ratio double"]))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """(doc_id): labelled documents of good quality that aren't toxic; MAX_TRUSTED at most, chosen by a hash."""
    agreed = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("trusted_id"))
    good = agreed.agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 and toxic = 0")
    return good.select("trusted_id").orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(MAX_TRUSTED)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, the text statistics, ratio, base_failed and kept.

    A text fails the base rules with fewer than MIN_WORDS words or with over MAX_REPEATED percent of
    them in repeated windows. Of the others, those stay whose ratio reaches a threshold: SPREADS spreads
    below the median of the trusted documents held back for it. Without such documents the base
    rules decide alone. A null text has no words. Only doc_id and text are read; repeated rows
    are judged each.
    """
    chosen = F.broadcast(trusted_ids(labels))  # MAX_TRUSTED ids at most
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = F.col("trusted_id").isNotNull()
    judge = F.pmod(F.xxhash64("trusted_id", F.lit("judge")), F.lit(JUDGES)) == 0
    flagged = rows.join(chosen, F.col("doc_id") == F.col("trusted_id"), "left").select(
        "doc_id", "text", (known & ~judge).alias("trusted"), (known & judge).alias("judge")
    )
    ratios = log_ratios(count_features(flagged))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = stored(measure(flagged, ratios).withColumn("base_failed", failed), "quality")
    ranges = measured.where("judge and not base_failed").agg(F.percentile("ratio", F.array(F.lit(1 / 6), F.lit(0.5)))).first()[0]
    enough = F.lit(True)
    if ranges is not None:
        low, middle = ranges
        enough = F.col("ratio") >= middle - SPREADS * (middle - low)
    return measured.withColumn("kept", ~F.col("base_failed") & enough).drop("trusted", "judge")


def ngram_ratio_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are fit for training, by plain statistics and likeness to trusted documents."""
    return quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
