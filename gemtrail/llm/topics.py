"""Topics of texts, from clusters of their hashed words.

Every text gets a vector of 64 small numbers: each of its distinct words adds or subtracts its weight in
every place, by the bits of its hash. Words that many texts have weigh little, so
that subjects count for more than grammar. Spherical k-means then runs over the vectors of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtrail.llm.tables import map_batches, stored
from gemtrail.llm.words import join_hashes, slices, words_of

TOPICS = 16
PLACES = 64  # one for each bit of a word's hash
BUCKETS = 1 << 14
STARTS = 4_000  # vectors that the first centres are chosen from
ROUNDS = 8


def _distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every distinct word of each text."""
    words = words_of(column, lower=True)
    hashes = words.hashes()
    _, first = np.unique(join_hashes(hashes, words.text.astype(np.uint64)), return_index=True)
    first.sort()
    return hashes[first], words.text[first]


def word_weights(docs: DataFrame) -> np.ndarray:
    """Per bucket of words, the log of all texts over those with such a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)  # the last one counts texts
        for batch in batches:
            for start, stop in slices(batch["text"]):
                hashes, _ = _distinct_words(batch["text"].slice(start, stop - start))
                counts[:BUCKETS] += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                counts[BUCKETS] += stop - start
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": counts[found]})

    held = np.zeros(BUCKETS + 1)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        held[bucket] = n
    return np.log1p(held[BUCKETS] / np.maximum(held[:BUCKETS], 1))


def text_vectors(docs: DataFrame, weights: np.ndarray, name: str) -> DataFrame:
    """``docs`` with the vector of each text in column ``name``, as signed bytes; null for a text without words."""
    held = docs.sparkSession.sparkContext.broadcast(weights)
    others = docs.columns

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        vectors: list[bytes | None] = []
        for start, stop in slices(batch["text"]):
            hashes, text = _distinct_words(batch["text"].slice(start, stop - start))
            weight = held.value[(hashes % np.uint64(BUCKETS)).astype(np.int64)]
            total = np.empty((stop - start, PLACES))
            for place in range(PLACES):
                sign = ((hashes >> np.uint64(place)) & np.uint64(1)).astype(float) * 2 - 1
                total[:, place] = np.bincount(text, weight * sign, stop - start)
            most = np.abs(total).max(axis=1, keepdims=True)
            small = np.rint(127 * total / np.where(most > 0, most, 1)).astype(np.int8)
            some = np.bincount(text, minlength=stop - start) > 0
            vectors += [row.tobytes() if full else None for row, full in zip(small, some, strict=True)]
        return {column: batch[column] for column in others} | {name: pa.array(vectors, pa.binary())}

    schema = ", ".join(f"`{column}` {docs.schema[column].dataType.simpleString()}" for column in others)
    return map_batches(docs, each, f"{schema}, `{name}` binary")


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _read(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int8).reshape(-1, PLACES).astype(float)


def _first_centres(rows: np.ndarray, topics: int) -> np.ndarray:
    """Centres far from each other: each next one is drawn by its squared distance from those before."""
    pick, rows = np.random.default_rng(0), _unit(rows)
    centres = rows[:1]
    while 0 < len(centres) < topics:
        far = np.maximum(1 - (rows @ centres.T).max(axis=1), 0)
        if far.max() < 1e-6:
            break
        centres = np.concatenate([centres, rows[[pick.choice(len(rows), p=far / far.sum())]]])
    return centres


def fit_topics(vectors: DataFrame, topics: int = TOPICS, rounds: int = ROUNDS) -> np.ndarray:
    """Centres of up to ``topics`` clusters of all vectors in the only column of ``vectors``."""
    rows = vectors.toDF("vector").where("vector is not null")
    # the smallest hashes are drawn; a threshold leaves about twice as many as needed, whatever the number of tasks
    share = min(1.0, 2 * STARTS / max(rows.count(), 1))
    low = rows.where(F.xxhash64("vector") <= int(share * (1 << 64)) - (1 << 63) - 1).distinct()
    starts = low.orderBy(F.xxhash64("vector"), "vector").limit(STARTS).collect()
    centres = _first_centres(_read([row[0] for row in starts]), topics)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), PLACES), np.int64)
        for batch in batches:
            found = _read(batch["vector"].to_pylist())
            np.add.at(total, (found @ centres.T).argmax(axis=1), found.astype(np.int64))
        yield pa.RecordBatch.from_pydict({"topic": np.arange(len(centres)), "total": pa.array(total.tolist(), pa.list_(pa.int64()))})

    for _ in range(rounds if len(centres) else 0):
        sums = rows.mapInArrow(nearest, "topic bigint, total array<bigint>").groupBy("topic")
        found = sums.agg(*(F.sum(F.col("total")[place]) for place in range(PLACES))).collect()
        moved = np.array([row[1:] for row in sorted(found)], float)
        moved = np.where(np.abs(moved).max(axis=1, keepdims=True) > 0, _unit(moved), centres)
        if np.abs(moved - centres).max() < 1e-6:
            break
        centres = moved
    return centres


def nearest_topic(vector: Column, centres: np.ndarray) -> Column:
    """The number of the nearest centre as a string; null without a vector."""

    @F.arrow_udf("string")
    def named(vectors: pa.Array) -> pa.Array:
        there = vectors.is_valid().to_numpy(zero_copy_only=False)
        topic = np.full(len(vectors), None, object)
        if there.any():
            topic[there] = (_read(vectors.drop_null().to_pylist()) @ centres.T).argmax(axis=1).astype(str)
        return pa.array(topic, pa.string())

    return named(vector)


def with_topics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the topic of each text in column ``name``; null for a text without words."""
    vectors = stored(text_vectors(docs, word_weights(docs), "_vector"), "topics")
    centres = fit_topics(vectors.select("_vector"))
    return vectors.withColumn(name, nearest_topic(F.col("_vector"), centres)).drop("_vector")
