"""Scores whole texts with an interpolated bigram model counted over the whole corpus.

The probability of a word mixes its share after the word before it, its share in the corpus and
a uniform one. The mixture weights depend on how often the context was seen. They are learned by
expectation-maximisation on held-out texts, whose own counts are deleted from the estimates.

Texts are handled in blocks. A block asks for the corpus counts of its distinct words and
pairs: it sends sorted 64-bit hashes with its own counts to tasks that each sum one
range of hashes, and gets the sums back in its own order. So a frequent word costs one entry per
block, and only hashes and counts travel, never rows per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.tables import stored
from gemtrail.llm.words import join_hashes, slices, words_of
from gemtrail.session import read_table

TEST_FOLD = (7, 2)  # texts with this remainder of a checksum are scored but never counted
DELETED_FOLD = 16  # one counted text in so many sets the mixture weights
RANGE_KEYS = 2_000_000  # keys that one task sums, about
FREQUENCY_BUCKETS = 48  # contexts seen 0, 1, 2-3, 4-7 times and so on
EM_ROUNDS = 12
END = np.uint64(0xE17D)  # stands for the end of a text, and so for what comes before the next one


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up, by byte planes and compressed."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    data = planes[: int(np.flatnonzero(planes.any(axis=1)).max(initial=0)) + 1].tobytes()
    return len(values).to_bytes(8, "little") + len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    count, size = int.from_bytes(data[:8], "little"), int.from_bytes(data[8:16], "little")
    planes = np.zeros((8, count), np.uint8)
    if count:
        held = np.frombuffer(pa.decompress(data[16:], size, "zstd", asbytes=True), np.uint8).reshape(-1, count)
        planes[: len(held)] = held
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


BLOCK = "block bigint, deleted boolean, doc_ids array<bigint>, folds array<int>, sizes array<int>, keys binary, tokens binary, n_keys bigint, n_tokens bigint, n_counted bigint"


def text_blocks(docs: DataFrame) -> DataFrame:
    """Rows (row, doc_id, text, fold) as blocks of texts; fold is 0 (scored only), 1 (counted) or 2 (counted and deleted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                fold = part["fold"].to_numpy()
                for deleted in (False, True):
                    at = np.flatnonzero((fold == 2) == deleted)
                    if len(at):
                        yield block(part.take(pa.array(at)), deleted)

    def block(part: pa.RecordBatch, deleted: bool) -> pa.RecordBatch:
        words = words_of(part["text"], lower=True)
        sizes = np.diff(words.bounds) + 1
        keys, tokens = np.unique(np.insert(words.hashes(), words.bounds[1:], END), return_inverse=True)
        fold = part["fold"].to_numpy()
        row = [part["row"][0].as_py() * 2 + deleted, deleted, part["doc_id"].to_pylist(), fold.tolist(), sizes.tolist()]
        row += [pack_sorted(keys), pack(tokens), len(keys), len(tokens), int(sizes[fold > 0].sum())]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, _BLOCK_TYPES, strict=True)], _BLOCK_NAMES)

    return docs.select("row", "doc_id", "text", "fold").mapInArrow(run, BLOCK)


_BLOCK_NAMES = [column.split()[0] for column in BLOCK.split(", ")]
_BLOCK_TYPES = [pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


class Block:
    """The tokens of a block with their contexts, as positions in its sorted word and pair keys."""

    def __init__(self, keys: bytes, tokens: bytes, folds: list[int], sizes: list[int]) -> None:
        self.words, self.word = unpack_sorted(keys), unpack(tokens).astype(np.int64)
        end = np.searchsorted(self.words, END)
        self.context = np.concatenate([[end], self.word[:-1]])
        self.pairs, self.pair = np.unique(join_hashes(self.words[self.context], self.words[self.word]), return_inverse=True)
        self.counted = np.repeat(np.array(folds) > 0, sizes)
        self.starts = np.cumsum(sizes) - sizes


def _requests(blocks: DataFrame, ranges: tuple[int, int]) -> DataFrame:
    """(range, block, deleted, keys, counts): word keys go to the first ranges, pair keys to the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, out = Block(row["keys"], row["tokens"], row["folds"], row["sizes"]), []
                for first, n, keys, at in ((0, ranges[0], block.words, block.word), (ranges[0], ranges[1], block.pairs, block.pair)):
                    counts = np.bincount(at[block.counted], minlength=len(keys))
                    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32), np.arange(n + 1))
                    for i in np.flatnonzero(np.diff(cuts)):
                        own = slice(cuts[i], cuts[i + 1])
                        out.append((first + int(i), row["block"], row["deleted"], pack_sorted(keys[own]), pack(counts[own])))
                yield pa.RecordBatch.from_pydict(dict(zip(("range", "block", "deleted", "keys", "counts"), map(list, zip(*out, strict=True)), strict=True)))

    return blocks.select("block", "deleted", "folds", "sizes", "keys", "tokens").mapInArrow(run, "range bigint, block bigint, deleted boolean, keys binary, counts binary")


def _sum_range(requests: pa.Table) -> pa.Table:
    """Corpus counts for every request of one range of keys, in the request's order."""
    keys = [unpack_sorted(x) for x in requests["keys"].to_pylist()]
    counts = np.concatenate([unpack(x) for x in requests["counts"].to_pylist()]).astype(np.float64)
    ends = np.cumsum([len(x) for x in keys])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, counts)
    deleted = np.repeat(requests["deleted"].to_numpy(), np.diff(ends, prepend=0))
    gone = np.bincount(at, counts * deleted, len(total))
    own = [at[end - len(x) : end] for x, end in zip(keys, ends, strict=True)]
    return pa.table(
        {
            "range": requests["range"],
            "block": requests["block"],
            "total": [pack(total[x]) for x in own],
            "gone": [pack(gone[x]) if only else b"" for x, only in zip(own, requests["deleted"].to_pylist(), strict=True)],
            "n_distinct": pa.array([np.count_nonzero(total)] + [0] * (len(own) - 1), pa.int64()),
        }
    )


def _with_counts(blocks: DataFrame, answers: DataFrame, words: int, use: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``use(row, block, total, gone)`` for each block with its word and pair counts in the block's key order."""

    def run(block: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("range")
        is_word = answer["range"].to_numpy() < words
        read = lambda name: [
            np.concatenate([unpack(x) for x, w in zip(answer[name].to_pylist(), is_word, strict=True) if w == kind]).astype(np.float64) for kind in (True, False)
        ]
        row = block.to_pylist()[0]
        held = Block(row["keys"], row["tokens"], row["folds"], row["sizes"])
        return use(row, held, read("total"), read("gone") if row["deleted"] else None)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def estimates(block: Block, counts: list[np.ndarray], n_tokens: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token the context's frequency bucket, and its likelihood after the context and in the corpus."""
    word, pair = counts
    context = word[block.context]
    bucket = np.minimum(np.frexp(context)[1], FREQUENCY_BUCKETS - 1)
    return bucket, pair[block.pair] / np.maximum(context, 1), word[block.word] / max(n_tokens, 1)


def learn_weights(held: DataFrame, uniform: float) -> np.ndarray:
    """Mixture weights per frequency bucket (pair, word, uniform) by expectation-maximisation.

    ``held`` has the estimates of the deleted texts in packed rows (bucket, pair, word).
    """
    weights = np.full((FREQUENCY_BUCKETS, 3), 1 / 3)
    for _ in range(EM_ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((FREQUENCY_BUCKETS, 3))
            for batch in batches:
                for row in batch.to_pylist():
                    bucket = np.frombuffer(row["bucket"], np.uint8)
                    pair, word = (np.frombuffer(row[name], np.float32) for name in ("pair", "word"))
                    parts = weights[bucket] * np.stack([pair, word, np.full(len(pair), uniform)], axis=1)
                    parts /= parts.sum(axis=1, keepdims=True)
                    for k in range(3):
                        sums[:, k] += np.bincount(bucket, parts[:, k], FREQUENCY_BUCKETS)
            yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "mass": sums.ravel()})

        mass = held.mapInArrow(expect, "at bigint, mass double").groupBy("at").agg(F.sum("mass")).collect()
        sums = np.ones((FREQUENCY_BUCKETS, 3))  # keeps every weight above zero
        for at, value in mass:
            sums.flat[at] += value
        weights, before = sums / sums.sum(axis=1, keepdims=True), weights
        if np.abs(weights - before).max() < 0.002:
            break
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, from rows (row, doc_id, text, fold) as ``text_blocks`` takes them.

    Returned are doc_id, held_out (fold 0), n_tokens (words and one end), n_known (tokens that the counted texts have),
    train_tokens, base_score (a unigram model with one added to each count) and score (the interpolated model).
    A null text is empty: it has its end only. Rows that repeat are counted and scored each. Without counted texts every
    token has the uniform probability.
    """
    blocks = stored(text_blocks(docs), "ngram_model")
    n_deleted = F.when(F.col("deleted"), F.col("n_counted"))
    sums = blocks.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("n_keys", "n_tokens", "n_counted", n_deleted))).first()
    n_keys, n_tokens, n_counted, n_deleted = sums
    ranges = (n_keys // RANGE_KEYS + 1, n_tokens // RANGE_KEYS + 1)
    answers = _requests(blocks, ranges).groupBy("range").applyInArrow(_sum_range, "range bigint, block bigint, total binary, gone binary, n_distinct bigint")
    answers = stored(answers, "ngram_model")
    n_distinct = answers.where(F.col("range") < ranges[0]).agg(F.sum("n_distinct")).first()[0] or 0
    uniform = 1 / (n_distinct + 1)

    def deleted_estimates(row: dict, block: Block, total: list, gone: list) -> pa.Table:
        left = [a - b for a, b in zip(total, gone, strict=True)]
        bucket, pair, word = estimates(block, left, n_counted - n_deleted)
        return pa.table({"bucket": [bucket.astype(np.uint8).tobytes()], "pair": [pair.astype(np.float32).tobytes()], "word": [word.astype(np.float32).tobytes()]})

    held = _with_counts(blocks.where("deleted"), answers.where("gone <> X''"), ranges[0], deleted_estimates, "bucket binary, pair binary, word binary")
    weights = learn_weights(stored(held, "ngram_model"), uniform)

    def scores(row: dict, block: Block, total: list, gone: list | None) -> pa.Table:
        bucket, pair, word = estimates(block, total, n_counted)
        mixed = weights[bucket]
        chance = mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] * uniform
        count = total[0][block.word]
        base = np.log10((count + 1) / (n_counted + n_distinct + 1))
        by_text = lambda values: np.add.reduceat(values, block.starts)
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": np.array(row["folds"]) == 0,
                "n_tokens": pa.array(row["sizes"], pa.int64()),
                "n_known": by_text((count > 0).astype(np.int64)),
                "train_tokens": np.full(len(row["sizes"]), n_counted, np.int64),
                "base_score": by_text(base),
                "score": by_text(np.log10(chance)),
            }
        )

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return _with_counts(blocks, answers, ranges[0], scores, schema)


def interpolated_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents; those in TEST_FOLD are scored by a model that never saw them."""
    parts, test = TEST_FOLD
    tested = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == test, F.lit(False))
    deleted = F.pmod(F.xxhash64("doc_id", F.lit("deleted")), F.lit(DELETED_FOLD)) == 0
    fold = F.when(tested, 0).when(deleted, 2).otherwise(1)
    docs = read_table(spark, root, "documents")
    return score_texts(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", fold.alias("fold")))
