"""Near-duplicate groups by a multi-index join of min-hash signatures, confirmed on full shingle sets.

A signature has 64 symbols of 16 bits. It is split into 16 chunks of four symbols, and
each chunk is indexed once per symbol left out. Two signatures with at most 31
different symbols then have a chunk with at most one, by the pigeonhole principle, and so share a key. Signatures
of sets with a similarity of 0.75 differ in 16 symbols on average, and in over 31 about
once in 100,000 pairs.

No group is ever expanded into its pairs. Whoever is found near another
is not compared again within the group, and large groups are dealt to several tasks by pairs of
blocks. The candidates' components are then searched for true links on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.components import components
from gemtrail.llm.tables import map_batches, stored
from gemtrail.llm.words import join_hashes, mix, slices, words_of
from gemtrail.session import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SYMBOLS = 64
CHUNK = 4
MAX_DIFFERENT = 2 * (SYMBOLS // CHUNK) - 1
BLOCK_SIGNATURES = 4_000  # signatures of a key in a block
BLOCK_SHINGLES = 500_000  # shingles of a candidate component in a block, about

_SEEDS = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, text after text, and each text's bounds among them."""
    words = words_of(column, lower=True)
    chain = hashes = words.hashes()
    n = np.diff(words.bounds)
    at, found = [], []
    for k in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n == k)  # too few words: the whole sequence is one shingle
        at.append(short)
        found.append(chain[words.bounds[short]])
        chain = join_hashes(chain[:-1], hashes[k:]) if len(chain) else chain
    text = words.text[: len(chain)]
    full = np.flatnonzero(text == words.text[SHINGLE_WORDS - 1 :]) if len(chain) else np.zeros(0, int)
    text, shingle = np.concatenate([*at, text[full]]), np.concatenate([*found, chain[full]])
    _, first = np.unique(join_hashes(shingle, text.astype(np.uint64)), return_index=True)
    first = first[np.argsort(text[first], kind="stable")]
    return shingle[first], np.searchsorted(text[first], np.arange(len(column) + 1))


def _nodes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each non-empty set, the same for equal sets."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    return mix(np.add.reduceat(mix(shingles), starts) if len(starts) else np.zeros(0, np.uint64)).view(np.int64)


def sign_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node, signature); node names the shingle set and is null for an empty one."""

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, nodes, signatures = [], [], []
        for start, stop in slices(batch["text"]):
            shingles, bounds = shingle_sets(batch["text"].slice(start, stop - start))
            size = np.diff(bounds)
            starts = bounds[:-1][size > 0]
            least = np.zeros((len(starts), SYMBOLS), np.uint64)
            for k in range(SYMBOLS if len(starts) else 0):
                least[:, k] = np.minimum.reduceat((shingles ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1)), starts)
            symbols = iter((mix(least) & np.uint64(0xFFFF)).astype("<u2"))
            numbers = iter(_nodes(shingles, bounds).tolist())
            sizes.append(size)
            nodes += [next(numbers) if n else None for n in size]
            signatures += [next(symbols).tobytes() if n else None for n in size]
        made = {"n_shingles": np.concatenate(sizes), "node": pa.array(nodes, pa.int64()), "signature": pa.array(signatures, pa.binary())}
        return {"doc_id": batch["doc_id"]} | made

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, each, "doc_id bigint, n_shingles bigint, node bigint, signature binary")


def _index_keys(batch: pa.RecordBatch) -> dict[str, object]:
    """Every chunk with one symbol left out, as a number that also tells chunk and symbol."""
    chunks = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(-1, SYMBOLS // CHUNK, CHUNK).astype(np.int64)
    keys = np.empty(chunks.shape, np.int64)
    for left_out in range(CHUNK):
        a, b, c = (chunks[:, :, i] for i in range(CHUNK) if i != left_out)
        keys[:, :, left_out] = a << 32 | b << 16 | c | (np.arange(SYMBOLS // CHUNK) * CHUNK + left_out) << 48
    return {"key": keys.ravel(), "node": np.repeat(batch["node"].to_numpy(), SYMBOLS)}


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key has more than one row."""
    held, held_again = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.concat_batches([held, batch]) if held is not None else batch
        key = table["key"].to_numpy()
        same = key[1:] == key[:-1]
        again = np.concatenate([[held_again], same]) | np.concatenate([same, [False]])
        yield table.slice(0, table.num_rows - 1).filter(pa.array(again[:-1]))
        held, held_again = table.slice(table.num_rows - 1), bool(again[-1])
    if held is not None and held_again:
        yield held


def _block_pairs(blocks: Column) -> Column:
    """Deals a group's rows to blocks and each row to all pairs of its block, so that any two rows meet."""
    own = F.pmod(F.xxhash64("node", F.lit("block")), blocks)
    return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other)))


def _in_groups(rows: DataFrame, group: str, linked: Callable[[list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """(a, b): the links that ``linked`` finds between the ``data`` of rows with the same ``group`` and ``pair``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            name, pair = batch[group].to_numpy(), batch["pair"].to_numpy()
            if held and (held[-1][group][-1].as_py(), held[-1]["pair"][-1].as_py()) != (name[0], pair[0]):
                yield links(held)
                held = []
            cuts = [0, *(np.flatnonzero((name[1:] != name[:-1]) | (pair[1:] != pair[:-1])) + 1).tolist(), batch.num_rows]
            if len(cuts) > 2:
                yield links([*held, batch.slice(0, cuts[1])])
                held = []
                yield links([batch.slice(cuts[1], cuts[-2] - cuts[1])], [x - cuts[1] for x in cuts[1:-1]])
            held.append(batch.slice(cuts[-2]))
        if held:
            yield links(held)

    def links(parts: list[pa.RecordBatch], cuts: list[int] | None = None) -> pa.RecordBatch:
        data = [value for part in parts for value in part["data"].to_pylist()]
        node = np.concatenate([part["node"].to_numpy() for part in parts])
        cuts = cuts or [0, len(data)]
        found = [(start + i, start + j) for start, stop in zip(cuts, cuts[1:], strict=False) if stop - start > 1 for i, j in linked(data[start:stop])]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_pydict({"a": node[a], "b": node[b]})

    dealt = rows.repartition(group, "pair").sortWithinPartitions(group, "pair")
    return dealt.select(group, "pair", "node", "data").mapInArrow(run, "a bigint, b bigint")


def _search(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of n items whose links ``near(item, others)`` tells; joined items are not compared again."""
    links, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            hit = near(item, left)
            links += [(item, other) for other in left[hit].tolist()]
            queue += left[hit].tolist()
            left = left[~hit]
    return links


def near_signatures(data: list[bytes]) -> list[tuple[int, int]]:
    """Links between signatures with at most MAX_DIFFERENT different symbols."""
    symbols = np.frombuffer(b"".join(data), "<u2").reshape(len(data), SYMBOLS)
    return _search(len(data), lambda item, others: (symbols[others] != symbols[item]).sum(axis=1) <= MAX_DIFFERENT)


def similar_sets(data: list[bytes]) -> list[tuple[int, int]]:
    """Links between shingle sets of the wanted similarity, by exact counts of common shingles."""
    size = np.array([len(x) // 8 for x in data])
    _, shingle = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
    ends = np.cumsum(size)
    owners = np.repeat(np.arange(len(data)), size)[np.argsort(shingle, kind="stable")]
    stops = np.cumsum(np.bincount(shingle))
    starts = stops - np.bincount(shingle)

    def near(item: int, others: np.ndarray) -> np.ndarray:
        own = shingle[ends[item] - size[item] : ends[item]]
        length = stops[own] - starts[own]
        at = np.arange(length.sum()) + np.repeat(starts[own] - np.cumsum(length) + length, length)
        common = np.bincount(owners[at], minlength=len(data))[others]
        return 100 * common >= SIMILAR_PERCENT * (size[item] + size[others] - common)

    return _search(len(data), near)


def candidate_links(signatures: DataFrame) -> DataFrame:
    """(a, b): links that join all signatures (node, signature) within MAX_DIFFERENT symbols of each other."""
    keys = map_batches(signatures, _index_keys, "key bigint, node bigint")
    shared = stored(keys.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, "key bigint, node bigint"), "near_dedup")
    large = shared.groupBy("key").count().where(F.col("count") > BLOCK_SIGNATURES)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_SIGNATURES), F.lit(1)).cast("long")
    rows = shared.join(large, "key", "left").withColumn("pair", _block_pairs(blocks))
    return _in_groups(rows.join(signatures.withColumnRenamed("signature", "data"), "node"), "key", near_signatures)


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, data): the shingles of each node in ``wanted`` (node, first_id), read from one of its documents."""

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        nodes, data = [], []
        for start, stop in slices(batch["text"]):
            shingles, bounds = shingle_sets(batch["text"].slice(start, stop - start))
            expected = batch["node"].slice(start, stop - start).to_numpy()
            full = np.flatnonzero(np.diff(bounds))
            for i, node in zip(full, _nodes(shingles, bounds), strict=True):
                if node == expected[i]:  # rows may share a doc_id
                    nodes.append(node)
                    data.append(shingles[bounds[i] : bounds[i + 1]].tobytes())
        return {"node": pa.array(nodes, pa.int64()), "data": pa.array(data, pa.binary())}

    rows = docs.join(wanted, F.col("doc_id").cast("long").eqNullSafe(F.col("first_id"))).select("text", "node")
    return map_batches(rows, each, "node bigint, data binary")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when their sets of five-word shingles have a similarity of 0.75 or more; a component is
    named after its smallest doc_id, and that document is kept. A text of fewer words is one shingle; a null
    text or one without words is linked with nothing and is kept. Rows without doc_id take part and
    are kept only where no row of their component has an id. Rows that repeat a kept doc_id are all kept. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(sign_documents(docs), "near_dedup")
    nodes = signed.where("node is not null").groupBy("node")
    nodes = stored(nodes.agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature")), "near_dedup")
    near = components(candidate_links(nodes.select("node", "signature")))
    sizes = near.join(nodes, "node").groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    wanted = nodes.select("node", "first_id").join(near, "node").drop("component")
    sets = _sets_of(docs, wanted)
    rows = sets.join(near, "node").join(sizes, "component").withColumn("pair", _block_pairs(F.col("blocks")))
    linked = components(_in_groups(rows, "component", similar_sets))
    named = nodes.join(linked, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = named.join(smallest, "component").select("node", "component_id")
    found = signed.drop("signature").join(by_node, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_dedup_at(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest doc_id of each stays."""
    return near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))
