"""The trie of conversation prefixes, with totals for every subtree.

Totals are worked out by time-forward processing: nodes are sorted from the
deepest level up, and each one that is complete sends its total forward to its
parent through a priority queue. The trie is cut into shards of neighbouring
paths. A node with children in another shard stays open; only such nodes, which
lie on the cuts, go through the next pass with fewer shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemtrail.llm.tables import stored
from gemtrail.operators.hot_keys import look_up

SHARD_NODES = 200_000  # nodes that one task holds, about
PATH_TURNS = 256  # turns by which paths are put in order
ID_BLOCK = 4_096  # neighbouring conv_ids that are joined to one text before they meet in a node
ROWS_AT_ONCE = 10_000

NODE = ["depth", "p1", "p2"]  # a prefix: its length, and two hashes of its turns
TOTALS = [
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("ends_sha256", pa.string()), ("shard", pa.int64()), ("missing", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
]


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn hash, prefix, parent's prefix, chars, last) for each turn of each conversation.

    A prefix is told by the XOR of its turns' hashes, each taken with its
    position, so a parent's hashes follow from its child's.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.select("*", F.row_number().over(order).cast("bigint").alias("depth"), F.lead("conv_id").over(order).isNull().alias("last"))
    hashed = numbered.withColumns({"h1": F.xxhash64("depth", "role", "text"), "h2": F.xxhash64("text", "role", "depth", F.lit("turn"))})
    return hashed.select(
        "conv_id", "depth", "last", "h1", F.length("text").cast("bigint").alias("chars"),
        F.bit_xor("h1").over(so_far).alias("p1"), F.bit_xor("h2").over(so_far).alias("p2"), "h2",
    ).select("*", F.col("p1").bitwiseXOR(F.col("h1")).alias("q1"), F.col("p2").bitwiseXOR(F.col("h2")).alias("q2")).drop("h2")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, which arrive in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []

    def table() -> pa.RecordBatch:
        *keys, digest = zip(*found)
        return pa.record_batch([*[pa.array(key, pa.int64()) for key in keys], pa.array(digest)], [*NODE, "ends_sha256"])

    for node, parts in groupby(rows, key=lambda row: row[:3]):
        digest = hashlib.sha256()
        for number, part in enumerate(parts):
            digest.update((b"," if number else b"") + part[-1].encode())
        found.append((*node, digest.hexdigest()))
        if len(found) == ROWS_AT_ONCE:
            yield table()
            found = []
    if found:
        yield table()


def _ends(ending: DataFrame) -> DataFrame:
    """Per node, a digest of the ids of conversations that end there; ``ending`` has one row for each of them."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    blocks = ending.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(
        _digests, "depth bigint, p1 bigint, p2 bigint, ends_sha256 string"
    )


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send totals from children to parents within one shard, whose nodes arrive from the deepest level up.

    Nodes that got all they miss come out with nothing missing. What is meant for a
    parent outside comes out as a row for that parent with a negative number missing.
    """
    queue: list[tuple[int, int, int, int]] = []  # (-depth, conv_id, leaves, saved) for parents yet to come
    done = []

    def send_out(until: tuple[int, int], shard: int) -> None:
        while queue and queue[0][:2] < until:
            level, parent = queue[0][:2]
            count = leaves = saved = 0
            while queue and queue[0][:2] == (level, parent):
                _, _, more, tokens = heappop(queue)
                count, leaves, saved = count + 1, leaves + more, saved + tokens
            done.append((parent, -level, None, None, None, None, shard, -count, leaves, saved))

    def table() -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, (_, kind) in zip(zip(*done), TOTALS)], [name for name, _ in TOTALS])

    shard = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            conv_id, depth, parent, *about, shard, missing, leaves, saved = row
            send_out((-depth, conv_id), shard)
            while queue and queue[0][:2] == (-depth, conv_id):
                _, _, more, tokens = heappop(queue)
                missing, leaves, saved = missing - 1, leaves + more, saved + tokens
            done.append((conv_id, depth, parent, *about, shard, missing, leaves, saved))
            if not missing and depth:
                heappush(queue, (1 - depth, parent, leaves, saved))
            if len(done) >= ROWS_AT_ONCE:
                yield table()
                done.clear()
    send_out((1, 0), shard)
    if done:
        yield table()


def _subtree_totals(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` (the TOTALS columns but shard, and ``order``) with n_leaves and saved_tokens summed over their subtrees."""
    names = [name for name, _ in TOTALS]
    kinds = ", ".join(f"{name} {'string' if kind == pa.string() else 'bigint'}" for name, kind in TOTALS)
    finished, shards = [], 1 << 30
    while (left := nodes.count()):
        shards = max(1, min(-(-left // SHARD_NODES), shards // 2))
        dealt = nodes.repartitionByRange(shards, *order, "conv_id").withColumn("shard", F.spark_partition_id().cast("bigint")).select(*names)
        passed = stored(dealt.sortWithinPartitions(F.desc("depth"), "conv_id").mapInArrow(_forward, kinds), "prefix_trie")
        finished.append(passed.where("missing = 0"))
        about = [F.max(name).alias(name) for name in names[2:7]]
        nodes = stored(passed.where("missing <> 0").groupBy("conv_id", "depth").agg(
            *about, *[F.sum(name).alias(name) for name in names[7:]]
        ), "prefix_trie")
        order = ["shard"]
    return reduce(DataFrame.unionByName, finished, nodes.withColumn("shard", F.lit(0).cast("bigint")).select(*names))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, nulls first, and by role and text where numbers
    repeat; a null role or text is empty, and rows without conv_id count for nothing. ``conversations``
    (conv_id) may name more conversations, which have no turns. Returned are conv_id, the smallest
    conversation that begins with the sequence; depth, its number of turns (0: the root); parent_conv_id;
    n_convs, the conversations that begin with it; n_children; n_leaves, the ends of its subtree; saved_tokens,
    the code points that its subtree's turns would save if each were kept once; and ends_sha256 of the
    conv_ids, in order and joined by commas, of the conversations that end here. No conversations give no rows.
    """
    rows = stored(prefixes(turns), "prefix_trie")
    with_turns = rows.where("last").select("conv_id", *NODE)
    everyone = with_turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))).distinct()
    everyone = stored(everyone, "prefix_trie")
    zero = F.lit(0).cast("bigint")
    at_root = {"depth": zero, "p1": zero, "p2": zero}

    smallest, members = F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    below = rows.groupBy(*NODE).agg(smallest, members, F.min("q1").alias("q1"), F.min("q2").alias("q2"), F.max("chars").alias("chars"))
    root = everyone.agg(smallest, members).where("n_convs > 0").withColumns({**at_root, "q1": F.lit(None).cast("bigint"), "q2": F.lit(None).cast("bigint"), "chars": zero})
    nodes = stored(below.unionByName(root).withColumn("above", F.col("depth") - 1), "prefix_trie")

    children = nodes.where("depth > 0").groupBy(F.col("above").alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    parents = nodes.select(F.col("depth").alias("above"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("parent_conv_id"))
    turnless = everyone.join(with_turns.select("conv_id"), "conv_id", "left_anti").withColumns(at_root)
    ends = _ends(with_turns.unionByName(turnless))
    first_turns = rows.where(F.col("depth") <= PATH_TURNS).groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("depth", "h1"))), lambda turn: turn["h1"]).alias("path")
    )
    full = (
        look_up(nodes, parents, ["above", "q1", "q2"]).join(children, NODE, "left").join(ends, NODE, "left").join(first_turns, "conv_id", "left")
    )
    n_children = F.coalesce("n_children", zero)
    start = full.select(
        "path", "conv_id", "depth", "parent_conv_id", "n_convs", n_children.alias("n_children"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), n_children.alias("missing"),
        (n_children == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return _subtree_totals(stored(start, "prefix_trie"), ["path"]).select(*columns)
