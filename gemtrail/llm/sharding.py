"""Balanced shards that keep linked documents together, by label propagation.

Documents start in shards drawn by chance. Those that share a link key (an equal text, a site, a cluster) pull each
other: in each round a document moves to the shard where most of its neighbours are, as far as that
shard has room or gives documents in exchange. Neighbours are counted per key and shard, never in pairs,
so a key that a third of all rows share costs no more than 16 rows per round.
Documents without links fill the shards up at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemtrail.llm.tables import stored
from gemtrail.session import read_table

SHARDS = 16
ROUNDS = 8
NEARLY_FULL = 0.05  # a shard with less than this share of its quota free takes rows in exchange only
BLOCK_ROWS = 100_000  # rows that one task numbers, about


def _chance(*columns: object) -> Column:
    """A number from 0 to 1 that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def number_rows(rows: DataFrame, group: str, blocks: int) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2 and so on within each group, in an order drawn by chance, numbered by ``blocks`` tasks a group."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row", F.lit("block")), F.lit(blocks)))
    sizes = dealt.groupBy(group, "block").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("block")) - F.col("count")
    offsets = sizes.select(F.col(group).alias("_group"), F.col("block").alias("_block"), before.alias("_before"))
    inner = F.row_number().over(Window.partitionBy(group, "block").orderBy(F.xxhash64("row", F.lit("place")), "row")) - 1
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))
    numbered = dealt.withColumn("place", inner).join(offsets, same)
    return numbered.withColumn("place", F.col("place") + F.col("_before")).drop("block", "_group", "_block", "_before")


def exchanges(flows: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """How many of the rows asking to move from one shard to another may do so while every shard keeps its size.

    Rings of shards are followed until none is left; there are at most as many as pairs of shards.
    """
    left, moved = {way: n for way, n in flows.items() if n}, dict.fromkeys(flows, 0)
    while left:
        path = [max(left, key=left.get)[0]]
        while path[-1] not in path[:-1]:
            onward = [way for way in left if way[0] == path[-1]]
            if not onward:
                break
            path.append(max(onward, key=left.get)[1])
        if path[-1] in path[:-1]:
            ring = path[path.index(path[-1]):]
            ways = list(zip(ring, ring[1:]))
            n = min(left[way] for way in ways)
            moved |= {way: moved[way] + n for way in ways}
            left = {way: flows[way] - moved[way] for way in left if flows[way] > moved[way]}
        else:  # nothing leaves this shard, so nothing can enter it in exchange
            left = {way: n for way, n in left.items() if way[1] != path[-1]}
    return moved


def propagate(links: DataFrame, quota: int, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(row, shard) for the rows of ``links`` (row, key), with at most ``quota`` rows in a shard, or as few more as there are.

    Rows are first dealt evenly to the shards by chance, where they stay with no ``rounds``. In each round every row asks for the
    shard where it has the most neighbours, first among its own and those with room, and among all once few rows move
    that way; each time few move, it is the other way's turn. Two shards exchange as many rows as both ways ask for; of the others, as many move as fit into the room left.
    """
    spark = links.sparkSession
    own = stored(links.select("row").distinct(), "shards")
    total = own.count()
    dealt = number_rows(own.withColumn("all", F.lit(0)), "all", max(1, -(-total // BLOCK_ROWS)))
    labels = stored(dealt.select("row", (F.col("place") % shards).cast("int").alias("shard")), "shards")
    everywhere, few = False, total / 100
    for turn in range(rounds):
        load = dict(labels.groupBy("shard").count().collect())  # a row per shard
        room = {shard: max(quota - load.get(shard, 0), 0) for shard in range(shards)}
        takes = [shard for shard in room if room[shard] > NEARLY_FULL * quota]
        everywhere = everywhere or not takes
        takes = list(room) if everywhere else takes
        near = links.join(labels.withColumnRenamed("shard", "now"), "row")
        counts = near.groupBy("key", F.col("now").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
        around = counts.groupBy("key").agg(F.collect_list(F.struct("shard", "n")).alias("around"))
        votes = near.join(around, "key").select("row", "now", "key", F.explode("around").alias("at")).select("row", "now", "key", "at.*")
        votes = votes.where((F.col("shard") == F.col("now")) | F.col("shard").isin(takes)).groupBy("row", "now", "shard")
        # ties are broken alike for all rows of a key, and differently for each key
        votes = votes.agg(F.sum("n").alias("n"), F.max(_chance("key", "shard", F.lit(turn))).alias("tie"))
        best = F.max_by("shard", F.struct("n", "tie"))
        asked = stored(votes.groupBy("row", "now").agg(best.alias("want")), "shards")
        flows = {(now, want): n for now, want, n in asked.where("want <> now").groupBy("now", "want").count().collect()}
        swaps = exchanges(flows)
        left = {shard: sum(n - swaps[way] for way, n in flows.items() if way[1] == shard) for shard in room}
        fits = {(now, want): n * min(room[want], left[want]) // max(left[want], 1) for (now, want), n in ((w, flows[w] - swaps[w]) for w in flows)}
        passes = [(now * shards + want, n + fits[now, want]) for (now, want), n in swaps.items() if n + fits[now, want]]
        if everywhere and not flows:
            break
        if sum(n for _, n in passes) < few:
            everywhere = not everywhere
        if not passes:
            continue
        allowed = F.broadcast(spark.createDataFrame(passes, "way int, passes long"))  # a row per pair of shards
        movers = asked.where("want <> now").select("row", (F.col("now") * shards + F.col("want")).alias("way"))
        movers = number_rows(movers, "way", -(-max(flows.values()) // BLOCK_ROWS)).join(allowed, "way").where("place < passes")
        moved = asked.join(movers.select("row", F.lit(True).alias("moves")), "row", "left")
        labels = stored(moved.select("row", F.when(F.col("moves"), F.col("want")).otherwise(F.col("now")).alias("shard")), "shards")
    return labels


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` (with a distinct ``row``) with shard and slot; shard sizes differ by one row at most.

    ``links`` (row, key) says which rows belong together. Slots count from 0 in each shard. Rows without links,
    and those that a shard holds beyond its size, are dealt to the places left free. Without rows there are no shards.
    Other columns stay as they are, but for those named shard or slot, which are replaced.
    """
    others = [name for name in rows.columns if name.lower() not in ("row", "shard", "slot")]
    rows = rows.select("row", F.struct(F.lit(0).alias("_"), *others).alias("carried"))
    total = rows.count()
    small, more = divmod(total, shards)
    blocks = max(1, -(-total // (shards * BLOCK_ROWS)))
    told = stored(rows.join(propagate(links, small, shards, rounds), "row", "left"), "shards")
    size = small + (F.col("shard") < more).cast("int")
    # rows without links want no shard, and as one group they could be nearly all rows
    wanted = number_rows(told.where("shard is not null"), "shard", blocks)
    wanted = stored(wanted.withColumn("fits", F.col("place") < size), "shards")
    held = dict(wanted.where("fits").groupBy("shard").count().collect())  # a row per shard
    placed = wanted.where("fits").select(*rows.columns, "shard", F.col("place").cast("long").alias("slot"))
    starts, free = [0], 0
    for shard in range(shards):
        free += small + (shard < more) - held.get(shard, 0)
        starts.append(free)
    rest = told.where("shard is null").select(*rows.columns).unionByName(wanted.where("not fits").select(*rows.columns))
    rest = number_rows(rest.withColumn("all", F.lit(0)), "all", blocks * shards).drop("all")
    # the last shard whose free places start at or before this one
    starts_at = F.array(*map(F.lit, starts[:-1]))
    shard = F.size(F.filter(starts_at, lambda x: x <= F.col("place"))) - 1
    taken = F.array(*(F.lit(held.get(i, 0) - starts[i]) for i in range(shards)))
    rest = rest.withColumn("shard", shard)
    slot = (F.col("place") + F.element_at(taken, F.col("shard") + 1)).cast("long")
    every = placed.unionByName(rest.select(*rows.columns, "shard", slot.alias("slot")))
    return every.select("row", *(F.col("carried")[name].alias(name) for name in others), "shard", "slot")


def balanced_shards_at(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, with equal texts brought together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    docs = stored(docs, "shards")
    shared = docs.groupBy("key").count().where("count > 1").select("key")
    placed = balanced_shards(docs.drop("key"), docs.select("row", "key").join(shared, "key"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
