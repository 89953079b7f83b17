"""Products viewed by the same visitors, ranked by the similarity of their sets of viewers.

Most devices view few products, and their pairs are counted directly.  A device
that views a large part of the catalogue, as a crawler does, would give almost
every pair of products; such devices are counted by blocks of products instead,
where a block pair keeps only the best partners of each product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemtrail.operators.visits import PRODUCT_VIEW
from gemtrail.session import stored

BUSY_PRODUCTS = 50  # a device with more viewed products is counted by blocks
BLOCK_PRODUCTS = 1_000  # products in a block, about
BLOCK_VIEWS = 2_000_000  # views by busy devices in a block, about
DEVICES_AT_ONCE = 4_096

BEST = "product_id bigint, related_product_id bigint, common_viewers bigint, similarity double"


def _common(seen: pa.Table, a: np.ndarray, b: np.ndarray, own: bool) -> np.ndarray:
    """How many of the busy devices in ``seen`` viewed each pair of a product in ``a`` and one in ``b``."""
    common = np.zeros((len(a), len(b)), np.float64)
    device, at = np.unique(seen["other"].to_numpy(), return_inverse=True)
    product, first = seen["product"].to_numpy(), seen["first"].to_numpy(zero_copy_only=False)
    for start in range(0, len(device), DEVICES_AT_ONCE):
        here = (at >= start) & (at < start + DEVICES_AT_ONCE)
        sides = []
        for ids, side in ((a, here & first), (b, here & (first if own else ~first))):
            grid = np.zeros((len(ids), DEVICES_AT_ONCE), np.float32)
            grid[np.searchsorted(ids, product[side]), at[side] - start] = 1
            sides.append(grid)
        common += sides[0] @ sides[1].T
    return common


def _best(rows: tuple, cols: tuple, common: np.ndarray, k: int, min_common: int) -> dict[str, np.ndarray]:
    """The k best partners in ``cols`` of each product in ``rows``; both are (ids, viewers)."""
    at, to = np.nonzero(common >= min_common)
    both = common[at, to]
    similarity = both / (rows[1][at] + cols[1][to] - both)
    product, related = rows[0][at], cols[0][to]
    order = np.lexsort((related, -both, -similarity, at))
    order = order[product[order] != related[order]]
    at = at[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    order = order[rank < k]
    return {"product_id": product[order], "related_product_id": related[order],
            "common_viewers": both[order].astype(np.int64), "similarity": similarity[order]}


def _best_of_block(k: int, min_common: int):
    def best(table: pa.Table) -> pa.Table:
        def of(kind: str) -> pa.Table:
            return table.filter(pc.equal(table["kind"], kind))

        own = table["a"][0] == table["b"][0]  # a block with itself
        sizes = of("viewers")
        first = sizes["first"].to_numpy(zero_copy_only=False)
        sides = []
        for side in (first,) if own else (first, ~first):
            ids, viewers = sizes["product"].to_numpy()[side], sizes["n"].to_numpy()[side]
            order = np.argsort(ids)
            sides.append((ids[order], viewers[order]))
        a, b = sides[0], sides[-1]
        common = _common(of("view"), a[0], b[0], own)
        pairs = of("pair")
        at, to = np.searchsorted(a[0], pairs["product"].to_numpy()), np.searchsorted(b[0], pairs["other"].to_numpy())
        common[at, to] += pairs["n"].to_numpy()
        if own:
            common[to, at] += pairs["n"].to_numpy()
        found = [_best(a, b, common, k, min_common)] + ([] if own else [_best(b, a, common.T, k, min_common)])
        return pa.table({name: np.concatenate([part[name] for part in found]) for name in found[0]})

    return best


def related_products(raw: DataFrame, k: int = 10, min_common: int = 2) -> DataFrame:
    """Per product, its ``k`` most similar products: common viewers over viewers of either.

    A viewer is a device with a product view.  Pairs with fewer than
    ``min_common`` common viewers do not count.  Ties go to more common
    viewers, then to the smaller related product.
    """
    views = stored(raw.where(
        (F.col("collection") == PRODUCT_VIEW) & F.col("product_id").isNotNull() & F.col("device_id").isNotNull()
    ).select("device_id", F.col("product_id").alias("product")).distinct(), "related_products")
    viewers = views.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    per_device = views.groupBy("device_id").agg(F.count(F.lit(1)).alias("products"))
    busy = views.join(per_device.where(F.col("products") > BUSY_PRODUCTS), "device_id", "left_semi")
    blocks = max(1, -(-viewers.count() // BLOCK_PRODUCTS), -(-busy.count() // BLOCK_VIEWS))

    def block(product: str):
        return F.pmod(F.xxhash64(product), F.lit(blocks)).cast("int")

    def to_blocks(rows: DataFrame, kind: str) -> DataFrame:
        """Each product's rows once for every block that its own is compared with."""
        mine, other = F.col("_mine"), F.col("_other")
        dealt = rows.withColumn("_mine", block("product")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return dealt.select(F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b"), F.lit(kind).alias("kind"),
                            (mine <= other).alias("first"), "product", "other", "n")

    none = F.lit(0).cast("bigint")
    few = views.join(per_device.where(F.col("products").between(2, BUSY_PRODUCTS)), "device_id", "left_semi").groupBy(
        "device_id"
    ).agg(F.collect_list("product").alias("seen"))
    one = few.select("seen", F.explode("seen").alias("product"))
    pairs = one.select("product", F.explode("seen").alias("other")).where(
        (block("product") < block("other")) | ((block("product") == block("other")) & (F.col("product") < F.col("other")))
    ).groupBy("product", "other").agg(F.count(F.lit(1)).alias("n"))
    rows = (
        to_blocks(viewers.withColumn("other", none), "viewers")
        .unionByName(to_blocks(busy.select("product", F.xxhash64("device_id").alias("other"), none.alias("n")), "view"))
        .unionByName(pairs.select(block("product").alias("a"), block("other").alias("b"), F.lit("pair").alias("kind"),
                                  F.lit(True).alias("first"), "product", "other", "n"))
    )
    best = rows.groupBy("a", "b").applyInArrow(_best_of_block(k, min_common), BEST)
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("common_viewers"), "related_product_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "product_id", "related_product_id", "rank", "common_viewers", "similarity"
    )
