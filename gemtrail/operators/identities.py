"""Customers behind devices, user ids and email addresses: connected components of identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtrail.operators.hot_keys import look_up
from gemtrail.session import stored


def _named(kind: str, text: Column) -> Column:
    """'kind:text', or NULL when the text identifies nobody."""
    return F.when(text.rlike(r"(?U)\S"), F.concat(F.lit(f"{kind}:"), text))


def event_identifiers() -> Column:
    """The identifiers of an event row, smallest first, as an array of 'kind:identifier'."""
    email = F.lower(F.regexp_replace("email_address", r"(?U)^\s+|\s+\z", ""))
    found = F.array(_named("device", F.col("device_id")), _named("email", email), _named("user", F.col("user_id_db")))
    return F.array_sort(F.array_compact(found))


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links (a < b): every larger neighbour of a node is linked to the smallest node next to it instead."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return look_up(links, least, ["a"]).select(F.col("least").alias("a"), "b").distinct()


def _towards_parent(links: DataFrame) -> DataFrame:
    """Links (a < b): a node's smaller neighbours are linked to the smallest of them, as the node is."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = look_up(links, least, ["b"]).select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.where("a < b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the root is the smallest node reachable.

    Each round makes links point at smaller nodes, so chains shorten quickly;
    it ends when a round changes nothing.  Every round is stored, so a lost
    executor never repeats earlier rounds.
    """
    held, before = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "connected"), None
    while True:
        now = held.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        held = stored(_towards_parent(stored(_towards_smallest(held), "connected")), "connected")
    members = held.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return members.unionByName(held.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def identifier_roots(raw: DataFrame) -> DataFrame:
    """(node, root): each identifier, as 'kind:identifier', with its customer's smallest one."""
    seen = stored(raw.select(event_identifiers().alias("ids")).where(F.size("ids") > 0).distinct(), "customer_identities")
    links = seen.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b")).where("a < b")
    roots = connected(links)
    alone = seen.select(F.explode("ids").alias("node")).distinct().join(roots.select("node"), "node", "left_anti")
    return roots.unionByName(alone.select("node", F.col("node").alias("root")))


def customer_identities(raw: DataFrame) -> DataFrame:
    """One row per identifier with its customer and the number of the customer's identifiers.

    Identifiers on one event row belong together, and so do those connected
    through a chain of rows.  A customer is named after its smallest
    identifier, written 'kind:identifier'.
    """
    roots = stored(identifier_roots(raw), "customer_identities")
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("identifiers"))
    kind = F.substring_index("node", ":", 1)
    return look_up(roots, sizes, ["root"]).select(
        kind.alias("kind"), F.expr("substring(node, instr(node, ':') + 1)").alias("identifier"),
        F.col("root").alias("customer_id"), "identifiers",
    )
