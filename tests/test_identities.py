"""Connected identifiers, joins with hot keys, and key checks of the star schema."""

from __future__ import annotations

import random
from collections import Counter
from gemtrail.operators.hot_keys import look_up
from gemtrail.operators.identities import connected, customer_identities


def roots(pairs) -> dict:
    """Smallest node reachable from each node, by plain union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_components_of_chains_hubs_and_random_links(spark):
    draw = random.Random(5)
    links = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    links += [("hub", f"x{i}") for i in range(300)]  # a third of all links meet in one node
    links += [(f"r{draw.randrange(400)}", f"r{draw.randrange(400)}") for _ in range(250)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a string, b string")).collect()}
    expected = roots(p for p in links if p[0] != p[1])
    assert got == expected


def test_look_up_keeps_every_row_and_spreads_hot_and_missing_keys(spark):
    keys = ["hot"] * 5_000 + ["absent"] * 3_000 + [None] * 2_000 + [f"k{i % 900}" for i in range(2_000)]
    rows = spark.createDataFrame(list(enumerate(keys)), "i int, k string")
    table = spark.createDataFrame([("hot", 1), (None, 2), *[(f"k{i}", i + 10) for i in range(800)]], "k string, v int")
    got = look_up(rows, table, ["k"])
    assert got.columns == ["i", "k", "v"]
    values = {"hot": 1, **{f"k{i}": i + 10 for i in range(800)}}
    assert Counter((r.k, r.v) for r in got.collect()) == Counter((k, values.get(k)) for k in keys)
