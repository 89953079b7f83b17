import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gemtrail.llm.mixing import mix_sources, rake
from gemtrail.llm.sharding import balanced_shards, exchanges, propagate


@pytest.mark.parametrize("sizes", [[2] * 60 + [3] * 20, [400, 30, 2, 2], []])
def test_shards_are_even_and_keep_links(spark, sizes):
    links = [(row, key) for row, key in enumerate(key for key, size in enumerate(sizes) for _ in range(size))]
    rows = spark.range(len(links) + 301).select(F.col("id").alias("row"), F.lit("own").alias("place"))
    got = balanced_shards(rows.drop("place"), spark.createDataFrame(links, "row bigint, key bigint"), shards=8).collect()
    count = Counter(row["shard"] for row in got)
    assert len({row["row"] for row in got}) == len(got) == len(links) + 301
    assert max(count.values()) - min(count.values()) <= 1 and len(count) == 8
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in count.items())
    at = {row["row"]: row["shard"] for row in got}
    spread = Counter(len({at[row] for row, own in links if own == key}) for key in range(len(sizes)))
    if len(sizes) > 10:
        assert spread[1] > 0.9 * len(sizes)
    elif sizes:
        assert len({at[row] for row, own in links if own == 0}) <= 6 and spread[1] == 3


def test_full_shards_keep_links(spark):
    rows = spark.range(32_000).select(F.col("id").alias("row"))
    pairs = rows.select("row", (F.col("row") % 16_000).alias("key"))
    got = balanced_shards(rows, pairs, shards=8).join(pairs, "row")
    split = got.groupBy("key").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert split <= 8 and {row["count"] for row in got.groupBy("shard").count().collect()} == {4000}
    # two keys a row: the smaller one says little, and the larger one can only be followed by exchanges
    both = pairs.select("row", F.pmod(F.xxhash64("row"), F.lit(50_000)).alias("key")).unionByName(rows.select("row", (F.col("row") % 400 + 50_000).alias("key")))
    got = balanced_shards(rows, both, shards=8).join(rows.select("row", (F.col("row") % 400).alias("key")), "row")
    most = got.groupBy("key", "shard").count().groupBy("key").agg(F.max("count").alias("n")).agg(F.avg("n")).first()[0]
    assert most > 60


def test_exchanges_keep_sizes():
    pick = random.Random(4)
    for _ in range(200):
        flows = {(a, b): pick.randint(0, 9) for a in range(6) for b in range(6) if a != b and pick.random() < 0.4}
        moved = exchanges(flows)
        assert all(0 <= moved[way] <= n for way, n in flows.items()) and moved.keys() == flows.keys()
        assert all(sum(n * ((b == s) - (a == s)) for (a, b), n in moved.items()) == 0 for s in range(6))
    assert exchanges({(0, 1): 3, (1, 2): 2, (2, 0): 5, (2, 3): 9}) == {(0, 1): 2, (1, 2): 2, (2, 0): 2, (2, 3): 0}


def test_propagation_cuts_fewer_links(spark):
    rows = spark.range(4_000).select(F.col("id").alias("row"))
    pairs = rows.select("row", (F.col("row") % 2_000).alias("key"))
    cut = []
    for rounds in (0, 8):
        labels = propagate(pairs, 500, shards=8, rounds=rounds)
        assert {row["count"] for row in labels.groupBy("shard").count().collect()} == {500}
        cut.append(labels.join(pairs, "row").groupBy("key").agg(F.count_distinct("shard").alias("n")).where("n > 1").count())
    assert cut[1] <= 8 < 1_500 < cut[0]


def test_shards_replace_columns_of_their_names(spark):
    rows = spark.range(40).select(F.col("id").alias("row"), *(F.lit("own").alias(name) for name in ("Shard", "slot", "place", "fits", "all", "block", "carried", "key")))
    got = balanced_shards(rows, rows.select("row", (F.col("row") % 20).alias("key")), shards=4)
    assert got.columns == ["row", "place", "fits", "all", "block", "carried", "key", "shard", "slot"]
    assert {row["count"] for row in got.where("place = 'own' and carried = 'own'").groupBy("shard").count().collect()} == {10}


def test_no_rows_no_shards(spark):
    none = spark.createDataFrame([], "row bigint")
    assert balanced_shards(none, spark.createDataFrame([], "row bigint, key bigint")).count() == 0


def test_raking_meets_every_marginal(spark):
    pick = random.Random(2)
    cells = [(a, b, pick.randint(1, 99)) for a in "xyz" for b in "pq"]
    wanted = {"a": {"x": 0.5, "y": 0.3, "z": 0.2}, "b": {"p": 0.4, "q": 0.6}}
    shares = {name: spark.createDataFrame(list(own.items()), "value string, share double") for name, own in wanted.items()}
    got = rake(spark.createDataFrame(cells, "a string, b string, tokens long"), shares).collect()
    for name, own in wanted.items():
        for value, share in own.items():
            assert sum(row["weight"] for row in got if row[name] == value) == pytest.approx(share, abs=1e-3)


def tokens_by_cell(rows) -> Counter:
    cells = Counter()
    for row in rows:
        cells[row["source"] or "", row["lang"] or ""] += row["mix_tokens"]
    return cells


def plain_copies(cells: dict[tuple[str, str], int]) -> dict[tuple[str, str], float]:
    """Copies per cell by plain iterative fitting to the flattened shares of both columns."""
    weights = {cell: float(tokens) for cell, tokens in cells.items() if tokens}
    shares = []
    for side in (0, 1):
        sizes = Counter()
        for cell, tokens in cells.items():
            sizes[cell[side]] += tokens
        total = sum(size**0.9 for size in sizes.values())
        shares.append({value: size**0.9 / total for value, size in sizes.items()})
    for _ in range(300):
        for side in (0, 1):
            now = Counter()
            for cell, weight in weights.items():
                now[cell[side]] += weight
            weights = {cell: weight * shares[side][cell[side]] / now[cell[side]] for cell, weight in weights.items()}
    return {cell: weight * sum(cells.values()) / cells[cell] for cell, weight in weights.items()}


def test_mixture_keeps_every_row_once(spark):
    rows = [(i, f"word word\nword {i}", "big" if i % 4 else "small", None if i % 3 else "en", "t") for i in range(400)]
    rows += [(None, None, None, None, "t"), (5, "", "small", "en", "t"), (5, "", "small", "en", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 < row["mix_probability"] <= 1 for row in got)
    expected = plain_copies(tokens_by_cell(got))
    for row in got:
        assert row["mix_expected"] == pytest.approx(expected.get((row["source"] or "", row["lang"] or ""), 1.0), rel=2e-3)
        assert 0 <= row["mix_copies"] - int(row["mix_expected"]) <= 1
    kept = Counter(row["source"] for row in got if row["mix_kept"])
    wanted = {source: sum(row["mix_expected"] for row in got if row["source"] == source) for source in ("small", "big")}
    assert kept["small"] > 80 and abs(kept["big"] - wanted["big"]) < 4 * wanted["big"] ** 0.5
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_tiny_cell_does_not_thin_out_the_others(spark):
    rows = [(i, f"word word word {i}" * 50, f"s{i % 4}", "en", "t") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (9999, "five words of new source", "new", "en", "t")], "doc_id long, text string, source string, lang string, topic string")
    got = mix_sources(docs).collect()
    assert sum(row["mix_kept"] for row in got) > 0.95 * len(got)
    assert next(row["mix_copies"] for row in got if row["source"] == "new") >= 1
    tokens = sum(row["mix_tokens"] for row in got)
    assert sum(row["mix_copies"] * row["mix_tokens"] for row in got) == pytest.approx(tokens, rel=0.05)
    twice = mix_sources(docs, budget=2 * tokens).collect()
    assert sum(row["mix_copies"] * row["mix_tokens"] for row in twice) == pytest.approx(2 * tokens, rel=0.05)


def test_topics_follow_the_words_or_the_topic_column(spark):
    pick = random.Random(5)
    common = "the of and to in is that for it as was with be by on".split()
    subjects = [[f"{name}{i}" for i in range(40)] for name in ("star", "soup", "law")]
    texts = [" ".join(pick.choice(subjects[i % 3] if pick.random() < 0.5 else common) for _ in range(120)) for i in range(300)]
    docs = spark.createDataFrame([(i, text, "s", "en") for i, text in enumerate([*texts, None])], "doc_id long, text string, source string, lang string")
    got = {row["doc_id"]: row["mix_topic"] for row in mix_sources(docs).collect()}
    found = [{got[i] for i in range(k, 300, 3)} for k in range(3)]
    assert got[300] == "" and not (found[0] & found[1] or found[0] & found[2] or found[1] & found[2])
    named = mix_sources(docs.withColumn("topic", F.col("doc_id") % 2)).collect()
    assert all(row["mix_topic"] == str(row["doc_id"] % 2) for row in named)
