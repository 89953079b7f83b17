import random

from gemtrail.llm import near_dedup
from gemtrail.llm.near_dedup import near_duplicate_groups


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows: list[tuple[int, str | None]]) -> list[tuple[int, int, int, bool]]:
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)], least[root(i)] == doc_id) for i, (doc_id, _) in enumerate(rows))


def documents() -> list[tuple[int, str | None]]:
    pick = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three", "one two three", "x " * 50_000]
    for _ in range(12):
        base = [str(pick.randint(0, 10**6)) for _ in range(pick.choice([30, 80, 300]))]
        for _ in range(pick.randint(1, 25)):
            words = list(base)
            for _ in range(pick.randint(0, len(base) // 25)):
                words[pick.randrange(len(words))] = str(pick.random())
            texts.append(" ".join(words))
    ids = pick.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_groups_match_brute_force(spark, monkeypatch):
    rows = documents()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == brute_force(rows)
    # the same with groups dealt to several tasks
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 5)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 900)
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == brute_force(rows)


def test_tables_without_links_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (3, "A b"), (3, "c")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert got == [(3, 1, 3, True), (3, 1, 3, True), (None, 0, None, True), (None, 1, 3, False)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
