import hashlib

import numpy as np

from gemtrail.llm.exact_dedup import exact_dedup
from gemtrail.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id bigint, text string, digest int"
ROWS = [(1, "a", 0), (5, "a", 0), (3, "A", 0), (2, None, 0), (9, "", 0), (None, "a", 0), (4, "x" * 300_000, 0), (4, "x" * 300_000, 0), (None, "n", 1)]


def expected(rows, history=None):
    known = {}
    for doc_id, text, _ in history if history is not None else rows:
        known.setdefault(text or "", []).append(doc_id)
    fresh = {}
    for doc_id, text, _ in rows:
        if (text or "") not in known:
            fresh.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text, _ in rows:
        group = (known | fresh)[text or ""]
        keep = max((x for x in group if x is not None), default=None)
        out.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def test_largest_id_stays(spark):
    got = exact_dedup(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS)


def test_strangers_to_the_history_form_their_own_groups(spark):
    history = [(100, "a", 0), (101, "b", 0)]
    got = exact_dedup(spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(history, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS, history)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup(none).count() == 0
    got = exact_dedup(spark.createDataFrame(ROWS, SCHEMA), none).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS)


def test_perfect_hash_fills_every_slot_once():
    for n in (0, 1, 2, 7, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
        found = PerfectHash.build(keys)
        assert sorted(found.slot(keys).tolist()) == list(range(len(keys)))
