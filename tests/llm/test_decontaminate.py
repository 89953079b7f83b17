"""Benchmark matches against a plain search for every window. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from gemtrail.llm import decontaminate
from gemtrail.llm.suffix_array import SuffixArray

WINDOW = 4


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items) -> tuple[int, set[int], list[str]]:
    """(words, positions hit, item ids) by comparing every window with every place."""
    said, hit, found = words(text), set(), set()
    for name, item in items:
        own = words(item)
        size = min(WINDOW, len(own))
        for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else ():
            for at in range(len(said) - size + 1):
                if tuple(said[at : at + size]) == window:
                    hit |= set(range(at, at + size))
                    found.add(name or "")
    return len(said), hit, sorted(found)


def made_up(draw: random.Random, size: int) -> str:
    return "".join(draw.choice(["ab", "Cd", "é", "7", "ab"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(size))


def tables(spark):
    draw = random.Random(8)
    items = [(str(i), made_up(draw, draw.choice([1, 3, 5, 9]))) for i in range(11, 17)] + [(None, "ab zz"), ("x", None), ("y", " ?"), ("11", "qq")]
    docs = [(i, made_up(draw, draw.choice([0, 2, 6, 30, 60]))) for i in range(80)] + [(None, "ab zz"), (5, None), (6, "QQ")]
    frame = spark.createDataFrame([(i, text, "t", 1) for i, text in docs], "doc_id long, text string, row string, n_words int")
    return docs, items, frame, spark.createDataFrame(items, "item_id string, text string")


def test_matches_equal_a_plain_search_in_one_and_in_several_blocks(spark, monkeypatch):
    docs, items, frame, benchmark = tables(spark)
    expected = sorted(((i, *plain(text, items)) for i, text in docs), key=repr)
    for size in (decontaminate.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = decontaminate.benchmark_matches(frame, benchmark, WINDOW).collect()
        spans = [(r.doc_id, r.n_words, {at for a, b in zip(r.starts, r.ends) for at in range(a, b)}, r["items"]) for r in got]
        assert sorted(spans, key=repr) == expected
        clean = decontaminate.remove_quoting(frame, benchmark, WINDOW)
        assert clean.columns == frame.columns
        kept = sorted((r.doc_id, r.text) for r in clean.collect())
        assert kept == sorted((i, text) for i, text in docs if not plain(text, items)[1])


def test_empty_tables(spark):
    _, _, frame, benchmark = tables(spark)
    assert decontaminate.decontamination(frame.limit(0), benchmark).count() == 0
    assert decontaminate.decontamination(frame, benchmark.limit(0)).where("contaminated or n_items > 0").count() == 0


def test_suffixes_are_in_order_and_found():
    draw = np.random.default_rng(2)
    said = draw.integers(1, 4, 500).astype(np.uint64)
    bounds = np.array([0, 0, 120, 121, 400, 500])
    array = SuffixArray(said, bounds, 5)
    texts = [tuple(said[i : min(i + 5, array.end[i])]) for i in range(500)]
    assert [texts[i] for i in array.order] == sorted(texts)
    phrases = draw.integers(1, 4, (60, 5)).astype(np.uint64)
    sizes = draw.integers(1, 6, 60)
    for phrase, size, low, high in zip(phrases, sizes, *array.find(phrases, sizes)):
        expected = {i for i, text in enumerate(texts) if text[:size] == tuple(phrase[:size])}
        assert set(array.order[low:high]) == expected
