import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gemtrail.llm.crf import BLOCK_WORDS, LanguageField
from gemtrail.llm.ngram_model import pack, score_texts, unpack


def test_packing_round_trips():
    for values in ([], [0], [1, 2**63, 7], list(range(1000))):
        assert unpack(pack(np.array(values, np.uint64))).tolist() == values


def test_scores_match_plain_counts(spark):
    pick = random.Random(6)
    pairs = ["red apple", "blue sky", "Green\ttree", "é |"]
    texts = [" ".join(pick.choice(pairs) for _ in range(pick.randint(0, 40))) for _ in range(300)] + [None, "", " \n", "unseen " * 3000]
    rows = [(i, i // 2, text, pick.choice([0, 1, 1, 2]) if text != texts[-1] else 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "row bigint, doc_id bigint, text string, fold int")
    got = score_texts(docs).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("Green", "green")), "</s>"] for text in texts]
    count = Counter(x for row, own in zip(rows, tokens, strict=True) if row[3] for x in own)
    total = sum(count.values())
    base = [sum(math.log10((count[x] + 1) / (total + len(count) + 1)) for x in own) for own in tokens]
    want = sorted((row[1], row[3] == 0, len(own), sum(count[x] > 0 for x in own), total, round(score, 6)) for row, own, score in zip(rows, tokens, base, strict=True))
    assert sorted((*row[:5], round(row["base_score"], 6)) for row in got) == want
    # after each first word of a pair the second is certain, so the model knows more than single words tell
    known = [row for row in got if row["held_out"] and 10 < row["n_tokens"] < 100]
    assert sum(row["score"] for row in known) > 0.7 * sum(row["base_score"] for row in known)
    assert all(row["score"] < 0 for row in got)


def test_nothing_to_count(spark):
    rows = [(0, 1, "a b", 0)]
    schema = "row bigint, doc_id bigint, text string, fold int"
    assert score_texts(spark.createDataFrame(rows, schema)).first()["score"] == pytest.approx(0, abs=3)
    assert score_texts(spark.createDataFrame([], schema)).count() == 0


def _field(labels, stay):
    k = len(labels)
    moves = np.log(np.full((k, k), (1 - stay) / (k - 1)) + np.eye(k) * (stay - (1 - stay) / (k - 1)))
    return LanguageField(list(labels), np.zeros((0, k), np.float32), moves.astype(np.float32))


def test_word_labels_match_all_labellings():
    field, pick = _field("abc", 0.8), np.random.default_rng(3)
    emitted, bounds = pick.random((9, 3)).astype(np.float32), np.array([0, 5, 5, 6, 9])
    want = np.zeros((9, 3))
    for start, end in itertools.pairwise(bounds):
        for chain in itertools.product(range(3), repeat=end - start):
            weight = math.prod(emitted[start + i, label] for i, label in enumerate(chain))
            weight *= math.exp(sum(field.moves[pair] for pair in itertools.pairwise(chain)))
            for i, label in enumerate(chain):
                want[start + i, label] += weight
    assert np.allclose(field.marginals(emitted, bounds), want / want.sum(axis=1, keepdims=True), atol=1e-5)


def test_long_texts_in_blocks_match_whole_chains():
    field, pick = _field("abcd", 0.97), np.random.default_rng(5)
    bounds = np.cumsum([0, 3, 0, BLOCK_WORDS, BLOCK_WORDS + 1, 5 * BLOCK_WORDS - 7, 10])
    emitted = pick.random((bounds[-1], 4)).astype(np.float32)
    assert np.allclose(field.marginals(emitted, bounds), field._chains(emitted, bounds), atol=1e-4)
