import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from gemtrail.llm.bpe import SPLIT, Codec, StreamDecoder, read_ranks
from gemtrail.llm.line_dedup import BLANKS, LineRuns, dedup_lines, document_lines
from gemtrail.llm.quality import quality_verdicts
from gemtrail.llm.secrets import base_spans, scan_secrets, token_spans
from gemtrail.llm.tokenize import decode_ids, encode_texts, read_rank_file

LETTERS = "ab cd\n\t é中😀'1.  "


def texts(n: int, seed: int) -> list[str | None]:
    pick = random.Random(seed)
    made = ["".join(pick.choice(LETTERS) for _ in range(pick.randint(0, 80))) for _ in range(n)]
    return [None, "", *made, made[0], "x" * 100_000]


@pytest.fixture(scope="module")
def codecs():
    ranks = read_ranks(read_rank_file())
    return Codec(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_transducer_encodes_as_merging_does(codecs):
    own, merging = codecs
    pick = random.Random(3)
    tokens = [token.decode() for token in own.transducer.ranks if token.isascii()]
    joined = ["".join(pick.choice(tokens) for _ in range(pick.randint(1, 6))) for _ in range(3000)]
    for text in [*filter(None, texts(2000, 1)), *joined, "=" * 3000, " " * 2000 + "x", "ab " * 400_000]:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == merging.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text


def test_characters_split_over_tokens_are_held_back(codecs):
    own = codecs[0]
    ids = own.encode("中😀é")
    stream = StreamDecoder(own.tokens)
    assert "".join(stream.feed(ids[i : i + 4]) for i in range(0, len(ids), 4)) + stream.close() == "中😀é"


def test_tables_are_encoded_whole(spark, codecs):
    rows = [(i, text, "kept") for i, text in enumerate(texts(20, 2))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    encoded = encode_texts(docs, read_rank_file())
    got = {row["doc_id"]: row for row in decode_ids(encoded, read_rank_file()).collect()}
    for doc_id, text, _ in rows:
        assert np.frombuffer(got[doc_id]["ids"], "<u4").tolist() == codecs[1].encode_ordinary(text or "")
        assert got[doc_id]["text"] == (text or "")
    assert encode_texts(docs.limit(0), read_rank_file()).count() == 0


def test_shared_lines_stay_in_the_last_document(spark):
    shared, pick = ["A line that is long enough", "é" * 20, "x" * 19, "short"], random.Random(5)
    rows = [(None, shared[0]), (3, None), (4, ""), (5, "\n" + shared[0] + "\r\n" + shared[0]), (5, shared[1])]
    rows += [(i, "\n".join(pick.choice([x, f" {x.upper()}\t", f"own {i}"]) for x in pick.choices(shared, k=4))) for i in range(10, 40)]
    has: dict[str, set[int]] = {}
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(BLANKS))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(lower(line)) >= 20:
                has.setdefault(lower(line), set()).add(doc_id)
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = lambda x, d=doc_id: d is not None and len(has.get(lower(x), ())) >= 3 and max(has[lower(x)]) != d
        stay = [x for x in lines if not gone(x)]
        want.append((doc_id, "\n".join(stay), "0", len(lines), len(lines) - len(stay)))
    docs = spark.createDataFrame([(*row, "0", 7) for row in rows], "doc_id bigint, text string, key string, n_lines int")
    assert sorted(map(tuple, dedup_lines(docs).collect()), key=str) == sorted(want, key=str)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_runs_are_compacted_and_know_their_lines(spark):
    docs = spark.createDataFrame([(i, f"a line that only number {i} has\na line that every document has") for i in range(5)], "doc_id bigint, text string")
    lines, runs = document_lines(docs), LineRuns(fanout=2)
    for i in range(4):
        batch = lines.where(f"doc_id = {i}")
        assert runs.unseen(batch).count() == (1 if i else 2)
        runs.add(batch)
    assert {level: len(held) for level, held in runs.levels.items() if held} == {2: 1}
    assert Counter(row["n_docs"] for row in runs.merged().collect()) == {1: 4, 4: 1}


def test_key_like_strings_stay_clear_of_base_spans():
    pick = random.Random(1)
    parts = ["password=", "token: ", "AKIA", " ", "\n", "Abc123", "9f" * 17, "x" * 9, "Q7z" * 7, "/", "."]  # made-up credentials
    found = 0
    for _ in range(500):
        text = "".join(pick.choices(parts, k=25))
        base = base_spans(text)
        want = [m for m in re.finditer("[A-Za-z0-9+/_-]{20,}", text) if all(re.search(kind, m[0]) for kind in ("[0-9]", "[a-z]", "[A-Z]"))]
        want = [m.span() for m in want if all(end <= m.start() or start >= m.end() for start, _, end, _ in base)]
        assert [(start, end) for start, _, end, _ in token_spans(text, base)] == want
        found += len(want)
    assert found > 100


def test_secrets_are_told_from_copied_examples(spark):
    # made-up credentials
    live, copied = "Zx9Qw7Er5Ty3Ui1Op2As4Df6", "Example0Example1Example2"
    rows = [(i, f"see {copied} and token = abc, secret:'{'a1' * 20}'", f"owner{i}") for i in range(4)]
    rows += [(9, f"é {live} AKIA{'B' * 12} {live}", "owner1"), (10, None, None), (9, f"é {live} AKIA{'B' * 12} {live}", "owner1")]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    by_id = {row["doc_id"]: row for row in got}
    assert len(got) == len(rows)
    assert [(x["kind"], x["start"], x["n_owners"]) for x in by_id[0]["spans"]] == [(0, 46, 4), (2, 54, 4)]
    assert by_id[0]["base"] == "assign:46:94,hex:54:94" and by_id[0]["n_copied"] == 3
    assert [(x["kind"], x["start"], x["n_repositories"]) for x in by_id[9]["spans"]] == [(3, 2, 1), (1, 27, 1), (3, 44, 1)]
    assert by_id[10]["base"] == "" and not by_id[10]["spans"] and by_id[10]["n_copied"] == 0


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_strings_in_very_many_documents_are_copies(spark):
    # made-up keys, not credentials
    rows = [(i, "see Zx9Kq2Lm8Rt4Vb7Nc1Wp5 here", "one") for i in range(30)] + [(99, "own Ab3De6Gh9Jk2Mn5Pq8St1Vw", "one")]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repositories=20).collect()
    assert all(len(row["spans"]) == (row["doc_id"] == 99) and row["n_copied"] == (row["doc_id"] != 99) for row in got)


def test_quality_statistics_and_verdicts(spark):
    pick = random.Random(8)
    good = [" ".join(pick.choice(["tree", "river", "stone", "bird", "#é|"]) for _ in range(70)) for _ in range(60)]
    good = [" ".join(f"{word}{i}" for i, word in enumerate(text.split())) for text in good]
    bad = [" ".join(f"{pick.choice(['zap', 'kaboom'])}{pick.random()}" for _ in range(70)) for _ in range(60)]
    rows = [(i, text, 5) for i, text in enumerate([*good, *bad, *texts(40, 9), "a b c\na b c\n\n \n" * 30])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(40, 1, 1), (41, 0, 0), (None, 1, 0)], "doc_id int, quality int, toxic int")
    got = {row["doc_id"]: row for row in quality_verdicts(docs, labels).collect()}
    for doc_id, text, _ in rows:
        assert tuple(got[doc_id][name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_statistics(text)
    assert all(got[i]["kept"] for i in range(60)) and not any(got[i]["kept"] for i in range(60, 120))
    alone = quality_verdicts(docs, labels.limit(0)).where("kept = base_failed")
    assert alone.count() == 0 and quality_verdicts(docs.limit(0), labels).count() == 0
