import random

from corpus_pipeline import identify_languages, remove_near_duplicates
from gemtrail.llm.language import fit_languages, predict_languages

SCHEMA = "doc_id long, text string, lang string"


def test_near_duplicates_go_by_row(spark):
    copy = " ".join(map(str, range(100)))
    rows = [(7, copy, "en"), (None, copy + " end", "en"), (None, "a text of its own", "en"), (None, None, "en")]
    rows += [(9, copy + " more", "en"), (9, "another text of its own", "en")]
    got = remove_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_clear_texts_set_their_language(spark):
    pick = random.Random(3)
    words = {"en": "the and with from this that have which".split(), "de": "der und mit von dieser dass haben welche".split()}
    rows = [(i, " ".join(pick.choices(words[lang], k=60)), lang) for i, lang in enumerate(["en", "de"] * 100)]
    wrong = [(1000, rows[0][1], "de"), (1001, rows[1][1], None), (1002, "12 34", "en")]
    got = {row["doc_id"]: row["lang"] for row in identify_languages(spark, spark.createDataFrame(rows + wrong, SCHEMA), "").collect()}
    assert got == {i: lang for i, _, lang in rows} | {1000: "en", 1001: "de"}


def test_texts_stay_without_languages_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "1 + 1", None), (3, "\u6587", None)], SCHEMA)
    assert sorted(row["doc_id"] for row in identify_languages(spark, docs, "").collect()) == [1, 3]


def test_all_of_a_text_without_spaces_counts(spark):
    # made-up texts without spaces: both languages start and end alike
    pick = random.Random(1)
    letters = {"a": [chr(0x4E00 + i) for i in range(40)], "b": [chr(0x5E00 + i) for i in range(40)]}
    start = [chr(0x3042 + i) for i in range(20)]
    text = lambda lang: "".join(pick.choices(start, k=10) + pick.choices(letters[lang], k=80) + pick.choices(start, k=3))
    docs = spark.createDataFrame([(i, text("ab"[i % 2]), "ab"[i % 2]) for i in range(300)], SCHEMA)
    got = predict_languages(docs.where("doc_id >= 200"), fit_languages(docs.where("doc_id < 200"))).collect()
    assert sum(row["lang_pred"] == row["lang"] for row in got) >= 98
