"""Language identification of whole documents from the labels of their words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm import crf
from gemtrail.llm.tables import map_batches
from gemtrail.llm.words import slices, words_of
from gemtrail.session import read_table

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 200  # labelled documents that the model is fitted on, about
HELD_OUT_FOLD = (4, 2)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    parts, own = HELD_OUT_FOLD
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == own, F.lit(False))


def fit_languages(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> crf.LanguageField | None:
    """A field fitted on about ``per_language`` whole documents of each value of ``lang``; None without any.

    Documents are chosen by a hash of their id, so the sample doesn't depend on the order of rows. Every word
    takes its document's language.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(chance < share[F.col("lang")]).select("text", "lang").limit(2 * per_language * len(counts))
    rows = chosen.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")]).combine_chunks()
    labels = sorted(counts)
    if not rows.num_rows:
        return None
    words = crf.cut_words(words_of(rows["text"].chunk(0), lower=True))
    hashes = words.hashes()
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    own = np.searchsorted(labels, rows["lang"].to_pylist())
    return crf.train(crf.word_features(words, first, hashes), word, own[words.text], labels)


def predict_languages(docs: DataFrame, field: crf.LanguageField | None) -> DataFrame:
    """``docs`` with lang_pred and score: the label with the largest share of the words' probabilities, and that share.

    A null text, one without letters, or any text without a model is ``und`` with score 0. Ties go
    to the first label in alphabetical order. Columns of these names are replaced.
    """
    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    held = docs.sparkSession.sparkContext.broadcast(field)

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        names, scores = [], []
        for start, stop in slices(batch["text"]):
            column = batch["text"].slice(start, stop - start)
            if held.value is None:
                names += [UNDETERMINED] * len(column)
                scores += [0.0] * len(column)
                continue
            shares = _label_shares(column, held.value)
            for text, share in zip(column, shares, strict=True):
                known = any(map(str.isalpha, text.as_py() or ""))
                best = int(share.argmax())
                names.append(held.value.labels[best] if known else UNDETERMINED)
                scores.append(min(1.0, float(share[best])) if known else 0.0)
        return {name: batch[name] for name in others} | {"lang_pred": names, "score": scores}

    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others)
    return map_batches(docs.select(*others), each, f"{schema}, lang_pred string, score double")


def _label_shares(column: pa.Array, field: crf.LanguageField) -> np.ndarray:
    """Per text, the mean label probabilities of its words."""
    words = crf.cut_words(words_of(column, lower=True))
    hashes = words.hashes()
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    emitted = field.emissions(crf.word_features(words, first, hashes))[word]
    found = np.concatenate([np.zeros((1, len(field.labels))), np.cumsum(field.marginals(emitted, words.bounds), axis=0, dtype=float)])
    total = found[words.bounds[1:]] - found[words.bounds[:-1]]
    return total / np.maximum(np.diff(words.bounds), 1)[:, None]


def language_id_at(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; documents in HELD_OUT_FOLD are never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    field = fit_languages(docs.where("not held_out"))
    return predict_languages(docs.drop("lang"), field).select("doc_id", "held_out", "lang_pred", "score")
