"""Prepares a corpus for training: from raw documents to token ids in five stages.

Each stage takes (spark, docs, root) and returns the documents that it keeps; its result is written
before the next one reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.language import UNDETERMINED, fit_languages, held_out, predict_languages
from gemtrail.llm.line_dedup import dedup_lines
from gemtrail.llm.mixing import mix_sources
from gemtrail.llm.near_dedup import near_duplicate_groups
from gemtrail.llm.tables import stored
from gemtrail.llm.tokenize import encode_texts, read_rank_file
from gemtrail.session import read_table

CLEAR = 0.9  # share of a text's words in a language from which it overrides ``lang``


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with letters; ``lang`` is what the text says where that is clear or ``lang`` is missing.

    Without any ``lang`` to learn from, it stays as it is.
    """
    field = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    if field is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = predict_languages(docs, field).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.when(F.col("score") >= CLEAR, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))
    return told.withColumn("lang", lang).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that others share; those left without any text go."""
    left = dedup_lines(docs).where("n_dropped = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id can be missing or repeated.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus_pipeline")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A mixture in which rare sources, languages and topics weigh more; some of their documents occur repeatedly."""
    mixed = mix_sources(docs).where("mix_kept")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix_copies").cast("int")))
    return mixed.select(*docs.columns, copies.alias("_copy")).drop("_copy")


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document as little-endian unsigned 32-bit integers, and their number."""
    encoded = encode_texts(docs.select("doc_id", "source", "lang", "text"), read_rank_file())
    return encoded.select("doc_id", "source", "lang", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", remove_shared_lines),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix_to_targets),
    ("BPE", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, root)
