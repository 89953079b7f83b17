"""Byte-level BPE over whole document tables."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.bpe import Codec, read_ranks
from gemtrail.llm.tables import map_batches
from gemtrail.session import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    """One codec per worker and vocabulary, so that its states serve all tasks."""
    return Codec(read_ranks(ranks))


def read_rank_file(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def _with_column(df: DataFrame, source: str, target: str, kind: str, ranks: bytes) -> DataFrame:
    """``df`` with ``target`` made of ``source`` by the codec."""
    held = df.sparkSession.sparkContext.broadcast(ranks)
    others = [name for name in df.columns if name != target]
    encode = target == "ids"

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        codec = _codec(held.value)
        if encode:
            made = codec.encode_all([text or "" for text in batch[source].to_pylist()])
        else:
            made = [codec.decode(value.as_py() or b"") for value in batch[source]]
        return {name: batch[name] for name in others} | {target: pa.array(made, pa.binary() if encode else pa.string())}

    schema = [f"`{name}` {df.schema[name].dataType.simpleString()}" for name in others]
    return map_batches(df, each, ", ".join([*schema, f"{target} {kind}"]))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    Texts are encoded whole; an empty or null text has no ids. A column named ids is replaced.
    """
    return _with_column(docs, "text", "ids", "binary", ranks)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``text`` made from ``ids``; it replaces a column of that name."""
    return _with_column(encoded, "ids", "text", "string", ranks)


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded whole, and its ids decoded again.

    Both happen in one Python step, so that an executor holds one codec per core.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        codec = _codec(held.value)
        ids = codec.encode_all([text or "" for text in batch["text"].to_pylist()])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": pa.array([len(own) // 4 for own in ids], pa.int64()),
            "ids_sha256": [hashlib.sha256(own).hexdigest() for own in ids],
            "decoded_sha256": [hashlib.sha256(codec.decode(own).encode()).hexdigest() for own in ids],
        }

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(rows, each, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip_at(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    return round_trip(read_table(spark, root, "documents"), read_rank_file(rank_file))
