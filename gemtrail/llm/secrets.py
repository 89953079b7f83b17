"""Secrets in whole texts, told apart by how widely the corpus copies them.

Assigned values, access keys and long hexadecimal runs are always reported. Other key-like
strings are candidates: the corpus decides. A string that many owners or very many
documents have is a copied example; any other looks like a live credential and is reported too.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.llm.tables import map_batches, stored
from gemtrail.session import read_table

KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
MIN_ASSIGNED = 8
MAX_OWNERS = 2  # a string that more owners have is a copied example
MAX_REPOSITORIES = 1_000  # and so is one that more documents have, whoever owns them

Span = tuple[int, int, int, str]  # start, kind, end, secret


def base_spans(text: str) -> list[Span]:
    """The spans that need no corpus, by start, then kind. Positions count characters."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def token_spans(text: str, base: list[Span]) -> list[Span]:
    """Strings of 20 or more key characters with small and capital letters and digits, outside ``base``.

    Both kinds are read from left to right together, so the work grows with the text alone.
    """
    found, at, reach = [], 0, 0  # base spans before ``at`` start before the current string ends, and end by ``reach``
    for m in TOKEN.finditer(text):
        while at < len(base) and base[at][0] < m.end():
            reach = max(reach, base[at][2])
            at += 1
        mixed = re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        if mixed and reach <= m.start():
            found.append((m.start(), 3, m.end(), m[0]))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _digest(secret: str) -> bytes:
    return hashlib.sha256(secret.encode()).digest()


SPANS = "array<struct<start:bigint,kind:int,end:bigint,digest:binary>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("digest", pa.binary())]))


def find_candidates(docs: DataFrame, owner: str) -> DataFrame:
    """(row, doc_id, owner, base, spans) per document: the joined base spans and all candidates with digests."""

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        joined, spans = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            base = base_spans(text)
            joined.append(_joined(base))
            both = sorted(base + token_spans(text, base))
            spans.append([{"start": s, "kind": k, "end": e, "digest": _digest(secret)} for s, k, e, secret in both])
        held = {name: batch[name] for name in ("row", "doc_id", "owner")}
        return held | {"base": pa.array(joined, pa.string()), "spans": pa.array(spans, _SPANS)}

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col(owner).cast("string").alias("owner"), "text"
    )
    return map_batches(rows, each, f"row bigint, doc_id bigint, owner string, base string, spans {SPANS}")


def secret_ownership(candidates: DataFrame) -> DataFrame:
    """(digest, n_repositories, n_owners) over the corpus: documents and owners that have each candidate.

    A null doc_id or owner counts as one of its own. Counting goes by owner first, so that a string
    in a large part of the corpus is summed where it is read.
    """
    found = candidates.select("doc_id", "owner", F.explode(F.array_distinct("spans.digest")).alias("digest"))
    by_owner = found.distinct().groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("digest").agg(F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))


def scan_secrets(docs: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per document with its secrets: doc_id, base (joined base spans), spans and n_copied.

    Each span has start, kind, end, digest, n_repositories and n_owners; a document counts as a repository of the
    owner in column ``owner``. Base spans always stay. Other candidates stay if at most
    ``max_owners`` owners and ``max_repositories`` documents have them. n_copied counts the spans, base ones too, that more have.
    A null or empty text has no spans. Repeated rows are scanned each, and count once as repositories.
    """
    found = stored(find_candidates(docs, owner), "secrets")
    owned = found.select("row", F.explode("spans").alias("span")).select("row", "span.*").join(secret_ownership(found), "digest")
    copied = (F.col("n_owners") > max_owners) | (F.col("n_repositories") > max_repositories)
    span = F.struct("start", "kind", "end", "digest", "n_repositories", "n_owners")
    per_row = owned.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when((F.col("kind") < 3) | ~copied, span))).alias("spans"),
        F.count_if(copied).alias("n_copied"),
    )
    joined = found.select("row", "doc_id", "base").join(per_row, "row", "left").drop("row")
    return joined.withColumn("n_copied", F.coalesce("n_copied", F.lit(0)))


def secret_ownership_at(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with key-like strings that only one or two sources have."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    kinds = F.array(*map(F.lit, KINDS))
    count = lambda kind: F.size(F.filter(F.coalesce("spans", F.array()), lambda x: x["kind"] == kind)).cast("long")
    text = F.transform("spans", lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"]))
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
        F.coalesce(F.array_join(text, ","), F.lit("")).alias("spans"),
        "n_copied",
    )
