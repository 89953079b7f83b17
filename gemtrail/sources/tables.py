"""Table and file sources and sinks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemtrail.sources import event_files as E
from gemtrail.sources.versions import write_next_version


def read_events_ndjson(spark: SparkSession, path: str, budget: int = E.BAD_LINE_BUDGET) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load NDJSON event files under ``path`` with the fixed 33-field schema.

    Returns ``(raw, bad, report)``: the good rows of files within their
    bad-line budget in the raw events layout, every bad line with its reason,
    and the per-file report.  Each file is one unit of the budget; lines are
    numbered in file order.
    """
    text = spark.read.text(path).select(
        F.lit("").alias("bucket"),
        F.col("_metadata.file_path").alias("object_name"),
        F.col("_metadata.file_modification_time").cast("long").alias("generation"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    numbered = number_lines(text)
    parsed = E.materialized_parse(numbered)
    report = E.file_report(parsed, budget)
    good = E.good_lines(parsed, budget)
    return E.to_raw_table(good), E.bad_lines(parsed), report


def number_lines(text: DataFrame) -> DataFrame:
    """Number each file's lines 1, 2, ... in file order without gathering a file in one task.

    A split's lines are read by one task in order, so their row ids are
    consecutive.  Lines are counted per (file, split); a running sum over
    those few counts, ordered by split offset, gives each split's first line
    number, which is joined back to the lines.
    """
    splits = text.groupBy("object_name", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    before = Window.partitionBy("object_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    joined = text.join(offsets, ["object_name", "_split"])
    return joined.withColumn(
        "line_number", (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("long")
    ).drop("_split", "_row", "_first_row", "_lines", "_offset")


def read_ndjson_inferred(spark: SparkSession, path: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Read NDJSON with a detected schema; returns the rows and their ``(name, type)`` pairs."""
    df = spark.read.json(path)
    return df, df.dtypes


def scan_documents(spark: SparkSession, path: str, where: Column | None = None, fields: list[str] | None = None) -> DataFrame:
    """Scan an export of event documents with a filter and projection pushed to the Parquet reader."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*fields) if fields else df


def overwrite_table(df: DataFrame, path: str) -> str:
    """Create the table if absent and replace its contents, as a new version (nothing is deleted).

    Read it back with ``gemtrail.sources.versions.read_latest``.
    """
    return write_next_version(df, path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table (a rerun appends them again)."""
    df.write.mode("append").parquet(path)


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, ready for a line-oriented loader."""
    df.write.mode("errorifexists").json(path)
