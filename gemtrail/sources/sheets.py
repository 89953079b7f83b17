"""The crawler's URL sheet: a headered CSV of product URLs, possibly with a leftover index column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtrail.functions import html as H
from gemtrail.operators import crawl as C
from gemtrail.operators.hot_keys import look_up

# Names a spreadsheet tool gives an unnamed index column.
INDEX_COLUMNS = ["_c0", "Unnamed: 0"]
SHEET_COLUMNS = ["Product_ID", "Product_URL"]
MAX_FIELDS = 16  # fields of a sheet's record that are looked at


def read_url_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV (quoted fields may hold commas and new lines) and drop an index column."""
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return df.drop(*[c for c in INDEX_COLUMNS if c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV with no index column to a new path."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def url_sheet_rows(lines: DataFrame) -> DataFrame:
    """(sheet_name, Product_ID, Product_URL) of each record of CSV sheets kept as lines.

    ``lines`` has sheet_name, line_number and line; line 1 of a sheet is its
    header, which says where the two columns are, so any other column, such as
    a leftover index, is dropped.  A missing or empty field is NULL.
    """
    kinds = ", ".join(f"c{i} string" for i in range(MAX_FIELDS))
    record = F.from_csv("line", kinds, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    fields = lines.select("sheet_name", "line_number", record.alias("r")).select(
        "sheet_name", "line_number", F.array(*[F.col(f"r.c{i}") for i in range(MAX_FIELDS)]).alias("fields")
    )
    places = fields.where("line_number = 1").select(
        "sheet_name", *[F.array_position("fields", name).alias(name) for name in SHEET_COLUMNS]
    )
    rows = look_up(fields.where("line_number > 1"), places.withColumnsRenamed({n: f"at_{n}" for n in SHEET_COLUMNS}), ["sheet_name"])
    found = [F.get("fields", (F.col(f"at_{name}") - 1).cast("int")) for name in SHEET_COLUMNS]
    return rows.select("sheet_name", *[F.when(c != "", c).alias(name) for name, c in zip(SHEET_COLUMNS, found)])


def name_url_sheet(sheet: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``Product_Name`` from each URL's latest page (status 200) and drop rows with any NULL."""
    refs = sheet.select(F.col("Product_URL").alias("url"))
    names = C.chosen_bodies(refs, pages, "name_page").select(
        F.col("url").alias("Product_URL"), H.page_title(F.col("html")).alias("Product_Name")
    )
    return sheet.join(names, "Product_URL", "left").dropna(how="any")
