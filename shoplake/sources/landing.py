"""Landed files from the shop API and CSV exports, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


class MissingColumnsError(ValueError):
    """A CSV export lacks a required header."""


def read_json_pages(spark: SparkSession, path: str, schema: StructType,
                    multiline: bool = True) -> DataFrame:
    """Pages fetched from the shop API, each file one JSON array of documents.

    Leaves are declared as text and cast later, since the API sends numbers both
    quoted and bare. Whole-array files are not splittable; large loads should
    land as JSON lines (``multiline=False``), which split by block.
    """
    return (spark.read.schema(schema).option("multiLine", multiline)
            .option("mode", "PERMISSIVE").json(path))


def check_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail when a required column is missing; extra columns are ignored."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def read_csv_export(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """A UTF-8 CSV export with a header; every cell is read as text.

    Columns are matched by header name and others are ignored. ``export_file`` and
    ``line_no`` tell where a record stands: the file, and the record's number in it from 1,
    the header not counted. A record may span several lines of text, in quotes.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("inferSchema", False).option("encoding", "UTF-8").csv(path))
    check_columns(df, required)
    # One task reads a whole file in order, so its records have consecutive numbers.
    place = df.select(*required, F.col("_metadata.file_path").alias("export_file"), F.monotonically_increasing_id().alias("_n"))
    first = place.groupBy("export_file").agg(F.min("_n").alias("_first"))
    return place.join(first, "export_file").select(*required, "export_file", (F.col("_n") - F.col("_first") + 1).alias("line_no"))


def read_stock_feed(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """A generic stock feed landed as JSON: a list of items or a ``{"data": [...]}`` envelope.

    ``schema`` declares the item fields (alias names included, as text). An
    envelope is unpacked with ``inline``, so items of every file come out as
    rows of one DataFrame either way.
    """
    envelope = StructType([StructField("data", ArrayType(schema))])
    raw = spark.read.option("multiLine", multiline).text(path, wholetext=multiline)
    text = F.trim(F.col("value"))
    as_list = F.from_json(text, ArrayType(schema))
    as_envelope = F.from_json(text, envelope)["data"]
    items = F.when(text.startswith("["), as_list).otherwise(as_envelope)
    return raw.select(F.inline(F.coalesce(items, F.array().cast(ArrayType(schema)))))
