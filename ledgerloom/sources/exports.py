"""Read raw export tables and parse packed lines into positional fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.reshape import evaluate_once
from ledgerloom.functions.text import drop_trailing_cr, has_content, split_fields
from ledgerloom.schema import (
    EXPORT_FIELDS,
    EXPORT_LINES_SCHEMA,
    EXPORT_MANIFEST_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
)
from ledgerloom.session import stage_table

#: Partitions of export lines for each core, so that one long line or a late task leaves few cores idle.
TASKS_PER_CORE = 4


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export lines (file_name, line_no, value) as stored Parquet, read with a declared schema.

    Packed lines are wide (one holds a customer's whole week), so parsing is CPU-bound. Where the
    files give fewer than ``TASKS_PER_CORE`` splits a core, cores would wait for the longest ones, so the
    lines are dealt over that many partitions first. ``spark.ledgerloom.spreadLines`` sets another number.
    """
    lines = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)
    partitions = int(spark.conf.get("spark.ledgerloom.spreadLines", "0"))
    if not partitions:
        partitions = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        if lines.rdd.getNumPartitions() >= partitions:
            return lines
    return lines.repartition(partitions, "file_name", "line_no")


def read_tsv_exports(spark: SparkSession, path: str, named_by: str | None = None) -> DataFrame:
    """Export lines (file_name, line_no, value) of raw tab-separated UTF-8 files.

    Only a line feed ends a line; quotes, backslashes and carriage returns are part of it. A large
    file is read in several splits. Lines are counted within their split, and the sizes of the splits
    before it (one row each) complete their number, so it does not depend on how files are divided.
    A file is called by its own name, or by the folder level ``named_by`` (``file_name=a.tsv/part-0``).
    """
    reader = spark.read.option("lineSep", "\n")
    if named_by:
        reader = reader.schema(f"value string, `{named_by}` string")
    text = reader.text(path).select(
        F.col(named_by or "_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        "value",
    )
    text = stage_table(text, "raw-lines")
    splits = text.groupBy("_path", "_start").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    splits = stage_table(splits.select("_path", "_start", (before - F.col("_first") + 1).alias("_shift")), "splits")
    line_no = (F.col("_at") + F.col("_shift")).cast(EXPORT_LINES_SCHEMA["line_no"].dataType)
    return text.join(splits, ["_path", "_start"]).select("file_name", line_no.alias("line_no"), "value")


def read_export_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_MANIFEST_SCHEMA).parquet(path)


def read_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_CATALOG_SCHEMA).parquet(path)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each physical line: its text without one trailing CR, and header / blank / crlf flags.

    Line 1 of every file is its header, whatever it holds. Other lines without a
    non-whitespace character are blank.
    """
    text = drop_trailing_cr(F.col("value"))
    return lines.select(
        "file_name",
        "line_no",
        text.alias("text"),
        (F.col("line_no") == 1).alias("is_header"),
        F.col("value").endswith("\r").alias("has_cr"),
    ).withColumn("is_blank", ~F.col("is_header") & ~has_content(F.col("text")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only, with the split fields kept as an array column ``fields``."""
    classified = classify_lines(lines).where(~F.col("is_header") & ~F.col("is_blank"))
    return evaluate_once(classified, ["file_name", "line_no", "text"], fields=split_fields(F.col("text")))


def scan_packed_tsv(lines: DataFrame) -> DataFrame:
    """One row per data line: field_count and the eleven fields exactly as written.

    Fields missing from a short line are null; pieces after the eleventh are ignored.
    """
    parsed = data_lines(lines)
    return parsed.select(
        "file_name",
        "line_no",
        F.size("fields").cast("int").alias("field_count"),
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(EXPORT_FIELDS)],
    )
