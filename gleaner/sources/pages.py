"""Captured pages stored as files: one saved HTML page per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pages(spark: SparkSession, root: str, name: str = "web_pages") -> DataFrame:
    """The captured pages table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_html_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """A pages table (page_id, url, fetched_at, mode, engine, html) from saved
    HTML files: each file is one page whose url is the file's URL, whose
    page_id is a hash of it and whose fetched_at is its modification time.
    Files are read whole, one row each, so the scan splits by file."""
    raw = spark.read.text(paths, wholetext=True)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(path).alias("page_id"), path.alias("url"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit("file").alias("mode"), F.lit(None).cast("string").alias("engine"),
        F.col("value").alias("html"))
