"""Seed files: lists of start URLs, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import strip_or_empty


def seed_lines_from_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(file_id, line_no from 1, line) of text files; ``file_id`` is a hash of
    the file path. Each file is read whole, so seed files should stay small."""
    raw = spark.read.text(paths, wholetext=True).withColumn("_path", F.col("_metadata.file_path"))
    return raw.select(F.xxhash64("_path").alias("file_id"),
                      F.posexplode(F.split("value", "\n")).alias("i", "line")) \
        .select("file_id", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def read_seed_urls(lines: DataFrame) -> DataFrame:
    """Kept seed lines: trimmed of white space (tab, CR, U+3000 included),
    neither empty nor starting with '#'; order and repeats kept. The result
    fails when evaluated if a file yields no URL, whatever columns are read."""
    t = lines.dropDuplicates(["file_id", "line_no"]).withColumn("url", strip_or_empty("line"))
    ok = (t.url != "") & ~t.url.startswith("#")
    kept = t.where(ok).select("file_id", "line_no", "url")
    # The error stands in a filter that keeps no row: a column could be pruned.
    failure = F.raise_error(F.concat(F.lit("seed file without URL: "), F.col("file_id").cast("string")))
    none = (t.groupBy("file_id").agg(F.count_if(ok).alias("n"))
            .where(F.when(F.col("n") == 0, failure).isNotNull())
            .select("file_id", F.lit(None).cast("int").alias("line_no"), F.lit("").alias("url")))
    return kept.unionByName(none)
