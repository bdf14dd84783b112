"""Readers for the captured tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_cards(spark: SparkSession, root: str, columns=None, dedup: bool = True) -> DataFrame:
    """Extracted search-result cards.

    ``columns`` (besides list_id and pos, always kept) limits what the scan
    reads. Rows that agree on (list_id, pos) are whole copies of one card (a
    batch captured twice); with ``dedup`` they are removed as whole-row
    duplicates, a hash aggregate over just the chosen columns that combines
    map-side, so a card copied many times costs one row per task. Jobs whose
    next step keeps one card per key anyway (first card per URL, distinct
    positions per batch) pass ``dedup=False`` and save the shuffle."""
    df = read_table(spark, root, "listing_cards")
    if columns is not None:
        df = df.select("list_id", "pos", *[c for c in columns if c not in ("list_id", "pos")])
    return df.dropDuplicates() if dedup else df


def read_details(spark: SparkSession, root: str) -> DataFrame:
    """Item detail fetches; repeated (url, fetched_at) rows are kept as stored
    and resolved by the latest-detail operator."""
    return read_table(spark, root, "listing_details")
