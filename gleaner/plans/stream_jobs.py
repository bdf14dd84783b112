"""The streaming jobs run over a folder of tables: each table is read as a
file stream, processed until all present input is done (``availableNow``),
and the job's output is returned as a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.session import run_folder
from gleaner.sources.tables import read_table, table_path
from gleaner.streaming import incremental as S

CARD_COLUMNS = ("capture_id", "pos", "list_id", "url", "title", "price")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def query_stream_new_listings(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_new_listings")
    stream = S.read_stream(spark, table_path(root, "listing_cards"),
                           read_table(spark, root, "listing_cards"))
    _run(S.new_listings_stream(stream, f"{folder}/out", f"{folder}/checkpoint"))
    return S.read_new_listings(spark, f"{folder}/out").drop("batch_id")


def query_stream_search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each item that matches a stored search request, once per request."""
    folder = run_folder(spark, "stream_search_alerts")
    stream = S.read_stream(spark, table_path(root, "listing_cards"),
                           read_table(spark, root, "listing_cards"))
    _run(S.search_alerts_stream(stream, read_table(spark, root, "search_specs"), f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out").select(*S.ALERT_COLUMNS)


def query_stream_detail_upserts(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_detail_upserts")
    stream = S.read_stream(spark, table_path(root, "listing_details"),
                           read_table(spark, root, "listing_details"))
    _run(S.detail_upserts_stream(stream, f"{folder}/out", f"{folder}/checkpoint"))
    return S.read_detail_table(spark, f"{folder}/out")


def query_stream_extract_cards(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_extract_cards")
    stream = S.read_stream(spark, table_path(root, "list_captures"),
                           read_table(spark, root, "list_captures"))
    _run(S.extract_cards_stream(stream, f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out").select(*CARD_COLUMNS)


# --- reference SQL (DuckDB, tables as views) ---------------------------------

STREAM_DETAIL_UPSERTS_SQL = (
    "SELECT url, fetched_at, title, description, image_count, seller_nickname, location, "
    "category, chat_count, interest_count, view_count, manner_temperature FROM listing_details "
    "WHERE error IS NULL QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1")
