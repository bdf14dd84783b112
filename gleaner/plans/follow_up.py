"""What a crawl should look at next, and how long items stay on offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions.listing import BADGES_SOLD, ON_SALE, SOLD_STATUSES, category_allowed, normalize_status
from gleaner.functions.text import empty_if_null, is_blank
from gleaner.operators.cards import dedup_by_url, filter_valid_cards, has_url
from gleaner.operators.details import DETAIL_FIELDS, latest_detail_per_url
from gleaner.plans import sql_parts as S
from gleaner.plans.prices import ITEM_COLUMNS, latest_cards
from gleaner.session import utc_date
from gleaner.sources.tables import read_cards, read_details


def _days_between(start: Column, end: Column) -> Column:
    """Whole days of 24 hours."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def detail_fetch_queue(cards: DataFrame, details: DataFrame) -> DataFrame:
    """The item pages that some list wants (its first card of the item has an allowed or blank category), but whose
    latest fetch failed or is missing."""
    first = dedup_by_url(filter_valid_cards(cards).select("list_id", "pos", "url", "category"))
    wanted = (first.where(is_blank("category") | category_allowed("category"))
              .groupBy("url").agg(F.count("*").alias("lists")))
    fetched = latest_detail_per_url(details).select("url", "failures", "error", F.lit(True).alias("_fetched"))
    return (wanted.join(fetched, "url", "left").where("_fetched is null or error is not null")
            .select("url", "lists", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
                    F.coalesce("error", F.lit("missing")).alias("last_error")))


def detail_field_fill(details: DataFrame) -> DataFrame:
    """Per UTC day and detail field, the share of successful fetches that hold a value."""
    fetches = details.where("error is null").dropDuplicates(["url", "fetched_at"])
    per_day = fetches.groupBy(utc_date("fetched_at").alias("day")).agg(
        F.count("*").alias("fetches"), *(F.count_if(~is_blank(f)).alias(f) for f in DETAIL_FIELDS))
    long = per_day.unpivot(["day", "fetches"], list(DETAIL_FIELDS), "field", "filled")
    return long.select("day", "field", "fetches", "filled", (F.col("filled") / F.col("fetches")).alias("filled_share"))


def stale_listings(cards: DataFrame, days: int = 14, now: Column | None = None) -> DataFrame:
    """Items on sale whose latest card is more than ``days`` before ``now``, by default the latest capture."""
    latest = cards.select(F.max("captured_at").alias("_now"))
    items = latest_cards(cards).where(F.col("status") == ON_SALE)
    # One row, known to be one: an aggregate without keys.
    items = items.withColumn("_now", now if now is not None else latest.scalar())
    gone = F.unix_micros(F.col("_now").cast("timestamp")) - F.unix_micros(F.col("captured_at").cast("timestamp"))
    return items.where(gone > days * 86_400_000_000).select(
        "url", empty_if_null("title").alias("title"), empty_if_null("price").alias("price"),
        F.col("captured_at").alias("last_seen"), _days_between(F.col("captured_at"), F.col("_now")).alias("days_unseen"))


def time_to_sell(cards: DataFrame) -> DataFrame:
    """Per category and number of days on offer at which items sold: the items that were still followed, those sold,
    and the estimated share that is unsold after it (Kaplan and Meier's estimate, which allows for items that
    weren't sold by their last card)."""
    sold_at = F.when(normalize_status("badge", BADGES_SOLD).isin(*SOLD_STATUSES), F.col("captured_at"))
    category = F.max(F.when(~is_blank("category"), F.struct("captured_at", "list_id", "pos", "category"))).alias("_c")
    items = (cards.where(has_url(cards)).groupBy("url")
             .agg(F.min("captured_at").alias("start"), F.max("captured_at").alias("last"), F.min(sold_at).alias("sold_at"), category)
             .where("sold_at is null or sold_at > start")
             .select(F.coalesce("_c.category", F.lit("")).alias("category"), F.col("sold_at").isNotNull().alias("sold"),
                     _days_between(F.col("start"), F.coalesce("sold_at", "last")).alias("days")))
    # From here on there is one row per category and number of days.
    counts = items.groupBy("category", "days").agg(F.count("*").alias("items"), F.count_if("sold").alias("sold"))
    by_days = Window.partitionBy("category").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("items").over(
        by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))).where("sold > 0")
    # A day on which everything left was sold ends the product at 0, which has no logarithm.
    left = 1 - F.col("sold") / F.col("at_risk")
    share = F.when(F.min(left).over(by_days) == 0, F.lit(0.0)).otherwise(
        F.exp(F.sum(F.when(left > 0, F.log(left))).over(by_days)))
    return counts.select("category", "days", "at_risk", "sold", share.alias("unsold_share"))


def query_detail_fetch_queue(spark: SparkSession, root: str) -> DataFrame:
    cards = read_cards(spark, root, ["url", "title", "category", "well_formed"], dedup=False)
    return detail_fetch_queue(cards, read_details(spark, root))


def query_detail_field_fill(spark: SparkSession, root: str) -> DataFrame:
    return detail_field_fill(read_details(spark, root))


def query_stale_listings(spark: SparkSession, root: str) -> DataFrame:
    return stale_listings(read_cards(spark, root, ITEM_COLUMNS, dedup=False))


def query_time_to_sell(spark: SparkSession, root: str) -> DataFrame:
    return time_to_sell(read_cards(spark, root, ["url", "captured_at", "badge", "category"], dedup=False))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

DETAIL_FETCH_QUEUE_SQL = f"""
WITH {S.CARDS}, {S.LATEST_DETAIL}, firsts AS (
  SELECT * FROM cards WHERE well_formed AND {S.strip("coalesce(title, '')")} <> '' AND url <> ''
  QUALIFY row_number() OVER (PARTITION BY list_id, url ORDER BY pos) = 1),
wanted AS (
  SELECT url, count(*) lists FROM firsts
  WHERE {S.strip("coalesce(category, '')")} = '' OR category IN {S.ALLOWED} GROUP BY url),
failed AS (SELECT url, count(DISTINCT fetched_at) failures FROM listing_details WHERE error IS NOT NULL GROUP BY url)
SELECT url, lists, coalesce(failures, 0) failures, coalesce(error, 'missing') last_error
FROM wanted LEFT JOIN latest USING (url) LEFT JOIN failed USING (url) WHERE fetched_at IS NULL OR error IS NOT NULL"""

DETAIL_FIELD_FILL_SQL = "WITH once AS (SELECT DISTINCT ON (url, fetched_at) * FROM listing_details WHERE error IS NULL) " + (
    " UNION ALL ".join(
        f"SELECT {S.utc_day('fetched_at')} AS day, '{f}' AS field, count(*) fetches, "
        f"count(*) FILTER ({S.strip(f'coalesce({f}, {chr(39) * 2})')} <> '') filled, "
        f"count(*) FILTER ({S.strip(f'coalesce({f}, {chr(39) * 2})')} <> '') / count(*) filled_share FROM once GROUP BY 1"
        for f in DETAIL_FIELDS))

STALE_LISTINGS_SQL = f"""
WITH latest AS (
  SELECT *, {S.STATUS_SOLD} status FROM listing_cards WHERE url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, list_id DESC, pos DESC) = 1),
aged AS (SELECT *, epoch_us((SELECT max(captured_at) FROM listing_cards)) - epoch_us(captured_at) age FROM latest)
SELECT url, coalesce(title, '') title, coalesce(price, '') price, captured_at last_seen,
       CAST(age // 86400000000 AS INTEGER) days_unseen
FROM aged WHERE status = '판매중' AND age > 14 * 86400000000"""

TIME_TO_SELL_SQL = f"""
WITH c AS (SELECT *, {S.STATUS_SOLD} IN ('거래완료', '판매완료') is_sold FROM listing_cards WHERE url <> ''),
named AS (
  SELECT url, category FROM c WHERE {S.strip("coalesce(category, '')")} <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, list_id DESC, pos DESC) = 1),
spans AS (SELECT url, min(captured_at) s, max(captured_at) l, min(captured_at) FILTER (is_sold) e FROM c GROUP BY url),
items AS (
  SELECT coalesce(category, '') category, e IS NOT NULL is_sold,
         CAST((epoch_us(coalesce(e, l)) - epoch_us(s)) // 86400000000 AS INTEGER) AS days
  FROM spans LEFT JOIN named USING (url) WHERE e IS NULL OR e > s),
rows_ AS (
  SELECT category, days, (SELECT count(*) FROM items i WHERE i.category = o.category AND i.days >= o.days) at_risk,
         count(*) FILTER (is_sold) sold FROM items o GROUP BY category, days)
SELECT category, days, at_risk, sold, product(1 - sold / at_risk) OVER (PARTITION BY category ORDER BY days) unsold_share
FROM rows_ WHERE sold > 0"""
