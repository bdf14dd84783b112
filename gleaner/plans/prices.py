"""What items cost: offers against sold items, medians per seller, and prices per search request.

Medians are exact. Equal prices of a group are counted first, where the rows are read, so a title or seller that holds
a large share of all items is sorted as its distinct prices, not as its items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions.listing import BADGES_SOLD, ON_SALE, SOLD_MIN_PRICE, SOLD_STATUSES, normalize_status, parse_price
from gleaner.functions.text import normalize_title
from gleaner.operators.cards import has_url
from gleaner.operators.details import latest_successful_detail
from gleaner.operators.requests import matching_cards, request_index
from gleaner.plans import sql_parts as S
from gleaner.sources.tables import read_cards, read_details, read_table

ITEM_COLUMNS = ("url", "captured_at", "title", "price", "badge")


def latest_cards(cards: DataFrame) -> DataFrame:
    """The latest card of each exact non-empty URL (ties: the largest (list_id, pos)), with ``price_won`` and
    ``status``."""
    latest = F.max(F.struct("captured_at", "list_id", "pos", "title", "price", "badge")).alias("_c")
    return (cards.where(has_url(cards)).groupBy("url").agg(latest).select("url", "_c.*")
            .withColumn("price_won", parse_price("price"))
            .withColumn("status", normalize_status("badge", BADGES_SOLD)))


def values_at(rows: DataFrame, group: str, value: str, count: str, ranks: dict[str, float]) -> DataFrame:
    """Per ``group``, its number of rows as ``count``, and for each name in ``ranks`` the value at
    the rank of that share of the rows, rounded up, in ascending order."""
    counts = rows.groupBy(group, value).agg(F.count("*").alias("_n"))
    of_group = Window.partitionBy(group)
    upto = F.sum("_n").over(of_group.orderBy(value))
    counts = counts.withColumns({"_upto": upto, "_all": F.sum("_n").over(of_group)})
    return counts.groupBy(group).agg(F.first("_all").alias(count), *(
        F.min(F.when(F.col("_upto") >= F.ceil(F.col("_all") * share), F.col(value))).alias(name)
        for name, share in ranks.items()))


def price_against_sold(cards: DataFrame, min_price: int = SOLD_MIN_PRICE) -> DataFrame:
    """Each item on sale beside the median price of sold items of a like title. Items without a price of at least
    ``min_price`` are left out, on both sides."""
    items = (latest_cards(cards).where(F.col("price_won") >= min_price)
             .withColumn("_like", normalize_title("title")).where("_like != ''"))
    sold = values_at(items.where(F.col("status").isin(*SOLD_STATUSES)), "_like", "price_won", "sold_items",
                     {"sold_median_won": 0.5})
    return (items.where(F.col("status") == ON_SALE).join(sold, "_like")
            .select("url", "title", "price_won", "sold_items", "sold_median_won",
                    (F.col("price_won") / F.col("sold_median_won")).alias("ratio")))


def seller_median_price(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Per seller of the latest successful item pages, the median price of the items that have one."""
    sellers = latest_successful_detail(details).where("seller_nickname != ''").select("url", "seller_nickname")
    priced = latest_cards(cards).where("price_won is not null").select("url", "price_won")
    return values_at(priced.join(sellers, "url"), "seller_nickname", "price_won", "priced_items", {"median_won": 0.5})


def search_price_report(requests: DataFrame, cards: DataFrame, min_price: int = SOLD_MIN_PRICE) -> DataFrame:
    """Per search request, what its open offers and its sold items cost. ``min_price`` holds for requests without one."""
    items = latest_cards(cards).where("price_won is not null").select("url", "title", "price", "price_won", "status")
    asked = requests.select("spec_id", "keyword", F.coalesce("min_price", F.lit(min_price)).alias("min_price"), "max_price")
    found = matching_cards(items, request_index(asked))
    open_, sold = found.where(F.col("status") == ON_SALE), found.where(F.col("status").isin(*SOLD_STATUSES))
    cheapest = open_.groupBy("spec_id").agg(F.min(F.struct("price_won", "url")).alias("_c")).select(
        "spec_id", F.col("_c.url").alias("cheapest_url"))
    report = (requests.select("spec_id")
              .join(values_at(open_, "spec_id", "price_won", "open_items", {"open_median_won": 0.5}), "spec_id", "left")
              .join(cheapest, "spec_id", "left")
              .join(values_at(sold, "spec_id", "price_won", "sold_items", {
                  "sold_low_won": 0.25, "sold_median_won": 0.5, "sold_high_won": 0.75}), "spec_id", "left"))
    return report.fillna(0, ["open_items", "sold_items"])


def query_price_against_sold(spark: SparkSession, root: str) -> DataFrame:
    return price_against_sold(read_cards(spark, root, ITEM_COLUMNS, dedup=False))


def query_seller_median_price(spark: SparkSession, root: str) -> DataFrame:
    return seller_median_price(read_cards(spark, root, ITEM_COLUMNS, dedup=False), read_details(spark, root))


def query_search_price_report(spark: SparkSession, root: str) -> DataFrame:
    return search_price_report(read_table(spark, root, "search_specs"), read_cards(spark, root, ITEM_COLUMNS, dedup=False))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

_ITEMS = (f"items AS (SELECT url, title, {S.PRICE_WON} price_won, {S.STATUS_SOLD} status FROM listing_cards WHERE url <> '' "
          "QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, list_id DESC, pos DESC) = 1)")

PRICE_AGAINST_SOLD_SQL = f"""
WITH {_ITEMS}, priced AS (
  SELECT *, {S.normalized_title('title')} alike FROM items WHERE price_won >= 35000 AND {S.normalized_title('title')} <> ''),
sold AS (
  SELECT alike, count(*) sold_items, list_sort(list(price_won))[CAST(ceil(count(*) / 2) AS INTEGER)] sold_median_won
  FROM priced WHERE status IN ('거래완료', '판매완료') GROUP BY alike)
SELECT url, title, price_won, sold_items, sold_median_won, price_won / sold_median_won ratio
FROM priced JOIN sold USING (alike) WHERE status = '판매중'"""

SELLER_MEDIAN_PRICE_SQL = f"""
WITH {_ITEMS}, {S.LATEST_OK_DETAIL}
SELECT seller_nickname, count(*) priced_items, list_sort(list(price_won))[CAST(ceil(count(*) / 2) AS INTEGER)] median_won
FROM items JOIN latest_ok USING (url) WHERE price_won IS NOT NULL AND seller_nickname <> '' GROUP BY seller_nickname"""

SEARCH_PRICE_REPORT_SQL = f"""
WITH {_ITEMS}, asked AS (
  SELECT spec_id, list_filter(regexp_split_to_array(lower(coalesce(keyword, '')), '{S.WS}+'), lambda t: t <> '') tokens,
         coalesce(min_price, 35000) low, CASE WHEN max_price <> 0 THEN max_price END high FROM search_specs),
found AS (
  SELECT spec_id, url, price_won, status = '판매중' open FROM asked JOIN items
  ON price_won >= low AND (high IS NULL OR price_won <= high)
     AND len(list_filter(tokens, lambda t: NOT coalesce(contains(lower(title), t), false))) = 0
  WHERE status <> '예약중'),
prices AS (
  SELECT spec_id, count(*) FILTER (open) o, list_sort(coalesce(list(price_won) FILTER (open), [])) op,
         arg_min(url, (price_won, url)) FILTER (open) cheapest,
         count(*) FILTER (NOT open) s, list_sort(coalesce(list(price_won) FILTER (NOT open), [])) sp FROM found GROUP BY spec_id)
SELECT spec_id, coalesce(o, 0) open_items, op[CAST(ceil(o / 2) AS INTEGER)] open_median_won, cheapest cheapest_url,
       coalesce(s, 0) sold_items, sp[CAST(ceil(s / 4) AS INTEGER)] sold_low_won, sp[CAST(ceil(s / 2) AS INTEGER)] sold_median_won,
       sp[CAST(ceil(3 * s / 4) AS INTEGER)] sold_high_won
FROM search_specs LEFT JOIN prices USING (spec_id)"""
