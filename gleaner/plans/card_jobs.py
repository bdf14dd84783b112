"""Per-operator jobs over the card and detail tables.

Each ``query_*`` function takes a session and a folder of tables and returns a
lazy DataFrame; the operator it exposes lives in ``gleaner.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.listing import (
    BADGES_FULL, BADGES_SOLD, age_minutes, is_bumped, normalize_status, parse_price,
)
from gleaner.functions.urls import search_url
from gleaner.plans import sql_parts as S
from gleaner.operators import cards as C
from gleaner.operators import details as D
from gleaner.operators.requests import match_counts
from gleaner.operators.upsert import STORE_COLUMNS, merge_cards, read_merged
from gleaner.session import run_folder
from gleaner.sources.tables import read_cards, read_details, read_table

# Keyword used by the keyword-filter job when none is given ("iPhone 15").
DEFAULT_KEYWORD = " 아이폰 15 "
# Text fields of a card.
CARD_TEXT_COLUMNS = ("title", "price", "location", "time", "badge", "url", "category")
# Card fields the merge jobs read.
ENRICH_CARD_COLUMNS = ("url", "title", "location", "category")


def query_parse_price(spark: SparkSession, root: str) -> DataFrame:
    return read_cards(spark, root, ["price"]).select("list_id", "pos", "price",
                                          parse_price("price").alias("price_won"))


def query_normalize_status(spark: SparkSession, root: str) -> DataFrame:
    return read_cards(spark, root, ["badge"]).select(
        "list_id", "pos", "badge",
        normalize_status("badge", BADGES_FULL).alias("status"),
        normalize_status("badge", BADGES_SOLD).alias("status_sold"))


def query_listing_age(spark: SparkSession, root: str) -> DataFrame:
    """Per card: whether it was bumped and its age in minutes at capture."""
    return read_cards(spark, root, ["time"]).select(
        "list_id", "pos", "time", is_bumped("time").alias("bumped"),
        age_minutes("time").alias("age_minutes"))


def query_build_search_urls(spark: SparkSession, root: str) -> DataFrame:
    specs = read_table(spark, root, "search_specs")
    return specs.select("spec_id", search_url("keyword", "min_price", "max_price").alias("search_url"))


def query_filter_valid_cards(spark: SparkSession, root: str) -> DataFrame:
    return C.filter_valid_cards(read_cards(spark, root, ["well_formed", "title", "url"])).select("list_id", "pos", "title", "url")


def query_dedup_by_url(spark: SparkSession, root: str) -> DataFrame:
    return C.dedup_by_url(read_cards(spark, root, ["url", "title"], dedup=False)).select("list_id", "url", "pos", "title")


def query_dedup_across_lists(spark: SparkSession, root: str) -> DataFrame:
    return C.dedup_across_lists(read_cards(spark, root, ["url", "title"], dedup=False)).select("url", "list_id", "pos", "title")


def query_filter_sold(spark: SparkSession, root: str) -> DataFrame:
    return C.filter_sold(read_cards(spark, root, ["badge"])).select("list_id", "pos", "badge", "status")


def query_filter_price_range(spark: SparkSession, root: str) -> DataFrame:
    return C.filter_price_range(read_cards(spark, root, ["price"])).select("list_id", "pos", "price",
                                                                "price_won")


def query_prefilter_category(spark: SparkSession, root: str) -> DataFrame:
    return C.prefilter_category(read_cards(spark, root, ["category"])).select("list_id", "pos", "category")


def query_postfilter_category(spark: SparkSession, root: str) -> DataFrame:
    return C.postfilter_category(read_cards(spark, root, ["category"])).select("list_id", "pos", "category")


def query_filter_keyword(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return C.filter_keyword(read_cards(spark, root, ["title"]), keyword).select("list_id", "pos", "title")


def query_limit_per_list(spark: SparkSession, root: str, n: int = C.DEFAULT_LIST_LIMIT) -> DataFrame:
    return C.limit_per_list(read_cards(spark, root, ["url"]), n).select("list_id", "pos", "url")


def query_cap_list_batches(spark: SparkSession, root: str) -> DataFrame:
    return C.cap_list_batches(read_cards(spark, root, ["batch_no"])).select("list_id", "pos", "batch_no")


def query_order_known_first(spark: SparkSession, root: str) -> DataFrame:
    cards = C.prefilter_category(C.dedup_by_url(
        read_cards(spark, root, ["url", "category"], dedup=False)))
    return C.order_known_first(cards).select("list_id", "pos", "rank", "category")


def query_project_layout(spark: SparkSession, root: str) -> DataFrame:
    cards = C.with_status(read_cards(spark, root, CARD_TEXT_COLUMNS), BADGES_FULL)
    return C.project_layout(cards, C.FULL_LAYOUT)


def query_stamp_provenance(spark: SparkSession, root: str) -> DataFrame:
    captures = read_table(spark, root, "list_captures").select("list_id", "list_url")
    return C.stamp_provenance(read_cards(spark, root, []), captures).select(
        "list_id", "pos", "source_list_url", "scraped_at_utc")


def query_latest_detail_per_url(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_detail_per_url(read_details(spark, root))


def query_enrich_full(spark: SparkSession, root: str) -> DataFrame:
    out = D.enrich_full(read_cards(spark, root, ENRICH_CARD_COLUMNS), read_details(spark, root))
    return out.select("list_id", "pos", "url", "title", "location", "category", "description",
                      "seller_nickname", "image_count", "chat_count", "interest_count",
                      "view_count", "manner_temperature")


def query_enrich_slim(spark: SparkSession, root: str) -> DataFrame:
    out = D.enrich_slim(read_cards(spark, root, ENRICH_CARD_COLUMNS), read_details(spark, root))
    return out.select("list_id", "pos", "url", "title", "location", "category")


def query_mark_failed_details(spark: SparkSession, root: str) -> DataFrame:
    out = D.mark_failed_details(read_cards(spark, root, ["url"]), read_details(spark, root))
    return out.select("list_id", "pos", "url", "failed", "error", "marker")


def query_keyword_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return match_counts(read_table(spark, root, "search_specs"),
                        read_cards(spark, root, ["url", "title", "price"], dedup=False))


def query_upsert_listings(spark: SparkSession, root: str) -> DataFrame:
    """Merge every card into a fresh URL-keyed table and return the table."""
    table_dir = run_folder(spark, "upsert_listings")
    merge_cards(spark, read_cards(spark, root, STORE_COLUMNS, dedup=False), table_dir, ("listings",))
    return read_merged(spark, table_dir, "listings")


def query_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge every card into a fresh table of price and status periods and return the table."""
    table_dir = run_folder(spark, "listing_history")
    merge_cards(spark, read_cards(spark, root, STORE_COLUMNS, dedup=False), table_dir, ("history",))
    return read_merged(spark, table_dir, "history")


# --- reference SQL (DuckDB, tables as views) ---------------------------------

# Periods of equal price and status: a period starts where the state differs from the sighting before.
LISTING_HISTORY_SQL = f"""
WITH {S.CARDS}, seen AS (
  SELECT url, captured_at, coalesce(price, '') price, {S.STATUS_SOLD} status FROM cards WHERE url <> ''
  QUALIFY row_number() OVER (PARTITION BY url, captured_at ORDER BY list_id DESC, pos DESC) = 1),
flagged AS (
  SELECT *, CASE WHEN (price, status) IS DISTINCT FROM lag((price, status)) OVER (PARTITION BY url ORDER BY captured_at)
            THEN 1 ELSE 0 END starts FROM seen),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY url ORDER BY captured_at) period FROM flagged),
periods AS (SELECT url, period, min(captured_at) valid_from, any_value(price) price, any_value(status) status,
            count(*) sightings FROM numbered GROUP BY url, period)
SELECT url, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY period) valid_to, price, status, sightings
FROM periods"""

_BASE = "'https://market.example/kr/buy-sell/'"
_KW = S.strip("coalesce(keyword, '')")


def _bound(c: str) -> str:
    return f"CASE WHEN coalesce({c}, 0) = 0 THEN '' ELSE CAST({c} AS VARCHAR) END"


PARSE_PRICE_SQL = f"WITH {S.CARDS} SELECT list_id, pos, price, {S.PRICE_WON} price_won FROM cards"

NORMALIZE_STATUS_SQL = (f"WITH {S.CARDS} SELECT list_id, pos, badge, {S.STATUS} status, "
                        f"{S.STATUS_SOLD} status_sold FROM cards")

BUILD_SEARCH_URLS_SQL = (
    f"WITH u AS (SELECT spec_id, min_price, max_price, CASE WHEN {_KW} <> '' THEN {_BASE} || "
    f"'?search=' || replace(url_encode({_KW}), '%2F', '/') ELSE {_BASE} END base "
    "FROM search_specs) SELECT spec_id, CASE WHEN min_price IS NULL AND max_price IS NULL "
    "THEN base ELSE base || CASE WHEN contains(base, '?') THEN '&' ELSE '?' END || 'price=' || "
    f"{_bound('min_price')} || '__' || {_bound('max_price')} END search_url FROM u")

FILTER_VALID_CARDS_SQL = (
    f"WITH {S.CARDS} SELECT list_id, pos, title, url FROM cards "
    f"WHERE well_formed AND {S.strip('coalesce(title, chr(32))')} <> ''")

DEDUP_BY_URL_SQL = (
    f"WITH {S.CARDS} SELECT list_id, url, pos, title FROM cards WHERE coalesce(url, '') <> '' "
    "QUALIFY row_number() OVER (PARTITION BY list_id, url ORDER BY pos) = 1")

DEDUP_ACROSS_LISTS_SQL = (f"WITH {S.CARDS}, {S.REPRESENTATIVES} "
                          "SELECT url, list_id, pos, title FROM rep")

FILTER_SOLD_SQL = (f"WITH {S.CARDS}, s AS (SELECT list_id, pos, badge, {S.STATUS_SOLD} status "
                   "FROM cards) SELECT * FROM s WHERE status IN ('거래완료', '판매완료')")

FILTER_PRICE_RANGE_SQL = (
    f"WITH {S.CARDS}, p AS (SELECT list_id, pos, price, {S.PRICE_WON} price_won FROM cards) "
    "SELECT * FROM p WHERE price_won >= 35000")

PREFILTER_CATEGORY_SQL = (f"WITH {S.CARDS} SELECT list_id, pos, category FROM cards "
                          f"WHERE category IN {S.ALLOWED} OR coalesce(category, '') = ''")

POSTFILTER_CATEGORY_SQL = (f"WITH {S.CARDS} SELECT list_id, pos, category FROM cards "
                           f"WHERE category IN {S.ALLOWED}")

FILTER_KEYWORD_SQL = (
    f"WITH {S.CARDS} SELECT list_id, pos, title FROM cards "
    "WHERE contains(lower(title), '아이폰') AND contains(lower(title), '15')")

LIMIT_PER_LIST_SQL = (f"WITH {S.CARDS} SELECT list_id, pos, url FROM cards "
                      "WHERE pos < 30 AND coalesce(url, '') <> ''")

_BATCHES = (
    "n AS (SELECT list_id, batch_no, count(DISTINCT pos) n FROM cards GROUP BY ALL), "
    "grid AS (SELECT list_id, unnest(range(0, max(batch_no) + 1)) batch_no FROM cards GROUP BY 1), "
    "g AS (SELECT list_id, batch_no, coalesce(n.n, 0) n FROM grid LEFT JOIN n "
    "USING (list_id, batch_no)), "
    "w AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY list_id ORDER BY batch_no "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) before, "
    "min(n) OVER (PARTITION BY list_id ORDER BY batch_no "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) min_before FROM g)")

CAP_LIST_BATCHES_SQL = (
    f"WITH {S.CARDS}, {_BATCHES}, ok AS (SELECT list_id, batch_no FROM w WHERE batch_no = 0 "
    "OR (before < 1000 AND min_before > 0)) "
    "SELECT list_id, pos, batch_no FROM cards SEMI JOIN ok USING (list_id, batch_no)")

ORDER_KNOWN_FIRST_SQL = (
    f"WITH {S.CARDS}, d AS (SELECT * FROM cards WHERE coalesce(url, '') <> '' "
    "QUALIFY row_number() OVER (PARTITION BY list_id, url ORDER BY pos) = 1), "
    f"k AS (SELECT * FROM d WHERE category IN {S.ALLOWED} OR coalesce(category, '') = '') "
    "SELECT list_id, pos, CAST(row_number() OVER (PARTITION BY list_id "
    "ORDER BY coalesce(category, '') = '', pos) - 1 AS INTEGER) rank, category FROM k")

PROJECT_LAYOUT_SQL = (
    f"WITH {S.CARDS} SELECT list_id, pos, coalesce(title, '') title, coalesce(price, '') price, "
    f"coalesce(location, '') location, coalesce(time, '') time, {S.STATUS} status, "
    "coalesce(category, '') category, '' seller_nickname, '' image_count, '' chat_count, "
    "'' interest_count, '' view_count, '' manner_temperature, '' description, "
    "coalesce(url, '') url FROM cards")

_DETAIL_FIELDS = ("title, description, image_count, seller_nickname, location, category, "
                  "chat_count, interest_count, view_count, manner_temperature")

LATEST_DETAIL_PER_URL_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM listing_details), "
    "a AS (SELECT url, count(DISTINCT fetched_at) fetches, "
    "count(DISTINCT fetched_at) FILTER (WHERE error IS NOT NULL) failures FROM d GROUP BY url), "
    "l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1) "
    f"SELECT url, fetched_at, error, fetches, failures, {_DETAIL_FIELDS} FROM l JOIN a USING (url)")

# Cards joined to the latest fetch of their url: ok when it exists without error.
_JOINED = (
    f"WITH {S.CARDS}, {S.LATEST_DETAIL}, j AS (SELECT c.*, "
    "CASE WHEN coalesce(c.url, '') = '' OR d.url IS NULL THEN 'missing' ELSE d.error END err, "
    "d.title d_title, d.description d_description, d.image_count d_image_count, "
    "d.seller_nickname d_seller_nickname, d.location d_location, d.category d_category, "
    "d.chat_count d_chat_count, d.interest_count d_interest_count, d.view_count d_view_count, "
    "d.manner_temperature d_manner_temperature "
    "FROM cards c LEFT JOIN latest d ON c.url = d.url AND c.url <> '') ")


def _full_field(f: str) -> str:
    return f"CASE WHEN err IS NULL THEN coalesce(d_{f}, '') ELSE '' END {f}"


ENRICH_FULL_SQL = _JOINED + (
    "SELECT list_id, pos, url, "
    "CASE WHEN err IS NULL AND coalesce(d_title, '') <> '' THEN d_title ELSE title END title, "
    "CASE WHEN err IS NULL AND coalesce(d_location, '') <> '' THEN d_location ELSE location END "
    f"location, {_full_field('category')}, "
    "CASE WHEN err IS NULL THEN coalesce(d_description, '') ELSE '[조회실패: ' || err || ']' END "
    f"description, {_full_field('seller_nickname')}, {_full_field('image_count')}, "
    f"{_full_field('chat_count')}, {_full_field('interest_count')}, {_full_field('view_count')}, "
    f"{_full_field('manner_temperature')} FROM j")


def _slim_field(f: str) -> str:
    return (f"CASE WHEN err IS NULL AND coalesce(d_{f}, '') <> '' THEN d_{f} "
            f"ELSE coalesce({f}, '') END {f}")


ENRICH_SLIM_SQL = _JOINED + (
    f"SELECT list_id, pos, url, {_slim_field('title')}, {_slim_field('location')}, "
    f"{_slim_field('category')} FROM j")

MARK_FAILED_DETAILS_SQL = _JOINED + (
    "SELECT list_id, pos, url, err IS NOT NULL failed, err error, "
    "CASE WHEN err IS NOT NULL THEN '[조회실패: ' || err || ']' END marker FROM j")

_TOKENS = (f"list_filter(regexp_split_to_array({S.strip('coalesce(keyword, chr(32))')}, "
           f"'{S.WS}+'), lambda x: x <> '')")

KEYWORD_MATCH_COUNTS_SQL = (
    f"WITH {S.CARDS}, t AS (SELECT DISTINCT url, lower(title) t, {S.PRICE_WON} p FROM cards "
    "WHERE coalesce(url, '') <> ''), "
    f"s AS (SELECT spec_id, list_transform({_TOKENS}, lambda x: lower(x)) tokens, "
    "NULLIF(min_price, 0) lo, NULLIF(max_price, 0) hi FROM search_specs), "
    "m AS (SELECT s.spec_id, count(DISTINCT t.url) matches FROM s CROSS JOIN t "
    "WHERE (len(s.tokens) = 0 OR (t.t IS NOT NULL AND "
    "len(list_filter(s.tokens, lambda x: NOT contains(t.t, x))) = 0)) "
    "AND (s.lo IS NULL OR t.p >= s.lo) AND (s.hi IS NULL OR t.p <= s.hi) GROUP BY s.spec_id) "
    "SELECT spec_id, coalesce(matches, 0) matches FROM search_specs LEFT JOIN m USING (spec_id)")

UPSERT_LISTINGS_SQL = (
    f"WITH {S.CARDS}, c AS (SELECT * FROM cards WHERE coalesce(url, '') <> ''), "
    "a AS (SELECT url, min(captured_at) first_seen, max(captured_at) last_seen, count(*) sightings "
    "FROM c GROUP BY url), l AS (SELECT url, title, price, badge FROM c QUALIFY row_number() "
    "OVER (PARTITION BY url ORDER BY captured_at DESC, list_id DESC, pos DESC) = 1) "
    "SELECT url, first_seen, last_seen, sightings, title, price, badge FROM a JOIN l USING (url)")

_T = S.strip("coalesce(time, '')")
_AGE_RE = "'^(?:끌올" + S.WS + "*)?([0-9]+)" + S.WS + "*(분|시간|일|주|달|개월)" + S.WS + "*전$'"

LISTING_AGE_SQL = (
    f"WITH {S.CARDS}, t AS (SELECT list_id, pos, time, {_T} t FROM cards) "
    "SELECT list_id, pos, time, starts_with(t, '끌올') bumped, "
    f"TRY_CAST(NULLIF(regexp_extract(t, {_AGE_RE}, 1), '') AS BIGINT) * "
    f"CASE regexp_extract(t, {_AGE_RE}, 2) WHEN '분' THEN 1 WHEN '시간' THEN 60 "
    "WHEN '일' THEN 1440 WHEN '주' THEN 10080 WHEN '달' THEN 43200 WHEN '개월' THEN 43200 END "
    "age_minutes FROM t")
