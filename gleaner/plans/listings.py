"""The listing jobs: from extracted cards and item details to listing tables.

Each list (one search) is handled on its own, but no step needs a whole list
in one task: batch acceptance works on per-batch counts, deduplication is a
keyed aggregate and the detail merge is a join on the item URL.

full:  accept batches -> valid cards -> first card per URL -> prefilter ->
       full merge with the latest detail -> postfilter -> 14 fields
slim:  the same with the slim merge -> 6 fields (+ list_id, pos, url)
sold:  the same, keeping sold cards of at least 35,000 won before the prefilter
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.listing import (
    BADGES_FULL, BADGES_SOLD, DEFAULT_CATEGORIES, SOLD_MIN_PRICE, SOLD_STATUSES,
    category_allowed, category_allowed_or_blank, parse_price,
)
from gleaner.functions.text import empty_if_null
from gleaner.plans import sql_parts as S
from gleaner.operators import cards as C
from gleaner.operators import details as D
from gleaner.session import run_folder, stage
from gleaner.sources.csv import run_stamp, write_csv, write_csv_per, write_headers
from gleaner.sources.tables import read_cards, read_details

# Card fields the listing jobs read. Copies of a card are not removed up front:
# batch sizes count distinct positions and the first card per URL keeps one.
LISTING_CARD_COLUMNS = ("batch_no", "well_formed", "badge", "title", "price", "location",
                        "time", "url", "category")


def _cards(spark: SparkSession, root: str) -> DataFrame:
    return read_cards(spark, root, LISTING_CARD_COLUMNS, dedup=False)

SLIM_COLUMNS = ("list_id", "pos", "url", "title", "price", "location", "time", "status",
                "category")
FULL_COLUMNS = ("list_id", "pos") + C.FULL_LAYOUT


def accepted_unique_cards(cards: DataFrame, target: int | None = C.TARGET_CARDS) -> DataFrame:
    """Accepted batches -> well-formed, titled cards -> first card per URL.

    Batches are taken in batch_no order while fewer than ``target`` cards came
    before (the first always); a gap in the batch numbers does not stop it.
    Without a ``target`` every batch is taken."""
    capped = cards if target is None else C.cap_list_batches(cards, target, stop_at_empty=False)
    return C.dedup_by_url(C.filter_valid_cards(capped))


# Added by ``with_order``: the list category was blank, so the card is written
# after the cards of known categories of its list.
ORDER_FLAG = "list_category_blank"


def _mark_order(df: DataFrame) -> DataFrame:
    return df.withColumn(ORDER_FLAG, empty_if_null("category") == "")


def _finish(df: DataFrame, columns, with_order: bool = False) -> DataFrame:
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    cols = list(columns) + ([ORDER_FLAG] if with_order else [])
    return df.select(*[empty_if_null(c).alias(c) if c in text else F.col(c) for c in cols])


def export_order() -> list:
    """Row order of an export: per list, known list categories first, then
    blank ones, each in list order."""
    return [F.col("list_id"), F.col(ORDER_FLAG), F.col("pos")]


def listings_full(cards: DataFrame, details: DataFrame, allowed=DEFAULT_CATEGORIES,
                  no_filter: bool = False, keyword: str | None = None,
                  min_price: int | None = None, max_price: int | None = None,
                  with_order: bool = False, target: int | None = C.TARGET_CARDS,
                  unique: DataFrame | None = None) -> DataFrame:
    """14-field listing table of allowed categories (full merge rules).

    ``keyword`` and the price bounds stand in for the filtering a search page
    does; they are off by default because captured lists are search results.
    ``unique`` is the result of ``accepted_unique_cards`` if the caller has it."""
    df = accepted_unique_cards(cards, target) if unique is None else unique
    if min_price is not None or max_price is not None:
        df = C.filter_price_range(df, min_price, max_price).drop("price_won")
    df = C.with_status(df, BADGES_FULL)
    df = _mark_order(C.prefilter_category(df, allowed, no_filter))
    df = D.enrich_full(df, details)
    if keyword:
        df = C.filter_keyword(df, keyword)
    df = C.postfilter_category(df, allowed, no_filter)
    return _finish(df, FULL_COLUMNS, with_order)


def listings_slim(cards: DataFrame, details: DataFrame, allowed=DEFAULT_CATEGORIES,
                  no_filter: bool = False, keyword: str | None = None,
                  min_price: int | None = None, max_price: int | None = None,
                  with_order: bool = False,
                  unique: DataFrame | None = None) -> DataFrame:
    """6-field listing table (slim merge: detail title, location and category
    replace the card's only when non-empty)."""
    df = accepted_unique_cards(cards) if unique is None else unique
    if min_price is not None or max_price is not None:
        df = C.filter_price_range(df, min_price, max_price).drop("price_won")
    df = C.with_status(df, BADGES_FULL)
    df = _mark_order(C.prefilter_category(df, allowed, no_filter))
    df = D.enrich_slim(df, details)
    if keyword:
        df = C.filter_keyword(df, keyword)
    df = C.postfilter_category(df, allowed, no_filter)
    return _finish(df, SLIM_COLUMNS, with_order)


def listings_sold(cards: DataFrame, details: DataFrame, allowed=DEFAULT_CATEGORIES,
                  no_filter: bool = False, keyword: str | None = None,
                  sold_only: bool = True, min_price: int | None = SOLD_MIN_PRICE,
                  max_price: int | None = None, with_order: bool = False,
                  unique: DataFrame | None = None) -> DataFrame:
    """Sold listings of at least ``min_price`` won in the allowed categories."""
    df = accepted_unique_cards(cards) if unique is None else unique
    df = C.with_status(df, BADGES_SOLD)
    if sold_only:
        df = df.where(F.col("status").isin(*SOLD_STATUSES))
    df = C.filter_price_range(df, min_price, max_price).drop("price_won")
    df = _mark_order(C.prefilter_category(df, allowed, no_filter))
    df = D.enrich_slim(df, details)
    if keyword:
        df = C.filter_keyword(df, keyword)
    df = C.postfilter_category(df, allowed, no_filter)
    return _finish(df, SLIM_COLUMNS, with_order)


def stage_counts(cards: DataFrame, details: DataFrame, kind: str = "sold",
                 allowed=DEFAULT_CATEGORIES, min_price: int = SOLD_MIN_PRICE,
                 unique: DataFrame | None = None) -> DataFrame:
    """Per list: cards left after each stage of a listing job (``kind`` is
    'full', 'slim' or 'sold'). ``extracted`` counts the distinct cards of the
    accepted batches; ``after_status_price`` equals ``after_dedup`` except in
    the sold job; ``skipped_category`` counts cards the list-category
    prefilter drops; ``written`` the rows the job outputs. The unique cards are
    joined to their details once and all later stages are counted as flags in
    one keyed aggregate, so no list is gathered in one task."""
    accepted = C.batch_acceptance(cards, stop_at_empty=False)
    extracted = accepted.groupBy("list_id").agg(F.sum("n").cast("long").alias("extracted"))
    if unique is None:
        unique = accepted_unique_cards(cards)
    flagged = C.with_status(unique.select("list_id", "pos", "url", "badge", "price", "category"), BADGES_SOLD)
    in_range = F.lit(True)
    if kind == "sold":
        in_range = F.coalesce(F.col("status").isin(*SOLD_STATUSES)
                              & (parse_price("price") >= min_price), F.lit(False))
    flagged = (flagged.withColumn("_in_range", in_range)
               .withColumn("_pre_ok", category_allowed_or_blank("category", allowed)))
    merge = D.enrich_full if kind == "full" else D.enrich_slim
    merged = merge(flagged, details, fields=("category",))
    kept = F.col("_in_range") & F.col("_pre_ok") & category_allowed("category", allowed)
    stages = merged.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if("_in_range").alias("after_status_price"),
        F.count_if(F.col("_in_range") & ~F.col("_pre_ok")).alias("skipped_category"),
        F.count_if(kept).alias("written"))
    out = extracted.join(stages, "list_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("list_id", "extracted",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("after_dedup", "after_status_price", "skipped_category", "written")])


def funnel_counts(cards: DataFrame, details: DataFrame, allowed=DEFAULT_CATEGORIES,
                  min_price: int = SOLD_MIN_PRICE) -> DataFrame:
    """Per list: cards left after each stage of the sold-listing job."""
    return stage_counts(cards, details, "sold", allowed, min_price)


# Listing job, export name prefix and CSV layout of each kind of run.
_JOBS = {"full": (lambda c, d, u: listings_full(c, d, with_order=True, unique=u), "", C.FULL_LAYOUT),
         "slim": (lambda c, d, u: listings_slim(c, d, with_order=True, unique=u), "", C.SLIM_LAYOUT),
         "sold": (lambda c, d, u: listings_sold(c, d, with_order=True, unique=u), "sold-", C.SLIM_LAYOUT)}


def run_listings(spark: SparkSession, root: str, folder: str, kind: str = "full",
                 stamp: str | None = None) -> tuple[str, DataFrame, DataFrame]:
    """Run a listing job end to end: write its CSV export under ``folder``
    (named by the local run time) and its rows and stage counts next to it;
    returns the export path, the rows and the counts.

    The full and slim jobs write one export per run, a header-only one when
    nothing is left. The sold job writes one export per list: none for a list
    whose status and price filters leave no row, a header-only one for a list
    that loses its last row to the category filter."""
    make, prefix, layout = _JOBS[kind]
    cards, details = _cards(spark, root), read_details(spark, root)
    path = f"{folder.rstrip('/')}/{stamp or run_stamp(prefix)}"
    # The rows and the counts both start from the unique cards.
    unique = stage(accepted_unique_cards(cards), "unique_cards")
    make(cards, details, unique).write.parquet(f"{path}.rows")
    rows = spark.read.parquet(f"{path}.rows")
    if kind == "sold":
        write_csv_per(rows, f"{path}.csv", layout, "list_id", export_order())
    else:
        write_csv(rows, f"{path}.csv", layout, order=export_order())
    counts = stage_counts(cards, details, kind, unique=unique)
    counts.write.json(f"{path}.counts")
    counts = spark.read.schema(counts.schema).json(f"{path}.counts")
    if kind == "sold":
        write_headers(counts.where("after_status_price > 0 AND written = 0"), f"{path}.csv",
                      layout, per="list_id")
    return f"{path}.csv", rows.drop(ORDER_FLAG), counts


# --- queries over a folder of tables ----------------------------------------
# Each listing query is a whole run: it writes its export and stage counts into
# a new folder of the work folder and returns the listings.

def query_listings_full(spark: SparkSession, root: str) -> DataFrame:
    return run_listings(spark, root, run_folder(spark, "listings_full"), "full")[1]


def query_listings_slim(spark: SparkSession, root: str) -> DataFrame:
    return run_listings(spark, root, run_folder(spark, "listings_slim"), "slim")[1]


def query_listings_sold(spark: SparkSession, root: str) -> DataFrame:
    return run_listings(spark, root, run_folder(spark, "listings_sold"), "sold")[1]


def query_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel_counts(_cards(spark, root), read_details(spark, root))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

# Accepted batches (taken while fewer than 1000 cards came before), valid
# cards, first card per url in each list.
_UNIQUE = (
    f"WITH {S.CARDS}, n AS (SELECT list_id, batch_no, count(DISTINCT pos) n FROM cards GROUP BY ALL), "
    "w AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY list_id ORDER BY batch_no ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) before FROM n), "
    "acc AS (SELECT c.* FROM cards c SEMI JOIN (SELECT list_id, batch_no FROM w "
    "WHERE before < 1000) USING (list_id, batch_no)), "
    f"v AS (SELECT * FROM acc WHERE well_formed AND {S.strip('coalesce(title, chr(32))')} <> ''), "
    "u AS (SELECT * FROM v WHERE coalesce(url, '') <> '' "
    "QUALIFY row_number() OVER (PARTITION BY list_id, url ORDER BY pos) = 1), "
    f"{S.LATEST_DETAIL}")

_PRE = f"(category IN {S.ALLOWED} OR coalesce(category, '') = '')"
_JOIN = ("LEFT JOIN latest d ON c.url = d.url")
_OK = "(d.url IS NOT NULL AND d.error IS NULL)"


def _slim(f: str) -> str:
    return f"CASE WHEN {_OK} AND coalesce(d.{f}, '') <> '' THEN d.{f} ELSE coalesce(c.{f}, '') END"


def _full(f: str) -> str:
    return f"CASE WHEN {_OK} THEN coalesce(d.{f}, '') ELSE '' END"


LISTINGS_SLIM_SQL = _UNIQUE + (
    f", p AS (SELECT *, {S.STATUS} status FROM u WHERE {_PRE}), "
    "m AS (SELECT c.list_id, c.pos, coalesce(c.url, '') url, "
    f"{_slim('title')} title, coalesce(c.price, '') price, {_slim('location')} location, "
    f"coalesce(c.time, '') time, c.status, {_slim('category')} category FROM p c {_JOIN}) "
    f"SELECT * FROM m WHERE category IN {S.ALLOWED}")

LISTINGS_SOLD_SQL = _UNIQUE + (
    f", s AS (SELECT *, {S.STATUS_SOLD} status, {S.PRICE_WON} price_won FROM u), "
    f"p AS (SELECT * FROM s WHERE status IN ('거래완료', '판매완료') AND price_won >= 35000 "
    f"AND {_PRE}), "
    "m AS (SELECT c.list_id, c.pos, coalesce(c.url, '') url, "
    f"{_slim('title')} title, coalesce(c.price, '') price, {_slim('location')} location, "
    f"coalesce(c.time, '') time, c.status, {_slim('category')} category FROM p c {_JOIN}) "
    f"SELECT * FROM m WHERE category IN {S.ALLOWED}")

LISTINGS_FULL_SQL = _UNIQUE + (
    f", p AS (SELECT *, {S.STATUS} status FROM u WHERE {_PRE}), "
    "m AS (SELECT c.list_id, c.pos, "
    f"CASE WHEN {_OK} AND coalesce(d.title, '') <> '' THEN d.title ELSE coalesce(c.title, '') END "
    "title, coalesce(c.price, '') price, "
    f"CASE WHEN {_OK} AND coalesce(d.location, '') <> '' THEN d.location "
    "ELSE coalesce(c.location, '') END location, coalesce(c.time, '') time, c.status, "
    f"{_full('category')} category, {_full('seller_nickname')} seller_nickname, "
    f"{_full('image_count')} image_count, {_full('chat_count')} chat_count, "
    f"{_full('interest_count')} interest_count, {_full('view_count')} view_count, "
    f"{_full('manner_temperature')} manner_temperature, "
    f"CASE WHEN {_OK} THEN coalesce(d.description, '') ELSE '[조회실패: ' || "
    "CASE WHEN d.url IS NULL THEN 'missing' ELSE d.error END || ']' END description, "
    f"coalesce(c.url, '') url FROM p c {_JOIN}) SELECT * FROM m WHERE category IN {S.ALLOWED}")

FUNNEL_COUNTS_SQL = _UNIQUE + (
    f", s AS (SELECT *, {S.STATUS_SOLD} status, {S.PRICE_WON} price_won FROM u), "
    "sp AS (SELECT * FROM s WHERE status IN ('거래완료', '판매완료') AND price_won >= 35000), "
    f"m AS (SELECT c.list_id, {_PRE.replace('category', 'c.category')} pre_ok, "
    f"{_slim('category')} final_category FROM sp c {_JOIN}), "
    "e AS (SELECT list_id, count(*) extracted FROM acc GROUP BY 1), "
    "d1 AS (SELECT list_id, count(*) after_dedup FROM u GROUP BY 1), "
    "f AS (SELECT list_id, count(*) after_status_price, count(*) FILTER (WHERE NOT pre_ok) "
    f"skipped_category, count(*) FILTER (WHERE pre_ok AND final_category IN {S.ALLOWED}) written "
    "FROM m GROUP BY 1) SELECT list_id, extracted, coalesce(after_dedup, 0) after_dedup, "
    "coalesce(after_status_price, 0) after_status_price, "
    "coalesce(skipped_category, 0) skipped_category, coalesce(written, 0) written "
    "FROM e LEFT JOIN d1 USING (list_id) LEFT JOIN f USING (list_id)")
