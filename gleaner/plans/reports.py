"""Reports over cards, details and captures.

All of them are keyed aggregates (partial aggregation before the shuffle) or
top-k selections; none keeps a whole list, URL or day in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions.listing import (
    BADGES_SOLD, RESERVED, SOLD_STATUSES, is_bumped, normalize_status, parse_price, price_band,
)
from gleaner.functions.text import empty_if_null, strip_or_empty
from gleaner.plans import sql_parts as S
from gleaner.operators import cards as C
from gleaner.operators import details as D
from gleaner.session import utc_date
from gleaner.sources.tables import read_cards, read_details, read_table

# Card fields of the per-listing reports. One card per URL is kept by a
# keyed aggregate, which also collapses copies of a card.
REP_COLUMNS = ("url", "price", "badge", "category")
# Relative error of the distinct-URL sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the price quantile sketch: rank error about n / ACCURACY.
QUANTILE_ACCURACY = 10000


def representative_listings(cards: DataFrame) -> DataFrame:
    """One card per exact non-empty URL: the one with the smallest (list_id, pos),
    with its parsed price, sold-set status and category ('' for NULL)."""
    rep = C.dedup_across_lists(cards)
    return (rep.withColumn("price_won", parse_price("price"))
            .withColumn("status", normalize_status("badge", BADGES_SOLD))
            .withColumn("category", empty_if_null("category")))


def category_price_summary(cards: DataFrame) -> DataFrame:
    rep = representative_listings(cards)
    return rep.groupBy("category", "status").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price_won").alias("priced"),
        F.min("price_won").alias("min_price"),
        F.max("price_won").alias("max_price"),
        F.avg("price_won").cast("double").alias("avg_price"))


def approx_price_quantiles(cards: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of won prices per category."""
    rep = representative_listings(cards).where(F.col("price_won").isNotNull())
    q = F.percentile_approx("price_won", [0.5, 0.9], accuracy)
    return (rep.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def sold_share_by_category(cards: DataFrame) -> DataFrame:
    rep = representative_listings(cards)
    return (rep.groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("status").isin(*SOLD_STATUSES)).alias("sold"),
        F.count_if(F.col("status") == RESERVED).alias("reserved"))
        .withColumn("sold_share", (F.col("sold") / F.col("listings")).cast("double")))


def price_band_histogram(cards: DataFrame) -> DataFrame:
    rep = representative_listings(cards)
    return (rep.groupBy(price_band("price_won").alias("band"))
            .agg(F.count(F.lit(1)).alias("listings")))


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank. The limit runs as a
    per-partition top-k followed by a merge of k rows per partition."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hot_items(cards: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` item URLs on the most cards, with the number of lists."""
    per_url = (cards.where(C.has_url(cards)).groupBy("url")
               .agg(F.count(F.lit(1)).alias("cards"), F.countDistinct("list_id").alias("lists")))
    return _ranked_top(per_url, [F.col("cards").desc(), F.col("url").asc()], k) \
        .select("rank", "url", "cards", "lists")


def duplicate_card_report(raw_cards: DataFrame) -> DataFrame:
    """Per list: raw rows, distinct cards, repeated rows, cards without URL,
    distinct URLs and cards repeating a URL. One scan: copies of a card are
    counted by a per-card aggregate (partial before its shuffle), then
    summed per list."""
    per_card = raw_cards.groupBy("list_id", "pos", "url").agg(F.count(F.lit(1)).alias("copies"))
    url = F.when(C.has_url(per_card), F.col("url"))
    per_list = per_card.groupBy("list_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("cards"),
        F.count_if(url.isNull()).alias("no_url"),
        F.countDistinct(url).alias("urls"),
        F.count(url).alias("_with_url"))
    return per_list.select("list_id", "rows", "cards",
                           (F.col("rows") - F.col("cards")).alias("repeated_rows"),
                           "no_url", "urls",
                           (F.col("_with_url") - F.col("urls")).alias("repeated_urls"))


def seller_activity(details: DataFrame) -> DataFrame:
    """Per seller nickname of the latest successful details: items, distinct
    categories and mean manner temperature."""
    latest = D.latest_successful_detail(details).where(
        F.coalesce(F.col("seller_nickname") != "", F.lit(False)))
    temp = F.trim(F.substring_index("manner_temperature", "°C", 1)).try_cast("double")
    cat = F.when(F.coalesce(F.col("category") != "", F.lit(False)), F.col("category"))
    return latest.groupBy("seller_nickname").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct(cat).alias("categories"),
        F.avg(temp).alias("avg_temperature"))


def engagement_top_items(details: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` items with most views (latest successful detail)."""
    latest = D.latest_successful_detail(details)
    counts = latest.select(
        "url",
        F.col("view_count").try_cast("long").alias("views"),
        F.col("chat_count").try_cast("long").alias("chats"),
        F.col("interest_count").try_cast("long").alias("interests")
    ).where(F.col("views").isNotNull())
    return _ranked_top(counts, [F.col("views").desc(), F.col("url").asc()], k) \
        .select("rank", "url", "views", "chats", "interests")


def daily_new_listings(cards: DataFrame) -> DataFrame:
    """Per UTC day: cards captured and URLs seen for the first time."""
    per_day = (cards.groupBy(utc_date("captured_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("cards")))
    first = (cards.where(C.has_url(cards)).groupBy("url")
             .agg(F.min("captured_at").alias("first_seen"))
             .groupBy(utc_date("first_seen").alias("day"))
             .agg(F.count(F.lit(1)).alias("new_urls")))
    return (per_day.join(first, "day", "left")
            .select("day", "cards", F.coalesce("new_urls", F.lit(0).cast("long")).alias("new_urls")))


def approx_distinct_items_per_day(cards: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    url = F.when(C.has_url(cards), F.col("url"))
    return (cards.groupBy(utc_date("captured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("cards"),
                 F.approx_count_distinct(url, rsd).alias("items")))


def detail_fetch_health(details: DataFrame) -> DataFrame:
    d = details.select("url", "fetched_at", "error").dropDuplicates()
    return (d.groupBy(utc_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count("error").alias("failures"),
                 F.countDistinct("url").alias("urls"))
            .withColumn("failure_rate", (F.col("failures") / F.col("fetches")).cast("double")))


def list_capture_health(captures: DataFrame) -> DataFrame:
    """Per list: captures, failed (no HTML) and partial (HTML with an error)
    captures, batches and batches captured more than once."""
    per_batch = captures.groupBy("list_id", "batch_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("html").isNull()).alias("failed"),
        F.count_if(F.col("html").isNotNull() & F.col("error").isNotNull()).alias("partial"))
    return per_batch.groupBy("list_id").agg(
        F.sum("n").alias("captures"),
        F.sum("failed").alias("failed"),
        F.sum("partial").alias("partial"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("n") > 1).alias("recaptured"))


def price_changes(cards: DataFrame) -> DataFrame:
    """Per item URL over its distinct cards: sightings, distinct parsed won
    prices, the price of the first and of the latest sighting (by captured_at,
    ties by list_id and pos), the lowest and highest price, and whether the
    latest price is below the first. One keyed aggregate, combined map-side."""
    c = cards.where(C.has_url(cards)).withColumn("price_won", parse_price("price"))
    order = ["captured_at", "list_id", "pos"]
    first = F.min(F.struct(*order, "price_won")).alias("_first")
    last = F.max(F.struct(*order, "price_won")).alias("_last")
    out = c.groupBy("url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("price_won").alias("prices"),
        first, last,
        F.min("price_won").alias("min_price"),
        F.max("price_won").alias("max_price"))
    return out.select(
        "url", "sightings", "prices",
        F.col("_first.price_won").alias("first_price"),
        F.col("_last.price_won").alias("last_price"), "min_price", "max_price",
        F.coalesce(F.col("_last.price_won") < F.col("_first.price_won"), F.lit(False))
        .alias("dropped"))


def detail_coverage(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Per list: its first card of every item URL, and how many of them have a
    latest fetch without error, a latest fetch that failed, or no fetch."""
    firsts = C.dedup_by_url(cards.select("list_id", "pos", "url"))
    marked = D.mark_failed_details(firsts, details)
    return marked.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(~F.col("failed")).alias("fetched"),
        F.count_if(F.col("failed") & (F.col("error") != D.MISSING)).alias("failed"),
        F.count_if(F.col("error") == D.MISSING).alias("missing"))


def category_drift(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Pairs of (list category, item page category) that disagree: over the
    first card of every item URL per list with a non-blank list category,
    joined to the item's latest successful detail with a non-empty category.
    ``cards`` counts the cards of each pair."""
    firsts = C.dedup_by_url(cards.select("list_id", "pos", "url", "category"))
    known = firsts.where(F.coalesce(F.col("category") != "", F.lit(False)))
    ok = D.latest_successful_detail(details).select(
        "url", F.col("category").alias("detail_category")).where(
        F.coalesce(F.col("detail_category") != "", F.lit(False)))
    pairs = known.join(ok, "url").where(F.col("category") != F.col("detail_category"))
    return (pairs.groupBy(F.col("category").alias("list_category"), "detail_category")
            .agg(F.count(F.lit(1)).alias("cards")))


def seller_price_levels(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Per seller nickname of the items' latest successful details: items,
    items with a price, sold items (sold badge set), their share and the mean
    won price of the item's representative card (the smallest (list_id, pos)
    of its URL). Keyed aggregates and one join on the item URL."""
    rep = representative_listings(cards).select("url", "price_won", "status")
    sellers = D.latest_successful_detail(details).select("url", "seller_nickname").where(
        F.coalesce(F.col("seller_nickname") != "", F.lit(False)))
    j = sellers.join(rep, "url")
    return (j.groupBy("seller_nickname").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("price_won").alias("priced"),
        F.count_if(F.col("status").isin(*SOLD_STATUSES)).alias("sold"),
        F.avg("price_won").alias("avg_price"))
        .withColumn("sold_share", (F.col("sold") / F.col("items")).cast("double"))
        .select("seller_nickname", "items", "priced", "sold", "sold_share", "avg_price"))


def relisted_items(cards: DataFrame) -> DataFrame:
    """Item URLs whose distinct cards carry more than one title (trimmed, NULL
    as ''): how many titles, cards and lists, and the first and last UTC day
    the URL was captured."""
    c = cards.where(C.has_url(cards)).withColumn("t", strip_or_empty("title"))
    per_url = c.groupBy("url").agg(
        F.count_distinct("t").alias("titles"),
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("list_id").alias("lists"),
        F.min("captured_at").alias("_first"), F.max("captured_at").alias("_last"))
    return (per_url.where(F.col("titles") > 1)
            .select("url", "titles", "cards", "lists", utc_date("_first").alias("first_day"),
                    utc_date("_last").alias("last_day")))


def bump_share_by_category(cards: DataFrame) -> DataFrame:
    """Per card category ('' for NULL) and UTC capture day: cards, bumped
    cards (time text starting with the bump marker) and their share."""
    c = cards.select(empty_if_null("category").alias("category"),
                     utc_date("captured_at").alias("day"), is_bumped("time").alias("b"))
    return (c.groupBy("category", "day").agg(F.count(F.lit(1)).alias("cards"),
                                             F.count_if("b").alias("bumped"))
            .withColumn("bumped_share", (F.col("bumped") / F.col("cards")).cast("double")))


# --- queries over a folder of tables ----------------------------------------

def query_category_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return category_price_summary(read_cards(spark, root, REP_COLUMNS, dedup=False))


def query_approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(read_cards(spark, root, REP_COLUMNS, dedup=False))


def query_sold_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sold_share_by_category(read_cards(spark, root, REP_COLUMNS, dedup=False))


def query_price_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    return price_band_histogram(read_cards(spark, root, REP_COLUMNS, dedup=False))


def query_hot_items(spark: SparkSession, root: str) -> DataFrame:
    return hot_items(read_cards(spark, root, ["url"]))


def query_duplicate_card_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_card_report(read_table(spark, root, "listing_cards").select("list_id", "pos", "url"))


def query_seller_activity(spark: SparkSession, root: str) -> DataFrame:
    return seller_activity(read_details(spark, root))


def query_engagement_top_items(spark: SparkSession, root: str) -> DataFrame:
    return engagement_top_items(read_details(spark, root))


def query_daily_new_listings(spark: SparkSession, root: str) -> DataFrame:
    return daily_new_listings(read_cards(spark, root, ["captured_at", "url"]))


def query_approx_distinct_items_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_items_per_day(read_cards(spark, root, ["captured_at", "url"]))


def query_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(read_cards(spark, root, ["url", "price", "captured_at"]))


def query_detail_coverage(spark: SparkSession, root: str) -> DataFrame:
    return detail_coverage(read_cards(spark, root, ["url"], dedup=False), read_details(spark, root))


def query_category_drift(spark: SparkSession, root: str) -> DataFrame:
    return category_drift(read_cards(spark, root, ["url", "category"], dedup=False),
                          read_details(spark, root))


def query_seller_price_levels(spark: SparkSession, root: str) -> DataFrame:
    return seller_price_levels(read_cards(spark, root, REP_COLUMNS, dedup=False),
                               read_details(spark, root))


def query_relisted_items(spark: SparkSession, root: str) -> DataFrame:
    return relisted_items(read_cards(spark, root, ["url", "title", "captured_at"]))


def query_bump_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return bump_share_by_category(read_cards(spark, root, ["category", "captured_at", "time"]))


def query_detail_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return detail_fetch_health(read_details(spark, root))


def query_list_capture_health(spark: SparkSession, root: str) -> DataFrame:
    return list_capture_health(read_table(spark, root, "list_captures"))


# --- reference SQL (DuckDB, tables as views) ---------------------------------

_LISTINGS = (f"WITH {S.CARDS}, {S.REPRESENTATIVES}, x AS (SELECT coalesce(category, '') category, "
             f"{S.STATUS_SOLD} status, {S.PRICE_WON} price_won FROM rep) ")

CATEGORY_PRICE_SUMMARY_SQL = _LISTINGS + (
    "SELECT category, status, count(*) listings, count(price_won) priced, "
    "min(price_won) min_price, max(price_won) max_price, CAST(avg(price_won) AS DOUBLE) avg_price "
    "FROM x GROUP BY category, status")

SOLD_SHARE_BY_CATEGORY_SQL = _LISTINGS + (
    "SELECT category, count(*) listings, "
    "count(*) FILTER (WHERE status IN ('거래완료', '판매완료')) sold, "
    "count(*) FILTER (WHERE status = '예약중') reserved, "
    "CAST(count(*) FILTER (WHERE status IN ('거래완료', '판매완료')) AS DOUBLE) / count(*) sold_share "
    "FROM x GROUP BY category")

PRICE_BAND_HISTOGRAM_SQL = _LISTINGS + (
    "SELECT CASE WHEN price_won IS NULL THEN 'unpriced' WHEN price_won < 10000 THEN '<10k' "
    "WHEN price_won < 50000 THEN '10k-50k' WHEN price_won < 100000 THEN '50k-100k' "
    "WHEN price_won < 500000 THEN '100k-500k' WHEN price_won < 1000000 THEN '500k-1m' "
    "ELSE '1m+' END band, count(*) listings FROM x GROUP BY band")

HOT_ITEMS_SQL = (
    f"WITH {S.CARDS}, u AS (SELECT url, count(*) cards, count(DISTINCT list_id) lists "
    "FROM cards WHERE coalesce(url, '') <> '' GROUP BY url) "
    "SELECT CAST(row_number() OVER (ORDER BY cards DESC, url) AS INTEGER) rank, url, cards, lists "
    "FROM u QUALIFY rank <= 20")

DUPLICATE_CARD_REPORT_SQL = (
    f"WITH {S.CARDS}, r AS (SELECT list_id, count(*) n_rows FROM listing_cards GROUP BY 1), "
    "c AS (SELECT list_id, count(*) n_cards, count(*) FILTER (WHERE coalesce(url, '') = '') no_url, "
    "count(DISTINCT NULLIF(url, '')) urls, count(NULLIF(url, '')) with_url FROM cards GROUP BY 1) "
    "SELECT list_id, n_rows AS rows, n_cards AS cards, n_rows - n_cards repeated_rows, no_url, "
    "urls, with_url - urls repeated_urls FROM r JOIN c USING (list_id)")

SELLER_ACTIVITY_SQL = (
    f"WITH {S.LATEST_OK_DETAIL} SELECT seller_nickname, count(*) items, "
    "count(DISTINCT NULLIF(category, '')) categories, "
    "avg(TRY_CAST(trim(split_part(manner_temperature, '°C', 1)) AS DOUBLE)) avg_temperature "
    "FROM latest_ok WHERE coalesce(seller_nickname, '') <> '' GROUP BY seller_nickname")

ENGAGEMENT_TOP_ITEMS_SQL = (
    f"WITH {S.LATEST_OK_DETAIL}, c AS (SELECT url, TRY_CAST(view_count AS BIGINT) views, "
    "TRY_CAST(chat_count AS BIGINT) chats, TRY_CAST(interest_count AS BIGINT) interests "
    "FROM latest_ok) SELECT CAST(row_number() OVER (ORDER BY views DESC, url) AS INTEGER) rank, "
    "url, views, chats, interests FROM c WHERE views IS NOT NULL QUALIFY rank <= 100")

DAILY_NEW_LISTINGS_SQL = (
    f"WITH {S.CARDS}, a AS (SELECT {S.utc_day('captured_at')} AS day, count(*) cards FROM cards "
    "GROUP BY 1), f AS (SELECT url, min(captured_at) first_seen FROM cards "
    "WHERE coalesce(url, '') <> '' GROUP BY url), "
    f"b AS (SELECT {S.utc_day('first_seen')} AS day, count(*) new_urls FROM f GROUP BY 1) "
    "SELECT day, cards, coalesce(new_urls, 0) new_urls FROM a LEFT JOIN b USING (day)")

DETAIL_FETCH_HEALTH_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM listing_details) SELECT {S.utc_day('fetched_at')} AS day, "
    "count(*) fetches, count(error) failures, count(DISTINCT url) urls, "
    "CAST(count(error) AS DOUBLE) / count(*) failure_rate FROM d GROUP BY 1")

LIST_CAPTURE_HEALTH_SQL = (
    "WITH b AS (SELECT list_id, batch_no, count(*) n, count(*) FILTER (WHERE html IS NULL) failed, "
    "count(*) FILTER (WHERE html IS NOT NULL AND error IS NOT NULL) partial "
    "FROM list_captures GROUP BY ALL) SELECT list_id, sum(n) captures, sum(failed) failed, "
    "sum(partial) partial, count(*) batches, count(*) FILTER (WHERE n > 1) recaptured "
    "FROM b GROUP BY list_id")

PRICE_CHANGES_SQL = (
    f"WITH {S.CARDS}, c AS (SELECT url, list_id, pos, captured_at, {S.PRICE_WON} p FROM cards "
    "WHERE coalesce(url, '') <> ''), "
    "f AS (SELECT url, p first_price FROM c QUALIFY row_number() OVER (PARTITION BY url "
    "ORDER BY captured_at, list_id, pos) = 1), "
    "l AS (SELECT url, p last_price FROM c QUALIFY row_number() OVER (PARTITION BY url "
    "ORDER BY captured_at DESC, list_id DESC, pos DESC) = 1), "
    "a AS (SELECT url, count(*) sightings, count(DISTINCT p) prices, min(p) min_price, "
    "max(p) max_price FROM c GROUP BY url) "
    "SELECT url, sightings, prices, first_price, last_price, min_price, max_price, "
    "coalesce(last_price < first_price, false) dropped FROM a JOIN f USING (url) JOIN l USING (url)")

DETAIL_COVERAGE_SQL = (
    f"WITH {S.CARDS}, {S.LATEST_DETAIL}, u AS (SELECT list_id, pos, url FROM cards "
    "WHERE coalesce(url, '') <> '' QUALIFY row_number() OVER (PARTITION BY list_id, url "
    "ORDER BY pos) = 1), j AS (SELECT u.list_id, d.url IS NOT NULL has_fetch, d.error FROM u "
    "LEFT JOIN latest d ON u.url = d.url) SELECT list_id, count(*) items, "
    "count(*) FILTER (WHERE has_fetch AND error IS NULL) fetched, "
    "count(*) FILTER (WHERE has_fetch AND error IS NOT NULL) failed, "
    "count(*) FILTER (WHERE NOT has_fetch) missing FROM j GROUP BY list_id")

CATEGORY_DRIFT_SQL = (
    f"WITH {S.CARDS}, {S.LATEST_OK_DETAIL}, u AS (SELECT list_id, pos, url, category FROM cards "
    "WHERE coalesce(url, '') <> '' QUALIFY row_number() OVER (PARTITION BY list_id, url "
    "ORDER BY pos) = 1) SELECT u.category list_category, d.category detail_category, "
    "count(*) cards FROM u JOIN latest_ok d ON u.url = d.url WHERE coalesce(u.category, '') <> '' "
    "AND coalesce(d.category, '') <> '' AND u.category <> d.category GROUP BY 1, 2")

SELLER_PRICE_LEVELS_SQL = (
    f"WITH {S.CARDS}, {S.REPRESENTATIVES}, {S.LATEST_OK_DETAIL}, "
    f"r AS (SELECT url, {S.PRICE_WON} price_won, {S.STATUS_SOLD} status FROM rep), "
    "j AS (SELECT d.seller_nickname, r.* FROM latest_ok d JOIN r USING (url) "
    "WHERE coalesce(d.seller_nickname, '') <> '') "
    "SELECT seller_nickname, count(*) items, count(price_won) priced, "
    "count(*) FILTER (WHERE status IN ('거래완료', '판매완료')) sold, "
    "CAST(count(*) FILTER (WHERE status IN ('거래완료', '판매완료')) AS DOUBLE) / count(*) sold_share, "
    "avg(price_won) avg_price FROM j GROUP BY seller_nickname")

RELISTED_ITEMS_SQL = (
    f"WITH {S.CARDS}, c AS (SELECT url, list_id, captured_at, "
    f"{S.strip("coalesce(title, '')")} t FROM cards WHERE coalesce(url, '') <> ''), "
    "u AS (SELECT url, count(DISTINCT t) titles, count(*) cards, count(DISTINCT list_id) lists, "
    f"min({S.utc_day('captured_at')}) first_day, max({S.utc_day('captured_at')}) last_day "
    "FROM c GROUP BY url) SELECT * FROM u WHERE titles > 1")

BUMP_SHARE_BY_CATEGORY_SQL = (
    f"WITH {S.CARDS}, c AS (SELECT coalesce(category, '') category, "
    f"{S.utc_day('captured_at')} AS day, starts_with({S.strip("coalesce(time, '')")}, '끌올') b "
    "FROM cards) SELECT category, day, count(*) cards, count(*) FILTER (WHERE b) bumped, "
    "CAST(count(*) FILTER (WHERE b) AS DOUBLE) / count(*) bumped_share FROM c GROUP BY 1, 2")
