"""Operators over extracted cards.

Every operator works per key without a window over a whole list or a whole
URL: "first card" choices are ``min(struct(...))`` aggregates, which Spark
combines map-side, so a URL or list that holds a large share of all rows never
lands whole in one task.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.listing import (
    BADGES_FULL, BADGES_SOLD, DEFAULT_CATEGORIES, SOLD_MIN_PRICE, SOLD_STATUSES,
    category_allowed, category_allowed_or_blank, normalize_status, parse_price,
)
from gleaner.functions.text import empty_if_null, is_blank, ws_tokens
from gleaner.session import stage

# Target of the "load more" loop: batches are accepted until this many cards.
TARGET_CARDS = 1000
# Default number of cards kept per list by ``limit_per_list``.
DEFAULT_LIST_LIMIT = 30
# Chunk of positions whose running counts are computed in one window task.
RANK_CHUNK = 4096


def has_url(df: DataFrame) -> Column:
    return F.coalesce(F.col("url") != "", F.lit(False))


def with_price_won(df: DataFrame) -> DataFrame:
    return df.withColumn("price_won", parse_price("price"))


def with_status(df: DataFrame, known=BADGES_FULL, name: str = "status") -> DataFrame:
    return df.withColumn(name, normalize_status("badge", known))


def filter_valid_cards(df: DataFrame) -> DataFrame:
    """Well-formed cards with a non-blank title (U+200B alone is not blank)."""
    return df.where(F.col("well_formed") & ~is_blank("title"))


def first_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``keys``, the row with the smallest ``order`` values.

    Runs as a hash aggregate of ``min(struct(order..., rest...))``: partial
    aggregation collapses a hot key on the map side before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, "_first.*").select(*df.columns)


def dedup_by_url(df: DataFrame) -> DataFrame:
    """Per list, the lowest-pos card of every exact non-empty URL."""
    return first_by(df.where(has_url(df)), ["list_id", "url"], ["pos"])


def dedup_across_lists(df: DataFrame) -> DataFrame:
    """Per exact non-empty URL over all lists, the card with the smallest
    (list_id, pos), with its provenance."""
    return first_by(df.where(has_url(df)), ["url"], ["list_id", "pos"])


def filter_sold(df: DataFrame) -> DataFrame:
    """Cards whose badge (sold badge set) reads sold or sold-out."""
    out = with_status(df, BADGES_SOLD)
    return out.where(F.col("status").isin(*SOLD_STATUSES))


def filter_price_range(df: DataFrame, min_price: int | None = SOLD_MIN_PRICE,
                       max_price: int | None = None) -> DataFrame:
    """Cards whose parsed won price is non-NULL and inside the inclusive bounds."""
    out = with_price_won(df)
    cond = F.col("price_won").isNotNull()
    if min_price is not None:
        cond = cond & (F.col("price_won") >= F.lit(min_price))
    if max_price is not None:
        cond = cond & (F.col("price_won") <= F.lit(max_price))
    return out.where(cond)


def prefilter_category(df: DataFrame, allowed=DEFAULT_CATEGORIES,
                       no_filter: bool = False) -> DataFrame:
    """Before the detail merge: allowed or blank list category. An empty
    ``allowed`` or ``no_filter`` turns the filter off."""
    if no_filter or not allowed:
        return df
    return df.where(category_allowed_or_blank("category", allowed))


def postfilter_category(df: DataFrame, allowed=DEFAULT_CATEGORIES,
                        no_filter: bool = False) -> DataFrame:
    """After the merge: the category must be allowed (exact); blank fails."""
    if no_filter or not allowed:
        return df
    return df.where(category_allowed("category", allowed))


def keyword_match(title: Column | str, keyword: str | None) -> Column:
    """Every white-space token of ``keyword``, lower-cased, is a substring of
    the lower-cased title. A blank keyword matches everything."""
    tokens = [t for t in (keyword or "").split() if t]
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    cond = F.lit(True)
    for tok in tokens:
        cond = cond & F.coalesce(t.contains(tok.lower()), F.lit(False))
    return cond


def filter_keyword(df: DataFrame, keyword: str | None) -> DataFrame:
    return df.where(keyword_match("title", keyword))


def limit_per_list(df: DataFrame, n: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    """First ``n`` positions of each list (cards without URL use up a slot and
    are then dropped); n <= 0 keeps all. Positions are dense per list, so no
    window is needed."""
    out = df if n <= 0 else df.where(F.col("pos") < n)
    return out.where(has_url(out))


def _judged_batches(df: DataFrame, target: int, stop_at_empty: bool) -> DataFrame:
    """(list_id, batch_no, n, accepted): the batches of each list under the "load more" rule,
    with n the number of distinct card positions of the batch.

    Batch 0 is always taken; batch k > 0 is taken while fewer than ``target``
    cards came before it and, with ``stop_at_empty``, every earlier batch number
    held cards (a missing batch number is a load that added nothing). The
    window runs over per-batch counts, a table far smaller than the cards, and
    counting distinct positions makes copies of a card count once."""
    counts = df.groupBy("list_id", "batch_no").agg(F.countDistinct("pos").alias("n"))
    if stop_at_empty:
        bounds = counts.groupBy("list_id").agg(F.max("batch_no").alias("last"))
        # Batch numbers without rows are empty batches: fill them in with n = 0.
        counts = (bounds.select("list_id", F.explode(F.sequence(F.lit(0), "last")).alias("batch_no"))
                  .join(counts, ["list_id", "batch_no"], "left")
                  .withColumn("n", F.coalesce("n", F.lit(0).cast("long"))))
    w = Window.partitionBy("list_id").orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_earlier", F.sum("n").over(w))
              .withColumn("_min_before", F.min("n").over(w)))
    ok = F.coalesce(F.col("_earlier"), F.lit(0)) < target
    if stop_at_empty:
        ok = (F.col("batch_no") == 0) | (ok & (F.col("_min_before") > 0))
    else:
        ok = F.col("_earlier").isNull() | ok
    return counts.select("list_id", "batch_no", "n", ok.alias("accepted"))


def batch_acceptance(df: DataFrame, target: int = TARGET_CARDS,
                     stop_at_empty: bool = True) -> DataFrame:
    """(list_id, batch_no, n) of the accepted batches that hold cards."""
    return _judged_batches(df, target, stop_at_empty).where("accepted AND n > 0").drop("accepted")


def cap_list_batches(df: DataFrame, target: int = TARGET_CARDS,
                     stop_at_empty: bool = True) -> DataFrame:
    """Cards of the accepted batches of each list (the last one is not cut)."""
    # Only lists that are cut are looked up: each has ``target`` cards or a gap, so they are few and the cards don't move.
    ends = (_judged_batches(df, target, stop_at_empty).where("NOT accepted")
            .groupBy("list_id").agg(F.min("batch_no").alias("_end")))
    ends = ends if stop_at_empty else F.broadcast(ends)
    known = df.where(F.col("list_id").isNotNull() & F.col("batch_no").isNotNull())
    return (known.join(ends, "list_id", "left")
            .where(F.col("_end").isNull() | (F.col("batch_no") < F.col("_end"))).select(df.columns))


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """0-based position of each row of the whole table in the order of ``order``.

    Rows are sorted in ranges and stored with their places there; the sizes of
    the ranges, one row each, give the places in the whole table."""
    ranges = stage(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    ranges = ranges.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at") % (1 << 33)})
    sizes = sorted(map(tuple, ranges.groupBy("_range").count().collect()))
    before = accumulate((n for _, n in sizes), initial=0)
    starts = df.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)], "_range long, _before long")
    return ranges.join(starts, "_range").withColumn(name, F.col("_before") + F.col("_at")).drop("_range", "_before", "_at")


def running_index(df: DataFrame, group: list[str], order: list[str] | str,
                  name: str = "idx", chunk: int = RANK_CHUNK) -> DataFrame:
    """0-based position of each row within ``group`` in the order of ``order``, whose last column is an integer and
    whose columns together are unique within the group.

    A plain ``row_number`` over the group would put a hot group in one task. Instead rows are cut into chunks by the leading order
    columns and ``last div chunk``; a window numbers rows inside each chunk, and
    the sizes of earlier chunks, taken from a small per-chunk table, are added
    as an offset."""
    order = [order] if isinstance(order, str) else list(order)
    lead, last = order[:-1], order[-1]
    keyed = df.withColumn("_chunk", F.floor(F.col(last) / F.lit(chunk)))
    ckey = [*group, *lead, "_chunk"]
    sizes = keyed.groupBy(*ckey).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group).orderBy(*lead, "_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(*ckey).orderBy(last)
    return (keyed.join(offsets, ckey)
            .withColumn(name, (F.col("_off") + F.row_number().over(w_in) - 1).cast("int"))
            .drop("_chunk", "_off"))


def order_known_first(df: DataFrame, allowed=DEFAULT_CATEGORIES) -> DataFrame:
    """Rank prefiltered cards of each list: allowed list categories first, then
    blank ones, each group in list order. Adds ``rank`` from 0."""
    known = df.withColumn("_blank", (empty_if_null("category") == "").cast("int"))
    ranked = running_index(known, ["list_id", "_blank"], "pos", "_in_group")
    n_known = (known.where(F.col("_blank") == 0).groupBy("list_id")
               .agg(F.count(F.lit(1)).alias("_n_known")))
    return (ranked.join(n_known, "list_id", "left")
            .withColumn("rank", (F.col("_in_group") + F.col("_blank")
                                 * F.coalesce("_n_known", F.lit(0))).cast("int"))
            .drop("_blank", "_in_group", "_n_known"))


# Column order of the 14-field listing table, and its 6-field prefix.
FULL_LAYOUT = ("title", "price", "location", "time", "status", "category",
               "seller_nickname", "image_count", "chat_count", "interest_count",
               "view_count", "manner_temperature", "description", "url")
SLIM_LAYOUT = FULL_LAYOUT[:6]
# Column order of the multi-list export.
MULTI_LAYOUT = ("scraped_at_utc", "source_list_url", "item_url", "title", "description",
                "price", "neighborhood", "time_text")


def project_layout(df: DataFrame, layout=FULL_LAYOUT, keys=("list_id", "pos")) -> DataFrame:
    """Fixed column order; missing fields become '' and NULL becomes ''."""
    cols = [F.col(k) for k in keys if k in df.columns]
    for name in layout:
        value = empty_if_null(name) if name in df.columns else F.lit("")
        cols.append(value.alias(name))
    return df.select(*cols)


def stamp_provenance(df: DataFrame, list_urls: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Add ``source_list_url`` (from a (list_id, list_url) table, '' when the
    list has no capture) and one UTC run stamp shared by every row."""
    ts = run_ts if run_ts is not None else F.current_timestamp()
    stamp = F.date_format(F.to_utc_timestamp(ts, F.current_timezone()),
                          "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    urls = list_urls.groupBy("list_id").agg(F.min("list_url").alias("source_list_url"))
    return (df.join(urls, "list_id", "left")
            .withColumn("source_list_url", empty_if_null("source_list_url"))
            .withColumn("scraped_at_utc", stamp))


def keyword_tokens(keyword: Column | str) -> Column:
    return F.transform(ws_tokens(keyword), lambda x: F.lower(x))
