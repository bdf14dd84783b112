"""Item details: the latest fetch per URL and the card-detail merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.listing import FAILED_PREFIX
from gleaner.functions.text import empty_if_null

# The ten fields of a detail fetch, in stored order.
DETAIL_FIELDS = ("title", "description", "image_count", "seller_nickname", "location",
                 "category", "chat_count", "interest_count", "view_count",
                 "manner_temperature")
# Fields a full merge always takes from the detail (even when '').
FULL_OVERRIDE = ("category", "description", "seller_nickname", "image_count", "chat_count",
                 "interest_count", "view_count", "manner_temperature")
# Fields that a slim merge takes from the detail when they are non-empty.
SLIM_OVERRIDE = ("title", "location", "category")
# Error text of a card whose URL has no fetch at all.
MISSING = "missing"


def latest_fetch(details: DataFrame, fields=DETAIL_FIELDS) -> DataFrame:
    """One row per URL: the fetch with the latest ``fetched_at``, its error and
    ``fields`` as stored. Rows equal in (url, fetched_at) are identical copies,
    so the maximum of a struct picks the same values whichever copy it meets.
    One keyed aggregate, combined map-side: a URL fetched very many times
    costs one row per task."""
    latest = F.max(F.struct("fetched_at", "error", *fields)).alias("_d")
    return details.groupBy("url").agg(latest).select(
        "url", "_d.fetched_at", "_d.error", *[F.col(f"_d.{f}") for f in fields])


def latest_detail_per_url(details: DataFrame) -> DataFrame:
    """``latest_fetch`` with ``fetches`` (distinct fetched_at values of the URL)
    and ``failures`` (those with an error)."""
    latest = F.max(F.struct("fetched_at", "error", *DETAIL_FIELDS)).alias("_d")
    failed_at = F.when(F.col("error").isNotNull(), F.col("fetched_at"))
    return (details.groupBy("url")
            .agg(latest,
                 F.count_distinct("fetched_at").alias("fetches"),
                 F.count_distinct(failed_at).alias("failures"))
            .select("url", "_d.fetched_at", "_d.error", "fetches", "failures",
                    *[F.col(f"_d.{f}") for f in DETAIL_FIELDS]))


def latest_successful_detail(details: DataFrame) -> DataFrame:
    """One row per URL that has a fetch without error: the latest such fetch."""
    ok = details.where(F.col("error").isNull())
    latest = F.max(F.struct("fetched_at", *DETAIL_FIELDS)).alias("_d")
    return ok.groupBy("url").agg(latest).select("url", "_d.*")


# Prefix of the join key of a card without URL: no stored URL starts with it.
_NO_URL = "\u0000"


def _join_latest(cards: DataFrame, latest: DataFrame) -> DataFrame:
    """Left-join cards to one detail row per URL on the exact URL.

    A card without URL gets a join key of its own that no detail has (its
    list and position behind a NUL prefix), so those cards neither match nor
    pile up in one partition as a NULL or '' key would. AQE splits any hot
    URL (skew join) and broadcasts the detail side when it is small."""
    d = latest.select(F.col("url").alias("_key"),
                      *[F.col(c).alias(f"d_{c}") for c in latest.columns if c != "url"])
    has = F.coalesce(F.col("url") != "", F.lit(False))
    key = F.when(has, F.col("url")).otherwise(
        F.concat(F.lit(_NO_URL), F.col("list_id").cast("string"), F.lit("/"),
                 F.col("pos").cast("string")))
    return (cards.withColumn("_key", key).join(d, "_key", "left").drop("_key")
            .withColumn("_matched", F.col("d_fetched_at").isNotNull()))


def _override_nonempty(card_col: str, detail_col: str, null_as_empty: bool):
    card = empty_if_null(card_col) if null_as_empty else F.col(card_col)
    return F.when(F.coalesce(F.col(detail_col) != "", F.lit(False)), F.col(detail_col)).otherwise(card)


def enrich_full(cards: DataFrame, details: DataFrame, latest: DataFrame | None = None,
                fields=DETAIL_FIELDS) -> DataFrame:
    """Full merge: title and location take a non-empty detail value; the eight
    other detail fields, category included, always take the detail value. A
    card without fetch (or whose latest fetch failed) gets '' in those eight and
    the failure marker as description. Only ``fields`` are merged."""
    latest = latest if latest is not None else latest_fetch(details, fields)
    j = _join_latest(cards, latest)
    ok = F.col("_matched") & F.col("d_error").isNull()
    error = F.when(~F.col("_matched"), F.lit(MISSING)).otherwise(F.col("d_error"))
    values = {f: F.when(ok, _override_nonempty(f, f"d_{f}", False)).otherwise(F.col(f))
              for f in ("title", "location") if f in fields}
    for f in FULL_OVERRIDE:
        if f in fields:
            none = F.concat(F.lit(FAILED_PREFIX), error, F.lit("]")) if f == "description" else F.lit("")
            values[f] = F.when(ok, empty_if_null(f"d_{f}")).otherwise(none)
    out = j.withColumns(values)
    extra = [c for c in out.columns if c.startswith("d_") or c == "_matched"]
    return out.drop(*extra)


def enrich_slim(cards: DataFrame, details: DataFrame, latest: DataFrame | None = None,
                fields=SLIM_OVERRIDE) -> DataFrame:
    """Slim merge: title, location and category take the detail value when it
    is non-empty, else keep the card's ('' for NULL). A failed latest fetch, or
    none, changes nothing. Only ``fields`` are merged."""
    latest = latest if latest is not None else latest_fetch(details, fields)
    j = _join_latest(cards, latest)
    ok = F.col("_matched") & F.col("d_error").isNull()
    out = j.withColumns({f: F.when(ok, _override_nonempty(f, f"d_{f}", True))
                         .otherwise(empty_if_null(f)) for f in fields})
    extra = [c for c in out.columns if c.startswith("d_") or c == "_matched"]
    return out.drop(*extra)


def mark_failed_details(cards: DataFrame, details: DataFrame,
                        latest: DataFrame | None = None) -> DataFrame:
    """Per card: ``error`` of the latest fetch ('missing' without one, NULL when
    it worked), ``failed`` and the failure ``marker`` text."""
    latest = latest if latest is not None else latest_fetch(details)
    j = _join_latest(cards, latest)
    error = F.when(~F.col("_matched"), F.lit(MISSING)).otherwise(F.col("d_error"))
    return (j.withColumn("error", error)
            .withColumn("failed", F.col("error").isNotNull())
            .withColumn("marker", F.when(F.col("failed"),
                                         F.concat(F.lit(FAILED_PREFIX), F.col("error"), F.lit("]"))))
            .drop(*[c for c in j.columns if c.startswith("d_") or c == "_matched"]))
