"""The shape of the physical plans: what would matter on a large cluster.

Native jobs keep Python out of their plans, nothing but a top-k report
gathers rows into a single partition, keyed "first/latest" steps aggregate
partially before their shuffle, and scans read only the columns a job uses.
A URL holding a third of all cards must still give exact results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from gleaner.operators import cards as C
from gleaner.operators.upsert import STORE_COLUMNS, listing_history
from gleaner.plans import card_jobs, classify_jobs, listings, reports, taxonomy_jobs
from gleaner.sources.tables import read_cards, read_details

NATIVE = {
    "category_price_summary": reports.query_category_price_summary,
    "dedup_across_lists": card_jobs.query_dedup_across_lists,
    "enrich_full": card_jobs.query_enrich_full,
    "listings_slim": listings.query_listings_slim,
    "listings_sold": listings.query_listings_sold,
    "funnel_counts": listings.query_funnel_counts,
    "order_known_first": card_jobs.query_order_known_first,
    "classify_titles": classify_jobs.query_classify_titles,
    "classify_taxonomy": taxonomy_jobs.query_classify_taxonomy,
    "hot_items": reports.query_hot_items,
}
# Plans allowed one single-partition exchange: a top-k report, and the
# label centroids gathered into one size-checked array.
GATHERS = {"hot_items", "classify_titles"}


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_native_jobs_have_no_python_and_no_single_partition(spark, name):
    plan = plan_of(NATIVE[name](spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan
    if name not in GATHERS:
        assert "SinglePartition" not in plan


def test_first_card_per_url_aggregates_before_the_shuffle(spark):
    plan = plan_of(card_jobs.query_dedup_across_lists(spark, data_dir("sf0.01")))
    assert "partial_min" in plan


def test_history_reads_and_joins_the_sightings_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        history = listing_history(read_cards(spark, data_dir("sf0.01"), STORE_COLUMNS, dedup=False))
        plan = history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"(?:SortMerge|BroadcastHash|ShuffledHash)Join", plan)) == 1


def test_scans_read_only_the_used_columns(spark):
    plan = plan_of(reports.query_category_price_summary(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {f.split(":")[0] for f in schema.split(",")}
        assert not names & {"title", "location", "time", "captured_at", "well_formed"}


def test_one_url_holding_a_third_of_the_cards(spark):
    # Made-up cards: one promoted URL on every third card, of many lists.
    n = 30000
    cards = spark.range(n).select(
        (F.col("id") % 300).alias("list_id"), (F.col("id") / 300).cast("int").alias("pos"),
        F.when(F.col("id") % 3 == 0, F.lit("https://market.example/item/hot/"))
        .when(F.col("id") % 97 == 1, F.lit(""))
        .otherwise(F.concat(F.lit("https://market.example/item/"), (F.col("id") % 5000)
                            .cast("string"))).alias("url"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("title"))
    firsts = {r.url: (r.list_id, r.pos) for r in C.dedup_across_lists(cards).collect()}
    rows = cards.collect()
    expected = {}
    for r in rows:
        if r.url and (r.url not in expected or (r.list_id, r.pos) < expected[r.url]):
            expected[r.url] = (r.list_id, r.pos)
    assert firsts == expected
    hot = reports.hot_items(cards, k=3).collect()
    assert hot[0].url == "https://market.example/item/hot/" and hot[0].cards == n // 3
    per_list = {(r.list_id, r.url): r.pos for r in C.dedup_by_url(cards).collect()}
    assert per_list[(0, "https://market.example/item/hot/")] == 0
    assert len(per_list) == len({(r.list_id, r.url) for r in rows if r.url})


def test_batch_cap_on_long_lists(spark):
    # Made-up lists: list 1 has 60 batches of 24 cards; list 2 lacks batch 3.
    rows = [(1, b * 24 + i, b) for b in range(60) for i in range(24)]
    rows += [(2, b * 20 + i, b) for b in (0, 1, 2, 4, 5) for i in range(20)]
    cards = spark.createDataFrame(rows + rows[:30], "list_id long, pos int, batch_no int")

    def accepted(stop_at_empty):
        return {(r.list_id, r.batch_no) for r in
                C.batch_acceptance(cards, stop_at_empty=stop_at_empty).collect()}

    # 41 full batches (984 cards) come before batch 41, which is the last taken.
    assert {b for l, b in accepted(True) if l == 1} == set(range(42))
    assert {b for l, b in accepted(True) if l == 2} == {0, 1, 2}
    assert {b for l, b in accepted(False) if l == 2} == {0, 1, 2, 4, 5}
    capped = C.cap_list_batches(cards).where("list_id = 1").select("pos").distinct().count()
    assert capped == 42 * 24


def test_lists_are_cut_without_moving_cards(spark):
    # Made-up lists: one of 1,500 cards in three batches, one of a single card.
    cards = spark.range(1500).selectExpr("1L AS list_id", "int(id) AS pos", "int(id div 500) AS batch_no").union(
        spark.sql("SELECT 2L, 0, 0"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capped = C.cap_list_batches(cards, stop_at_empty=False)
        plan = capped._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert capped.groupBy("list_id").count().orderBy("list_id").collect() == [(1, 1000), (2, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stage_counts_leave_descriptions_alone(spark, sf001):
    counts = listings.stage_counts(read_cards(spark, sf001, dedup=False), read_details(spark, sf001), "full")
    assert "description" not in counts._jdf.queryExecution().executedPlan().toString()
