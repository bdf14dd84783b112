"""What jobs write beside the rows they return, and their optional settings."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from gleaner.functions.details import parse_engagement, pick_description, pick_seller
from gleaner.operators.upsert import listing_table, merge_cards, read_merged
from gleaner.plans import taxonomy_jobs
from gleaner.plans.listings import run_listings

CARD_SCHEMA = ("list_id long, pos int, batch_no int, well_formed boolean, badge string, "
               "title string, price string, location string, time string, url string, "
               "category string, captured_at timestamp")
DETAIL_SCHEMA = ("url string, fetched_at timestamp, error string, title string, "
                 "description string, image_count string, seller_nickname string, "
                 "location string, category string, chat_count string, interest_count string, "
                 "view_count string, manner_temperature string")


def test_sold_run_writes_a_file_only_for_lists_with_sold_cards(spark, tmp_path):
    # Made-up cards: list 1 keeps its card, the detail of list 2's card has another
    # category, and list 3 has nothing sold.
    def card(list_id, badge):
        return (list_id, 0, 0, True, badge, "t", "50,000원", "", "", f"u{list_id}", "", None)

    fetched = datetime(2027, 1, 1)
    detail = [(f"u{i}", fetched, None, "", "", "", "", "", c, "", "", "", "")
              for i, c in ((1, "디지털기기"), (2, "도서"), (3, "디지털기기"))]
    spark.createDataFrame([card(1, "거래완료"), card(2, "거래완료"), card(3, "")], CARD_SCHEMA) \
        .write.parquet(str(tmp_path / "listing_cards.parquet"))
    spark.createDataFrame(detail, DETAIL_SCHEMA).write.parquet(
        str(tmp_path / "listing_details.parquet"))
    path, rows, _ = run_listings(spark, str(tmp_path), str(tmp_path / "out"), "sold", "run")
    assert [r.list_id for r in rows.collect()] == [1]
    assert {d for d in os.listdir(path) if d.startswith("list_id=")} == {"list_id=1", "list_id=2"}
    files = [f for f in os.listdir(f"{path}/list_id=2") if f.startswith("part-")]
    texts = [open(f"{path}/list_id=2/{f}", encoding="utf-8", newline="").read() for f in files]
    assert texts == ["﻿title,price,location,time,status,category\r\n"]


def test_taxonomy_run_counts_parsed_objects_per_batch(spark, tmp_path):
    titles, batches = taxonomy_jobs.run_taxonomy(spark, data_dir("sf0.001"), str(tmp_path / "t"))
    assert batches.agg(F.sum("titles")).first()[0] == titles.count()
    assert batches.where("parsed <> used + discarded").count() == 0


def _card_html(i: int) -> str:
    return (f'<a data-gtm="search_article" href="/kr/buy-sell/{i}/"><div><div></div><div>'
            f'<div><span>title {i}</span><span>1,000원</span></div><div></div></div></div></a>')


@pytest.mark.parametrize("texts, expected", [
    (("\n body\n\ntext ", ["other text, long enough"], ""), "body text"),
    ((" ", ["short", "longer than ten", "the next one, too"], ""), "longer than ten"),
    (("", ["short", "0123456789"], "x" * 30), "0123456789"),
    (("", ["", " "], "x" * 21), "x" * 21),
    (("", [], "x" * 20), ""),
])
def test_description_choice(spark, texts, expected):
    df = spark.createDataFrame([texts], "b string, o array<string>, a string")
    assert df.select(pick_description("b", "o", "a")).first()[0] == expected


def test_seller_and_engagement_choice(spark):
    # Made-up nicknames: an emoji counts as two units, so 25 are one too many.
    links = [["", "프로필 보기", "🙂" * 25, " 🙂" + "a" * 47, "b"], ["a" * 49], ["a" * 50], []]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(links)], "i int, l array<string>")
    got = [r[0] for r in df.orderBy("i").select(pick_seller("l")).collect()]
    assert got == ["🙂" + "a" * 47, "a" * 49, "", ""]
    stats = spark.createDataFrame([(["조회 1", " 조회 1.2만", "채팅"],)], "s array<string>")
    row = stats.select(*[parse_engagement("s", w) for w in ("조회", "채팅", "관심")]).first()
    assert tuple(row) == ("12", "", "")


def test_merge_rewrites_only_the_buckets_of_its_urls(spark, tmp_path):
    cards = spark.range(300).select(
        F.concat(F.lit("u"), "id").alias("url"), F.lit(1).cast("long").alias("list_id"),
        F.col("id").cast("int").alias("pos"), F.lit("2027-01-01").cast("timestamp").alias("captured_at"),
        F.lit("t").alias("title"), F.lit("1").alias("price"), F.lit("").alias("badge"))
    table = str(tmp_path / "t")
    merge_cards(spark, cards, table)
    files = {name: set(os.listdir(f"{table}/listings/{name}")) for name in os.listdir(f"{table}/listings") if "bucket=" in name}
    merge_cards(spark, cards.where("pos = 5").withColumn("pos", F.lit(900)), table)
    assert [set(os.listdir(f"{table}/listings/{name}")) == old for name, old in files.items()].count(False) == 1
    rows = {r.url: r.sightings for r in listing_table(spark, table).collect()}
    assert len(rows) == 300 and rows["u5"] == 2 and rows["u6"] == 1


def test_history_is_the_same_however_cards_arrive(spark, tmp_path):
    # Made-up sightings: one item is seen every minute and changes now and then, others rarely.
    draw = random.Random(3)
    rows = [(f"u{min(draw.randint(0, 30), 6)}", i // 50, i % 50, datetime(2027, 1, 1) + timedelta(minutes=draw.randint(0, 3000)),
             "t", draw.choice(["1", "1", "1", "2", None]), draw.choice(["", "", "거래완료"])) for i in range(2500)]
    cards = spark.createDataFrame(rows, "url string, list_id long, pos int, captured_at timestamp, title string, price string, badge string")
    merge_cards(spark, cards, str(tmp_path / "once"))
    for part in (2, 0, 1, 1):
        merge_cards(spark, cards.where(f"pos % 3 = {part}"), str(tmp_path / "split"), buckets=5)
    once, split = (read_merged(spark, str(tmp_path / name), "history").collect() for name in ("once", "split"))
    assert sorted(map(str, once)) == sorted(map(str, split))
    seen = {}
    for url, list_id, pos, at, _, price, badge in rows:
        seen[url, at] = max(seen.get((url, at), (-1,)), (list_id, pos, price or "", badge or "판매중"))
    expected, last = [], None
    for (url, at), (*_, price, status) in sorted(seen.items()):
        if last and last[0] == url and last[3:5] == [price, status]:
            last[5] += 1
        else:
            if last and last[0] == url:
                last[2] = at
            last = [url, at, None, price, status, 1]
            expected.append(last)
    assert sorted(map(list, once)) == expected and len(expected) > 800
