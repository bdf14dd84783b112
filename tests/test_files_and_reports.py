"""File sinks and sources, approximate reports, seed files and the upsert
table, against exact answers computed in the test."""

from __future__ import annotations

import csv
import io
import json
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import Row

from helpers import data_dir, duck
from gleaner.operators.upsert import listing_table, merge_cards
from gleaner.plans import reports
from gleaner.sources.seeds import read_seed_urls
from gleaner.sources.tables import read_cards


def _bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def test_approx_price_quantiles_within_one_percent(spark):
    root = data_dir("sf0.01")
    got = {r.category: r for r in reports.query_approx_price_quantiles(spark, root).collect()}
    con = duck(root)
    exact = con.sql(reports._LISTINGS + "SELECT category, list(price_won ORDER BY price_won) p "
                    "FROM x WHERE price_won IS NOT NULL GROUP BY category").fetchall()
    assert len(exact) == len(got)
    for category, prices in exact:
        r = got[category]
        n = len(prices)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert value in prices[lo - 1:hi], (category, q)


def test_approx_distinct_items_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.day: r for r in reports.query_approx_distinct_items_per_day(spark, root).collect()}
    exact = duck(root).sql(
        "WITH c AS (SELECT DISTINCT ON (list_id, pos) * FROM listing_cards) "
        "SELECT CAST(timezone('UTC', captured_at) AS DATE) d, count(*) cards, "
        "count(DISTINCT NULLIF(url, '')) items FROM c GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for day, cards, items in exact:
        assert got[day].cards == cards
        assert abs(got[day].items - items) <= 0.05 * items


def test_seed_file_without_url_fails(spark):
    # Made-up seed lines: one file has only comments and blanks.
    lines = spark.createDataFrame(
        [Row(file_id=1, line_no=1, line="# list"), Row(file_id=1, line_no=2, line="  "),
         Row(file_id=2, line_no=1, line=" https://market.example/kr/buy-sell/?search=a\r")],
        "file_id long, line_no int, line string")
    with pytest.raises(Exception, match="seed file without URL"):
        read_seed_urls(lines).collect()
    ok = read_seed_urls(lines.where("file_id = 2")).collect()
    assert [r.url for r in ok] == ["https://market.example/kr/buy-sell/?search=a"]


def test_upsert_is_idempotent_and_order_free(spark):
    root = data_dir("sf0.01")
    cards = read_cards(spark, root, ["url", "captured_at", "title", "price", "badge"], dedup=False)
    once = f"{tempfile.mkdtemp(prefix='gleaner-upsert-')}/t"
    merge_cards(spark, cards, once)
    merge_cards(spark, cards, once)
    split = f"{tempfile.mkdtemp(prefix='gleaner-upsert-')}/t"
    merge_cards(spark, cards.where("list_id % 2 = 1"), split)
    merge_cards(spark, cards.where("list_id % 2 = 0"), split)
    merge_cards(spark, cards.where("list_id % 3 = 0"), split)
    a, b = listing_table(spark, once), listing_table(spark, split)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_classify_with_an_encoder_only_encodes_misses(spark):
    from gleaner.operators.classify import classify_titles, hashing_encoder, label_centroids
    base = hashing_encoder(64)

    def encoder(texts):
        # Titles a keyword rule labels must never reach the model.
        assert not texts.str.contains("아이폰|샤넬").any()
        return base(texts)

    titles = spark.createDataFrame(
        [(1, "아이폰 15 프로"), (2, "원목 책상"), (3, None), (4, "샤넬 가방"), (5, "  ")],
        "vec_id long, title string")
    seeds = spark.read.parquet(f"{data_dir('sf0.01')}/label_examples.parquet")
    # Seed vectors made by the same encoder, so that scores are comparable.
    seed_rows = seeds.select("label", "label_order", "title").collect()
    vecs = base(__import__("pandas").Series([r.title for r in seed_rows]))
    seeds = spark.createDataFrame(
        [(r.label, r.label_order, r.title, [float(x) for x in v]) for r, v in zip(seed_rows, vecs)],
        "label string, label_order int, title string, embedding array<float>")
    out = {r.vec_id: r for r in classify_titles(titles, label_centroids(seeds),
                                                encoder=encoder).collect()}
    assert out[1].predicted_type == "SKU형" and out[1].similarity_score == 1.0
    assert out[4].predicted_type == "브랜드형"
    assert out[3].predicted_type == "불확실" and out[3].similarity_score is None
    assert out[5].predicted_type == "불확실" and out[5].similarity_score is None
    assert out[2].similarity_score is not None


def test_seed_lines_from_text_files(spark, tmp_path):
    from gleaner.sources.seeds import seed_lines_from_files
    # Made-up seed file with the usual hazards: comments, blanks, CRLF, an
    # ideographic space and a URL twice in a row.
    (tmp_path / "seeds.txt").write_bytes(
        "# lists\r\n\r\n https://market.example/kr/buy-sell/?search=a\r\n"
        "　https://market.example/kr/buy-sell/?search=b\n"
        "https://market.example/kr/buy-sell/?search=b\n#https://x\n".encode("utf-8"))
    rows = read_seed_urls(seed_lines_from_files(spark, str(tmp_path / "seeds.txt"))).collect()
    assert [(r.line_no, r.url) for r in sorted(rows, key=lambda r: r.line_no)] == [
        (3, "https://market.example/kr/buy-sell/?search=a"),
        (4, "https://market.example/kr/buy-sell/?search=b"),
        (5, "https://market.example/kr/buy-sell/?search=b")]
