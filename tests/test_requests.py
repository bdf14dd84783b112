"""Search requests found through the index against a trial of every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gleaner.operators.requests import match_counts, matching_cards, request_index


def test_made_up_requests_against_every_card(spark):
    draw = random.Random(12)
    words = ["ab", "abc", "B", "x", "아이폰", "15", "é😀", "a-b", "폰"]
    bounds = [None, 0, -5, 1, 7, 8, 63, 64, 65, 1000, 1 << 40]
    requests = [(i, draw.choice([None, "", " \t", *[" ".join(draw.choices(words, k=draw.randint(1, 3))) for _ in range(5)]]),
                 draw.choice(bounds), draw.choice(bounds)) for i in range(300)]
    prices = [None, "", "나눔", "0원", "1", "7원", "8", "64", "63원", "65", "1,000원", str(1 << 40)]
    cards = [(f"u{draw.randint(0, 60)}" if draw.random() < 0.9 else draw.choice([None, ""]),
              draw.choice([None, "", "".join(draw.choices(words + [" "], k=draw.randint(1, 6)))]), draw.choice(prices), i)
             for i in range(500)]
    expected = []
    for spec_id, keyword, low, high in requests:
        for url, title, price, i in cards:
            digits = (price or "").replace(",", "").replace("원", "")
            won = int(digits) if digits.isdigit() else None
            tokens = (keyword or "").lower().split()
            if url and all(title and t in title.lower() for t in tokens) and (not low or won is not None and won >= low) \
                    and (not high or won is not None and won <= high):
                expected.append((spec_id, i, url))
    specs = spark.createDataFrame(requests, "spec_id long, keyword string, min_price long, max_price long")
    rows = spark.createDataFrame(cards, "url string, title string, price string, i int")
    found = matching_cards(rows, request_index(specs)).collect()
    assert sorted((r.spec_id, r.i, r.url) for r in found) == sorted(expected) and len(expected) > 1000
    counts = {r.spec_id: r.matches for r in match_counts(specs, rows).collect()}
    assert counts == {s: len({u for spec, _, u in expected if spec == s}) for s, *_ in requests}


def test_a_request_is_tried_on_few_cards(spark):
    titles = [f"item {i} {chr(0xAC00 + i)}{chr(0xB000 + i)}" for i in range(1000)]
    specs = spark.createDataFrame([(i, titles[i].split()[2], None, None) for i in range(1000)],
                                  "spec_id long, keyword string, min_price long, max_price long")
    index = request_index(specs)
    assert index.count() == 1000 and index.groupBy("key").count().agg(F.max("count")).first()[0] == 1
