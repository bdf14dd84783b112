"""Predicted categories: what they follow from, and how often they are right."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gleaner.operators.details import latest_successful_detail
from gleaner.plans.categories import learn_categories, predict_missing, query_predict_missing_category
from gleaner.sources.tables import read_cards, read_details

SCHEMA = "list_id long, pos int, title string, category string"


def test_titles_with_a_pattern_are_told_apart(spark):
    # Made-up titles: the category follows from one word.
    draw, words = random.Random(2), {"phone": "A", "desk": "B", "novel": "C"}
    rows = [(1, i, f"{draw.choice(['old', 'NEW', 'my'])} {w}  {draw.randint(0, 400)}", draw.choice([words[w], words[w], None]))
            for i, w in enumerate(draw.choices(list(words), k=3000))]
    cards = spark.createDataFrame([*rows, (2, 0, None, ""), (2, 1, " ", None), (2, 2, None, "A")], SCHEMA)
    model = learn_categories(cards)
    assert model.accuracy > 0.95 and model.commonest < 0.5
    found = {(r.list_id, r.pos): r for r in predict_missing(cards, model).collect()}
    assert set(found) == {(r[0], r[1]) for r in rows if r[3] is None} | {(2, 0), (2, 1)}
    assert found[2, 0].predicted_category is None and found[2, 1].score is None
    right = [words[title.split()[1]] == found[1, pos].predicted_category for _, pos, title, category in rows if category is None]
    assert sum(right) > 0.97 * len(right) and all(0 <= r.score <= 1 for r in found.values() if r.score is not None)


def test_nothing_to_learn_from(spark):
    cards = spark.createDataFrame([(1, 0, "a", None), (1, 1, None, "A")], SCHEMA)
    assert [tuple(r) for r in predict_missing(cards, learn_categories(cards)).collect()] == [(1, 0, None, None)]
    one = cards.unionByName(spark.createDataFrame([(1, 2, "b", "B")], SCHEMA))
    assert [r.predicted_category for r in predict_missing(one, learn_categories(one)).collect()] == ["B"]


def test_stored_cards_against_item_pages(spark, sf01):
    cards = read_cards(spark, sf01, ["title", "category", "url"])
    found = query_predict_missing_category(spark, sf01)
    assert found.count() == cards.where("coalesce(trim(category), '') = ''").count()
    details = latest_successful_detail(read_details(spark, sf01)).where("category <> ''").select("url", F.col("category").alias("true"))
    judged = found.where("predicted_category is not null").join(cards, ["list_id", "pos"]).join(details, "url")
    commonest = cards.where("category <> ''").groupBy("category").count().orderBy(F.desc("count")).first().category
    right, usual, n = judged.agg(F.count_if(F.col("predicted_category") == F.col("true")),
                                 F.count_if(F.col("true") == commonest), F.count("*")).first()
    assert n >= 1000 and right >= 0.75 * usual, (right, usual, n)
