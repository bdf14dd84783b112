"""Matches search requests with cards through an index, instead of trying each request on each card.

A request with a keyword is listed under one pair of neighbouring characters of a keyword token, the one that
fewest requests share. A title that holds the token holds the pair, so the pairs of a title lead to all requests
that can match it. A request without such a pair is listed under the price bands it covers,
and each card falls in one band. Whatever is found is then checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.listing import parse_price
from gleaner.operators.cards import has_url, keyword_tokens

#: Price band of cards without a price; the others are numbered by binary digits.
UNPRICED = -1


def character_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters of a text; [] for NULL."""
    places = F.sequence(F.lit(1), F.greatest(F.coalesce(F.length(text), F.lit(0)) - 1, F.lit(1)))
    pairs = F.transform(places, lambda i: F.substring(F.coalesce(text, F.lit("")), i, F.lit(2)))
    return F.array_distinct(F.filter(pairs, lambda p: F.length(p) == 2))


def price_band(price: Column) -> Column:
    return F.when(price.isNull(), F.lit(UNPRICED)).otherwise(F.length(F.bin(price)))


def request_index(requests: DataFrame) -> DataFrame:
    """(key, spec_id, tokens, lowest, highest): where each request is listed, and what it asks for.
    A bound that is NULL or 0 is none."""
    asked = requests.select(
        "spec_id", keyword_tokens("keyword").alias("tokens"),
        F.when(F.col("min_price") != 0, F.col("min_price")).alias("lowest"),
        F.when(F.col("max_price") != 0, F.col("max_price")).alias("highest"))
    asked = asked.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    pairs = asked.select("spec_id", F.explode(F.array_distinct(F.flatten(F.transform("tokens", character_pairs)))).alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("requests"))
    rarest = (pairs.join(shared, "pair").groupBy("spec_id").agg(F.min(F.struct("requests", "pair")).alias("r"))
              .select("spec_id", F.concat(F.lit("t"), "r.pair").alias("pair")))
    bounded = F.col("lowest").isNotNull() | F.col("highest").isNotNull()
    first = F.when(bounded, price_band(F.greatest(F.coalesce("lowest", F.lit(0)), F.lit(0)))).otherwise(F.lit(UNPRICED))
    last = F.when(F.col("highest") < 0, first).when(F.col("highest").isNotNull(), price_band(F.col("highest"))).otherwise(F.lit(64))
    bands = F.when(last >= first, F.transform(F.sequence(first, F.greatest(first, last)), lambda b: F.concat(F.lit("p"), b)))
    listed = asked.join(rarest, "spec_id", "left")
    return listed.select(F.explode(F.when(F.col("pair").isNotNull(), F.array("pair")).otherwise(bands)).alias("key"),
                         "spec_id", "tokens", "lowest", "highest")


def matching_cards(cards: DataFrame, index: DataFrame) -> DataFrame:
    """The cards with URL, once for each request that they match, with its ``spec_id``. ``cards`` may be a stream."""
    wanted = (cards.where(has_url(cards))
              .withColumns({"_title": F.lower("title"), "_price": parse_price("price")}))
    keys = F.concat(F.transform(character_pairs(F.col("_title")), lambda p: F.concat(F.lit("t"), p)),
                    F.array(F.concat(F.lit("p"), price_band(F.col("_price")))))
    found = wanted.withColumn("key", F.explode(keys)).join(index, "key")
    fits = (F.forall("tokens", lambda token: F.coalesce(F.contains(F.col("_title"), token), F.lit(False)))
            & F.coalesce(F.col("_price") >= F.col("lowest"), F.col("lowest").isNull())
            & F.coalesce(F.col("_price") <= F.col("highest"), F.col("highest").isNull()))
    return found.where(fits).select("spec_id", *cards.columns)


def match_counts(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Per request, the number of distinct item URLs with a matching card."""
    # Copies of a card, and an item's equal cards, are looked up once.
    distinct = cards.where(has_url(cards)).select("url", "title", "price").distinct()
    counts = (matching_cards(distinct, request_index(requests)).select("spec_id", "url").distinct()
              .groupBy("spec_id").agg(F.count("*").alias("matches")))
    return (requests.select("spec_id").join(counts, "spec_id", "left")
            .select("spec_id", F.coalesce("matches", F.lit(0).cast("long")).alias("matches")))
