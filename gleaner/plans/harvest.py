"""Listings from seeded list pages whose layout the caller describes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.html import parse
from gleaner.functions.urls import absolutize_item_url
from gleaner.functions.xpath import Page, compile_path
from gleaner.operators.cards import MULTI_LAYOUT, first_by, project_layout
from gleaner.operators.extract import page_reader, rows_of
from gleaner.session import run_folder, spread, stage
from gleaner.sources.csv import run_stamp, write_csv
from gleaner.sources.seeds import read_seed_urls
from gleaner.sources.tables import read_table


@dataclass(frozen=True)
class PageLayout:
    """XPaths to the cards of a list page and, from a card, to its texts.

    If all texts named in ``fallback`` are empty, they are read again by its paths, from ``fallback_base``."""

    card: str = "//a[@data-gtm='search_article']"
    fields: dict[str, str] = field(default_factory=lambda: {
        "title": "./div/div[2]/div[1]/span[1]",
        "price": "./div/div[2]/div[1]/span[2]",
        "neighborhood": "./div/div[2]/div[2]/span/span",
        "time_text": ".//time",
        "description": ".//span[@data-category-id]",
    })
    fallback_base: str = "./div/div[2]"
    fallback: dict[str, str] = field(default_factory=lambda: {
        "title": ".//div[1]/div[1]", "price": ".//div[1]/div[2]", "neighborhood": ".//div[2]/div[1]"})


def card_reader(layout: PageLayout):
    """A function of a column of pages that gives each page's cards: ``href`` and the layout's texts."""
    card, base = compile_path(layout.card), compile_path(layout.fallback_base)
    fields = {name: compile_path(path) for name, path in layout.fields.items()}
    fallback = {name: compile_path(path) for name, path in layout.fallback.items()}
    names = ["href", *dict.fromkeys([*fields, *fallback])]

    def cards_of(html: str) -> list[dict]:
        root = parse(html)
        page, cards = root and Page(root), []
        for node in page.find([root], card) if page else []:
            texts = {name: page.text([node], path) for name, path in fields.items()}
            if fallback and not any(texts.get(name) for name in fallback):
                inner = page.find([node], base)
                texts.update({name: page.text(inner, path) for name, path in fallback.items()})
            cards.append({"href": node.attrs.get("href"), **texts})
        return cards

    return page_reader(lambda html: [{name: card.get(name) for name in names} for card in cards_of(html)],
                       "array<struct<" + ",".join(f"`{name}`:string" for name in names) + ">>")


def harvest(seeds: DataFrame, captures: DataFrame, layout: PageLayout = PageLayout(),
            run_time: Column | None = None) -> DataFrame:
    """One row per item of the captured pages of seeded lists, in the eight columns of the multi-list export, with
    ``seed`` (file and line) and ``place`` to put them in order.

    All captures of a list that have HTML are read. An item belongs to the seed that comes first, and there to
    the first page and card. Only seeded pages are parsed, where they are read."""
    first_lines = seeds.groupBy(F.col("url").alias("list_url")).agg(F.min(F.struct("file_id", "line_no")).alias("seed"))
    pages = captures.where(F.col("html").isNotNull()).join(first_lines.select("list_url"), "list_url", "left_semi")
    page = F.struct("batch_no", "fetched_at", "capture_id").alias("page")
    parsed = stage(spread(pages, "capture_id").select("list_url", page, card_reader(layout)("html").alias("cards")), "harvest")
    cards = rows_of(parsed.select("list_url", "page", F.posexplode_outer("cards").alias("pos", "card")))
    cards = (cards.join(first_lines, "list_url")
             .select(absolutize_item_url("card.href").alias("url"), "seed", F.struct("page", "pos").alias("place"),
                     F.col("list_url").alias("source_list_url"), "card.*")
             .where(F.col("url").isNotNull()))
    items = first_by(cards.drop("href"), ["url"], ["seed", "place"]).withColumnRenamed("url", "item_url")
    time = run_time if run_time is not None else F.current_timestamp()
    stamp = F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    return project_layout(items.withColumn("scraped_at_utc", stamp), MULTI_LAYOUT, keys=("seed", "place"))


def query_harvest_by_custom_paths(spark: SparkSession, root: str, layout: PageLayout = PageLayout()) -> DataFrame:
    """Harvest the seeded lists by the paths of ``layout``, write the rows as a CSV and return them."""
    folder = run_folder(spark, "harvest")
    seeds = read_seed_urls(read_table(spark, root, "start_urls"))
    harvest(seeds, read_table(spark, root, "list_captures"), layout).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    write_csv(rows, f"{folder}/{run_stamp()}.csv", MULTI_LAYOUT, order=[F.col("seed"), F.col("place")])
    return rows.select(*MULTI_LAYOUT)
