"""Paths given by callers, and the harvest job that uses them."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gleaner.functions.html import parse
from gleaner.functions.xpath import Page, compile_path
from gleaner.plans.harvest import PageLayout, card_reader, harvest, query_harvest_by_custom_paths


def made_up_page(draw: random.Random, depth: int = 0) -> str:
    tag = draw.choice(["div", "span", "b"])
    attribute = draw.choice(["", "", " k='x'", " k='xy'", " j=''"])
    inner = "".join(made_up_page(draw, depth + 1) for _ in range(draw.randint(0, 3))) if depth < 5 else ""
    return f"<{tag}{attribute}>{inner}</{tag}>"


def test_paths_find_what_a_plain_xml_library_finds():
    draw, several = random.Random(4), 0
    for _ in range(150):
        text = "<section>" + "".join(made_up_page(draw) for _ in range(4)) + "</section>"
        page, tree = Page(parse(text)), ET.fromstring(text)
        root = page.root.child_elements("section") or page.find([page.root], compile_path("//section"))
        places = {id(e): i for i, e in enumerate(tree.iter())}
        order = {id(e): i for i, e in enumerate([root[0], *root[0].elements()])}
        for _ in range(30):
            path = "." + "".join(draw.choice(["/", "//"]) + draw.choice(["div", "span", "b"])
                                 + draw.choice(["", "", "[1]", "[2]"]) + draw.choice(["", "", "[@k]", "[@k='x']"])
                                 for _ in range(draw.randint(1, 3)))
            found = [order[id(n)] for n in page.find(root, compile_path(path))]
            assert found == sorted({places[id(e)] for e in tree.findall(path)}), (text, path)
            several += len(found) > 1
    assert several > 500


def test_other_paths():
    page = Page(parse("<p k='ab'>1</p><div><p k='b'>2</p><p>3</p><p k='b c'>4</p></div>"))
    texts = {path: [n.text_content() for n in page.find([page.root], compile_path(path))] for path in (
        "//p", "//p[contains(@k, 'b')]", "//div/*", "//p[@k][2]", '//p[@k="ab"]', "//p[0]", "//div/p[ 3 ]")}
    assert texts == {"//p": ["1", "2", "3", "4"], "//p[contains(@k, 'b')]": ["1", "2", "4"], "//div/*": ["2", "3", "4"],
                     "//p[@k][2]": ["4"], '//p[@k="ab"]': ["1"], "//p[0]": [], "//div/p[ 3 ]": ["4"]}
    for path in ("//p[last()]", "//p/text()", "a[", "//", "a//", "p[@k=b]", "p | a"):
        with pytest.raises(ValueError):
            compile_path(path)


def test_items_belong_to_the_first_seed_and_card(spark):
    # Made-up seeds and pages.
    def card(href, title):
        return f"<li data-x='card' {href}><h3>{title}</h3></li>"

    layout = PageLayout(card="//li[@data-x='card']", fields={"title": "h3", "price": "./i"}, fallback_base=".",
                        fallback={"title": ".//b", "price": ".//u"})
    seeds = spark.createDataFrame([(1, 1, "L2"), (1, 2, "L1"), (2, 1, "L2"), (2, 2, "nothing")], "file_id long, line_no int, url string")
    at = datetime(2027, 1, 1)
    captures = spark.createDataFrame([
        (1, "L1", 0, at, card("href='/a'", "a1") + card("href='/b'", "b1") + card("", "no link") + card("href=' '", "blank"), None),
        (2, "L2", 1, at, card("href='/a'", "a2 late"), None),
        (3, "L2", 0, at, card("href='/a'", "a2") + "<li data-x='card' href='/c'><b> c2 </b><u>7원</u></li>", "partial"),
        (4, "L2", 0, at, None, "timeout"), (5, "L3", 0, at, card("href='/d'", "not seeded"), None)],
        "capture_id long, list_url string, batch_no int, fetched_at timestamp, html string, error string")
    rows = harvest(seeds, captures, layout, F.lit("2027-01-05 09:00:00").cast("timestamp")).orderBy("seed", "place").collect()
    assert [(r.source_list_url, r.item_url.rsplit("/", 1)[1], r.title, r.price, r.description) for r in rows] == [
        ("L2", "a", "a2", "", ""), ("L2", "c", "c2", "7원", ""), ("L1", "b", "b1", "", "")]
    assert {r.scraped_at_utc for r in rows} == {"2027-01-05T09:00:00+00:00"}


def test_stored_captures(spark, sf01):
    rows = query_harvest_by_custom_paths(spark, sf01)
    found = rows.collect()
    assert len(found) > 100 and len({r.item_url for r in found}) == len(found)
    assert sum(bool(r.description) for r in found) > 50 and len({r.scraped_at_utc for r in found}) == 1


def test_harvested_pages_go_to_python_a_few_at_a_time(spark):
    pages = spark.createDataFrame([("<a></a>",)], "html string")
    plan = pages.select(card_reader(PageLayout())("html"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
