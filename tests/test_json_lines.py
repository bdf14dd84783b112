"""Objects in model answers against Python's own JSON parser."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from gleaner.functions.jsonlines import TAXONOMY_KEYS, json_objects
from gleaner.sources.seeds import read_seed_urls

# Made-up pieces of answers, valid and broken.
VALUES = ['"a"', '"\\u00e9 \\n\\"x\\""', '""', "null", "true", "1", "1.50", "-0.0", "1e5", "12345678901234567890123", "NaN", "Infinity",
          "-Infinity", "[1, 2.0]", "01", "1.", "'a'", "nan", "abc", '"tab\tinside"', '"open', "", "-", "+1"]
KEYS = [f'"{k}"' for k in TAXONOMY_KEYS] + ['"other"', "brand"]


def expected(text: str) -> list[tuple]:
    found = []
    for line in text.split("\n"):
        start = line.find("{")
        try:
            # Numbers keep their text, and lists have no spaces.
            o = json.loads(line[start:line.index("}") + 1], parse_int=str, parse_float=str, parse_constant=str)
        except ValueError:
            continue
        found.append(tuple({True: "true"}.get(v) if isinstance(v, bool) else "[1,2.0]" if isinstance(v, list) else v
                           for v in (o.get(k) for k in TAXONOMY_KEYS)))
    return found


def test_objects_equal_those_of_pythons_parser(spark):
    draw, answers = random.Random(7), []
    for _ in range(1500):
        lines = []
        for _ in range(draw.randint(0, 3)):
            fields = [f"{draw.choice(KEYS[:5] * 4 + KEYS)}:{draw.choice([' ', ''])}{draw.choice(VALUES[:14] * 3 + VALUES)}"
                      for _ in range(draw.randint(0, 5))]
            lines.append(f"{draw.choice(['', '1. '])}{{{draw.choice([', ', ',']).join(fields)}{draw.choice([''] * 9 + [','])}}} # note")
        answers.append("\n".join(lines))
    rows = spark.createDataFrame(list(enumerate(answers)), "i int, answer string")
    found = {r.i: [tuple(o) for o in r.o] for r in rows.select("i", json_objects(F.col("answer")).alias("o")).collect()}
    for i, answer in enumerate(answers):
        assert found[i] == expected(answer), answer
    assert sum(map(len, found.values())) > 500


def test_a_seed_file_without_url_fails_whatever_is_read(spark):
    lines = spark.createDataFrame([(1, 1, "# x"), (2, 1, "https://a.b/c")], "file_id long, line_no int, line string")
    for read in (lambda df: df.count(), lambda df: df.collect(), lambda df: df.select("line_no").collect()):
        try:
            read(read_seed_urls(lines))
        except Exception as error:
            assert "seed file without URL: 1" in str(error)
        else:
            raise AssertionError("no error")
    assert read_seed_urls(lines.where("file_id = 2")).count() == 1
