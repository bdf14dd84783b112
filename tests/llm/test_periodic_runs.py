"""Runs of repeated words against a search of all periods."""

from __future__ import annotations

import random
import re

import numpy as np

from gleaner.llm.periodic_runs import find_runs, runs_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Each maximal stretch of every period, kept under its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(24, 3 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def draws(seed: int, count: int):
    draw = random.Random(seed)
    for _ in range(count):
        words: list[str] = []
        while len(words) < draw.randint(1, 150):
            phrase = draw.choices("abcdefgh"[:draw.randint(1, 8)], k=draw.randint(1, 12))
            words += (phrase * 12)[:draw.randint(1, len(phrase) * 6)]
        yield words


def test_runs_of_random_words():
    several = 0
    for words in draws(3, 3000):
        found = runs_of(np.unique(words, return_inverse=True)[1])
        assert found == all_runs(words), words
        several += len(found) > 1
    assert several > 300


def test_odd_texts(table):
    texts = [None, "", " \n ", "a", "x " * 23, "x " * 24, "  " * 30, "é\x1c \x0b" * 25 + "end",
             "one two three\n" * 20_000, *(" ".join(words) for words in draws(4, 60))]
    docs = table([(i, t, t, 1) for i, t in enumerate(texts)], "i int, text string, other string, Runs int")
    found = find_runs(docs)
    assert found.columns == ["i", "other", "runs", "collapsed"]
    for row in found.collect():
        words = WORD.findall(row.other or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, 60_000, 3)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert list(map(tuple, row.runs)) == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_runs(docs.limit(0)).count() == 0
