"""Finds stretches of words that repeat over and over, and collapses them to one copy.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that holds
at least three periods and 24 words, and that neither neighbouring word extends.

The suffix automaton of a text has one state per set of word sequences that end at the same places, and
its suffix links form a tree. Words are appended in turn. Each one accesses the path from its
state to the root, as in a link-cut tree: the path falls into segments of states that last occurred
at the same place, and all of it is then recoloured to the new place. If the new place and the last one are no
farther apart than the longest sequence of the segment is long, that sequence touches
its own earlier copy: a square, which is extended to a run. As the tree is complete before the first
access, its preferred paths are kept as stacks of segments on its heavy chains, which
needs no rotations and leaves the number of segments at most n log n.

In a run of this length, every eight words in a row occur again. The automaton is built only for
stretches of a text where that holds; a run can't reach beyond them.

Texts are handled where they are read, one at a time, so nothing is shuffled and memory follows the longest
text. Results for odd rows: a NULL or empty text has no runs and collapses to an empty text; repeated
rows each get their own; input columns named like output columns are replaced; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: So many words in a row occur again within any run: one period is at most a third of it.
REPEATED = 8


def suffix_automaton(word_ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The longest sequence and the suffix link of each state, and the state of each prefix."""
    longest, link, after, prefixes = [0], [-1], [{}], []
    last = 0
    for word in word_ids:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        after.append({})
        state = last
        while state >= 0 and word not in after[state]:
            after[state][word] = new
            state = link[state]
        if state >= 0:
            old = after[state][word]
            if longest[old] == longest[state] + 1:
                link[new] = old
            else:
                copy = len(longest)
                longest.append(longest[state] + 1)
                link.append(link[old])
                after.append(after[old].copy())
                while state >= 0 and after[state].get(word) == old:
                    after[state][word] = copy
                    state = link[state]
                link[old] = link[new] = copy
        last = new
        prefixes.append(new)
    return longest, link, prefixes


def heavy_chains(longest: list[int], link: list[int]) -> list[int]:
    """For each state, the top of its chain: a chain goes on to the child with most states below."""
    order = np.argsort(longest, kind="stable").tolist()[1:]
    below, heavy, top = [1] * len(link), [0] * len(link), list(range(len(link)))
    for state in reversed(order):
        up = link[state]
        below[up] += below[state]
        if not heavy[up] or below[state] > below[heavy[up]]:
            heavy[up] = state
    for state in order:
        up = link[state]
        if up and heavy[up] == state:
            top[state] = top[up]
    return top


def squares(word_ids: list[int]) -> Iterator[tuple[int, int]]:
    """(place of the last word, period) of squares; each run has one at least of its smallest period."""
    longest, link, prefixes = suffix_automaton(word_ids)
    top = heavy_chains(longest, link)
    # Per chain, the (longest sequence, last place) of its segments, the root's side last.
    segments: dict[int, list[tuple[int, int]]] = {}
    for place, state in enumerate(prefixes):
        while state > 0:
            chain, reach = top[state], longest[state]
            stack = segments.setdefault(chain, [])
            while stack and stack[-1][0] <= reach:
                length, before = stack.pop()
                if place - before <= length:
                    yield place, place - before
            if stack and place - stack[-1][1] <= reach:
                yield place, place - stack[-1][1]
            stack.append((reach, place))
            state = link[chain]


def _equal_from(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries two arrays share at their beginning."""
    at, width = 0, 32
    while at < len(a):
        different = np.flatnonzero(a[at:at + width] != b[at:at + width])
        if len(different):
            return at + int(different[0])
        at, width = at + width, width * 2
    return len(a)


def runs_of(word_ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period."""
    found, n = [], len(word_ids)
    for first, end in repeated_stretches(word_ids):
        seen: dict[int, int] = {}
        for place, period in squares(word_ids[first:end].tolist()):
            place += first
            if place < seen.get(period, 0):
                continue
            stop = place + _equal_from(word_ids[place:], word_ids[place - period:n - period])
            backwards = word_ids[:place][::-1]
            start = place - period - _equal_from(backwards[:place - period], backwards[period:])
            seen[period] = stop
            if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.append((start, stop - start, period))
    return sorted(set(found), key=lambda run: (run[0], run[2]))


def repeated_stretches(word_ids: np.ndarray, passes: int = 3) -> list[tuple[int, int]]:
    """Bounds of the stretches in which each ``REPEATED`` words in a row occur again.

    Rows of words are compared by a 64-bit hash: equal ones are never missed. Each pass looks inside
    the stretches of the one before."""
    stretches = [(0, len(word_ids))]
    if len(word_ids) < LEAST_WORDS:
        return []
    mixed = (word_ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    rows = np.zeros(len(word_ids) - REPEATED + 1, np.uint64)
    for k in range(REPEATED):
        rows = rows * np.uint64(0xD1342543DE82EF95) + mixed[k:k + len(rows)]
    for _ in range(passes):
        inner = []
        for first, end in stretches:
            part = rows[first:end - REPEATED + 1]
            order = np.argsort(part)
            same = part[order[1:]] == part[order[:-1]]
            again = np.zeros(len(part) + 2, np.int8)
            again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
            edges = np.flatnonzero(np.diff(again)) + first
            inner += [(a, b + REPEATED - 1) for a, b in edges.reshape(-1, 2).tolist() if b - a > LEAST_WORDS - REPEATED]
        if inner == stretches:
            break
        stretches = inner
    return stretches


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``runs``, an array of (start, length, period) in words by start, then period, and ``collapsed``: the
    words that no run contains after its first period, joined by one space."""
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed", text.lower())]
    schema = docs.select(*kept).withColumns({
        "runs": F.lit(None).cast("array<struct<start:long,length:long,period:long>>"),
        "collapsed": F.lit(None).cast("string")}).schema
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.binary())
            found, collapsed = zip(*(collapse(whole.as_py() or b"") for whole in texts)) if len(texts) else ((), ())
            rows = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rows, pa.list_(run)), pa.array(collapsed, pa.string())], schema.names)

    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(find, schema)


def collapse(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text in UTF-8, and the words outside their repeats. Bytes are split at ASCII white space alone."""
    words, numbers = text.split(), {}
    runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words)
