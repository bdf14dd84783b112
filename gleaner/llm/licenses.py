"""Finds licence notices with a generalised suffix automaton of licence texts.

The automaton holds every run of words of all templates. Reading a document, it
gives at each word the length of the longest template run that ends there (the
matching statistics). Names of licences are recognised as they end; long runs of
one template are chained, in order and over small gaps, into the span of a notice
that may have been edited. Words outside the templates reset the automaton. Documents are handled where they are read.

Results for odd rows: a NULL or empty text has no words and no notices; an input
column named like the output column is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from importlib.resources import files
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.caching import Cached
from gleaner.sources.tables import read_table

# Names that stand for a licence wherever they occur.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# Short notices that stand for a licence, then whole licence texts.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *((label, (files("gleaner.llm") / "license_texts" / f"{name}.txt").read_text(encoding="utf-8")) for label, name in (
        ("mit", "mit"), ("apache", "apache"), ("gpl", "gpl-2"), ("gpl", "gpl-3"), ("lgpl", "lgpl-2.1"), ("lgpl", "lgpl-3"),
        ("bsd", "bsd"), ("isc", "isc"), ("mpl", "mpl"), ("cc0", "cc0"), ("unlicense", "unlicense"))),
)

# Wording that licences share with contracts, terms of use and notices of any kind.
COMMON_CLAUSES = (
    "is provided as is and as available without warranty of any kind either express or implied statutory or otherwise",
    "provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and non infringement",
    "without warranties or conditions of any kind either express or implied including without limitation any warranties or "
    "conditions of title noninfringement merchantability or fitness for a particular purpose",
    "any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for "
    "a particular purpose are disclaimed",
    "in no event shall we our affiliates or suppliers be liable to you or any third party for any direct indirect incidental "
    "special exemplary punitive or consequential damages including but not limited to procurement of substitute goods or "
    "services loss of use data or profits or business interruption however caused and on any theory of liability whether in "
    "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this service "
    "even if advised of the possibility of such damage",
    "to the maximum extent permitted by applicable law", "unless required by applicable law or agreed to in writing",
    "under no circumstances and under no legal theory whether in tort including negligence contract or otherwise",
    "the entire risk as to the quality and performance is with you", "all rights reserved", "the terms and conditions of this agreement",
)

# Lower-cases A-Z and turns all other ASCII characters than letters and digits into spaces.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def license_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


@dataclass
class State:
    """A set of word runs that end at the same places of the templates.

    ``length``: of the longest run; ``link``: the state of the longest shorter
    ending; ``places``: template -> where in it the run first ends;
    ``phrases``: (phrase, length) of the phrases that end each run."""
    length: int
    link: int = -1
    step: dict[bytes, int] = field(default_factory=dict)
    places: dict[int, int] = field(default_factory=dict)
    phrases: list[int] = field(default_factory=list)


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.states = [State(0)]
        for number, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].places.setdefault(number, place)
        # A run ends wherever a longer run does that it ends.
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            shorter = self.states[state.link]
            for number, place in state.places.items():
                shorter.places[number] = min(place, shorter.places.get(number, place))

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        known = states[last].step.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        at = last
        while at != -1 and word not in states[at].step:
            states[at].step[word] = new
            at = states[at].link
        if at != -1:
            target = states[at].step[word]
            fits = states[target].length == states[at].length + 1
            states[new].link = target if fits else self._split(at, target, word)
        return new

    def _split(self, at: int, target: int, word: bytes) -> int:
        """Separates from ``target`` the runs that follow from ``at``."""
        states, old = self.states, self.states[target]
        copy = len(states)
        states.append(State(states[at].length + 1, old.link, dict(old.step), dict(old.places)))
        old.link = copy
        while at != -1 and states[at].step.get(word) == target:
            states[at].step[word] = copy
            at = states[at].link
        return copy

    def statistics(self, words: Sequence[bytes]):
        """(position, state, length of the longest known run that ends there), where there is one."""
        states, known = self.states, self.states[0].step
        before, at, length = -2, 0, 0
        for i in [i for i, w in enumerate(words) if w in known]:
            word = words[i]
            if i != before + 1:
                at = length = 0
            while word not in states[at].step:
                at = states[at].link
                length = states[at].length
            at = states[at].step[word]
            length += 1
            before = i
            yield i, at, length


class LicenseScanner:
    """Finds phrases and edited notices in word lists."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES, min_run: int = 5, max_gap: int = 12,
                 min_share: float = 0.5, min_words: int = 20, long_quote: int = 60):
        self.min_run, self.max_gap, self.min_share, self.min_words = min_run, max_gap, min_share, min_words
        self.long_quote = long_quote
        self.common = SuffixAutomaton([license_words(text.encode()) for text in COMMON_CLAUSES])
        self.labels = [label for label, _ in (*phrases, *templates)]
        self.sequences = [license_words(text.encode()) for _, text in (*phrases, *templates)]
        self.automaton = SuffixAutomaton(self.sequences)
        self.n_phrases = len(phrases)
        states = self.automaton.states
        for number in range(self.n_phrases):
            at = 0
            for word in self.sequences[number]:
                at = states[at].step[word]
            states[at].phrases.append(number)
        for state in sorted(states[1:], key=lambda s: s.length):
            state.phrases = state.phrases + states[state.link].phrases

    def scan(self, words: Sequence[bytes]) -> list[dict]:
        """Notices as label, first word, end word (exclusive), share of the
        template that is covered, and whether it is a phrase."""
        found, runs, last = [], [], None
        for i, at, length in self.automaton.statistics(words):
            state = self.automaton.states[at]
            for number in state.phrases:
                size = len(self.sequences[number])
                if size <= length:
                    found.append({"label": self.labels[number], "start": i + 1 - size, "end": i + 1,
                                  "share": 1.0, "phrase": True})
            if last and (i, length) != (last[0] + 1, last[2] + 1) and last[2] >= self.min_run:
                runs.append(last)
            last = i, state, length
        if last and last[2] >= self.min_run:
            runs.append(last)
        return found + (self._chains(runs, self._own_words(words)) if runs else [])

    def _own_words(self, words: Sequence[bytes]) -> list[int]:
        """For each place, how many words before it lie outside common clauses (at least four words in a row)."""
        own = [1] * len(words)
        for i, _, length in self.common.statistics(words):
            if length >= 4:
                own[i + 1 - length:i + 1] = [0] * length
        return list(accumulate(own, initial=0))

    def _chains(self, runs: list[tuple[int, State, int]], own: list[int]) -> list[dict]:
        """Joins runs of a template that follow each other in text and template.

        Words of common clauses don't make a notice, unless the quote is long."""
        open_chains: dict[int, list[int]] = {}
        done = []
        for i, state, length in runs:
            for number, place in state.places.items():
                if number < self.n_phrases:
                    continue
                # start and end in the text, end in the template, words covered, those outside common clauses
                chain = open_chains.get(number)
                if chain and i + 1 - length - chain[1] <= self.max_gap and place > chain[2]:
                    more = min(length, place - chain[2], i + 1 - chain[1])
                    chain[3] += more
                    chain[4] += own[i + 1] - own[i + 1 - more]
                    chain[1:3] = i + 1, place
                else:
                    if chain:
                        done.append((number, chain))
                    open_chains[number] = [i + 1 - length, i + 1, place, length, own[i + 1] - own[i + 1 - length]]
        sizes = [len(words) for words in self.sequences]
        return self._clearest([(c[3], min(1.0, c[3] / sizes[n]), self.labels[n], c[0], c[1])
                               for n, c in [*done, *open_chains.items()]
                               if c[4] >= min(self.min_words, self.min_share * sizes[n]) or c[3] >= self.long_quote])

    @staticmethod
    def _clearest(chains: list[tuple[int, float, str, int, int]]) -> list[dict]:
        """Of chains that overlap, those that cover most words, one per label.

        Licences share clauses: one that covers as many words as another is kept beside it."""
        groups, end = [], -1
        for chain in sorted(chains, key=lambda c: c[3]):
            if chain[3] >= end:
                groups.append([])
            groups[-1].append(chain)
            end = max(end, chain[4])
        notices = []
        for group in groups:
            kept = []
            for c in sorted(group, reverse=True):
                if not any(c[3] < k[4] and k[3] < c[4] and (k[0] > c[0] or k[2] == c[2]) for k in kept):
                    kept.append(c)
            notices += [{"label": c[2], "start": c[3], "end": c[4], "share": c[1], "phrase": False} for c in kept]
        return notices


@Cached
def _scanner(phrases, templates, min_run, max_gap, min_share, min_words) -> LicenseScanner:
    return LicenseScanner(phrases, templates, min_run, max_gap, min_share, min_words)


NOTICES = "struct<n_words:bigint,notices:array<struct<label:string,start:int,end:int,share:double,phrase:boolean>>>"
_ARROW_NOTICES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                     ("share", pa.float64()), ("phrase", pa.bool_())]))


def find_licenses(docs: DataFrame, text: str = "text", output: str = "licenses", phrases=PHRASES,
                  templates=TEMPLATES, min_run: int = 5, max_gap: int = 12, min_share: float = 0.5,
                  min_words: int = 20) -> DataFrame:
    """Adds the struct column ``output``: the number of words, and the notices
    with label, first word, end word, covered share of the template and whether
    they are a phrase.

    Runs of at least ``min_run`` words count towards a notice; up to ``max_gap``
    other words may stand between two; together they must cover ``min_share`` of
    the template or ``min_words`` words of it, those of clauses that any contract may have not counted."""
    @F.arrow_udf(NOTICES)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(phrases, templates, min_run, max_gap, min_share, min_words)
        counts, notices = [], []
        for value in texts.cast(pa.large_binary()):
            words = license_words(value.as_py() or b"")
            counts.append(len(words))
            notices.append(scanner.scan(words))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(notices, _ARROW_NOTICES)],
                                          ["n_words", "notices"])

    return docs.withColumn(output, scan(F.col(text)))


def query_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences it names or quotes, and where it names them."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    notices = F.col("licenses.notices")
    phrases = F.filter(notices, lambda n: n.phrase)

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n.label))), ",")

    return found.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda n: n.start)).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda n: n.start)).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(notices).alias("labels"),
        F.coalesce(F.array_max(F.transform(notices, lambda n: n.share)), F.lit(0.0)).alias("score"))
