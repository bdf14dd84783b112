"""Formatting of conversations against a plain reading of the source."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.llm.chat_format import Grammar, Template, format_conversations, read_back
from gleaner.sources.tables import read_table

GRAMMAR = Grammar(Template())
# Made-up texts that try to imitate marks, escapes and halves of them.
BITS = [*Template().controls, "\\", "<", "[", "/", "]", ">", "s>", "INST]", " ", "\n", "a", "é", "<\\s>", "[\\\\INST]"]
TEXT = st.lists(st.sampled_from(BITS), max_size=8).map("".join)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool"]) | TEXT, TEXT), max_size=5))
def test_any_turns_are_read_back(turns):
    pieces = [GRAMMAR.render(role, text) for role, text in turns]
    read = GRAMMAR.parse("".join(p for p, _, _ in pieces))
    assert [(role, text) for role, text, _, _ in read] == turns
    for (piece, start, end), (_, text) in zip(pieces, turns):
        assert GRAMMAR.unescape(piece[start:end]) == text
        assert not GRAMMAR.control.search(piece[start:end])


def test_plain_texts_stay_as_they_are():
    assert GRAMMAR.render("user", "C:\\temp [x] <b>")[0] == "[INST] C:\\temp [x] <b> [/INST]"
    assert GRAMMAR.parse("[INST] a</s>") is None and GRAMMAR.parse("[INST] a") is None and GRAMMAR.parse("x") is None


def expected(rows) -> set[tuple]:
    """The same figures straight from the source rows."""
    of = defaultdict(list)
    for conv, turn, role, text in rows:
        of[conv].append((turn is None, turn or 0, GRAMMAR.render(role or "", text or "")[0], role or "", text or ""))
    out = set()
    for conv, turns in of.items():
        turns.sort()
        said = "".join(t[4] for t in turns if t[3] == "assistant")
        whole = "".join(f"{t[3]}\n{t[4]}\n" for t in turns)
        out.add((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                 hashlib.sha256(said.encode()).hexdigest(), sum(len(t[2]) for t in turns)))
    return out


def test_stored_conversations(spark, sf01):
    turns = read_table(spark, sf01, "conversations").select("conv_id", "turn", "role", "text")
    found = read_back(format_conversations(turns)).collect()
    assert set(map(tuple, found)) == expected(turns.collect()) and len(found) > 50


def test_odd_rows(table):
    # Made-up turns: missing values, repeated rows and a very long text.
    rows = [(1, 0, None, "x"), (1, 1, "assistant", None), (1, None, "user", "late"), (1, 2, "user", "b"), (1, 2, "user", "a"),
            (1, 2, "user", "a"), (None, 0, "assistant", "</s>" * 3), (2, 0, "assistant", "long <s> " * 100_000)]
    turns = table([(*r, 5, "y") for r in rows], "conv_id long, turn int, role string, text string, formatted int, extra string")
    formatted = format_conversations(turns)
    assert formatted.columns == ["conv_id", "turn", "extra", "formatted", "loss_start", "loss_end"]
    assert set(map(tuple, read_back(formatted).collect())) == expected(rows)
    assert read_back(format_conversations(turns.limit(0))).count() == 0
