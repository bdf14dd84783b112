"""Formats conversations for training, so that they can be read back exactly.

A template marks where each turn begins and ends. Its grammar is small: a text is a row of
turns, and a turn is an opening mark, a text without any control string, and the closing mark.
Each turn is rendered and read again by a parser of that grammar. If the parser
fails or finds another turn than the source has, the control strings in the turn's text are
escaped and it is tried again, until both are equal. An escape puts a backslash behind the first
character of a control string; strings that have some already get one more, so
reading takes away just one.

Turns are formatted where they are read, without a shuffle, so a conversation of
any length is spread over all tasks. ``read_back`` puts them in order again. A hash of a whole
conversation can only be made from front to back; there, one task goes through a
conversation, turn by turn, and keeps nothing but the hashes.

Results for odd rows: a NULL text or role counts as empty; turns without number come last; turns that
share a number, repeated rows among them, all count, in the order of their formatted text; rows without
conversation id form one conversation; input columns named like output columns are replaced; an empty
table gives an empty table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The marks before and after the text of each role, and how other roles are named.

    ``controls`` must have one string of every mark that isn't white space alone."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>\n", "\n<</SYS>>\n"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")})
    named: tuple[str, str, str] = ("<|role|>", "<|text|>", "</s>")
    controls: tuple[str, ...] = ("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>", "<|role|>", "<|text|>")
    trained: str = "assistant"


class Grammar:
    """Renders and parses the turns of a template."""

    def __init__(self, template: Template):
        self.template = template
        self.control = re.compile("|".join(map(re.escape, template.controls)))
        gaps = [(re.escape(c[0]), re.escape(c[1:])) for c in template.controls]
        self.whole = re.compile("|".join(rf"(?<={a})\\*(?={b})" for a, b in gaps))
        self.escaped = re.compile("|".join(rf"(?<={a})\\+(?={b})" for a, b in gaps))

    def escape(self, text: str) -> str:
        return self.whole.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][1:], text) if "\\" in text else text

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """The formatted turn, and where in it the text lies."""
        for name, said in ((role, text), (self.escape(role), self.escape(text))):
            before, after = self.template.marks.get(role) or (
                self.template.named[0] + name + self.template.named[1], self.template.named[2])
            start, end = len(before), len(before) + len(said)
            if self.parse(before + said + after) == [(role, text, start, end)]:
                return before + said + after, start, end
        raise ValueError(f"the marks of this template can't hold a turn of {role!r}")

    def parse(self, formatted: str) -> list[tuple[str, str, int, int]] | None:
        """(role, text, start, end of the text as it stands) of each turn; None outside the grammar."""
        turns, at = [], 0
        opening, middle, closing = self.template.named
        while at < len(formatted):
            if formatted.startswith(opening, at):
                named = self._until(formatted, at + len(opening), middle)
                if named is None:
                    return None
                role, start, end = self.unescape(formatted[at + len(opening):named]), named + len(middle), closing
            else:
                role = next((r for r, (before, _) in self.template.marks.items() if formatted.startswith(before, at)), None)
                if role is None:
                    return None
                start, end = at + len(self.template.marks[role][0]), self.template.marks[role][1]
            stop = self._until(formatted, start, end)
            if stop is None:
                return None
            turns.append((role, self.unescape(formatted[start:stop]), start, stop))
            at = stop + len(end)
        return turns

    def _until(self, formatted: str, start: int, mark: str) -> int | None:
        """Where ``mark`` begins, if it has the next control string."""
        found = self.control.search(formatted, start)
        at = found and found.start() - self.control.search(mark).start()
        return at if found and at >= start and formatted.startswith(mark, at) else None


def format_conversations(turns: DataFrame, role: str = "role", text: str = "text",
                         template: Template = Template()) -> DataFrame:
    """Replaces ``role`` and ``text`` by ``formatted``, and adds ``loss_start`` and ``loss_end``:
    the code points of it that a model is trained on, or NULL.

    The formatted turns of a conversation, in order and joined by nothing, are its text."""
    kind = "struct<formatted:string,loss_start:int,loss_end:int>"
    arrow = pa.struct([("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())])

    @F.arrow_udf(kind)
    def render(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        grammar = Grammar(template)
        for roles, texts in batches:
            rows = []
            for name, said in zip(roles.to_pylist(), texts, strict=True):
                formatted, start, end = grammar.render(name or "", said.as_py() or "")
                trained = name == template.trained
                rows.append({"formatted": formatted, "loss_start": start if trained else None,
                             "loss_end": end if trained else None})
            yield pa.array(rows, arrow)

    made = ("formatted", "loss_start", "loss_end", "_turn")
    rest = [c for c in turns.columns if c.lower() not in (role.lower(), text.lower(), *made)]
    return turns.select(*rest, render(F.col(role), F.col(text)).alias("_turn")).select(*rest, "_turn.*")


def read_back(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn",
              template: Template = Template()) -> DataFrame:
    """Per conversation of ``format_conversations``, what a reader of its text finds: ``n_turns``,
    ``turns_sha256`` (over role, newline, text, newline of each turn), ``loss_chars`` and
    ``loss_sha256`` (of all trained text, escapes removed) and ``formatted_chars``."""
    rows = (formatted.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                             "formatted", "loss_start", "loss_end")
            .repartition("conversation")
            .sortWithinPartitions("conversation", F.col("turn").asc_nulls_last(), "formatted"))
    rows = rows.drop("turn")
    digests = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string",
               "formatted_chars": "long"}
    schema = rows.select("conversation", *(F.lit(None).cast(kind).alias(name) for name, kind in digests.items())).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, now, reader = Grammar(template), None, None
        for batch in batches:
            done = []
            for conversation, piece, start, end in zip(*batch.columns, strict=True):
                if reader is None or conversation != now:
                    done += [] if reader is None else [reader.result(now)]
                    now, reader = conversation, Reader(grammar)
                reader.add(piece.as_py(), start.as_py(), end.as_py())
            yield _batch(done, batch)
        if reader is not None:
            yield _batch([reader.result(now)], batch)

    def _batch(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [like.schema.field(0).type, *(pa.string() if k == "string" else pa.int64() for k in digests.values())]
        columns = zip(*done) if done else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conversation", *digests])

    return rows.mapInArrow(read, schema).withColumnRenamed("conversation", conversation)


class Reader:
    """Reads the formatted turns of one conversation, and keeps hashes and counts alone."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        for role, text, _, _ in self.grammar.parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if loss_start is not None:
            trained = self.grammar.unescape(formatted[loss_start:loss_end])
            self.loss.update(trained.encode())
            self.loss_chars += len(trained)
        self.chars += len(formatted)

    def result(self, conversation: pa.Scalar) -> tuple:
        return (conversation.as_py(), self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)
