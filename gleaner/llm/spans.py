"""Marked places in a text: arrays of (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def spans_array(found: list[list[tuple[str, int, int]]]) -> pa.Array:
    """One list of spans per text as an Arrow array."""
    rows = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found]
    return pa.array(rows, ARROW_SPANS)


def in_order(spans: list[tuple[str, int, int]], kinds: Sequence[str]) -> list[tuple[str, int, int]]:
    """By start, then by the order in which ``kinds`` lists them."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")


def fingerprint(spans: Column) -> Column:
    """SHA-256 of the joined spans, in lower-case hexadecimal."""
    return F.sha2(joined(spans), 256)
