"""Packs documents into sequences of equal length by concatenating and cutting.

All documents form one stream of token ids, each followed by an end id. A first
pass tokenizes every document once, notes where in its partition's stream it
starts, and stores the ids. The partitions' totals, summed up in order, give each
partition its place in the whole stream. A second pass cuts the stream into windows
of fixed length: a document's pieces follow from its own place alone, so nothing
is shuffled and a long document or a large source burdens no single task with more
than its rows. Only the last sequence can be shorter.

Results for odd rows: a NULL or empty text has the end id alone; repeated rows are
packed each; columns other than the text are carried along, except those named like
output columns, which are replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tokens import default_vocabulary, encoder
from gleaner.session import stage
from gleaner.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1

PIECES = (("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()),
          ("offset", pa.int64()))
#: Texts are tokenized and handed on in groups of about so many characters.
GROUP_CHARS = 1_000_000


def tokenized(docs: DataFrame, text: str, vocabulary: str, end_id: int) -> DataFrame:
    """Replaces ``text`` by ``_ids``, and adds ``_part`` and ``_place``: the
    partition, and the ids before the document in it."""
    rest = [c for c in docs.columns if c.lower() != text.lower()]
    schema = docs.select(*rest).withColumns({
        "_ids": F.lit(b""), "_n": F.lit(0).cast("long"), "_part": F.lit(0), "_place": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = encoder(vocabulary)
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for group in in_groups(batch, text):
                ids = [np.array([*encode(t.as_py() or ""), end_id], kind) for t in group.column(text)]
                places = list(accumulate(map(len, ids), initial=place))
                place = places.pop()
                yield pa.RecordBatch.from_arrays(
                    [*(group.column(c) for c in rest), pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array(map(len, ids), pa.int64()), pa.array([part] * len(ids), pa.int32()),
                     pa.array(places, pa.int64())], [*rest, "_ids", "_n", "_part", "_place"])

    return docs.select(*rest, text).mapInArrow(run, schema)


def in_groups(batch: pa.RecordBatch, text: str, chars: int = GROUP_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``chars`` bytes of text each, or one row."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes) // chars
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def pack(docs: DataFrame, text: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
         vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its other columns, ``doc_tokens`` (its ids,
    the end id included), ``start`` (its ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence."""
    vocabulary = vocabulary or default_vocabulary()
    made = ("start", "length", "ids", "sequence_id", "offset", "doc_tokens", "_ids", "_n", "_part", "_place", "_pieces")
    rest = [c for c in docs.columns if c.lower() not in (text.lower(), *made)]
    stored = stage(tokenized(docs.select(*rest, text), text, vocabulary, end_id), "packing")
    # One total per partition: as small as the list of tasks.
    totals = stored.groupBy("_part").agg(F.sum("_n").alias("n")).collect()
    before, offsets = 0, {}
    for part, n in sorted(map(tuple, totals)):
        offsets[part], before = before, before + n
    shared = docs.sparkSession.sparkContext.broadcast(offsets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in in_groups(batch, "_ids"):
                pieces = [windows(np.frombuffer(ids.as_py(), f"u{len(ids.as_py()) // n.as_py()}"),
                                  shared.value[part.as_py()] + place.as_py(), sequence_tokens)
                          for ids, n, part, place in zip(*map(group.column, ("_ids", "_n", "_part", "_place")), strict=True)]
                owners = group.select([*rest, "_n"]).take(np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]))
                made = pa.RecordBatch.from_pylist([p for own in pieces for p in own], pa.schema(PIECES))
                yield pa.RecordBatch.from_arrays([*owners.columns, *made.columns], [*rest, "doc_tokens", *made.schema.names])

    schema = stored.select(*rest, F.col("_n").alias("doc_tokens"), *(
        F.lit(None).cast("binary" if name == "ids" else "long").alias(name) for name, _ in PIECES)).schema
    return stored.mapInArrow(cut, schema)


def windows(ids: np.ndarray, place: int, size: int) -> list[dict]:
    """The pieces of a document whose first id is number ``place`` of the stream."""
    cuts = [0, *range(size - place % size, len(ids), size), len(ids)]
    return [{"start": a, "length": b - a, "ids": ids[a:b].astype("<u4").tobytes(),
             "sequence_id": (place + a) // size, "offset": (place + a) % size} for a, b in zip(cuts, cuts[1:])]


def query_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a
    checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
