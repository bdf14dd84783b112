"""Exact top-k search by inner product, over an impact-ordered index.

Vectors are turned into whole numbers. Within a block, the components are kept in
segments by the size of their impact, largest first, whatever their dimension. Large impacts are few, so their
segments are lists of postings (vector, dimension, impact); a segment that holds most components of some dimensions
is kept as a table of these. A search
adds up the scores segment by segment. What is still missing can't exceed the product
of the query's length and the length of a vector's remaining components, so after
each segment every score has an upper and a lower bound. The search stops once few
enough vectors can still be among the best k, and scores these exactly. Otherwise
it goes on to the last segment, where the bounds meet.

Queries and vectors meet in cells of a block of queries and a block of vectors, of bounded
size; each cell returns the best k of each query, from which the overall best are taken.

Results for odd rows: vectors that are NULL, have no id, or hold a NULL or non-finite component take
no part; vectors of different length don't meet; repeated rows are found each; ties go to the
smaller id; a query with fewer than k others gets them all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.sources.tables import read_table

FOUND = "query_id bigint, vec_id bigint, score bigint"
_ARROW_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; NULL if any is NULL or not finite."""
    values = vector.cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return F.when(fine, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


#: A segment with a smaller share of a block's components than this is kept as postings.
SPARSE = 0.05


class Postings:
    """The components of a segment, vector by vector; adding up scores takes as long as there are components."""

    def __init__(self, vectors: np.ndarray, inside: np.ndarray, kind: type):
        rows, self.dims = np.nonzero(inside)
        self.impacts = vectors[rows, self.dims].astype(kind)
        self.rows, self.starts = np.unique(rows, return_index=True)

    def add_to(self, scores: np.ndarray, queries: np.ndarray) -> None:
        scores[:, self.rows] += np.add.reduceat(queries[:, self.dims] * self.impacts, self.starts, axis=1)


class Table:
    """The components of a segment as a matrix of its dimensions."""

    def __init__(self, vectors: np.ndarray, inside: np.ndarray, kind: type):
        self.dims = np.flatnonzero(inside.any(axis=0))
        self.impacts = np.where(inside, vectors, 0)[:, self.dims].astype(kind).T

    def add_to(self, scores: np.ndarray, queries: np.ndarray) -> None:
        scores += queries[:, self.dims] @ self.impacts


class ImpactIndex:
    """A block of vectors, with segments of components by descending impact.

    Segment ``s`` has the components whose size needs ``s`` binary digits; ``rest``
    has the length of each vector's components in later segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest_query: int):
        self.ids, self.vectors = ids, vectors
        # Sums that fit a float's digits are exact, and floats multiply faster.
        most = float(np.abs(vectors).max(initial=0)) * largest_query * max(1, vectors.shape[1])
        self.kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        digits = np.frexp(np.abs(vectors).astype(np.float64))[1]
        self.segments: list[tuple[Postings | Table, np.ndarray]] = []
        for level in sorted(set(np.unique(digits).tolist()) - {0}, reverse=True):
            inside = digits == level
            segment = (Postings if inside.mean() < SPARSE else Table)(vectors, inside, self.kind)
            rest = np.where(digits < level, vectors, 0).astype(np.float64)
            self.segments.append((segment, np.sqrt((rest * rest).sum(axis=1))))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, enough: int) -> list[tuple[int, int, int]]:
        """(query id, vector id, score) of the best ``k`` of each query, and of those
        that tie with the last. A query's own vector takes no part."""
        found: list[tuple[int, int, int]] = []
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        own = query_ids[:, None] == self.ids[None, :]
        scores = np.zeros(own.shape, self.kind)
        active = np.arange(len(queries))
        segments = self.segments or [(None, np.zeros(len(self.ids)))]
        for last, (segment, rest) in enumerate(segments, 1 - len(segments)):
            if segment:
                segment.add_to(scores, queries[active].astype(self.kind))
            # A little more than the bound, for the rounding of lengths.
            missing = lengths[active, None] * rest[None, :] * 1.000001
            low = np.where(own, -np.inf, scores - missing)
            least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(active), -np.inf)
            possible = (scores + missing >= least[:, None]) & ~own
            done = (possible.sum(axis=1) <= enough) | (last == 0)
            for row in np.flatnonzero(done):
                found += self._exact(query_ids[active[row]], queries[active[row]], np.flatnonzero(possible[row]), k)
            active, scores, own = active[~done], scores[~done], own[~done]
            if not len(active):
                break
        return found

    def _exact(self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        scores = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return [(int(query_id), int(self.ids[rows[i]]), int(scores[i])) for i in order]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, id_: str = "vec_id", vector: str = "embedding",
          block_rows: int = 8192, query_rows: int = 8192, enough: int = 64) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest
    inner product: ``query_id``, ``rank`` from 1, the vector's id and ``score``.

    Blocks have about ``block_rows`` vectors and ``query_rows`` queries; ``enough`` is the
    number of possible members of the best k at which a search turns to exact scores."""
    def whole(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_).cast("long").alias("id"), quantised(F.col(vector)).alias("v")) \
            .where(F.col("id").isNotNull() & F.col("v").isNotNull())

    vectors, queries = whole(vectors), whole(queries)
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    n_query_blocks = max(1, math.ceil(queries.count() / query_rows))

    def cells(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.select("*", F.size("v").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    keys = ["dims", "block", "query_block"]
    left = cells(vectors, "block", n_blocks, "query_block", n_query_blocks).groupBy(*keys)
    right = cells(queries, "query_block", n_query_blocks, "block", n_blocks).groupBy(*keys)

    def search(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if indexed.num_rows and asked.num_rows:
            ids, block = _matrix(indexed)
            query_ids, wanted = _matrix(asked)
            index = ImpactIndex(ids, block, int(np.abs(wanted).max(initial=0)))
            for at in range(0, len(query_ids), 128):
                found += index.search(query_ids[at:at + 128], wanted[at:at + 128], k, enough)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [[], [], []],
                                    schema=_ARROW_FOUND)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = left.cogroup(right).applyInArrow(search, FOUND)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_), "score"))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["v"].combine_chunks()
    return rows["id"].to_numpy(), values.flatten().to_numpy().reshape(len(values), -1)


def query_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, by exact integer scores."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
