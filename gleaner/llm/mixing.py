"""Mixes sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often: the source's
target size over its size. The documents of a source are lined up by size, the
expected copies are summed up along the line from a random offset, and a document is
taken once for each whole number that its stretch crosses. So each document is
taken as often as expected, rounded up or down, and long and short ones get their
share, which keeps the source close to its target.

The line is cut into ranges over all tasks. A document's place in it is its place
in its range plus the counts of the ranges before, one number per range and source;
so a source with a third of all rows is spread like any other.

Results for odd rows: a NULL source is a source of its own; documents of size 0 or
NULL text have size 0; repeated rows are sampled each; input columns named like
output columns are replaced. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.session import stage
from gleaner.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
#: Expected copies are summed up in whole numbers of this unit, so that the sums are exact.
UNIT_BITS = 24


def word_count(text: str) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Divides ``total`` by weight; what a source can't take beyond ``most`` times
    its size goes to the others by weight, until no source is above."""
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), total
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * level >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * level
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
            open_.remove(i)
    return targets


def mix_sources(docs: DataFrame, size: str, source: str = "source", order: Sequence[str] = (),
                weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: float = MOST_COPIES, seed: int = 0, starts: int = 32,
                max_sources: int = 100_000) -> DataFrame:
    """Adds ``source_size``, ``target`` (of the document's source, in units of the
    column ``size``) and ``copies``, how often the mix takes the document.

    The sources, by code point and NULL last, have the ``weights`` in turn and share
    ``total_share`` times the size of all documents. ``order`` names columns that
    tell documents of equal size apart, so that reruns agree. One row per source
    reaches the driver; more than ``max_sources`` raise ValueError."""
    spark = docs.sparkSession
    sums = (docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("size"))
            .orderBy(F.col("source").asc_nulls_last()).limit(max_sources + 1).collect())
    if len(sums) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    sizes = [r["size"] or 0 for r in sums]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                        total_share * sum(sizes), most_copies)
    plan = spark.createDataFrame(
        [(r["source"], i, n, float(t), round(t / n * (1 << UNIT_BITS)) if n else 0)
         for i, (r, n, t) in enumerate(zip(sums, sizes, targets, strict=True))],
        "_source string, _rank int, source_size long, target double, _step long")

    made = ("source_size", "target", "copies")
    lined = (docs.drop(*made)
             .join(F.broadcast(plan), F.col(source).cast("string").eqNullSafe(F.col("_source"))).drop("_source")
             .repartitionByRange("_rank", size, *order).sortWithinPartitions("_rank", size, *order)
             .withColumn("_at", F.monotonically_increasing_id()))
    lined = stage(lined, "mixing").withColumn("_range", F.shiftright("_at", 33))
    ranges = lined.groupBy("_range", "_rank").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_rank").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", "_rank",
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # As many rows as there are ranges and sources together.
    placed = lined.join(F.broadcast(ranges), ["_range", "_rank"])
    before = F.col("_step") * (F.col("_at") + F.col("_shift"))

    def copies(start: Column) -> Column:
        return (F.shiftright(start + before + F.col("_step"), UNIT_BITS) - F.shiftright(start + before, UNIT_BITS))

    def drawn(k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "_rank"), F.lit(1 << UNIT_BITS))

    # A few long documents can tip the balance, so the best of several random starts is used.
    tried = placed.groupBy("_rank", "target").agg(*(F.sum(copies(drawn(k)) * F.col(size)).alias(f"_{k}")
                                                    for k in range(starts)))
    best = tried.select("_rank", F.array_min(F.array(*(
        F.struct(F.abs(F.col(f"_{k}") - F.col("target")), drawn(k).alias("start")) for k in range(starts)))).start
        .alias("_start"))
    return (placed.join(F.broadcast(best), "_rank").withColumn("copies", copies(F.col("_start")))
            .drop("_range", "_rank", "_at", "_shift", "_step", "_start"))


def query_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size in words, its source's size and target, and how many
    words of it the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(stage(docs, "sizes"), "size", order=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
