"""Quality rules: plain text statistics and likeness to trusted text.

Likeness is a log-likelihood ratio. Single words and word pairs are hashed into
buckets; the buckets' frequencies in trusted documents and in all documents give
two multinomials; a document's score is the mean log ratio of its buckets. Text
like the trusted scores about 0 or more, and text that the corpus holds but the
trusted documents don't scores below. Every document is judged by the same
fixed threshold.

All work is done by SQL functions on arrays within a row, and one aggregate that
combines the buckets' counts before its shuffle, so neither long documents nor common
words concentrate rows.

Results for odd rows: a NULL or empty text has no words and fails; a text of one
word has no pairs; input columns named like output columns are replaced. Without any
trusted document, all scores are 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.sources.tables import read_table

#: Frequencies are kept in so many buckets, a power of two.
BUCKETS = 1 << 14
#: Added to observed and expected counts, so that rare words say little.
PRIOR_COUNT = 30.0
#: Documents with a lower score are rejected.
LEAST_SCORE = -0.08
#: So many trusted documents, chosen by a hash of their ids, stand for all.
MAX_TRUSTED = 20_000

_SPACE = " \t\n\x0b\x0c\r"
_WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The runs of characters other than white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def followed(items: Column, others: Column, by: int) -> Column:
    """One hash of each item with the one of ``others`` that stands ``by`` places later."""
    n = F.greatest(F.least(F.size(items), F.size(others) - by), F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(others, F.lit(1 + by), n),
                      lambda a, b: F.xxhash64(a, b))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window of three that the text holds twice or more,
    given the hashes of all windows in order."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeats(items: Column) -> Column:
        # Equal windows lie side by side after sorting. Beyond either end, F.get gives NULL.
        same = F.filter(items, lambda x, k: (x.w == F.get(items, k - 1).w) | (x.w == F.get(items, k + 1).w))
        return F.sort_array(F.transform(same, lambda x: x.i))

    def covered(starts: Column) -> Column:
        # Each window adds its three words, less those that the one before has.
        return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                           lambda a, s: F.struct(s.alias("last"), (a.n + F.least(s - a.last, F.lit(3))).alias("n")),
                           lambda a: a.n)

    # Few texts repeat a window, so the others are spared the sort.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")) \
        .otherwise(_let(_let(placed, repeats), covered))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of each whole text, and the hashes of
    its words and word pairs as ``_hashes`` and ``_pairs``."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(_WORD))
    return docs.withColumns({
        "_words": words(F.col(text)),
        "n_symbols": (F.length(value) - F.length(F.regexp_replace(value, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).withColumn("_pairs", followed(F.col("_hashes"), F.col("_hashes"), 1)) \
        .withColumn("_windows", followed(F.col("_pairs"), F.col("_hashes"), 2)) \
        .withColumn("n_repeat_words", repeated_words(F.col("_windows"))).drop("_words", "_windows")


def log_ratios(docs: DataFrame, trusted: DataFrame, id_: str = "doc_id", text: str = "text", n: int = BUCKETS,
               prior: float = PRIOR_COUNT, max_trusted: int = MAX_TRUSTED) -> list[float]:
    """Per bucket, the log of its frequency in trusted documents over that in all.

    ``trusted`` holds ids; of more than ``max_trusted``, those with the smallest hash
    are used. All documents count towards the corpus."""
    sample = (trusted.select(F.col(id_).alias("_trusted")).where(F.col("_trusted").isNotNull()).distinct()
              .orderBy(F.xxhash64("_trusted"), "_trusted").limit(max_trusted))
    hashed = (docs.select(F.col(id_).alias("_id"), F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("_h"))
              .withColumn("_h", F.concat("_h", followed(F.col("_h"), F.col("_h"), 1))))
    # An inner explode would add a filter on the list's size, for which it is computed again.
    counts = (hashed.join(F.broadcast(sample), F.col("_id") == F.col("_trusted"), "left")
              .select(F.col("_trusted").isNotNull().alias("t"), F.explode_outer("_h").alias("h")).where("h IS NOT NULL")
              .select("t", F.col("h").bitwiseAND(n - 1).cast("int").alias("b"))
              .groupBy("b").agg(F.count("*").alias("all"), F.count_if("t").alias("trusted")))
    rows = counts.collect()  # at most one per bucket
    share = sum(r.trusted for r in rows) / max(1, sum(r["all"] for r in rows))
    ratios = [0.0] * n
    for row in rows:
        ratios[row.b] = math.log((row.trusted + prior) / (row["all"] * share + prior))
    return ratios


def judge_quality(docs: DataFrame, trusted: DataFrame, id_: str = "doc_id", text: str = "text",
                  least_score: float = LEAST_SCORE) -> DataFrame:
    """Adds the text statistics, ``base_failed`` (under 50 words, or more than half
    of them in repeated passages), ``score`` and ``kept``.

    ``trusted`` holds the ids of documents known to be good."""
    ratios = F.split(F.lit(",".join(map(repr, log_ratios(docs, trusted, id_, text)))), ",").cast("array<double>")

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0),
                           lambda sum_, h: sum_ + F.get(ratios, h.bitwiseAND(BUCKETS - 1).cast("int")))

    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
    scored = text_statistics(docs, text).withColumn(
        "score", (total("_hashes") + total("_pairs")) / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
    # A generated row keeps later filters from computing all this again for each column they use.
    whole = scored.select(*(c for c in docs.columns if c.lower() not in made), F.inline(F.array(F.struct(*made))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return whole.withColumns({"base_failed": failed, "kept": ~failed & (F.col("score") >= least_score)})


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The documents labelled as good and harmless."""
    labels = read_table(spark, folder, "labels")
    return labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def query_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text statistics and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, trusted_ids(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
