"""Title classification: keyword rules first, then the nearest label centroid.

Titles never leave their partitions: the label centroids (one row per label,
a bounded table) are attached to every row as one array value computed by a
scalar subquery, and cosines are evaluated with array functions inside
whole-stage code generation. Only rows that no rule labels need a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.text import _col, is_blank, normalize_title
from gleaner.session import spread

# Keyword rules in priority order: voucher-like goods, model-numbered goods,
# brand goods. A rule matches when the normalised title contains a keyword.
KEYWORD_RULES = (
    ("금액형", ("상품권", "기프티콘", "문화상품권", "백화점")),
    ("SKU형", ("아이폰", "갤럭시", "맥북", "아이패드", "rtx", "그래픽카드", "플레이스테이션", "ps5")),
    ("브랜드형", ("구찌", "샤넬", "루이비통", "나이키", "리바이스", "프라다", "발렌시아가")),
)
RULE_SCORE = 1.0
# Label of titles whose best cosine is below the threshold ("uncertain").
UNCERTAIN = "불확실"
DEFAULT_THRESHOLD = 0.4
# Upper bound on the number of labels shipped to every task.
MAX_LABELS = 10000


def classify_by_rules(normalized: Column | str, rules=KEYWORD_RULES) -> Column:
    """Label of the first rule whose keyword occurs in the normalised title,
    or NULL."""
    t = _col(normalized)
    expr = None
    for label, words in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(t, F.lit(w))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def label_centroids(examples: DataFrame) -> DataFrame:
    """Element-wise mean (as doubles) of each label's seed embeddings, not
    normalised first: (label, label_order, n_seeds, centroid)."""
    exploded = examples.select("label", "label_order",
                               F.posexplode("embedding").alias("i", "v"))
    dims = exploded.groupBy("label", "label_order", "i").agg(
        F.avg(F.col("v").cast("double")).alias("v"))
    vecs = dims.groupBy("label", "label_order").agg(
        F.array_sort(F.collect_list(F.struct("i", "v"))).alias("_iv"))
    counts = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_seeds"))
    return (vecs.join(counts, "label")
            .select("label", "label_order", "n_seeds",
                    F.transform("_iv", lambda s: s["v"]).alias("centroid")))


def _norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two equal-length double arrays; NULL for a zero or NULL vector."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    den = _norm(a) * _norm(b)
    return F.when(den > 0, dot / den)


def score_centroids(vectors: DataFrame, centroids: DataFrame,
                    embedding: str = "embedding") -> DataFrame:
    """One row per input row and label: the cosine ``score``. The labels reach
    every task as one bounded array, so the title side is never shuffled."""
    e = F.col(embedding).cast("array<double>")
    with_c = spread(vectors, vectors.columns[0]).withColumn("_e", e).withColumn(
        "_cents", centroid_array(centroids))
    return (with_c.select("*", F.explode("_cents").alias("_c"))
            .select(*vectors.columns, F.col("_c.label").alias("label"),
                    cosine(F.col("_e"), F.col("_c.centroid")).alias("score")))


def centroid_array(centroids: DataFrame) -> Column:
    """All centroids as one array value (a scalar subquery computed once),
    guarded against an unbounded label table. Attach it as a column before
    using it in array functions, which cannot hold a subquery."""
    arr = centroids.select(F.collect_list(
        F.struct("label", "label_order", "centroid"))).scalar()
    return F.when(F.size(arr) > MAX_LABELS,
                  F.raise_error(F.lit(f"more than {MAX_LABELS} labels"))).otherwise(arr)


def nearest(embedding: Column, cents: Column) -> Column:
    """struct(s = best cosine, o = -label_order, l = label) of the most similar
    centroid, ties to the lowest label_order; NULL for a NULL or zero vector."""
    e = embedding.cast("array<double>")
    norm_e = _norm(e)

    def score(c):
        dot = F.aggregate(F.zip_with(e, c["centroid"], lambda x, y: x * y), F.lit(0.0),
                          lambda acc, x: acc + x)
        den = norm_e * _norm(c["centroid"])
        return F.struct(F.when(den > 0, dot / den).alias("s"), (-c["label_order"]).alias("o"),
                        c["label"].alias("l"))

    return F.array_max(F.filter(F.transform(cents, score), lambda x: x["s"].isNotNull()))


def _label_of(best: Column, threshold: float) -> Column:
    return F.when(best["s"].isNull() | (best["s"] < threshold), F.lit(UNCERTAIN)).otherwise(best["l"])


def best_label(vectors: DataFrame, centroids: DataFrame, threshold: float = DEFAULT_THRESHOLD,
               embedding: str = "embedding") -> DataFrame:
    """Adds ``predicted_type`` and ``similarity_score``: the most similar label
    (ties to the lowest label_order), or ``UNCERTAIN`` below ``threshold``
    with the score kept. A NULL or zero vector gives ``UNCERTAIN`` and NULL."""
    out = (spread(vectors, vectors.columns[0]).withColumn("_cents", centroid_array(centroids))
           .withColumn("_best", nearest(F.col(embedding), F.col("_cents"))))
    return (out.withColumn("predicted_type", _label_of(F.col("_best"), threshold))
            .withColumn("similarity_score", F.col("_best.s"))
            .drop("_best", "_cents"))


def classify_titles(titles: DataFrame, centroids: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    title: str = "title", embedding: str = "embedding",
                    encoder: Callable[[pd.Series], np.ndarray] | None = None) -> DataFrame:
    """Rules on the normalised title (score 1.0), else the nearest centroid.

    Adds ``predicted_type``, ``similarity_score`` and ``rule_hit``. Blank
    titles and NULL or zero vectors give ``UNCERTAIN`` with a NULL score.

    With an embedding column, all of it is one projection: a conditional only
    evaluates the branch it takes, so cosines are computed only for titles no
    rule labels. Without one, the misses are split off and only they are sent
    through the ``encoder`` (a Python UDF would otherwise run for every row),
    then the parts are unioned."""
    df = spread(titles, titles.columns[0]).withColumn(
        "_rule", classify_by_rules(normalize_title(title)))
    blank = is_blank(title)
    hit = F.col("_rule").isNotNull()
    if embedding in titles.columns:
        best = F.when(~hit & ~blank, nearest(F.col(embedding), F.col("_cents")))
        out = df.withColumn("_cents", centroid_array(centroids)).withColumn("_best", best)
        label = F.when(hit, F.col("_rule")).when(blank, F.lit(UNCERTAIN)).otherwise(
            _label_of(F.col("_best"), threshold))
        score = F.when(hit, F.lit(RULE_SCORE)).when(blank, F.lit(None).cast("double")).otherwise(
            F.col("_best.s"))
        return (out.withColumn("predicted_type", label)
                .withColumn("similarity_score", score.cast("double"))
                .withColumn("rule_hit", hit).drop("_rule", "_best", "_cents"))
    if encoder is None:
        raise ValueError("titles without embeddings need an encoder")
    hits = (df.where(hit).withColumn("predicted_type", F.col("_rule"))
            .withColumn("similarity_score", F.lit(RULE_SCORE)))
    misses = df.where(~hit)
    scored = best_label(embed_titles(misses.where(~blank), encoder, title=title, out=embedding),
                        centroids, threshold, embedding)
    blanks = (misses.where(blank).withColumn("predicted_type", F.lit(UNCERTAIN))
              .withColumn("similarity_score", F.lit(None).cast("double")))
    out = hits.unionByName(scored, allowMissingColumns=True).unionByName(
        blanks, allowMissingColumns=True)
    return out.withColumn("rule_hit", F.col("_rule").isNotNull()).drop("_rule")


# --- encoders ---------------------------------------------------------------

def hashing_encoder(dim: int = 64) -> Callable[[pd.Series], np.ndarray]:
    """A deterministic encoder without a model: character bigrams of the
    normalised title hashed into ``dim`` buckets, L2-normalised. Useful as a
    stand-in where no sentence model is available; swap in a real model by
    passing any callable of the same shape."""
    import zlib

    def encode(texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for row, text in enumerate(texts.fillna("")):
            padded = f" {text} "
            for k in range(len(padded) - 1):
                h = zlib.crc32(padded[k:k + 2].encode("utf-8"))
                out[row, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(out[row])
            if n > 0:
                out[row] /= n
        return out

    return encode


def embed_titles(df: DataFrame, encoder: Callable[[pd.Series], np.ndarray] | None = None,
                 title: str = "title", out: str = "embedding",
                 encoder_factory: Callable[[], Callable[[pd.Series], np.ndarray]] | None = None,
                 ) -> DataFrame:
    """Encode normalised titles into float vectors.

    ``encoder`` maps a batch of texts to a 2-D array. For a model that is
    expensive to load or cannot be pickled, pass ``encoder_factory`` instead:
    it is called once per task, on the executor. Runs as an iterator pandas
    UDF over Arrow batches."""
    if (encoder is None) == (encoder_factory is None):
        raise ValueError("pass exactly one of encoder and encoder_factory")

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder if encoder is not None else encoder_factory()
        for texts in batches:
            vecs = encode(texts)
            yield pd.Series([v.astype(np.float32) for v in vecs], index=texts.index)

    return df.withColumn(out, _encode(normalize_title(title)))
