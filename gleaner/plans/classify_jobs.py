"""Title classification jobs over ``title_vectors`` and ``label_examples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import normalize_title
from gleaner.plans import sql_parts as S
from gleaner.operators import classify as K
from gleaner.session import run_folder, stage
from gleaner.sources.csv import read_csv, write_csv
from gleaner.sources.tables import read_table

ADDED_COLUMNS = ("predicted_type", "similarity_score")


def classified_titles(spark: SparkSession, root: str, first: int | None = None) -> DataFrame:
    """Classified titles; with ``first`` only those of the smallest vec_ids."""
    vectors = read_table(spark, root, "title_vectors")
    if first is not None:
        vectors = vectors.orderBy("vec_id").limit(first)
    centroids = K.label_centroids(read_table(spark, root, "label_examples"))
    return K.classify_titles(vectors, centroids)


def write_classified_csv(classified: DataFrame, path: str, columns=("vec_id", "title")) -> str:
    """Input ``columns`` first, then predicted type and score; no byte-order mark.
    NULL (a missing score) is an empty field, an empty title is ``""``."""
    cols = [c for c in columns if c not in ADDED_COLUMNS] + list(ADDED_COLUMNS)
    return write_csv(classified, path, cols, bom=False, keep_nulls=True)


def with_known_embeddings(rows: DataFrame, vectors: DataFrame, output: str = "_embedding") -> DataFrame:
    """Adds the embedding of the first title in ``vectors`` (by vec_id) that is equal once normalised, or NULL."""
    known = (vectors.where("title is not null").groupBy(normalize_title("title").alias("_like"))
             .agg(F.min_by("embedding", "vec_id").alias(output)))
    return rows.withColumn("_like", normalize_title("title")).join(known, "_like", "left").drop("_like")


def classify_csv(spark: SparkSession, source: str, target: str, centroids: DataFrame, encoder=None,
                 vectors: DataFrame | None = None, threshold: float = K.DEFAULT_THRESHOLD) -> str:
    """Classify the titles of a headed CSV and write all its columns, followed by
    predicted type and score, as CSV to ``target``. ``encoder`` maps titles to
    vectors of the same space as ``centroids``; titles a rule labels skip it. Instead of it, ``vectors`` may
    hold the embeddings of titles (vec_id, title, embedding)."""
    rows = read_csv(spark, source)
    if vectors is not None:
        known = K.classify_titles(with_known_embeddings(rows, vectors), centroids, threshold, embedding="_embedding")
        return write_classified_csv(known, target, rows.columns)
    out = K.classify_titles(rows, centroids, threshold, embedding="_embedding", encoder=encoder)
    return write_classified_csv(out, target, rows.columns)


def label_distribution(classified: DataFrame) -> DataFrame:
    return classified.groupBy("predicted_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if("rule_hit").alias("rule_hits"),
        F.avg("similarity_score").alias("avg_score"))


def query_normalize_title(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_vectors").select(
        "vec_id", "title", normalize_title("title").alias("normalized"))


def query_classify_by_rules(spark: SparkSession, root: str) -> DataFrame:
    rule = K.classify_by_rules(normalize_title("title"))
    return read_table(spark, root, "title_vectors").select(
        "vec_id", rule.alias("rule_type"),
        F.when(rule.isNotNull(), F.lit(K.RULE_SCORE)).alias("rule_score"))


def query_label_centroids(spark: SparkSession, root: str) -> DataFrame:
    return K.label_centroids(read_table(spark, root, "label_examples"))


def query_score_centroids(spark: SparkSession, root: str) -> DataFrame:
    vectors = read_table(spark, root, "title_vectors").select("vec_id", "embedding")
    centroids = K.label_centroids(read_table(spark, root, "label_examples"))
    return K.score_centroids(vectors, centroids).select("vec_id", "label", "score")


def query_best_label(spark: SparkSession, root: str) -> DataFrame:
    vectors = read_table(spark, root, "title_vectors").select("vec_id", "embedding")
    centroids = K.label_centroids(read_table(spark, root, "label_examples"))
    return K.best_label(vectors, centroids).select("vec_id", "predicted_type", "similarity_score")


def query_classify_titles(spark: SparkSession, root: str) -> DataFrame:
    """Classify every title, write the result as CSV and return it."""
    rows = stage(classified_titles(spark, root).select("vec_id", "title", *ADDED_COLUMNS), "classified")
    write_classified_csv(rows, f"{run_folder(spark, 'classify_titles')}/classified.csv")
    return rows


def query_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return label_distribution(classified_titles(spark, root))


def query_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` classified titles by vec_id (a top-n report)."""
    return (classified_titles(spark, root, first=n)
            .select("vec_id", "title", "predicted_type", "similarity_score"))


def query_embed_titles(spark: SparkSession, root: str) -> DataFrame:
    """Encode every title with the built-in hashing encoder."""
    vectors = read_table(spark, root, "title_vectors").select("vec_id", "title")
    out = K.embed_titles(vectors, K.hashing_encoder(64))
    return out.select("vec_id", "title", normalize_title("title").alias("normalized"), "embedding")


# --- reference SQL (DuckDB, tables as views) ---------------------------------

_NORM = S.normalized_title("title")

NORMALIZE_TITLE_SQL = f"SELECT vec_id, title, {_NORM} normalized FROM title_vectors"

CLASSIFY_BY_RULES_SQL = (
    f"WITH n AS (SELECT vec_id, {_NORM} t FROM title_vectors), "
    f"r AS (SELECT vec_id, {S.rule_label('t')} rule_type FROM n) "
    "SELECT vec_id, rule_type, CASE WHEN rule_type IS NOT NULL THEN 1.0 END rule_score FROM r")

LABEL_CENTROIDS_SQL = (f"WITH {S.CENTROIDS} "
                       "SELECT label, label_order, n_seeds, centroid FROM centroids")

SCORE_CENTROIDS_SQL = f"WITH {S.CENTROIDS}, {S.SCORES} SELECT vec_id, label, score FROM scores"

BEST_LABEL_SQL = (f"WITH {S.CENTROIDS}, {S.SCORES}, {S.BEST} SELECT vec_id, "
                  f"{S.PREDICTED} predicted_type, score similarity_score FROM best")

# Rules on the normalised title first; else nearest centroid; blank titles
# and NULL or zero vectors are uncertain without a score.
_CLASSIFIED = (
    f"WITH {S.CENTROIDS}, {S.SCORES}, {S.BEST}, "
    f"r AS (SELECT vec_id, title, {S.rule_label(_NORM)} rule_type, "
    f"{S.strip('coalesce(title, chr(32))')} = '' blank FROM title_vectors), "
    "k AS (SELECT r.vec_id, r.title, r.rule_type IS NOT NULL rule_hit, "
    "CASE WHEN r.rule_type IS NOT NULL THEN r.rule_type WHEN r.blank THEN '불확실' "
    f"ELSE {S.PREDICTED.replace('score', 'b.score').replace('label', 'b.label')} END predicted_type, "
    "CASE WHEN r.rule_type IS NOT NULL THEN 1.0 WHEN r.blank THEN NULL ELSE b.score END "
    "similarity_score FROM r JOIN best b USING (vec_id)) ")

CLASSIFY_TITLES_SQL = _CLASSIFIED + (
    "SELECT vec_id, title, predicted_type, CAST(similarity_score AS DOUBLE) similarity_score FROM k")

LABEL_DISTRIBUTION_SQL = _CLASSIFIED + (
    "SELECT predicted_type, count(*) titles, count(*) FILTER (WHERE rule_hit) rule_hits, "
    "CAST(avg(similarity_score) AS DOUBLE) avg_score FROM k GROUP BY predicted_type")

PREVIEW_SQL = _CLASSIFIED + (
    "SELECT vec_id, title, predicted_type, CAST(similarity_score AS DOUBLE) similarity_score "
    "FROM k ORDER BY vec_id LIMIT 5")
