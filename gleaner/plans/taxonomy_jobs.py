"""Taxonomy jobs over ``title_vectors`` and ``model_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import taxonomy as X
from gleaner.plans import sql_parts as S
from gleaner.session import run_folder
from gleaner.sources.tables import read_table


def run_taxonomy(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Classify all titles and write them, with the count of parsed objects per
    batch beside them, under ``folder``; returns both. A batch whose count
    differs from its titles has misplaced or missing answers."""
    titles = read_table(spark, root, "title_vectors").select("vec_id", "title")
    responses = read_table(spark, root, "model_responses")
    X.classify_taxonomy(titles, responses).write.parquet(f"{folder}/titles")
    X.align_batch_results(titles, responses).write.parquet(f"{folder}/batches")
    return spark.read.parquet(f"{folder}/titles"), spark.read.parquet(f"{folder}/batches")


def query_parse_json_lines(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_json_lines(read_table(spark, root, "model_responses"))


def query_category_path(spark: SparkSession, root: str) -> DataFrame:
    return X.category_paths(X.parse_json_lines(read_table(spark, root, "model_responses")))


def query_batch_titles(spark: SparkSession, root: str) -> DataFrame:
    return X.batch_titles(read_table(spark, root, "title_vectors"))


def query_align_batch_results(spark: SparkSession, root: str) -> DataFrame:
    return X.align_batch_results(read_table(spark, root, "title_vectors"),
                                 read_table(spark, root, "model_responses"))


def query_classify_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return run_taxonomy(spark, root, run_folder(spark, "classify_taxonomy"))[0]


# --- reference SQL (DuckDB, tables as views) ---------------------------------

PARSE_JSON_LINES_SQL = (
    f"WITH {S.PARSED_OBJECTS} SELECT batch_id, attempt, idx, brand, category_large, "
    "category_mid, category_small FROM objects")

CATEGORY_PATH_SQL = (
    f"WITH {S.PARSED_OBJECTS} SELECT batch_id, attempt, idx, "
    f"{S.category_path('brand', 'category_large', 'category_mid', 'category_small')} "
    "category_path FROM objects")

_T = S.strip("coalesce(title, '')")

BATCH_TITLES_SQL = (
    f"WITH t AS (SELECT vec_id // 5 batch_id, vec_id, {_T} t FROM title_vectors), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY vec_id) i FROM t) "
    "SELECT batch_id, CAST(count(*) AS INTEGER) n_titles, "
    "string_agg(CAST(i AS VARCHAR) || '. ' || t, chr(10) ORDER BY vec_id) numbered, "
    "bool_or(t <> '') send FROM n GROUP BY batch_id")

# The answer of a batch: its non-NULL response with the highest attempt.
_ANSWERS = (
    "answer AS (SELECT batch_id, attempt FROM model_responses WHERE response IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC) = 1), "
    "used AS (SELECT o.* FROM objects o SEMI JOIN answer USING (batch_id, attempt))")

ALIGN_BATCH_RESULTS_SQL = (
    f"WITH {S.PARSED_OBJECTS}, {_ANSWERS}, "
    "b AS (SELECT vec_id // 5 batch_id, CAST(count(*) AS INTEGER) titles FROM title_vectors "
    "GROUP BY 1), p AS (SELECT batch_id, CAST(count(*) AS INTEGER) parsed FROM used GROUP BY 1), "
    "j AS (SELECT batch_id, titles, coalesce(parsed, 0) parsed FROM b LEFT JOIN p USING (batch_id)) "
    "SELECT batch_id, titles, parsed, least(parsed, titles) used, titles - least(parsed, titles) "
    "padded, parsed - least(parsed, titles) discarded FROM j")

CLASSIFY_TAXONOMY_SQL = (
    f"WITH {S.PARSED_OBJECTS}, {_ANSWERS}, "
    f"t AS (SELECT vec_id, title, vec_id // 5 batch_id, CAST(vec_id % 5 AS INTEGER) slot, "
    f"{_T} <> '' filled FROM title_vectors), "
    "s AS (SELECT batch_id, bool_or(filled) send FROM t GROUP BY 1), "
    "a AS (SELECT t.vec_id, t.title, CASE WHEN s.send THEN u.brand END brand, "
    "CASE WHEN s.send THEN u.category_large END category_large, "
    "CASE WHEN s.send THEN u.category_mid END category_mid, "
    "CASE WHEN s.send THEN u.category_small END category_small "
    "FROM t JOIN s USING (batch_id) LEFT JOIN used u ON u.batch_id = t.batch_id AND u.idx = t.slot) "
    "SELECT vec_id, title, coalesce(brand, '') brand, coalesce(category_large, '') category_large, "
    "coalesce(category_mid, '') category_mid, coalesce(category_small, '') category_small, "
    f"{S.category_path('brand', 'category_large', 'category_mid', 'category_small')} "
    "category_path FROM a")
