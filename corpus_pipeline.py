"""Turns raw documents into training sequences, in five stages.

Quality rules drop poor documents, one document of each group of near-duplicates stays,
personal data is masked, the sources are mixed to target weights, and the result is packed
into sequences of equal length. Each stage reads what the one before has written, so a
lost executor costs at most the tasks of one stage.

Results for odd rows: rows that share an id are one document only if they share the text as
well; rows without id are told apart by their text; an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.mixing import mix_sources, word_count
from gleaner.llm.near_duplicates import group_near_duplicates
from gleaner.llm.packing import pack
from gleaner.llm.personal_data import mask_personal_data
from gleaner.llm.quality import judge_quality, trusted_ids
from gleaner.session import stage
from gleaner.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return judge_quality(docs, trusted_ids(spark, folder)).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    keyed = docs.withColumn("_key", F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text")))
    groups = group_near_duplicates(keyed.select("_key", "text"), "_key")
    first = groups.where("_key = class_id").select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(docs.withColumn("_words", word_count("text")), "_words", order=["doc_id"])
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in their sequences, with their token ids."""
    return pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_people),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
