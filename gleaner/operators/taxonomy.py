"""Brand and category taxonomy from batched, line-wise model answers.

Titles are sent to a model five at a time as a numbered list; the model
answers one JSON object per line. Answers are matched back by position, so one
unparsable line shifts every later answer of its batch; the per-batch parsed
count is exposed so that such batches can be found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.jsonlines import TAXONOMY_KEYS, category_path, json_objects
from gleaner.functions.text import empty_if_null, is_blank, strip_or_empty

BATCH_SIZE = 5


def with_batch(titles: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    return (titles.withColumn("batch_id", F.floor(F.col("vec_id") / size).cast("long"))
            .withColumn("slot", F.pmod(F.col("vec_id"), F.lit(size)).cast("int")))


def batch_titles(titles: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One row per batch: ``n_titles``, the ``numbered`` prompt list ('1. t',
    '2. t', ... by vec_id, blank titles included) and ``send`` (false when every
    title is blank). A batch holds at most ``size`` rows."""
    b = with_batch(titles, size)
    grouped = b.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("vec_id", strip_or_empty("title").alias("t"))))
        .alias("_ts"),
        F.count(F.lit(1)).cast("int").alias("n_titles"),
        F.max((~is_blank("title")).cast("int")).alias("_any"))
    numbered = F.array_join(F.transform(
        "_ts", lambda s, i: F.concat((i + 1).cast("string"), F.lit(". "), s["t"])), "\n")
    return grouped.select("batch_id", "n_titles", numbered.alias("numbered"),
                          (F.col("_any") == 1).alias("send"))


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per batch, the non-NULL response with the highest attempt, parsed into
    ``objects`` (array of structs) with ``parsed`` = its length."""
    ok = responses.where(F.col("response").isNotNull())
    latest = ok.groupBy("batch_id").agg(F.max_by("response", "attempt").alias("response"))
    return (latest.withColumn("objects", json_objects("response"))
            .withColumn("parsed", F.size("objects").cast("int")))


def parse_json_lines(responses: DataFrame) -> DataFrame:
    """One row per kept object of every non-NULL response, numbered ``idx``
    from 0 per (batch_id, attempt)."""
    ok = responses.where(F.col("response").isNotNull())
    return (ok.select("batch_id", "attempt",
                      F.posexplode(json_objects("response")).alias("idx", "o"))
            .select("batch_id", "attempt", F.col("idx").cast("int"),
                    *[F.col(f"o.{k}").alias(k) for k in TAXONOMY_KEYS]))


def category_paths(parsed: DataFrame) -> DataFrame:
    return parsed.select("batch_id", "attempt", "idx", category_path(
        F.col("brand"), F.col("category_large"), F.col("category_mid"),
        F.col("category_small")).alias("category_path"))


def align_batch_results(titles: DataFrame, responses: DataFrame,
                        size: int = BATCH_SIZE) -> DataFrame:
    """Per batch of titles: titles, parsed objects, and how many were used,
    padded with blanks or discarded."""
    per_batch = with_batch(titles, size).groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("titles"))
    answers = latest_answers(responses).select("batch_id", "parsed")
    j = per_batch.join(answers, "batch_id", "left").withColumn(
        "parsed", F.coalesce("parsed", F.lit(0)))
    used = F.least("parsed", "titles")
    return j.select("batch_id", "titles", "parsed", used.alias("used"),
                    (F.col("titles") - used).alias("padded"),
                    (F.col("parsed") - used).alias("discarded"))


def classify_taxonomy(titles: DataFrame, responses: DataFrame,
                      size: int = BATCH_SIZE) -> DataFrame:
    """Attach brand, three category levels and the category path to every
    title from its batch's answer (object i answers slot i = vec_id mod size).
    Missing answers, extra objects and all-blank batches give blanks."""
    b = with_batch(titles, size)
    sendable = b.groupBy("batch_id").agg(F.max((~is_blank("title")).cast("int")).alias("_any"))
    answers = latest_answers(responses).select("batch_id", "objects")
    j = (b.join(sendable, "batch_id").join(answers, "batch_id", "left"))
    obj = F.when(F.col("_any") == 1, F.try_element_at("objects", F.col("slot") + 1))
    j = j.withColumn("_o", obj)
    fields = [empty_if_null(F.col(f"_o.{k}")).alias(k) for k in TAXONOMY_KEYS]
    out = j.select(*titles.columns, *fields)
    return out.withColumn("category_path", category_path(
        F.col("brand"), F.col("category_large"), F.col("category_mid"), F.col("category_small")))


def ask_model(batches: DataFrame, model, attempts: int = 2) -> DataFrame:
    """Answers of a caller-supplied model to the prompts of ``batch_titles``:
    a table shaped like stored model answers (batch_id, attempt, response).

    ``model`` maps a numbered prompt list to the answer text, or None (or
    raises) when the call fails; a batch is asked up to ``attempts`` times,
    each attempt is a row, and batches that are not sent are not asked. The
    calls run in ``mapInPandas`` tasks, one batch at a time; a retried task
    asks its batches again."""
    import pandas as pd

    def answer(frames):
        for frame in frames:
            out = []
            for batch_id, numbered, send in zip(frame["batch_id"], frame["numbered"], frame["send"]):
                if not send:
                    continue
                for attempt in range(1, attempts + 1):
                    try:
                        text = model(numbered)
                    except Exception:
                        text = None
                    out.append((int(batch_id), attempt, text))
                    if text is not None:
                        break
            yield pd.DataFrame(out, columns=["batch_id", "attempt", "response"])

    return batches.select("batch_id", "numbered", "send").mapInPandas(
        answer, "batch_id long, attempt int, response string")


def classify_taxonomy_with(titles: DataFrame, model, attempts: int = 2,
                           size: int = BATCH_SIZE) -> DataFrame:
    """``classify_taxonomy`` with answers asked from ``model`` instead of read
    from a table."""
    return classify_taxonomy(titles, ask_model(batch_titles(titles, size), model, attempts), size)
