"""Predicts the category of cards that show none, from the titles of those that do."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import is_blank, normalize_title
from gleaner.session import run_folder, stage
from gleaner.sources.tables import read_cards

#: Title pieces are counted in so many places. The model has a number for each of them and each category.
PLACES = 1 << 16
#: Of so many parts of the titles, one chooses the smoothing and one measures the accuracy.
PARTS = 10
#: The more a model is smoothed, the less it believes in pieces that it has seen a few times only.
SMOOTHING = (1.0, 30.0, 1000.0)


def title_pieces(title: Column) -> Column:
    """The words of a normalised title, and all its rows of two and three characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(title) - 1, F.lit(1)))
    rows = [F.transform(places, lambda i, n=n: F.substring(title, i, F.lit(n))) for n in (2, 3)]
    return F.concat(F.transform(F.split(title, " "), lambda w: F.concat(w, F.lit(" "))), *rows)


def with_features(titles: DataFrame, places: int) -> DataFrame:
    return HashingTF(inputCol="_pieces", outputCol="features", numFeatures=places).transform(
        titles.withColumn("_pieces", title_pieces(F.col("title")))).drop("_pieces")


@dataclass
class CategoryModel:
    """``bayes`` gives numbers of ``categories``. ``accuracy``: the share of cards with titles that it hadn't seen
    for which a model of this kind was right; ``commonest``: the same for always saying the commonest category."""

    categories: list[str]
    bayes: NaiveBayesModel
    smoothing: float
    accuracy: float | None
    commonest: float | None

    def predict(self, titles: DataFrame, places: int = PLACES) -> DataFrame:
        """(title, predicted_category, score) of normalised titles."""
        found = self.bayes.transform(with_features(titles, places))
        return found.select("title", F.get(F.lit(self.categories), F.col("prediction").cast("int")).alias("predicted_category"),
                            F.array_max(vector_to_array("probability")).alias("score"))


def learn_categories(cards: DataFrame, places: int = PLACES) -> CategoryModel | None:
    """A naive Bayes model of the cards that have a title and a category; None without any.

    Equal titles are counted first, so one that many cards share is learned from as one row per category.
    A part of the titles chooses the smoothing, another one measures the accuracy; the model then learns from all."""
    known = (cards.where(~is_blank("title") & ~is_blank("category"))
             .groupBy(normalize_title("title").alias("title"), "category").agg(F.count("*").cast("double").alias("cards")))
    if known.isEmpty():
        return None
    numbers = StringIndexer(inputCol="category", outputCol="label").fit(known)
    rows = stage(with_features(numbers.transform(known), places)
                 .withColumn("part", F.pmod(F.xxhash64("title"), F.lit(PARTS))), "titles")

    def fit(titles: DataFrame, smoothing: float) -> NaiveBayesModel:
        return NaiveBayes(weightCol="cards", smoothing=smoothing).fit(titles)

    def right(titles: DataFrame) -> float | None:
        return titles.agg(F.sum(F.when(F.col("prediction") == F.col("label"), F.col("cards")).otherwise(0)) / F.sum("cards")).first()[0]

    learned, chooses, measures = rows.where("part > 1"), rows.where("part = 0"), rows.where("part = 1")
    if learned.isEmpty():
        return CategoryModel(numbers.labels, fit(rows, SMOOTHING[-1]), SMOOTHING[-1], None, None)
    models = {smoothing: fit(learned, smoothing) for smoothing in SMOOTHING}
    best = max(SMOOTHING, key=lambda smoothing: (right(models[smoothing].transform(chooses)) or 0, smoothing))
    commonest = learned.groupBy("label").agg(F.sum("cards").alias("n")).orderBy(F.desc("n"), "label").first().label
    return CategoryModel(numbers.labels, fit(rows, best), best, right(models[best].transform(measures)),
                         right(measures.withColumn("prediction", F.lit(commonest))))


def predict_missing(cards: DataFrame, model: CategoryModel | None) -> DataFrame:
    """(list_id, pos, predicted_category, score) of the cards without category; NULLs for those without title."""
    missing = cards.where(is_blank("category")).select(
        "list_id", "pos", F.when(~is_blank("title"), normalize_title("title")).alias("title"))
    if model is None:
        return missing.select("list_id", "pos", F.lit(None).cast("string").alias("predicted_category"),
                              F.lit(None).cast("double").alias("score"))
    titles = missing.select("title").where("title is not null").distinct()
    return missing.join(model.predict(titles), "title", "left").select("list_id", "pos", "predicted_category", "score")


def query_predict_missing_category(spark: SparkSession, root: str) -> DataFrame:
    """Predict the missing categories; the accuracy on titles kept out of learning is written beside them."""
    folder = run_folder(spark, "predict_missing_category")
    cards = read_cards(spark, root, ["title", "category"])
    model = learn_categories(cards)
    predict_missing(cards, model).write.parquet(f"{folder}/rows")
    if model:
        report = [(model.smoothing, model.accuracy, model.commonest)]
        spark.createDataFrame(report, "smoothing double, accuracy double, commonest double").write.json(f"{folder}/accuracy")
    return spark.read.parquet(f"{folder}/rows")
