"""Tables about items that keep up with the cards merged into them.

``cards`` holds every card once, by (list_id, pos); merges only append to it. ``listings`` (one row per item URL)
and ``history`` (the periods of equal price and status of each item) are worked out from it. All are
plain Parquet tables with a partition per bucket of URLs. A merge appends the cards that aren't stored
yet and then overwrites the derived partitions in which their URLs lie. So late cards take their place,
merging the same cards again, in another order or split over several runs gives the same tables, and a
merge that failed is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions.listing import BADGES_SOLD, normalize_status
from gleaner.functions.text import empty_if_null
from gleaner.operators.cards import has_url
from gleaner.sources import fs

STORE_COLUMNS = ("url", "list_id", "pos", "captured_at", "title", "price", "badge")
#: Partitions of a new table, which must not change afterwards. Choose more for larger tables: a merge rewrites
#: whole partitions.
BUCKETS = 64
#: Sightings of an item within so many seconds are put in order by one task.
CHUNK_SECONDS = 3600


def summarize_listings(cards: DataFrame) -> DataFrame:
    """One row per URL of distinct cards: first and last sighting, number of
    sightings and the title, price and badge of the latest card (ties: largest
    (list_id, pos))."""
    latest = F.max(F.struct("captured_at", "list_id", "pos", "title", "price", "badge"))
    return (cards.groupBy("url")
            .agg(F.min("captured_at").alias("first_seen"),
                 F.max("captured_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("sightings"),
                 latest.alias("_l"))
            .select("url", "first_seen", "last_seen", "sightings",
                    "_l.title", "_l.price", "_l.badge"))


def listing_history(cards: DataFrame) -> DataFrame:
    """The periods in which each URL kept its price and status, from distinct cards.

    Of several cards at one instant, that with the largest (list_id, pos) counts. Changes are counted within
    chunks of time first, and a small table of chunks adds how many came before, so an item that is
    seen all the time doesn't land in one task. The number of changes so far then names the period, which ends at
    the sighting that follows its last one."""
    status = normalize_status("badge", BADGES_SOLD)
    seen = (cards.groupBy("url", "captured_at")
            .agg(F.max(F.struct("list_id", "pos", empty_if_null("price").alias("price"), status.alias("status"))).alias("s"))
            .select("url", "captured_at", F.struct("s.price", "s.status").alias("state"),
                    F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / CHUNK_SECONDS).alias("chunk"))
            # The join below asks for this too, but of one side only; then Spark would shuffle the sightings twice.
            .where(F.col("chunk").isNotNull()))
    inside = Window.partitionBy("url", "chunk").orderBy("captured_at")
    changed = F.coalesce(F.col("state") != F.lag("state").over(inside), F.lit(False)).cast("long")
    seen = seen.withColumns({"changed": changed, "next": F.lead("captured_at").over(inside)})
    chunks = seen.groupBy("url", "chunk").agg(
        F.min_by("state", "captured_at").alias("first"), F.max_by("state", "captured_at").alias("last"),
        F.sum("changed").alias("inner"), F.min("captured_at").alias("start"))
    in_order = Window.partitionBy("url").orderBy("chunk")
    chunks = chunks.withColumns({
        "new": F.coalesce(F.col("first") != F.lag("last").over(in_order), F.lit(True)).cast("long"),
        "next_start": F.lead("start").over(in_order)})
    before = F.sum(F.col("new") + F.col("inner")).over(in_order) - F.col("inner")
    numbered = (seen.join(chunks.select("url", "chunk", "next_start", before.alias("before")), ["url", "chunk"])
                .withColumn("period", F.col("before") + F.sum("changed").over(inside)))
    periods = numbered.groupBy("url", "period").agg(
        F.min("captured_at").alias("valid_from"), F.max_by(F.coalesce("next", "next_start"), "captured_at").alias("valid_to"),
        F.first("state").alias("state"), F.count("*").alias("sightings"))
    return periods.select("url", "valid_from", "valid_to", "state.price", "state.status", "sightings")


#: What is worked out from the cards.
DERIVED = {"listings": summarize_listings, "history": listing_history}


def merge_cards(spark: SparkSession, cards: DataFrame, table_dir: str, tables: tuple[str, ...] = tuple(DERIVED),
                buckets: int = BUCKETS) -> None:
    """Merge cards into the tables at ``table_dir`` (created on first use). Cards
    without URL are left out."""
    store = f"{table_dir.rstrip('/')}/cards"
    bucket = F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int").alias("bucket")
    given = cards.where(has_url(cards)).select(*STORE_COLUMNS)
    touched = [number for number, in given.select(bucket).distinct().collect()]
    if not touched:
        return
    new = given.dropDuplicates(["list_id", "pos"]).select("*", bucket)
    if fs.exists(spark, store):
        stored = spark.read.parquet(store).where(F.col("bucket").isin(touched)).select("list_id", "pos")
        new = new.join(stored, ["list_id", "pos"], "left_anti").select(*STORE_COLUMNS, "bucket")
    # Rebalancing gives each partition few files, and a large one several tasks.
    new.hint("rebalance", "bucket").write.partitionBy("bucket").mode("append").parquet(store)
    stored = spark.read.parquet(store).where(F.col("bucket").isin(touched))
    for name in tables:
        (DERIVED[name](stored.drop("bucket")).select("*", bucket)
         .hint("rebalance", "bucket").write.partitionBy("bucket").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{table_dir.rstrip('/')}/{name}"))


def read_merged(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """A derived table; before a card was merged, it has no rows."""
    folder = f"{table_dir.rstrip('/')}/{name}"
    if fs.exists(spark, folder):
        return spark.read.parquet(folder).drop("bucket")
    types = {"list_id": "long", "pos": "int", "captured_at": "timestamp"}
    none = ", ".join(f"{c} {types.get(c, 'string')}" for c in STORE_COLUMNS)
    return DERIVED[name](spark.createDataFrame([], none))


def listing_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored listings, one row per URL."""
    return read_merged(spark, table_dir, "listings")
