"""Session helpers: a tuned builder, the shared work folder and UTC dates."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job in the package relies on. AQE re-plans joins at run time
# (size-checked broadcast of small sides, skew-join splitting of hot URLs,
# partition coalescing), and the session time zone only affects display:
# all day buckets are computed in UTC explicitly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Captured pages vary from a few KB to many MB: cap Arrow batches sent to
    # the page parsers by size as well as by rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gleaner", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or write intermediate tables put them here, so
    that they survive the loss of an executor. The folder must be on storage
    that every node sees; the session (or the cluster) names it. Without one,
    they go into the warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        # The warehouse is the other folder that all nodes share.
        path = spark.conf.get("spark.sql.warehouse.dir") + "/_work"
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the work folder."""
    return f"{work_dir(spark)}/gleaner/{job}/{uuid.uuid4().hex}"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over at least one partition per core before per-row Python
    work (page parsing). Only a small input (a few files read as a few tasks)
    is hash-partitioned by ``key``; an input that is large or already has a
    partition per core is returned unchanged, so it is not shuffled. Plans
    that already shuffle, and streams (planned per micro-batch), are left as
    they are."""
    if df.isStreaming or _shuffles(df):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if _estimated_bytes(df) > cores * SPREAD_BYTES_PER_CORE:
        return df
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


# Inputs larger than this per core are never respread: at that size the scan
# already has many partitions, and moving the pages would cost more than the
# parallelism gains.
SPREAD_BYTES_PER_CORE = 32 * 1024 * 1024


def _estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (file sizes for a scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _shuffles(df: DataFrame) -> bool:
    """The plan already has an exchange: its output has as many partitions as
    the shuffle makes. (Counting partitions of such a plan would run its
    shuffle stages ahead of time.)"""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def stage(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write an expensive intermediate result (parsed pages) once as a Parquet
    table in the work folder and continue from the stored copy: later
    branches of a plan reuse it instead of parsing again, and its lineage is
    cut, so a lost executor does not force the parse to be redone. (One write
    job; ``DataFrame.checkpoint`` would compute the plan twice.)"""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
