"""Delivered bar batches: an idempotent loader into a bar store, and a row-count audit.

The bar store is a Parquet dataset partitioned by ``batch_id`` plus two small ledgers:
the batches already loaded and the batches a reload has superseded. A run loads every
delivered batch missing from the ledger in one job, writing with dynamic partition
overwrite, and only then records the batches as loaded. A run that stops part-way simply
loads the same batches again and their partitions are replaced, never duplicated. Reloads
retire the batch they deliver again by a tombstone that every read applies, so no file of
an earlier run is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import materialize
from barwise.sources.tables import read_if_present

ROWS = "rows"
LOADED = "_loaded_batches"
SUPERSEDED = "_superseded_batches"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_if_present(spark, path, "batch_id bigint").select("batch_id")


def superseded_batches(feed_batches: DataFrame) -> DataFrame:
    """Batch ids that a later reload names in ``replaces_batch_id``."""
    return (
        feed_batches.where(F.col("replaces_batch_id").isNotNull())
        .select(F.col("replaces_batch_id").alias("batch_id"))
        .distinct()
    )


def load_batches(spark: SparkSession, bars: DataFrame, feed_batches: DataFrame, store_dir: str) -> DataFrame:
    """Append each delivered batch's rows to the store once; return the store's current rows.

    The batches are those that have rows, listed in ``feed_batches`` or not. Rows that arrive
    late for a batch already loaded are told by their ``bar_id``: the batch's partition is
    then written anew with the old rows and the late ones.
    """
    store = store_dir.rstrip("/")
    loaded = _ledger(spark, f"{store}/{LOADED}").distinct()
    schema = ", ".join(f"`{name}` {kind}" for name, kind in bars.dtypes)
    stored = read_if_present(spark, f"{store}/{ROWS}", schema).select(*bars.columns).join(loaded, "batch_id", "left_semi")
    fresh = bars.join(stored.select("batch_id", "bar_id"), ["batch_id", "bar_id"], "left_anti")
    # The rows that are recorded as loaded are those written, not those delivered meanwhile.
    fresh = materialize(fresh.select(*bars.columns))
    pending = fresh.select("batch_id").distinct()
    kept = materialize(stored.join(pending, "batch_id", "left_semi").select(*bars.columns))
    (
        fresh.unionByName(kept).hint("rebalance", "batch_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{store}/{ROWS}")
    )
    # Record success only after the rows are in place; a rerun before this point redoes them.
    pending.join(loaded, "batch_id", "left_anti").withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{store}/{LOADED}")
    superseded_batches(feed_batches).join(_ledger(spark, f"{store}/{SUPERSEDED}"), "batch_id", "left_anti").write.mode(
        "append"
    ).parquet(f"{store}/{SUPERSEDED}")
    return current_rows(spark, store, bars.columns)


def current_rows(spark: SparkSession, store_dir: str, columns: list[str]) -> DataFrame:
    """Rows of every loaded batch that no reload has superseded."""
    store = store_dir.rstrip("/")
    rows_path = f"{store}/{ROWS}"
    rows = spark.read.parquet(rows_path)
    retired = _ledger(spark, f"{store}/{SUPERSEDED}")
    return rows.join(retired, "batch_id", "left_anti").select(*columns)


def batch_row_audit(feed_batches: DataFrame, bars: DataFrame) -> DataFrame:
    """Per delivered batch: declared against actual rows, and whether a reload superseded it."""
    actual = bars.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    retired = superseded_batches(feed_batches).withColumn("superseded", F.lit(True))
    audited = feed_batches.join(actual, "batch_id", "left").join(retired, "batch_id", "left")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    return audited.select(
        "batch_id", "feed", "status", "declared_rows",
        actual_rows.alias("actual_rows"),
        (F.col("declared_rows").isNull() | (F.col("declared_rows") != actual_rows)).alias("row_mismatch"),
        F.coalesce(F.col("superseded"), F.lit(False)).alias("superseded"),
    )


