"""What deliveries and calendars tell about the bars: versions, lateness, pauses and trading hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import clean_id, nan_to_null
from barwise.operators.calendar import gap_causes, session_shape
from barwise.operators.latency import delivery_latency
from barwise.operators.quality import with_asset_class
from barwise.operators.versions import VALUES, bar_versions
from barwise.session import new_output_dir
from barwise.sources import table, write_parquet


def _keyed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = table(spark, data_dir, "bars").withColumn("asset_id", clean_id("asset_id"))
    return bars.where("asset_id is not null and date is not null")


def _second_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "feed_batches").where("replaces_batch_id is not null").select("batch_id")


def bar_versions_known(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _keyed_bars(spark, data_dir).select("bar_id", "batch_id", "asset_id", "date", "ingested_at", *[nan_to_null(c).alias(c) for c in VALUES])
    return bar_versions(bars, _second_deliveries(spark, data_dir))


def bar_version_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of each bar with the time it was current, written as a table, so that a
    backtest can use what was known then and nothing else."""
    out = output_dir or new_output_dir(spark, "bar_version_history")
    write_parquet(bar_versions_known(spark, data_dir), f"{out}/versions")
    return spark.read.parquet(f"{out}/versions")


def feed_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and delivery day, how late bars arrive, with row and reload counts."""
    return delivery_latency(table(spark, data_dir, "bars"), _second_deliveries(spark, data_dir))


def gap_cause_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each asset's bars pause: session close, holiday, unknown hours or missing bars."""
    causes = gap_causes(_keyed_bars(spark, data_dir), table(spark, data_dir, "trading_sessions"))
    return causes.select("asset_id", "previous_date", "date", "gap_minutes", "n_missing_bars", "cause")


def asset_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's observed trading hours by weekday, to tell a closed hour from a missing bar."""
    classed = with_asset_class(session_shape(_keyed_bars(spark, data_dir)), table(spark, data_dir, "instruments"))
    return classed.select(
        "asset_id", "asset_class", F.col("weekday").cast("int"), "hour", "n_bars", "n_days", "n_possible_days", "day_share", "max_bars"
    )
