"""Versions of bars over time, as deliveries and corrections made them known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ("open", "high", "low", "close", "volume")


def bar_versions(bars: DataFrame, reload_batches: DataFrame) -> DataFrame:
    """One row per version of a bar: its values and the time from ``valid_from`` to ``valid_to``.

    ``bars`` has clean ids and dates, ``reload_batches`` the batch_id of every second delivery.
    A second delivery revives nothing: its rows count only if they bring values that the bar
    never had. Of rows that arrive together the last one counts, and equal values in a row
    are one version. Everything follows from arrival times and row ids, never from the order
    of loading. Copies are folded before any window, so a bar delivered again and again has
    one row per arrival and set of values. All steps after that work inside one bar, so the
    folded rows move once, to their bar's partition.
    """
    second = reload_batches.select("batch_id").distinct().withColumn("_again", F.lit(True))
    marked = bars.join(second, "batch_id", "left").withColumn("_again", F.coalesce("_again", F.lit(False)))
    folded = marked.groupBy("asset_id", "date", *VALUES, "ingested_at", "_again").agg(
        F.min("bar_id").alias("_lowest"), F.max("bar_id").alias("_highest")
    ).repartition("asset_id", "date")
    arrival = F.struct("ingested_at", "_lowest")
    earliest = F.min(arrival).over(Window.partitionBy("asset_id", "date", *VALUES))
    kept = folded.withColumn("_earliest", earliest).where(~F.col("_again") | (F.col("_earliest") == arrival))
    last = F.when(F.col("_again"), F.col("_lowest")).otherwise(F.col("_highest"))
    arrived = kept.groupBy("asset_id", "date", "ingested_at").agg(F.max_by(F.struct(*VALUES), last).alias("_values"))
    order = Window.partitionBy("asset_id", "date").orderBy("ingested_at")
    changed = arrived.withColumn("_before", F.lag(F.struct("_values")).over(order)).where(
        F.col("_before").isNull() | ~F.col("_before._values").eqNullSafe(F.col("_values"))
    )
    until = F.lead("ingested_at").over(order)
    return changed.select(
        "asset_id", "date", F.row_number().over(order).alias("version"), "_values.*",
        F.col("ingested_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def known_at(versions: DataFrame, time) -> DataFrame:
    """The bars as they were known at ``time``: at most one version of each."""
    t = F.lit(time).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
