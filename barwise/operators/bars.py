"""Bar-level reshaping: exclusions and resampling to coarser bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_assets(df: DataFrame, exclusions: DataFrame, key: str = "asset_id") -> DataFrame:
    """Drop the listed assets. Rows with a null id are kept (an anti join never matches null)."""
    return df.join(exclusions.select(key).distinct(), on=key, how="left_anti")


def bin_start(ts: str = "date", minutes: int = 15):
    """Start of the ``minutes``-wide bin holding ``ts``, counted from the row's midnight.

    Works on zone-free timestamps and keeps them zone-free, so wall-clock bins never move.
    """
    midnight = F.col(ts).cast("date").cast("timestamp_ntz")
    since = F.timestamp_diff("MICROSECOND", midnight, F.col(ts))
    step = F.lit(minutes * 60 * 1_000_000)
    return F.timestamp_add("MICROSECOND", since - since % step, midnight)


def resample_ohlcv(df: DataFrame, minutes: int = 15, id_col: str = "bar_id") -> DataFrame:
    """Per asset and bin [t, t + minutes), labelled t: first non-null open and last non-null
    close by (date, id), highest high, lowest low and summed volume (0 when all are null).

    Bins whose open or close is missing are dropped; empty bins are never made. Every
    aggregate here combines partially before the shuffle, so a heavy asset is not a hot task.
    """
    order = F.struct(F.col("date"), F.col(id_col))
    return (
        df.where(F.col("asset_id").isNotNull() & F.col("date").isNotNull())
        .withColumn("_bin", bin_start("date", minutes))
        .groupBy("asset_id", "_bin")
        .agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), order)).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), order)).alias("close"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        )
        .where(F.col("open").isNotNull() & F.col("close").isNotNull())
        .withColumnRenamed("_bin", "date")
    )


def sort_panel(df: DataFrame, keys: tuple[str, ...] = ("asset_id", "date"), tiebreak: str | None = "bar_id") -> DataFrame:
    """Ascending sort with nulls last, ties by the row id: bars by asset and date, reports by
    class and asset. A global sort is a range shuffle, so use it at sinks only."""
    order = [F.asc_nulls_last(k) for k in keys]
    if tiebreak and tiebreak in df.columns:
        order.append(F.asc(tiebreak))
    return df.orderBy(*order)
