"""Fifteen-minute bars and the indicator tables built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.bars import exclude_assets, resample_ohlcv
from barwise.operators.indicators import MACD_COLUMNS, gap_flag, macd, stochastic
from barwise.operators.quality import drop_exact_duplicates, with_asset_class
from barwise.plans.cleaning import standardized_bars
from barwise.session import new_output_dir
from barwise.sources import table, write_parquet

BAR_COLUMNS = ("asset_id", "asset_class", "date", "open", "high", "low", "close", "volume")
STOCH_COLUMNS = (
    "asset_id", "asset_class", "date", "close", "high", "low",
    "high_14", "low_14", "stoch_k", "stoch_d", "stoch_d_slow",
)


def bars_15m(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Validated 5-minute bars (de-copied, excluded assets and null keys dropped) resampled."""
    std = standardized_bars(spark, data_dir)
    kept = exclude_assets(std, table(spark, data_dir, "asset_exclusions"))
    deduped = drop_exact_duplicates(kept.where(F.col("asset_id").isNotNull() & F.col("date").isNotNull()))
    resampled = resample_ohlcv(deduped, minutes)
    classed = with_asset_class(resampled, table(spark, data_dir, "instruments"))
    return classed.select(*BAR_COLUMNS)


def macd_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD features on every asset's 15-minute bars (not written)."""
    return macd(bars_15m(spark, data_dir))


def stoch_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic features on every asset's 15-minute bars (not written)."""
    bars = bars_15m(spark, data_dir).select("asset_id", "asset_class", "date", "close", "high", "low")
    return stochastic(bars).select(*STOCH_COLUMNS)


def _publish(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    out = output_dir or new_output_dir(spark, name)
    write_parquet(df, f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def resample_15m_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Resample validated bars to 15 minutes per asset, gaps left unfilled; write the table."""
    return _publish(spark, bars_15m(spark, data_dir), "bars_15m", output_dir)


def macd_feature_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """MACD indicators on every asset's 15-minute bars; write the feature table."""
    return _publish(spark, macd_panel(spark, data_dir), "macd_features", output_dir)


def stoch_feature_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """%K, %D and slow %D on every asset's 15-minute bars; write the feature table."""
    return _publish(spark, stoch_panel(spark, data_dir), "stoch_features", output_dir)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per asset of the 15-minute panel, with the panel's total rows, assets and classes.

    The panel-wide totals are one scalar subquery over the per-asset summary (partial sums
    from every partition), attached to each asset's row without moving the rows.
    """
    per_asset = bars_15m(spark, data_dir).groupBy("asset_id", "asset_class").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    totals = per_asset.select(
        F.struct(
            F.sum("n_rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("assets"),
            F.count_distinct("asset_class").cast("bigint").alias("classes"),
        )
    ).scalar()
    return per_asset.select(
        "asset_id", "asset_class", "n_rows",
        totals["rows"].alias("panel_rows"),
        totals["assets"].alias("panel_assets"),
        totals["classes"].alias("panel_classes"),
    )


def regime_rate_by_asset(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Share of each asset's 15-minute MACD rows that follow a gap over ``gap_minutes``."""
    # MACD keeps one row per 15-minute bar, so its rows are the bars themselves.
    flagged = gap_flag(bars_15m(spark, data_dir).select("asset_id", "asset_class", "date"), gap_minutes)
    return flagged.groupBy("asset_id", "asset_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("gap_flag").cast("bigint").alias("n_gap_rows"),
    ).withColumn("regime_rate", F.col("n_gap_rows") / F.col("n_rows"))


__all__ = [
    "MACD_COLUMNS",
    "bars_15m",
    "macd_feature_job",
    "macd_panel",
    "panel_profile",
    "regime_rate_by_asset",
    "resample_15m_job",
    "stoch_feature_job",
    "stoch_panel",
]
