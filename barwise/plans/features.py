"""Supervised tables, splits and eligibility decisions built on the indicator panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import is_finite
from barwise.operators import features as feat
from barwise.operators import splits
from barwise.operators.indicators import gap_flag
from barwise.plans.indicators import bars_15m, macd_panel, stoch_panel

SEQUENCE_SIZE = 20
# ARIMAX runs on these classes only; others are reported as out of scope.
ARIMAX_CLASSES = ("index", "stock", "forex")


def stoch_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime indicators and mean-reversion terms for every Stochastic row."""
    stoch = stoch_panel(spark, data_dir).select("asset_id", "asset_class", "date", "stoch_k")
    return feat.regime_features(stoch)


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.stoch_targets(stoch_panel(spark, data_dir))


def stoch_forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Stochastic row with %K and the date fifteen bars ahead in the same asset."""
    return forward_targets(spark, data_dir)


def macd_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD supervised rows: levels, lags and the gap flag at t; MACD fifteen bars ahead."""
    return feat.macd_design(macd_panel(spark, data_dir))


def stoch_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """%K supervised rows: lags, momentum and regime terms at t; %K fifteen bars ahead."""
    return feat.stoch_design(stoch_panel(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every twenty-bar window of finite %K per asset, with %K fifteen bars after its end."""
    return feat.sequence_windows(stoch_panel(spark, data_dir), SEQUENCE_SIZE)


def walk_forward_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward training size and forecast origins per asset (MACD keeps one row per bar)."""
    return splits.walk_forward_origins(bars_15m(spark, data_dir))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.train_standardized(macd_panel(spark, data_dir))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each asset's MACD series can enter the pooled ARIMA backtest, and why not."""
    return splits.series_eligibility(_standardized(spark, data_dir))


def zscored_eligible(standardized: DataFrame) -> DataFrame:
    ok = splits.series_eligibility(standardized).where(F.col("status") == "ok").select("asset_id")
    return standardized.join(ok, on="asset_id", how="left_semi")


def macd_train_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible assets' MACD standardised by their training mean and population deviation."""
    z = zscored_eligible(_standardized(spark, data_dir))
    return z.select("asset_id", "asset_class", "date", "i", "is_train", "macd", "z", "train_mean", "train_std")


def pooled_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the eligible assets' standardised training prefixes laid end to end."""
    return splits.pooled_training(zscored_eligible(_standardized(spark, data_dir)))


def purged_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.purged_split(forward_targets(spark, data_dir))


def purged_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """%K supervised rows labelled train, gap or test by their class's date cutoff."""
    return purged_targets(spark, data_dir).select(
        "asset_id", "asset_class", "date", "target_date", "cutoff_date", "split"
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, gap and test rows per asset under the purged per-class split."""
    counts = splits.split_counts(purged_targets(spark, data_dir))
    return counts.select(
        "asset_id", "asset_class", "cutoff_date", "n_rows_total", "n_train_rows", "n_gap_rows", "n_test_rows"
    )


def finite_k_counts(stoch: DataFrame) -> DataFrame:
    return stoch.where(is_finite("stoch_k")).groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"))


def split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    stoch = stoch_panel(spark, data_dir)
    windows = feat.sequence_windows(stoch, SEQUENCE_SIZE)
    return splits.target_index_split(windows, finite_k_counts(stoch))


def target_index_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each %K sequence window labelled train or test by its target's position."""
    return split_windows(spark, data_dir).select("asset_id", "asset_class", "date", "i", "cut", "split")


def validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last tenth of the pooled training windows, held out for early stopping."""
    train = split_windows(spark, data_dir).where(F.col("split") == "train").select("asset_id", "date")
    return splits.validation_tail(train)


def macd_purged(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.purged_split(feat.macd_design(macd_panel(spark, data_dir)))


def class_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, training mean and population deviation of each MACD design feature."""
    train = macd_purged(spark, data_dir).where(F.col("split") == "train")
    return splits.class_scaling(train, feat.MACD_FEATURES)


def sequence_eligibility(spark: SparkSession, data_dir: str, horizon: int = feat.HORIZON) -> DataFrame:
    """Whether each asset's %K series is long enough for sequence windows, with window counts."""
    stoch = stoch_panel(spark, data_dir)
    assets = stoch.select("asset_id", "asset_class").distinct()
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    ok = n >= SEQUENCE_SIZE + horizon + 3
    cut = F.least(F.greatest(F.floor(n * F.lit(0.8)), F.lit(1)), n - 1)
    last = n - horizon - 1
    train = F.greatest(F.least(last, cut - horizon - 1) - (SEQUENCE_SIZE - 1) + 1, F.lit(0))
    windows = n - (SEQUENCE_SIZE - 1) - horizon
    return assets.join(finite_k_counts(stoch), on="asset_id", how="left").select(
        "asset_id", "asset_class", n.alias("n_rows"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("skipped")).alias("status"),
        F.when(~ok, F.lit("too_few_rows")).alias("reason"),
        F.when(ok, windows).otherwise(F.lit(0)).cast("bigint").alias("n_windows"),
        F.when(ok, train).otherwise(F.lit(0)).cast("bigint").alias("n_train_windows"),
        F.when(ok, windows - train).otherwise(F.lit(0)).cast("bigint").alias("n_test_windows"),
    )


def stoch_tree_split_counts(spark: SparkSession, data_dir: str, min_train: int = 50, min_test: int = 10) -> DataFrame:
    """Train, gap and test sizes of the %K design rows under the purged split, with the class's status."""
    split = splits.purged_split(feat.stoch_design(stoch_panel(spark, data_dir)))
    counts = splits.with_class_totals(splits.split_counts(split))
    reason = (
        F.when(F.col("class_train_rows") < min_train, F.lit("too_few_train_rows"))
        .when(F.col("class_test_rows") < min_test, F.lit("too_few_test_rows"))
    )
    return counts.select(
        "asset_id", "asset_class", "cutoff_date", "n_rows_total", "n_train_rows", "n_gap_rows", "n_test_rows",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("skipped")).alias("class_status"),
        reason.alias("reason"),
    )


def macd_split_status(counts: DataFrame, min_rows: int = 20, min_train: int = 50, min_test: int = 10):
    """The class-level reason a MACD supervised model is skipped (null when it can be fit)."""
    return (
        F.when(F.col("class_rows") < min_rows, F.lit("class_split_failed"))
        .when((F.col("class_train_rows") < min_train) | (F.col("class_test_rows") < min_test), F.lit("too_few_rows_after_split"))
    )


def macd_supervised_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes of the MACD design rows per asset under the purged class split."""
    counts = splits.with_class_totals(splits.split_counts(macd_purged(spark, data_dir)))
    reason = macd_split_status(counts)
    return counts.select(
        "asset_id", "asset_class", F.col("cutoff_date").alias("class_cutoff_date"),
        "n_train_rows", "n_gap_rows", "n_test_rows", "class_train_rows", "class_test_rows",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("skipped")).alias("class_status"),
        reason.alias("reason"),
    )


def arimax_scope(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Which assets enter the gap-regressor ARIMAX backtest, with each one's gap rate."""
    flagged = gap_flag(bars_15m(spark, data_dir).select("asset_id", "asset_class", "date"), gap_minutes)
    per_asset = flagged.groupBy("asset_id", "asset_class").agg(
        F.count(F.lit(1)).alias("n_rows_total"), F.avg("gap_flag").alias("_rate")
    )
    in_scope = F.col("asset_class").isin(*ARIMAX_CLASSES)
    return per_asset.select(
        "asset_id", "asset_class", in_scope.alias("in_scope"),
        F.when(in_scope, F.lit("pending")).otherwise(F.lit("skipped")).alias("status"),
        F.when(~in_scope, F.lit("excluded_by_scope")).alias("reason"),
        "n_rows_total",
        F.when(in_scope, F.col("_rate")).alias("regime_rate"),
    )
