"""Train/test splits, eligibility and scaling.

Three split rules exist and are not interchangeable: the walk-forward prefix (per asset,
by position), the purged per-class date cutoff, and the target-index split of sequence
windows. All are computed with aggregates over small per-asset or per-(class, date) tables
that are joined back, so no step orders a whole class or panel in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import is_finite
from barwise.operators.features import HORIZON
from barwise.operators.indicators import series_window


def walk_forward_train_size(n: Column, frac: float = 0.6, min_train: int = 200, horizon: int = HORIZON, floor_size: int = 30) -> Column:
    """max(min(max(floor(n * frac), min_train), n - horizon), floor_size), in floating point."""
    return F.greatest(
        F.least(F.greatest(F.floor(n * F.lit(frac)), F.lit(min_train)), n - horizon), F.lit(floor_size)
    ).cast("bigint")


def with_positions(df: DataFrame, key: str = "asset_id") -> DataFrame:
    """Add ``i``, the 0-based row position in the asset's date order, and ``n``, its row count."""
    w = series_window(key)
    return df.withColumn("i", (F.row_number().over(w) - 1).cast("bigint")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(key)).cast("bigint")
    )


def walk_forward_origins(macd: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per asset: training size and the forecast origins train_size - 1 .. n - horizon - 1."""
    rows = with_positions(macd.select("asset_id", "asset_class", "date"))
    rows = rows.withColumn("train_size", walk_forward_train_size(F.col("n"), horizon=horizon))
    last_origin = F.col("n") - horizon - 1
    n_eval = F.greatest(last_origin - F.col("train_size") + 2, F.lit(0))
    per_asset = rows.groupBy("asset_id", "asset_class").agg(
        F.first("n").alias("n_rows_total"),
        F.first("train_size").alias("train_size"),
        F.first(n_eval).alias("n_eval"),
        F.max(F.when(F.col("i") == F.col("train_size") - 1, F.col("date"))).alias("_first"),
        F.max(F.when(F.col("i") == last_origin, F.col("date"))).alias("_last"),
    )
    has = F.col("n_eval") > 0
    return per_asset.select(
        "asset_id", "asset_class", "n_rows_total", "train_size", F.col("n_eval").cast("bigint").alias("n_eval"),
        F.when(has, F.col("_first")).alias("first_origin_date"),
        F.when(has, F.col("_last")).alias("last_origin_date"),
    )


def train_standardized(macd: DataFrame, col: str = "macd") -> DataFrame:
    """Per asset: positions, the walk-forward training prefix, and the series standardised by
    the mean and population deviation of its training rows."""
    rows = with_positions(macd.select("asset_id", "asset_class", "date", col))
    rows = rows.withColumn("train_size", walk_forward_train_size(F.col("n")))
    rows = rows.withColumn("is_train", F.col("i") < F.col("train_size"))
    per_asset = Window.partitionBy("asset_id")
    train_x = F.when(F.col("is_train"), F.col(col))
    return (
        rows.withColumn("train_mean", F.avg(train_x).over(per_asset))
        .withColumn("train_std", F.stddev_pop(train_x).over(per_asset))
        .withColumn("_train_bad", F.max(F.when(F.col("is_train"), ~is_finite(col))).over(per_asset))
        .withColumn("z", F.try_divide(F.col(col) - F.col("train_mean"), F.col("train_std")))
    )


def series_eligibility(standardized: DataFrame, min_rows: int = 265, min_std: float = 1e-12) -> DataFrame:
    """Per asset: the first failing reason among too_few_rows, non_finite_values_in_train,
    near_constant_train_series and non_finite_values_after_standardize, else ok."""
    per_asset = standardized.groupBy("asset_id", "asset_class").agg(
        F.first("n").alias("n_rows"),
        F.first("train_size").alias("train_size"),
        F.max("_train_bad").alias("train_bad"),
        F.first("train_std").alias("train_std"),
        F.max(~is_finite("z")).alias("z_bad"),
    )
    reason = (
        F.when(F.col("n_rows") < min_rows, F.lit("too_few_rows"))
        .when(F.col("train_bad"), F.lit("non_finite_values_in_train"))
        .when(F.coalesce(F.col("train_std") < min_std, F.lit(True)), F.lit("near_constant_train_series"))
        .when(F.col("z_bad"), F.lit("non_finite_values_after_standardize"))
    )
    return per_asset.select(
        "asset_id", "asset_class", "n_rows", "train_size",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("skipped")).alias("status"),
        reason.alias("reason"),
    )


def pooled_training(zscored: DataFrame, min_prefix: int = 30) -> DataFrame:
    """Per class, the assets' training prefixes end to end in asset_id order, each in date
    order; prefixes with a non-finite value or under ``min_prefix`` rows are left out.

    ``pos`` is the asset's offset (rows of earlier kept assets, from a running sum over the
    small per-asset table) plus its own row position.
    """
    train = zscored.where(F.col("is_train"))
    prefixes = train.groupBy("asset_class", "asset_id").agg(
        F.count(F.lit(1)).alias("_len"), F.min(is_finite("z")).alias("_ok")
    ).where(F.col("_ok") & (F.col("_len") >= min_prefix))
    before = Window.partitionBy("asset_class").orderBy("asset_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = prefixes.select(
        "asset_class", "asset_id", F.coalesce(F.sum("_len").over(before), F.lit(0)).alias("_offset")
    )
    return train.join(offsets, on=["asset_class", "asset_id"], how="inner").select(
        "asset_class", (F.col("_offset") + F.col("i")).cast("bigint").alias("pos"), "asset_id", "date", "z"
    )


def purged_split(df: DataFrame, by: str = "asset_class", frac: float = 0.8) -> DataFrame:
    """Label rows train, gap or test by a per-group date cutoff.

    The cutoff is the k-th smallest date of the group's N rows (equal dates counted
    separately), k = max(1, floor(N * frac)). Train: date and target_date at most the cutoff.
    Test: date after it. Gap: the rest. Exact, from a running count over (group, date).
    """
    per_date = df.groupBy(by, "date").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(by).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_date.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_N", F.sum("_c").over(Window.partitionBy(by))
    )
    k = F.greatest(F.lit(1), F.floor(F.col("_N") * F.lit(frac)))
    cutoffs = cum.where(F.col("_cum") >= k).groupBy(by).agg(F.min("date").alias("cutoff_date"))
    labelled = df.join(cutoffs, on=by, how="left")
    split = (
        F.when((F.col("date") <= F.col("cutoff_date")) & (F.col("target_date") <= F.col("cutoff_date")), F.lit("train"))
        .when(F.col("date") > F.col("cutoff_date"), F.lit("test"))
        .otherwise(F.lit("gap"))
    )
    return labelled.withColumn("split", split)


def split_counts(split: DataFrame) -> DataFrame:
    """Train, gap and test rows per asset, with the class cutoff."""
    return split.groupBy("asset_id", "asset_class").agg(
        F.first("cutoff_date").alias("cutoff_date"),
        F.count(F.lit(1)).alias("n_rows_total"),
        F.count_if(F.col("split") == "train").alias("n_train_rows"),
        F.count_if(F.col("split") == "gap").alias("n_gap_rows"),
        F.count_if(F.col("split") == "test").alias("n_test_rows"),
    )


def with_class_totals(counts: DataFrame) -> DataFrame:
    """Add the class's train and test totals to per-asset split counts."""
    per_class = Window.partitionBy("asset_class")
    return counts.withColumn("class_train_rows", F.sum("n_train_rows").over(per_class)).withColumn(
        "class_test_rows", F.sum("n_test_rows").over(per_class)
    ).withColumn("class_rows", F.sum("n_rows_total").over(per_class))


def target_index_split(windows: DataFrame, n_per_asset: DataFrame, frac: float = 0.8, horizon: int = HORIZON) -> DataFrame:
    """Train when the target's position i + horizon is before cut = floor(n * frac), held in
    [1, n - 1]; else test. ``n_per_asset`` gives each asset's count of finite values."""
    cut = F.least(F.greatest(F.floor(F.col("n") * F.lit(frac)), F.lit(1)), F.col("n") - 1).cast("bigint")
    rows = windows.join(n_per_asset.select("asset_id", "n"), on="asset_id", how="inner").withColumn("cut", cut)
    return rows.withColumn(
        "split", F.when(F.col("i") + horizon < F.col("cut"), F.lit("train")).otherwise(F.lit("test"))
    )


def validation_tail(train: DataFrame, frac: float = 0.1, min_rows: int = 100) -> DataFrame:
    """Give the last v of the training rows in (asset_id, date) order the role validation,
    v = max(1, min(floor(N * frac), N - 1)); the rest fit. Fails when N < ``min_rows``."""
    per_asset = train.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_len"))
    total = per_asset.agg(F.sum("_len")).first()[0] or 0
    if total < min_rows:
        raise ValueError(f"only {total} training windows; at least {min_rows} are needed to train")
    v = max(1, min(int(total * frac), total - 1))
    before = Window.orderBy("asset_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_asset.select("asset_id", F.coalesce(F.sum("_len").over(before), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("asset_id").orderBy("date")
    ranked = train.withColumn("_r", F.row_number().over(w) - 1).join(offsets, on="asset_id", how="inner")
    pos = F.col("_offset") + F.col("_r")
    return ranked.select(
        "asset_id", "date",
        F.when(pos >= F.lit(total - v), F.lit("validation")).otherwise(F.lit("fit")).alias("role"),
    )


def class_scaling(train: DataFrame, features: tuple[str, ...], by: str = "asset_class") -> DataFrame:
    """Per group and feature: training mean and population deviation (1 when it is 0)."""
    aggs = [F.count(F.lit(1)).alias("n_train_rows")]
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    wide = train.groupBy(by).agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__std").alias("std"))
            for f in features
        ])
    )
    long = wide.select(by, "n_train_rows", stacked.alias("_s"))
    return long.select(
        by, F.col("_s.feature").alias("feature"), F.col("_s.mean").alias("mean"),
        F.when(F.col("_s.std") == 0, F.lit(1.0)).otherwise(F.col("_s.std")).alias("scale"),
        "n_train_rows",
    )
