"""Supervised rows from indicator series: lags, momentum, regimes, targets and windows.

Every lag, lead and window counts rows of one asset in date order, so "15 bars ahead" may
cross a night or a weekend. The series are per-asset and calendar-bounded (see indicators).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import is_finite
from barwise.operators.indicators import gap_flag, series_window

HORIZON = 15
# Regime thresholds of the oscillator and the level it reverts to.
LOW_LEVEL, HIGH_LEVEL, MID_LEVEL = 20.0, 80.0, 50.0


def forward_target(
    df: DataFrame, col: str, horizon: int = HORIZON, value_out: str = "target", date_out: str = "target_date"
) -> DataFrame:
    """The value and the date ``horizon`` rows later in the same asset."""
    w = series_window()
    return df.withColumn(value_out, F.lead(col, horizon).over(w)).withColumn(
        date_out, F.lead("date", horizon).over(w)
    )


def lag_features(df: DataFrame, col: str, lags: tuple[int, ...], prefix: str) -> DataFrame:
    w = series_window()
    for k in lags:
        df = df.withColumn(f"{prefix}{k}", F.lag(col, k).over(w))
    return df


def _all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def regime_indicators(k: Column) -> dict[str, Column]:
    """0/1 regime indicators of %K: low under 20, mid 20 to 80, high over 80; all 0 when null."""
    return {
        "i_low": F.when(k < LOW_LEVEL, 1).otherwise(0),
        "i_mid": F.when((k >= LOW_LEVEL) & (k <= HIGH_LEVEL), 1).otherwise(0),
        "i_high": F.when(k > HIGH_LEVEL, 1).otherwise(0),
    }


def regime_features(df: DataFrame, col: str = "stoch_k") -> DataFrame:
    """Add i_low, i_mid, i_high, mr = 50 - k, and mr times each indicator."""
    k = F.col(col)
    ind = regime_indicators(k)
    mr = F.lit(MID_LEVEL) - k
    return df.select(
        *df.columns,
        *[ind[n].alias(n) for n in ("i_low", "i_mid", "i_high")],
        mr.alias("mr"),
        (mr * ind["i_low"]).alias("x_low"),
        (mr * ind["i_mid"]).alias("x_mid"),
        (mr * ind["i_high"]).alias("x_high"),
    )


def stoch_targets(stoch: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """%K with its value and date ``horizon`` rows ahead and the change; rows with both only."""
    paired = forward_target(stoch.select("asset_id", "asset_class", "date", "stoch_k"), "stoch_k", horizon, "target_k")
    return paired.where(F.col("stoch_k").isNotNull() & F.col("target_k").isNotNull()).select(
        "asset_id", "asset_class", "date", "stoch_k", "target_date", "target_k",
        (F.col("target_k") - F.col("stoch_k")).alias("delta"),
    )


MACD_FEATURES = ("ema12", "ema26", "macd_lag1", "macd_lag2", "macd_lag3", "gap_flag")


def macd_inputs(macd: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """The MACD features of every row: levels, three lags and the gap flag; null where one is missing."""
    base = macd.select("asset_id", "asset_class", "date", "macd", "ema12", "ema26")
    return gap_flag(lag_features(base, "macd", (1, 2, 3), "macd_lag"), gap_minutes)


def macd_design(macd: DataFrame, horizon: int = HORIZON, gap_minutes: float = 30.0) -> DataFrame:
    """Levels, three MACD lags and the gap flag at t; MACD ``horizon`` rows ahead as target.

    Not scaled. Rows lacking a feature or the target are dropped: n - 18 per clean asset.
    """
    rows = forward_target(macd_inputs(macd, gap_minutes), "macd", horizon, "target_macd")
    cols = ["asset_id", "asset_class", "date", "macd", *MACD_FEATURES[:5], "gap_flag", "target_date", "target_macd"]
    return rows.where(_all_present(["macd", *MACD_FEATURES, "target_macd"])).select(*cols)


STOCH_FEATURES = (
    "k_lag1", "k_lag2", "k_lag3", "k_lag5", "k_lag10", "delta1", "delta2",
    "mr", "is_low", "is_high", "mr_low", "mr_high",
)


def stoch_design(stoch: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Five %K lags, two momentum terms and the regime terms at t; %K ``horizon`` rows ahead.

    Rows lacking k, a feature or the target are dropped: n - 25 per clean asset.
    """
    k = F.col("stoch_k")
    rows = lag_features(stoch.select("asset_id", "asset_class", "date", "stoch_k"), "stoch_k", (1, 2, 3, 5, 10), "k_lag")
    rows = forward_target(rows, "stoch_k", horizon, "target_k")
    mr = F.lit(MID_LEVEL) - k
    is_low = F.when(k < LOW_LEVEL, 1).otherwise(0)
    is_high = F.when(k > HIGH_LEVEL, 1).otherwise(0)
    rows = rows.select(
        "asset_id", "asset_class", "date", "stoch_k",
        "k_lag1", "k_lag2", "k_lag3", "k_lag5", "k_lag10",
        (k - F.col("k_lag1")).alias("delta1"),
        (F.col("k_lag1") - F.col("k_lag2")).alias("delta2"),
        mr.alias("mr"), is_low.alias("is_low"), is_high.alias("is_high"),
        (mr * is_low).alias("mr_low"), (mr * is_high).alias("mr_high"),
        "target_date", "target_k",
        (F.col("target_k") - k).alias("delta"),
    )
    return rows.where(_all_present(["stoch_k", *STOCH_FEATURES, "target_k"]))


def sequence_windows(stoch: DataFrame, size: int = 20, horizon: int = HORIZON) -> DataFrame:
    """For each finite-%K row i with a full window and a target: the last ``size`` values of
    %K (oldest first) and %K ``horizon`` rows later. Positions count finite rows only;
    assets with fewer than size + horizon + 3 finite rows yield none."""
    finite = stoch.select("asset_id", "asset_class", "date", "stoch_k").where(is_finite("stoch_k"))
    w = series_window()
    rows = (
        finite.withColumn("i", (F.row_number().over(w) - 1).cast("bigint"))
        .withColumn("window", F.collect_list("stoch_k").over(w.rowsBetween(-(size - 1), 0)))
        .withColumn("target_k", F.lead("stoch_k", horizon).over(w))
        .withColumn("target_date", F.lead("date", horizon).over(w))
    )
    # An asset needs a window, a horizon and three more rows to be usable at all.
    n = F.count(F.lit(1)).over(Window.partitionBy("asset_id"))
    rows = rows.withColumn("_n", n)
    return rows.where(
        (F.col("i") >= size - 1) & F.col("target_k").isNotNull() & (F.col("_n") >= size + horizon + 3)
    ).select(
        "asset_id", "asset_class", "date", "i", "window", "target_date", "target_k"
    )
