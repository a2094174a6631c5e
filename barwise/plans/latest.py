"""Forecasts beyond the latest bar, by class models fitted on the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import features as feat
from barwise.operators import splits
from barwise.operators.indicators import macd, stochastic
from barwise.operators.models.reversion import reversion_fit, reversion_forecast
from barwise.operators.models.ridge import ridge_fit, ridge_predict
from barwise.plans.backtests import RIDGE_ALPHA
from barwise.plans.indicators import bars_15m
from barwise.session import materialize

MIN_RIDGE_ROWS, MIN_REVERSION_ROWS = 50, 10


def forecast_latest(macd_rows: DataFrame, stoch_rows: DataFrame) -> DataFrame:
    """MACD and %K fifteen bars past each asset's latest MACD row.

    MACD comes from its class's ridge model, %K from its class's reversion speeds, each fitted
    on every row of the class with a known outcome; an asset too short to have such rows is
    still forecast from its class. A forecast is null when the class has too few rows, or the
    asset too few bars for the features.
    """
    latest = feat.macd_inputs(macd_rows).withColumn(
        "_back", F.row_number().over(Window.partitionBy("asset_id").orderBy(F.desc("date")))
    ).where("_back = 1").drop("_back")

    known = feat.macd_design(macd_rows)
    enough = known.groupBy("asset_class").count().where(F.col("count") >= MIN_RIDGE_ROWS).select("asset_class")
    known = materialize(known.join(enough, "asset_class", "left_semi"))
    weights = ridge_fit(known, feat.MACD_FEATURES, "target_macd", RIDGE_ALPHA)
    ridge = ridge_predict(latest, weights, splits.class_scaling(known, feat.MACD_FEATURES), feat.MACD_FEATURES)

    speeds = reversion_fit(feat.stoch_targets(stoch_rows).withColumn("split", F.lit("train")), MIN_REVERSION_ROWS)
    at = latest.select("asset_id", "asset_class", "date", "macd").join(stoch_rows.select("asset_id", "date", "stoch_k"), ["asset_id", "date"], "left")
    open_rows = at.withColumn("split", F.lit("test")).withColumn("target_k", F.lit(None).cast("double"))
    return (
        at.join(ridge.select("asset_id", F.col("prediction").alias("macd_forecast")), "asset_id", "left")
        .join(reversion_forecast(open_rows, speeds).select("asset_id", F.col("prediction").alias("stoch_k_forecast")), "asset_id", "left")
        .select("asset_id", "asset_class", "date", "macd", "macd_forecast", "stoch_k", "stoch_k_forecast")
    )


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset's MACD and %K fifteen bars past its latest bar."""
    bars = materialize(bars_15m(spark, data_dir))
    return forecast_latest(materialize(macd(bars)), materialize(stochastic(bars.select("asset_id", "asset_class", "date", "close", "high", "low"))))
