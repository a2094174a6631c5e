"""Forecast scoring, status ledgers and summaries shared by every model.

A scorer's predictions arrive as rows (asset_id, asset_class, date, current, actual,
prediction); every metric below is one aggregate over them, computed in the JVM.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions import is_finite, same_sign

MIN_METRIC_ROWS = 3
MIN_DEVIATION = 1e-12
OVERALL_LABEL = "__all__"


FORECAST_COLUMNS = ("asset_id", "asset_class", "date", "target_date", "current", "actual", "prediction")


class Backtest(NamedTuple):
    """What a backtest leaves behind: scores per asset, the fitted models (tables or trained
    pipelines, by name), and one forecast per asset and origin with the columns above."""

    results: DataFrame
    models: dict[str, Any]
    forecasts: DataFrame


def with_predictions(origins: DataFrame, preds: DataFrame) -> DataFrame:
    """Every forecast origin with its prediction, null where the model gives none."""
    return origins.join(preds.select("asset_id", "date", "prediction"), ["asset_id", "date"], "left").select(*FORECAST_COLUMNS)


def forecast_metrics(preds: DataFrame, by: tuple[str, ...] = ("asset_id",)) -> DataFrame:
    """Per group, over rows where current, actual and prediction are all finite:

    ``n_pred_ok``; ``corr_pred_vs_actual`` = population covariance over the product of
    population deviations (null under 3 rows or when a deviation is under 1e-12); and
    ``trend_accuracy``, the share of rows where prediction - current and actual - current
    have the same sign, zero counting as its own sign (null under 3 rows).
    """
    ok = is_finite("current") & is_finite("actual") & is_finite("prediction")
    p = F.when(ok, F.col("prediction"))
    a = F.when(ok, F.col("actual"))
    hit = F.when(ok, same_sign(F.col("prediction") - F.col("current"), F.col("actual") - F.col("current")).cast("int"))
    stats = preds.groupBy(*by).agg(
        F.count_if(ok).alias("n_pred_ok"),
        F.covar_pop(p, a).alias("_cov"),
        F.stddev_pop(p).alias("_sp"),
        F.stddev_pop(a).alias("_sa"),
        F.avg(hit).alias("_hits"),
    )
    enough = F.col("n_pred_ok") >= MIN_METRIC_ROWS
    spread = (F.col("_sp") >= MIN_DEVIATION) & (F.col("_sa") >= MIN_DEVIATION)
    return stats.select(
        *by,
        "n_pred_ok",
        F.when(enough & spread, F.try_divide(F.col("_cov"), F.col("_sp") * F.col("_sa"))).alias("corr_pred_vs_actual"),
        F.when(enough, F.col("_hits")).alias("trend_accuracy"),
    )


def first_reason(*checks: tuple[Column, str | Column]) -> Column:
    """The first reason whose condition holds, else null."""
    expr = None
    for cond, reason in checks:
        value = F.lit(reason) if isinstance(reason, str) else reason
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def status_of(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("skipped"))


def class_summary(results: DataFrame, count_name: str = "n_assets_modeled", by: str = "asset_class") -> DataFrame:
    """Over ok assets: their number and the unweighted mean of each metric, nulls skipped."""
    ok = results.where(F.col("status") == "ok")
    return ok.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg("corr_pred_vs_actual").alias("avg_corr"),
        F.avg("trend_accuracy").alias("avg_trend_accuracy"),
        F.avg("pred_ok_rate").alias("avg_pred_ok_rate"),
    )


def overall_summary(results: DataFrame, count_name: str = "n_assets_evaluated", by: str = "asset_class") -> DataFrame:
    """The class summary plus one ``__all__`` row over every ok asset.

    The overall row is a global aggregate, so it appears (with count 0) even when no asset
    is ok.
    """
    ok = results.where(F.col("status") == "ok")
    per_class = class_summary(results, count_name, by)
    overall = ok.agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg("corr_pred_vs_actual").alias("avg_corr"),
        F.avg("trend_accuracy").alias("avg_trend_accuracy"),
        F.avg("pred_ok_rate").alias("avg_pred_ok_rate"),
    ).select(F.lit(OVERALL_LABEL).alias(by), "*")
    return per_class.unionByName(overall)


def union_results(*frames: DataFrame) -> DataFrame:
    """Stack result tables by column name; columns a table lacks become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
