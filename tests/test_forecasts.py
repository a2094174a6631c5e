"""Stored forecasts and models, refits from running sums, latest forecasts and skill scores."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import splits
from barwise.operators.features import MACD_FEATURES, macd_design, macd_inputs
from barwise.operators.indicators import macd
from barwise.plans import  latest

T0 = datetime(2026, 1, 5)


def bars(spark, size, asset="A", asset_class="stock", seed=1):
    close = 100 + np.cumsum(np.random.default_rng(seed).normal(size=size))
    rows = [(asset, asset_class, T0 + timedelta(minutes=15 * i + 600 * (i // 30)), float(c), float(c) + 1, float(c) - 1) for i, c in enumerate(close)]
    return spark.createDataFrame(rows, "asset_id string, asset_class string, date timestamp_ntz, close double, high double, low double")


def test_latest_forecasts_equal_a_direct_solve(spark):
    """One asset with a history, one that is too short to have training rows, and one without features."""
    panel = bars(spark, 200).unionByName(bars(spark, 10, "B", seed=2)).unionByName(bars(spark, 3, "C", seed=3)).unionByName(bars(spark, 30, "D", "index"))
    macd_rows = macd(panel)
    stoch = panel.select("asset_id", "asset_class", "date", (F.col("close") % 100).alias("stoch_k"))
    found = {r.asset_id: r for r in latest.forecast_latest(macd_rows, stoch).collect()}
    known = macd_design(macd_rows).where("asset_class = 'stock'").toPandas()
    x = known[list(MACD_FEATURES)].to_numpy(float)
    mean, scale = x.mean(axis=0), np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    z, y = (x - mean) / scale, known["target_macd"].to_numpy()
    weights = np.linalg.solve(z.T @ z + np.eye(6), z.T @ (y - y.mean()))
    inputs = macd_inputs(macd_rows).toPandas().sort_values("date").groupby("asset_id").tail(1).set_index("asset_id")
    for asset in "AB":
        features = (inputs.loc[asset, list(MACD_FEATURES)].to_numpy(float) - mean) / scale
        assert found[asset].macd_forecast == pytest.approx(y.mean() + features @ weights)
    assert found["C"].macd_forecast is None and found["D"].macd_forecast is None
    assert all(0 <= found[asset].stoch_k_forecast <= 100 for asset in "ABCD")


def test_flat_series_are_left_out_not_an_error(spark):
    flat = bars(spark, 300).select("asset_id", "asset_class", "date", F.lit(2.0).alias("macd"))
    row = splits.series_eligibility(splits.train_standardized(flat)).first()
    assert (row.status, row.reason) == ("skipped", "near_constant_train_series")
