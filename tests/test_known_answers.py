"""Hand-sized cases worked out from the definitions: averages, windows, bins, regimes, metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators.bars import resample_ohlcv
from barwise.functions.columns import parse_timestamp_text
from barwise.operators.evaluate import forecast_metrics, overall_summary
from barwise.operators.features import regime_features
from barwise.operators.indicators import chunked_ema, ema_values, macd, stochastic
from barwise.operators.quality import copy_groups
from barwise.operators.splits import validation_tail

# Every bar below is made up for the test.
T0 = datetime(2026, 1, 5, 0, 0)


def test_ema_span_12_known_values():
    got = ema_values(np.array([10.0, 11.0, 12.0, 11.0]), 12)
    assert np.allclose(got, [10, 10.153846154, 10.437869822, 10.524351388])


def test_ema_skips_missing_values():
    got = ema_values(np.array([np.nan, 10.0, np.nan, 20.0]), 12)
    assert np.isnan(got[0])
    assert np.allclose(got[1:], [10, 10, 10 + (2 / 13) * 10])


def test_ema_continues_from_state():
    x = np.array([10.0, 11.0, 12.0, 11.0, 15.0])
    full = ema_values(x, 12)
    resumed = ema_values(x[2:], 12, start=full[1])
    assert np.allclose(full[2:], resumed)


def test_macd_known_values(spark):
    rows = [("A", "crypto", T0 + timedelta(minutes=15 * i), float(v)) for i, v in enumerate([10, 11, 12, 11])]
    df = spark.createDataFrame(rows, "asset_id string, asset_class string, date timestamp_ntz, close double")
    got = macd(df).orderBy("date").collect()
    assert np.allclose([r["macd"] for r in got], [0, 0.079772080, 0.221134569, 0.249596524])
    assert np.allclose([r["macd_signal"] for r in got], [0, 0.015954416, 0.056990447, 0.095511662])


def test_chunked_averages_equal_the_recurrence_across_months(spark):
    # Made-up series: two assets over three months with missing closes, one of them
    # continuing from a kept state value and one starting only in the second month.
    rng = np.random.default_rng(7)
    rows = []
    for asset, start_day in (("A", 0), ("B", 40)):
        for i in range(0, 900):
            t = T0 + timedelta(days=start_day, hours=3 * i)
            v = None if i % 17 == 5 else float(100 + rng.normal())
            rows.append((asset, t, v))
    df = spark.createDataFrame(rows, "asset_id string, date timestamp_ntz, close double")
    state = spark.createDataFrame([("A", 99.5)], "asset_id string, e5 double")
    got = chunked_ema(df, "close", {"e5": 5}, state).orderBy("asset_id", "date").toPandas()
    for asset, g in got.groupby("asset_id"):
        x = g["close"].to_numpy(dtype="float64", na_value=np.nan)
        want = ema_values(x, 5, start=99.5 if asset == "A" else float("nan"))
        have = g["e5"].to_numpy(dtype="float64", na_value=np.nan)
        assert np.array_equal(np.isnan(have), np.isnan(want))
        assert np.allclose(have[~np.isnan(want)], want[~np.isnan(want)], rtol=1e-12, atol=1e-12)


def test_macd_equals_the_recurrence_across_months_and_from_state(spark):
    # Made-up closes: asset A continues from kept averages, asset B starts in its second
    # month with missing closes before and after its first value.
    rng = np.random.default_rng(11)
    rows = []
    for asset, start_day in (("A", 0), ("B", 25)):
        for i in range(700):
            t = T0 + timedelta(days=start_day, hours=4 * i)
            missing = (asset == "B" and i < 60) or i % 13 == 4
            rows.append((asset, "crypto", t, None if missing else float(50 + rng.normal())))
    df = spark.createDataFrame(rows, "asset_id string, asset_class string, date timestamp_ntz, close double")
    kept = {"A": (49.0, 51.0, -0.3)}
    state = spark.createDataFrame([("A", *kept["A"])], "asset_id string, ema12 double, ema26 double, macd_signal double")
    got = macd(df, state=state).orderBy("asset_id", "date").toPandas()
    for asset, g in got.groupby("asset_id"):
        x = g["close"].to_numpy(dtype="float64", na_value=np.nan)
        s12, s26, s9 = kept.get(asset, (float("nan"),) * 3)
        e12, e26 = ema_values(x, 12, s12), ema_values(x, 26, s26)
        sig = ema_values(e12 - e26, 9, s9)
        for name, want in (("ema12", e12), ("ema26", e26), ("macd", e12 - e26), ("macd_signal", sig)):
            have = g[name].to_numpy(dtype="float64", na_value=np.nan)
            assert np.array_equal(np.isnan(have), np.isnan(want)), (asset, name)
            assert np.allclose(have[~np.isnan(want)], want[~np.isnan(want)], rtol=1e-10, atol=1e-10)


def test_twenty_flat_bars_give_one_stochastic_row(spark):
    rows = [("A", "stock", T0 + timedelta(minutes=15 * i), 5.0, 5.0, 5.0) for i in range(20)]
    df = spark.createDataFrame(rows, "asset_id string, asset_class string, date timestamp_ntz, close double, high double, low double")
    got = stochastic(df).collect()
    assert len(got) == 1
    assert (got[0]["stoch_k"], got[0]["stoch_d"], got[0]["stoch_d_slow"]) == (50.0, 50.0, 50.0)


def test_resample_bins_from_midnight_and_never_fills(spark):
    times = [T0 + timedelta(minutes=m) for m in (25, 30, 35, 120)]
    rows = [(i, "A", t, 1.0, 2.0, 0.5, 1.5, 10.0) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "bar_id long, asset_id string, date timestamp_ntz, open double, high double, low double, close double, volume double")
    got = sorted(r["date"] for r in resample_ohlcv(df).collect())
    assert got == [T0 + timedelta(minutes=15), T0 + timedelta(minutes=30), T0 + timedelta(minutes=120)]


def test_resample_takes_first_open_and_last_close_that_exist(spark):
    rows = [
        (1, "A", T0, None, 3.0, 1.0, 2.0, None),
        (2, "A", T0 + timedelta(minutes=5), 7.0, 9.0, 0.5, None, 4.0),
        (3, "A", T0 + timedelta(minutes=10), 8.0, 4.0, 2.0, 6.0, None),
    ]
    df = spark.createDataFrame(rows, "bar_id long, asset_id string, date timestamp_ntz, open double, high double, low double, close double, volume double")
    (r,) = resample_ohlcv(df).collect()
    assert (r["open"], r["high"], r["low"], r["close"], r["volume"]) == (7.0, 9.0, 0.5, 6.0, 4.0)


def test_regime_boundaries_are_mid(spark):
    df = spark.createDataFrame([(20.0,), (80.0,), (None,)], "stoch_k double")
    got = regime_features(df).collect()
    assert [(r["i_low"], r["i_mid"], r["i_high"]) for r in got] == [(0, 1, 0), (0, 1, 0), (0, 0, 0)]


def test_constant_predictions_give_null_correlation_not_an_error(spark):
    rows = [("A", 1.0, 2.0, 5.0), ("A", 2.0, 1.0, 5.0), ("A", 3.0, 4.0, 5.0)]
    df = spark.createDataFrame(rows, "asset_id string, current double, actual double, prediction double")
    (r,) = forecast_metrics(df).collect()
    assert r["n_pred_ok"] == 3
    assert r["corr_pred_vs_actual"] is None
    assert r["trend_accuracy"] == pytest.approx(2 / 3)


def test_metrics_skip_non_finite_rows(spark):
    rows = [("A", 0.0, 1.0, 1.0), ("A", 0.0, 2.0, 2.5), ("A", 0.0, 3.0, 2.9), ("A", 0.0, float("nan"), 1.0), ("A", 0.0, 1.0, None)]
    df = spark.createDataFrame(rows, "asset_id string, current double, actual double, prediction double")
    (r,) = forecast_metrics(df).collect()
    assert r["n_pred_ok"] == 3
    assert r["corr_pred_vs_actual"] == pytest.approx(np.corrcoef([1, 2, 3], [1, 2.5, 2.9])[0, 1])


@pytest.mark.parametrize("n,expected", [(37, 0), (38, 4), (40, 6)])
def test_sequence_windows_need_38_finite_rows(spark, n, expected):
    from barwise.operators.features import sequence_windows

    rows = [("A", "stock", T0 + timedelta(minutes=15 * i), float(i % 7)) for i in range(n)]
    rows.append(("A", "stock", T0 + timedelta(minutes=15 * n), float("nan")))
    df = spark.createDataFrame(rows, "asset_id string, asset_class string, date timestamp_ntz, stoch_k double")
    got = sequence_windows(df).orderBy("i").collect()
    assert len(got) == expected
    if got:
        assert got[0]["i"] == 19 and got[0]["window"] == [float(i % 7) for i in range(20)]
        assert got[0]["target_k"] == float(34 % 7)


def test_upload_dates_are_read_in_four_forms_and_impossible_ones_are_null(spark):
    texts = {
        "2026-01-05 09:30:15": datetime(2026, 1, 5, 9, 30, 15), "2026-01-05T09:30": datetime(2026, 1, 5, 9, 30),
        "2026/01/05 09:30": datetime(2026, 1, 5, 9, 30), "2026-01-05 09:30:15.250": datetime(2026, 1, 5, 9, 30, 15, 250_000),
        "2026-13-05 09:30:15": None, "2026-02-30T09:30": None, "2026-01-05 09:30:60": None, " 2026-01-05T09:30": None, "": None, "x": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_timestamp_text("t").alias("at")).collect()
    assert {r.t: r.at for r in rows} == texts


def test_validation_tail_is_the_end_of_all_series_in_order(spark):
    rows = [(asset, T0 + timedelta(minutes=i)) for asset, n in (("B", 4), ("A", 110), ("C", 6)) for i in range(n)]
    train = spark.createDataFrame(rows, "asset_id string, date timestamp_ntz")
    held = {(r.asset_id, r.date) for r in validation_tail(train).where("role = 'validation'").collect()}
    assert held == set(sorted(rows)[-12:])
    with pytest.raises(ValueError, match="only 120 training windows"):
        validation_tail(train, min_rows=121)


def test_overall_summary_weighs_assets_alike_and_has_its_row_without_any(spark):
    rows = [("A", "fx", "ok", 0.5, 0.6, 1.0), ("B", "fx", "ok", None, 0.8, 1.0), ("C", "stock", "ok", 0.1, 0.1, 0.4), ("D", "stock", "skipped", 9.0, 9.0, 9.0)]
    schema = "asset_id string, asset_class string, status string, corr_pred_vs_actual double, trend_accuracy double, pred_ok_rate double"
    results = spark.createDataFrame(rows, schema)
    found = {r.asset_class: tuple(r)[1:] for r in overall_summary(results).collect()}
    assert found == {"fx": (2, 0.5, pytest.approx(0.7), 1.0), "stock": (1, 0.1, 0.1, 0.4), "__all__": (3, pytest.approx(0.3), pytest.approx(0.5), pytest.approx(0.8))}
    assert [tuple(r) for r in overall_summary(results.limit(0)).collect()] == [("__all__", 0, None, None, None)]


def test_rows_without_asset_or_date_share_no_time(spark):
    rows = [(1, "A", T0, 1.0), (2, "A", T0, 2.0), (3, "A", T0, 2.0), (4, "A", None, 1.0), (5, "A", None, 2.0), (6, None, None, 1.0), (7, None, T0, 1.0)]
    bars = spark.createDataFrame(rows, "bar_id bigint, asset_id string, date timestamp_ntz, close double")
    bars = bars.select("*", *[F.col("close").alias(c) for c in ("open", "high", "low", "volume")])
    found = {r.bar_id: (r.n_copies, r.n_same_ts) for r in copy_groups(bars).collect()}
    assert found == {1: (1, 3), 2: (2, 3), 4: (1, None), 5: (1, None), 6: (1, None), 7: (1, None)}


def test_bar_versions_move_folded_rows_once(spark):
    from barwise.operators.versions import bar_versions

    bars = spark.sql(
        "select id bar_id, id batch_id, string(id) asset_id, cast(date_add(date'2026-01-05', int(id)) as timestamp_ntz) date, "
        "cast(date_add(date'2026-02-05', int(id)) as timestamp_ntz) ingested_at, "
        "double(id) open, double(id) high, double(id) low, double(id) close, double(id) volume from range(10)"
    )
    plan = bar_versions(bars, spark.range(1).toDF("batch_id"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(asset_id") == 2


def test_suspicious_rows_from_copy_groups_equal_those_of_all_rows(spark):
    from barwise.operators.quality import copy_groups, quality_flags, suspicious_in_groups, suspicious_rows

    # Made-up bars: copies, a repeated row id, two versions of one bar, and missing keys and values.
    rows = [(1, "A", "10:00", 2.0), (2, "A", "10:00", 2.0), (2, "A", "10:00", 2.0), (3, "A", "10:05", 2.0), (4, "A", "10:05", 9.0), (5, "A", "10:10", 2.0),
            (6, None, "10:00", 2.0), (7, None, "10:00", 2.0), (8, "A", None, 2.0), (9, "A", "10:15", None), (10, "Z", "10:00", 2.0), (None, "A", "10:20", 2.0)]
    bars = spark.createDataFrame(rows, "bar_id long, asset_id string, time string, close double").selectExpr(
        "bar_id", "asset_id", "cast(concat('2026-01-05 ', time) as timestamp_ntz) date", "2.0D open", "3.0D high", "1.0D low", "close", "1.0D volume")
    known = spark.createDataFrame([("A", "stock")], "asset_id string, asset_class string")
    columns = ["bar_id", "issues", "asset_id", "asset_class", "date", "close"]
    found = suspicious_in_groups(bars, copy_groups(bars), known).select(*columns).collect()
    assert sorted(map(str, found)) == sorted(map(str, suspicious_rows(quality_flags(bars, known)).select(*columns).collect()))
    assert len(found) == 10
