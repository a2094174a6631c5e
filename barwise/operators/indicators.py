"""Technical indicators on per-asset bar series: MACD and the Stochastic oscillator.

Series positions count rows of one asset, not time. Indicators run on resampled bars, which
hold at most one row per asset and bin, so one asset's series is bounded by its calendar
(about 35,000 fifteen-minute bars a year) whatever the size of the raw data. Exponential
averages go further and run per (asset, month) chunk with carried values, so no Python
group holds more than a month of one asset.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from barwise.functions import minutes_between
from barwise.session import ship_library


def series_window(key: str = "asset_id", order: tuple[str, ...] = ("date",)) -> Window:
    return Window.partitionBy(key).orderBy(*order)


def ema_values(x: np.ndarray, span: float, start: float = float("nan")) -> np.ndarray:
    """e0 = x0; e_t = (1 - a) e_(t-1) + a x_t with a = 2 / (span + 1).

    No warm-up, bias correction or reset at gaps. A missing value leaves the average where it
    was (its output repeats the last average); rows before the first value stay missing.
    ``start`` continues an average kept from earlier rows (the state of an incremental run).
    """
    values = np.concatenate([[start], x])
    values[~np.isfinite(values)] = np.nan
    return pd.Series(values).ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy()[1:]


MACD_COLUMNS = ("ema12", "ema26", "macd", "macd_signal", "macd_hist")

# Exponential averages run over one calendar month of an asset's bars at a time: a month of
# 15-minute bars is at most 2,976 rows, so no Python group ever holds a whole asset's
# history, however long it grows.
CHUNK_COL = "_chunk"


def month_chunk(date: str = "date") -> Column:
    """A month number that orders an asset's rows in contiguous runs (zone-free)."""
    return F.year(date) * 12 + F.month(date) - 1


def _sorted_values(pdf: pd.DataFrame, value: str) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    return pdf, pdf[value].to_numpy(dtype="float64", na_value=np.nan)


def _chunk_summaries(rows: DataFrame, value: str, spans: dict[str, float], key: str) -> DataFrame:
    """One row per (asset, chunk): values seen, the first value, and each average from zero."""
    names = list(spans)
    fields = [rows.schema[key], rows.schema[CHUNK_COL], StructField("_n", LongType()), StructField("_first", DoubleType())]
    fields += [StructField(f"_E_{n}", DoubleType()) for n in names]

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, x = _sorted_values(pdf, value)
        finite = np.isfinite(x)
        row = {key: pdf[key].iloc[0], CHUNK_COL: pdf[CHUNK_COL].iloc[0], "_n": int(finite.sum()),
               "_first": float(x[finite][0]) if finite.any() else np.nan}
        for n in names:
            row[f"_E_{n}"] = float(ema_values(x, spans[n], start=0.0)[-1])
        return pd.DataFrame([row], columns=[f.name for f in fields])

    return rows.groupBy(key, CHUNK_COL).applyInPandas(summarize, schema=StructType(fields))


def _chunk_carries(
    summaries: DataFrame, spans: dict[str, float], state: DataFrame | None, key: str
) -> DataFrame:
    """Per (asset, chunk), each average as it enters the chunk; null while none has started.

    Averages are linear: one that enters a chunk at C leaves it at ``b^n C + E``, with n the
    chunk's values and E its average started from zero. A window over the asset's chunk
    summaries folds the earlier chunks from the asset's starting value (its ``state`` value,
    else its first value, which an average starts at).
    """
    names = list(spans)
    s = summaries.withColumn("_first", F.when(~F.isnan("_first"), F.col("_first")))
    if state is not None:
        s = s.join(state.select(key, *[F.col(n).alias(f"_start_{n}") for n in names]), key, "left")
    ordered = Window.partitionBy(key).orderBy(CHUNK_COL)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen_before = F.coalesce(F.sum("_n").over(before), F.lit(0)) > 0
    carries = []
    for n in names:
        b = 1.0 - 2.0 / (spans[n] + 1.0)
        start = F.col(f"_start_{n}") if state is not None else F.lit(None).cast("double")
        s0 = F.coalesce(start, F.first("_first", ignorenulls=True).over(whole))
        earlier = F.collect_list(F.struct(F.col("_n").alias("n"), F.col(f"_E_{n}").alias("e"))).over(before)
        carry = F.aggregate(earlier, s0, lambda acc, r: acc * F.pow(F.lit(b), r["n"]) + r["e"])
        carries.append(F.when(start.isNotNull() | seen_before, carry).alias(f"_C_{n}"))
    return s.select(key, CHUNK_COL, *carries)


def chunked_ema(
    df: DataFrame,
    value: str,
    spans: dict[str, float],
    state: DataFrame | None = None,
    key: str = "asset_id",
) -> DataFrame:
    """Add one exponential average of ``value`` per entry of ``spans`` (name -> span).

    Each average follows ``ema_values`` row by row. Rows are cut into (asset, month) chunks;
    a first pass summarises each chunk, a window over the summaries gives the value each
    average enters a chunk with, and a second pass (co-grouped with those values) runs the
    recurrence inside every chunk from it. Both passes group the same shuffle of ``df``.
    ``state`` (``key`` and one column per average) continues averages kept by an earlier
    run. The result keeps the ``_chunk`` column, so a further average over it groups by the
    same key; drop it at the end.
    """
    ship_library(df.sparkSession)
    names = list(spans)
    rows = df if CHUNK_COL in df.columns else df.withColumn(CHUNK_COL, month_chunk())
    columns = list(rows.columns)
    carries = _chunk_carries(_chunk_summaries(rows, value, spans, key), spans, state, key)
    schema = StructType(list(rows.schema.fields) + [StructField(n, DoubleType()) for n in names])

    def finish(pdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        pdf, x = _sorted_values(pdf, value)
        out = pdf[columns].copy()
        for n in names:
            carry = cpdf[f"_C_{n}"].iloc[0] if len(cpdf) else None
            start = float(carry) if carry is not None and pd.notna(carry) else float("nan")
            out[n] = ema_values(x, spans[n], start=start)
        return out

    done = rows.groupBy(key, CHUNK_COL).cogroup(carries.groupBy(key, CHUNK_COL)).applyInPandas(finish, schema=schema)
    # Python returns NaN for "no value yet"; the table model uses null.
    return done.select(*columns, *[F.when(~F.isnan(n), F.col(n)).alias(n) for n in names])


def _macd_chunk_summaries(rows: DataFrame, price: str, spans: tuple[int, int, int], key: str) -> DataFrame:
    """Per (asset, chunk), what the carries of all three MACD averages need.

    The fast and slow averages leave a chunk at ``b^n C + E`` (n values, E their average from
    zero). The line fast - slow inside the chunk is then ``L0_i + C_fast u_i - C_slow v_i``
    with L0 the difference of the zero-start averages and u, v the powers b^k_i, so the
    signal average of the line leaves the chunk at ``b^m C_sig + E0 + C_fast P - C_slow Q``,
    where E0, P and Q are signal averages from zero of L0, u and v. Two versions are kept:
    one over all rows (the averages started before the chunk) and one from the chunk's first
    value (where they start, both at that value, so the line starts at zero).
    """
    fast, slow, signal = spans
    b_fast, b_slow = 1.0 - 2.0 / (fast + 1.0), 1.0 - 2.0 / (slow + 1.0)
    names = ["_n", "_first", "_E_fast", "_E_slow"]
    for variant in ("a", "b"):
        names += [f"_m_{variant}", f"_E0_{variant}", f"_P_{variant}", f"_Q_{variant}"]
    fields = [rows.schema[key], rows.schema[CHUNK_COL]]
    fields += [StructField(n, LongType() if n.startswith(("_n", "_m")) else DoubleType()) for n in names]

    def zero_start_end(values: np.ndarray) -> float:
        return float(ema_values(values, signal, start=0.0)[-1]) if len(values) else 0.0

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, x = _sorted_values(pdf, price)
        finite = np.isfinite(x)
        k = np.cumsum(finite)
        s_fast = ema_values(x, fast, start=0.0)
        s_slow = ema_values(x, slow, start=0.0)
        line0 = s_fast - s_slow
        u, v = b_fast ** k, b_slow ** k
        j0 = int(np.argmax(finite)) if finite.any() else len(x)
        row = {key: pdf[key].iloc[0], CHUNK_COL: pdf[CHUNK_COL].iloc[0], "_n": int(k[-1]),
               "_first": float(x[j0]) if j0 < len(x) else np.nan,
               "_E_fast": float(s_fast[-1]), "_E_slow": float(s_slow[-1])}
        for variant, start in (("a", 0), ("b", j0)):
            row[f"_m_{variant}"] = len(x) - start
            row[f"_E0_{variant}"] = zero_start_end(line0[start:])
            row[f"_P_{variant}"] = zero_start_end(u[start:])
            row[f"_Q_{variant}"] = zero_start_end(v[start:])
        return pd.DataFrame([row], columns=[f.name for f in fields])

    return rows.groupBy(key, CHUNK_COL).applyInPandas(summarize, schema=StructType(fields))


def _macd_carries(summaries: DataFrame, spans: tuple[int, int, int], state: DataFrame | None, key: str) -> DataFrame:
    """Per (asset, chunk), the fast, slow and signal averages entering it (null before any)."""
    fast, slow, signal = spans
    b_fast, b_slow, b_signal = (1.0 - 2.0 / (s + 1.0) for s in spans)
    s = summaries.withColumn("_first", F.when(~F.isnan("_first"), F.col("_first")))
    if state is not None:
        s = s.join(state.select(key, *[F.col(c).alias(f"_start_{c}") for c in ("ema12", "ema26", "macd_signal")]), key, "left")
        s = s.withColumn("_stated", F.col("_start_ema12").isNotNull() & F.col("_start_ema26").isNotNull()
                         & F.col("_start_macd_signal").isNotNull())
    else:
        s = s.withColumn("_stated", F.lit(False))
        for c in ("ema12", "ema26", "macd_signal"):
            s = s.withColumn(f"_start_{c}", F.lit(None).cast("double"))
    ordered = Window.partitionBy(key).orderBy(CHUNK_COL)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_value = F.first("_first", ignorenulls=True).over(whole)

    def fold(b: float, e: str, start: str) -> Column:
        earlier = F.collect_list(F.struct(F.col("_n").alias("n"), F.col(e).alias("e"))).over(before)
        s0 = F.when(F.col("_stated"), F.col(start)).otherwise(first_value)
        return F.aggregate(earlier, s0, lambda acc, r: acc * F.pow(F.lit(b), r["n"]) + r["e"])

    s = s.select(
        "*",
        first_value.alias("_f"),
        (F.col("_stated") | (F.coalesce(F.sum("_n").over(before), F.lit(0)) > 0)).alias("_started"),
        fold(b_fast, "_E_fast", "_start_ema12").alias("_C_fast"),
        fold(b_slow, "_E_slow", "_start_ema26").alias("_C_slow"),
    )
    # The signal average leaves each chunk by the "all rows" summary once the averages run
    # on entry, else by the "from the first value" one (chunks before that one add nothing).
    step = F.struct(
        F.when(F.col("_started"), F.col("_m_a")).otherwise(F.col("_m_b")).alias("m"),
        F.when(
            F.col("_started"),
            F.col("_E0_a") + F.col("_C_fast") * F.col("_P_a") - F.col("_C_slow") * F.col("_Q_a"),
        ).otherwise(F.col("_E0_b") + F.col("_f") * (F.col("_P_b") - F.col("_Q_b"))).alias("e"),
    )
    earlier = F.collect_list(step).over(before)
    s0 = F.when(F.col("_stated"), F.col("_start_macd_signal")).otherwise(F.lit(0.0))
    signal_carry = F.aggregate(earlier, s0, lambda acc, r: acc * F.pow(F.lit(b_signal), r["m"]) + F.coalesce(r["e"], F.lit(0.0)))
    on_entry = F.col("_started")
    return s.select(
        key, CHUNK_COL,
        F.when(on_entry, F.col("_C_fast")).alias("_C_fast"),
        F.when(on_entry, F.col("_C_slow")).alias("_C_slow"),
        F.when(on_entry, signal_carry).alias("_C_signal"),
    )


def macd(
    df: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    price: str = "close",
    state: DataFrame | None = None,
    key: str = "asset_id",
) -> DataFrame:
    """Add ema12, ema26, macd = ema12 - ema26, its span-9 average and the histogram.

    The averages are recurrences, which no window aggregate computes exactly. Rows are cut
    into (asset, month) chunks: one pass summarises each chunk for all three averages, a
    window over those summaries gives the values each average enters a chunk with, and a
    second pass, co-grouped with them, runs the recurrences inside every chunk. Both passes
    group the same shuffle of ``df``. ``state`` (asset_id, ema12, ema26, macd_signal)
    continues each asset's averages from values kept by an earlier run.
    """
    ship_library(df.sparkSession)
    spans = (fast, slow, signal)
    columns = list(df.columns)
    rows = df.withColumn(CHUNK_COL, month_chunk())
    row_columns = list(rows.columns)
    carries = _macd_carries(_macd_chunk_summaries(rows, price, spans, key), spans, state, key)
    schema = StructType(list(rows.schema.fields) + [StructField(c, DoubleType()) for c in MACD_COLUMNS])

    def start(cpdf: pd.DataFrame, name: str) -> float:
        value = cpdf[name].iloc[0] if len(cpdf) else None
        return float(value) if value is not None and pd.notna(value) else float("nan")

    def finish(pdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        pdf, x = _sorted_values(pdf, price)
        out = pdf[row_columns].copy()
        e_fast = ema_values(x, fast, start(cpdf, "_C_fast"))
        e_slow = ema_values(x, slow, start(cpdf, "_C_slow"))
        line = e_fast - e_slow
        sig = ema_values(line, signal, start(cpdf, "_C_signal"))
        out["ema12"], out["ema26"], out["macd"] = e_fast, e_slow, line
        out["macd_signal"], out["macd_hist"] = sig, line - sig
        return out

    done = rows.groupBy(key, CHUNK_COL).cogroup(carries.groupBy(key, CHUNK_COL)).applyInPandas(finish, schema=schema)
    # Python returns NaN for "no value yet"; the table model uses null.
    return done.select(*columns, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in MACD_COLUMNS])


def _full_window(col: str, w: Window, size: int, agg) -> Column:
    """An aggregate over the last ``size`` rows, null unless all ``size`` values exist."""
    return F.when(F.count(col).over(w) == size, agg(col).over(w))


def stochastic(df: DataFrame, k: int = 14, d: int = 3, slow: int = 5, key: str = "asset_id") -> DataFrame:
    """Add high_14, low_14, stoch_k, stoch_d and stoch_d_slow; keep rows with stoch_d_slow.

    %K = 100 (close - low_14) / (high_14 - low_14), or 50 when the range is zero; it is not
    smoothed or clipped. Each window counts rows of the asset and is null unless complete.
    """
    w = series_window(key)
    wk = w.rowsBetween(-(k - 1), 0)
    wd = w.rowsBetween(-(d - 1), 0)
    ws = w.rowsBetween(-(slow - 1), 0)
    rng = F.col("high_14") - F.col("low_14")
    return (
        df.withColumn("high_14", _full_window("high", wk, k, F.max))
        .withColumn("low_14", _full_window("low", wk, k, F.min))
        .withColumn(
            "stoch_k",
            F.when(rng == 0, F.lit(50.0)).otherwise(F.lit(100.0) * (F.col("close") - F.col("low_14")) / rng),
        )
        .withColumn("stoch_d", _full_window("stoch_k", wd, d, F.avg))
        .withColumn("stoch_d_slow", _full_window("stoch_d", ws, slow, F.avg))
        .where(F.col("stoch_d_slow").isNotNull())
    )


def gap_flag(df: DataFrame, minutes: float = 30.0, key: str = "asset_id", out: str = "gap_flag") -> DataFrame:
    """1 when the date minus the previous row's date is strictly over ``minutes``, else 0."""
    prev = F.lag("date").over(series_window(key))
    gap = minutes_between(F.col("date"), prev)
    return df.withColumn(out, F.when(gap > minutes, F.lit(1)).otherwise(F.lit(0)))
