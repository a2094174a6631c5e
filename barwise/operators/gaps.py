"""Gaps between consecutive bars of an asset, and reports over them.

A bar's gap is its date minus the previous bar's date in the asset's (date, id) order. The
previous bar is found without sorting a whole asset in one task: rows are partitioned by
(asset, calendar day), the lag is taken inside each day, and the first bar of a day takes
the last date of the asset's previous non-empty day from a small per-(asset, day) table.
A heavy asset is therefore spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import minutes_between

GAP_COL = "time_gap_minutes"
DAY_COL = "_gap_day"


def time_gaps(
    df: DataFrame,
    key: str = "asset_id",
    ts: str = "date",
    tiebreak: str = "bar_id",
    out: str = GAP_COL,
    count_same_ts: str | None = None,
) -> DataFrame:
    """Add the minutes since the previous row of the same key, ordered by (ts, tiebreak).

    Null for a key's first row and wherever the key or ts is null (those rows are left out
    of the order). With ``count_same_ts``, also add that column: the number of rows sharing
    the row's key and ts, nulls equal.
    """
    ordered_rows = F.col(key).isNotNull() & F.col(ts).isNotNull()
    ordered = df.where(ordered_rows).withColumn(DAY_COL, F.to_date(F.col(ts)))
    within_day = Window.partitionBy(key, DAY_COL).orderBy(ts, tiebreak)
    ordered = ordered.withColumn("_prev_ts", F.lag(ts).over(within_day))
    if count_same_ts:
        same = Window.partitionBy(key, DAY_COL, ts)
        ordered = ordered.withColumn(count_same_ts, F.count(F.lit(1)).over(same))

    day_last = ordered.groupBy(key, DAY_COL).agg(F.max(ts).alias("_day_last"))
    prev_day_last = day_last.select(
        key,
        DAY_COL,
        F.lag("_day_last").over(Window.partitionBy(key).orderBy(DAY_COL)).alias("_prev_day_last"),
    )
    stitched = ordered.join(prev_day_last, on=[key, DAY_COL], how="left")
    previous = F.coalesce(F.col("_prev_ts"), F.col("_prev_day_last"))
    with_gap = stitched.withColumn(out, minutes_between(F.col(ts), previous)).drop(
        "_prev_ts", "_prev_day_last", DAY_COL
    )

    rest = df.where(~ordered_rows).withColumn(out, F.lit(None).cast("double"))
    if count_same_ts:
        # Rows without a key or ts: count ties with nulls equal by a small aggregate.
        rest_counts = rest.groupBy(key, ts).agg(F.count(F.lit(1)).alias(count_same_ts))
        rc = rest_counts.select(
            F.col(key).alias("_rk"), F.col(ts).alias("_rt"), F.col(count_same_ts)
        )
        rest = rest.join(
            rc, on=[rest[key].eqNullSafe(rc["_rk"]), rest[ts].eqNullSafe(rc["_rt"])], how="left"
        ).drop("_rk", "_rt")
    return with_gap.unionByName(rest.select(*with_gap.columns))


def gap_summary(gaps: DataFrame, by: str, expected_minutes: float = 5.0) -> DataFrame:
    """Per group and gap length: count, the group's total gaps and gaps over the expected
    length, and the two shares as fractions. Null gaps are left out; all lengths are kept."""
    counts = (
        gaps.where(F.col(GAP_COL).isNotNull())
        .groupBy(by, GAP_COL)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per_group = Window.partitionBy(by)
    long_gaps = F.when(F.col(GAP_COL) > expected_minutes, F.col("count")).otherwise(F.lit(0))
    return (
        counts.withColumn("total_gaps", F.sum("count").over(per_group))
        .withColumn("n_gaps_gt_5m", F.sum(long_gaps).over(per_group))
        .select(
            by,
            GAP_COL,
            "count",
            "total_gaps",
            "n_gaps_gt_5m",
            (F.col("n_gaps_gt_5m") / F.col("total_gaps")).alias("pct_gaps_gt_5m"),
            (F.col("count") / F.col("total_gaps")).alias("pct_of_gaps"),
        )
    )


def top_gaps(summary: DataFrame, by: str, n: int = 10) -> DataFrame:
    """The n most frequent gap lengths per group; the shorter gap wins a tie."""
    w = Window.partitionBy(by).orderBy(F.desc("count"), F.asc(GAP_COL))
    return summary.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def continuity_check(gaps: DataFrame, expected_minutes: float = 5.0, abnormal_minutes: float = 60.0) -> DataFrame:
    """One row: non-null gaps, gaps other than the expected length, gaps strictly over the threshold."""
    g = F.col(GAP_COL)
    return gaps.agg(
        F.count(g).alias("n_gaps"),
        F.count_if(g != expected_minutes).alias("n_gaps_not_5m"),
        F.count_if(g > abnormal_minutes).alias("n_gaps_over_60m"),
    )
