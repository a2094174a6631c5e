"""Bars against trading calendars: why an asset's bars pause, and when it usually trades.

Times are counted in marks, the five-minute grid from midnight. Sessions of an asset are
merged into separate stretches of open marks with a running total, so the open marks inside a
gap are a difference of two totals and no row is ever made for a missing bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.gaps import GAP_COL, time_gaps

MARK_SECONDS = 300


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _mark_from(time: Column) -> Column:
    """The number of the first mark at or after a time."""
    return F.ceil(_micros(time) / F.lit(MARK_SECONDS * 1_000_000)).cast("bigint")


def open_stretches(sessions: DataFrame) -> DataFrame:
    """Per asset, separate stretches of open marks: first, stop, and the open marks before them."""
    spans = sessions.where("opens_at is not null and closes_at is not null").select(
        "asset_id", _mark_from(F.col("opens_at")).alias("first"), _mark_from(F.col("closes_at")).alias("stop")
    ).where("first < stop").distinct()
    order = Window.partitionBy("asset_id").orderBy("first", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    numbered = spans.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(order))
    merged = numbered.groupBy("asset_id", "_stretch").agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    before = Window.partitionBy("asset_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return merged.select("asset_id", "first", "stop", F.coalesce(F.sum(F.col("stop") - F.col("first")).over(before), F.lit(0)).alias("before"))


def open_marks_before(points: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add ``n_open`` to points (asset_id, mark and other columns): the asset's open marks before the mark."""
    stretch = F.struct("first", "stop", "before")
    events = stretches.select("asset_id", F.col("first").alias("mark"), stretch.alias("_stretch"))
    both = points.withColumn("_point", F.lit(True)).unionByName(events, allowMissingColumns=True)
    # at equal marks it doesn't matter which comes first: a stretch adds nothing at its own start
    last = F.last("_stretch", ignorenulls=True).over(Window.partitionBy("asset_id").orderBy("mark").rowsBetween(Window.unboundedPreceding, 0))
    inside = F.least(F.col("mark"), F.col("_last.stop")) - F.col("_last.first")
    return both.withColumn("_last", last).where("_point").select(
        *points.columns, F.coalesce(F.col("_last.before") + inside, F.lit(0)).alias("n_open")
    )


def gap_causes(bars: DataFrame, sessions: DataFrame, expected_minutes: float = 5.0) -> DataFrame:
    """One row per pause of an asset's bars that is longer than ``expected_minutes``, with its cause.

    missing_bars: some session was open at a mark inside; unknown_hours: the asset has no
    session with times, or a day of the pause has one without; holiday: one lies strictly
    between the two days; session_break: none of these. Repeated calendar rows change nothing.
    """
    seen = bars.where("asset_id is not null and date is not null").select("asset_id", "date").distinct()
    gaps = time_gaps(seen, tiebreak="date").where(F.col(GAP_COL) > expected_minutes)
    back = (-F.round(F.col(GAP_COL) * 60_000_000)).cast("bigint")
    gaps = gaps.select("asset_id", F.timestamp_add("MICROSECOND", back, F.col("date")).alias("previous_date"), "date", F.col(GAP_COL).alias("gap_minutes"))

    after = F.floor(_micros(F.col("previous_date")) / F.lit(MARK_SECONDS * 1_000_000)).cast("bigint") + 1
    ends = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), after.alias("mark")), F.struct(F.lit(1).alias("sign"), _mark_from(F.col("date")).alias("mark"))))
    points = gaps.select("*", ends.alias("_end")).select(*gaps.columns, "_end.sign", "_end.mark")
    counted = open_marks_before(points, open_stretches(sessions)).groupBy(*gaps.columns).agg(F.sum(F.col("sign") * F.col("n_open")).alias("n_missing_bars"))

    untimed = F.col("holiday").isNull() & (F.col("opens_at").isNull() | F.col("closes_at").isNull())
    known = sessions.groupBy("asset_id").agg(
        F.max(F.col("opens_at").isNotNull() & F.col("closes_at").isNotNull()).alias("_timed"),
        F.collect_set(F.when(untimed, F.col("session_date"))).alias("_untimed"),
        F.collect_set(F.when(F.col("holiday").isNotNull(), F.col("session_date"))).alias("_holidays"),
    )
    first, last = F.to_date("previous_date"), F.to_date("date")
    cause = (
        F.when(F.col("n_missing_bars") > 0, "missing_bars")
        .when(~F.coalesce("_timed", F.lit(False)) | F.exists("_untimed", lambda day: (day >= first) & (day <= last)), "unknown_hours")
        .when(F.exists("_holidays", lambda day: (day > first) & (day < last)), "holiday")
        .otherwise("session_break")
    )
    return counted.join(known, "asset_id", "left").select(*[c for c in gaps.columns], F.col("n_missing_bars").cast("bigint"), cause.alias("cause"))


def session_shape(bars: DataFrame) -> DataFrame:
    """Per asset, weekday (1 Monday to 7 Sunday) and hour with bars: how many bars there are, on
    how many of the possible days, and the most on one day."""
    day = F.to_date("date")
    hourly = (
        bars.where("asset_id is not null and date is not null").select("asset_id", "date").distinct()
        .groupBy("asset_id", day.alias("day"), F.hour("date").alias("hour")).agg(F.count("*").alias("n"))
    )
    span = hourly.groupBy("asset_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    shape = hourly.groupBy("asset_id", (F.weekday("day") + 1).alias("weekday"), "hour").agg(
        F.sum("n").alias("n_bars"), F.count("*").alias("n_days"), F.max("n").alias("max_bars")
    )
    wait = F.pmod(F.col("weekday") - 1 - F.weekday("_first"), F.lit(7))
    possible = (F.floor((F.datediff("_last", "_first") - wait) / 7) + 1).cast("bigint")
    return shape.join(span, "asset_id").select(
        "asset_id", "weekday", "hour", "n_bars", "n_days", possible.alias("n_possible_days"), (F.col("n_days") / possible).alias("day_share"), "max_bars"
    )
