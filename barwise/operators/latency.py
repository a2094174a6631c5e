"""How late bars arrive, with exact quantiles from counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000.0


def delivery_latency(bars: DataFrame, reload_batches: DataFrame) -> DataFrame:
    """Per feed and day of delivery: rows, second deliveries, and minutes from bar to arrival.

    Lateness leaves out rows without a date and second deliveries. Rows are first counted by
    their lateness; a quantile is then the first value at which the running count reaches its
    share, so no task holds the rows of a feed.
    """
    keys = ["feed", "delivery_day"]
    again = reload_batches.select("batch_id").distinct().withColumn("_again", F.lit(True))
    late = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("ingested_at"))
    counts = (
        bars.groupBy("feed", F.to_date("ingested_at").alias("delivery_day"), "batch_id", late.alias("_late")).agg(F.count("*").alias("_n"))
        .join(again, "batch_id", "left").withColumn("_again", F.coalesce("_again", F.lit(False)))
    )
    batches = counts.groupBy(*keys, "batch_id", "_again").agg(F.sum("_n").alias("_n"))
    rows = batches.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), F.sum(F.when(F.col("_again"), F.col("_n")).otherwise(0)).alias("n_reload_rows"), F.count_if("_again").alias("n_reload_batches")
    )
    timed = counts.where(~F.col("_again") & F.col("_late").isNotNull()).groupBy(*keys, "_late").agg(F.sum("_n").alias("_n"))
    reached = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_late").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    running = timed.withColumn("_reached", reached).withColumn("_total", total)

    def quantile(percent: int):
        return F.min(F.when(F.col("_reached") * 100 >= F.col("_total") * percent, F.col("_late"))) / F.lit(MINUTE)

    lateness = running.groupBy(*keys).agg(
        F.sum("_n").alias("n_timed_rows"), (F.sum(F.col("_late") * F.col("_n")) / F.sum("_n") / F.lit(MINUTE)).alias("avg_late_minutes"),
        quantile(50).alias("median_late_minutes"), quantile(95).alias("p95_late_minutes"), (F.max("_late") / F.lit(MINUTE)).alias("max_late_minutes"),
    )
    return rows.join(lateness, keys, "left").select(
        *keys, "n_rows", "n_reload_rows", "n_reload_batches", F.coalesce("n_timed_rows", F.lit(0)).alias("n_timed_rows"),
        "avg_late_minutes", "median_late_minutes", "p95_late_minutes", "max_late_minutes",
    )
