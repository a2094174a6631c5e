"""Ingest jobs: delivered batches into the bar store, and desk uploads into typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import clean_id, parse_exact_timestamp, parse_number_text, strip_ws
from barwise.operators.gaps import GAP_COL
from barwise.plans.cleaning import clean
from barwise.session import new_output_dir
from barwise.sources import normalize_columns, read_raw_csv, require_columns, table, write_parquet
from barwise.sources.batches import batch_row_audit as audit_of, load_batches
from barwise.sources.uploads import type_uploads


def load_bar_batches(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every delivered batch into the bar store once; return the current bar rows.

    Rerunning with the same ``store_dir`` (after a stop, or on schedule) loads only what is
    missing; reload batches retire the batch they deliver again.
    """
    store = store_dir or new_output_dir(spark, "bar_store")
    return load_batches(spark, table(spark, data_dir, "bars"), table(spark, data_dir, "feed_batches"), store)


def batch_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered batch's declared row count against the rows present."""
    return audit_of(table(spark, data_dir, "feed_batches"), table(spark, data_dir, "bars"))


def typed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_uploads(table(spark, data_dir, "bar_uploads"))


def import_desk_uploads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse desk uploads from text into typed bars and write them as a table."""
    out = output_dir or new_output_dir(spark, "desk_uploads")
    write_parquet(typed_uploads(spark, data_dir), f"{out}/typed_uploads")
    return spark.read.parquet(f"{out}/typed_uploads")


def cleaned_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_uploads(spark, data_dir).drop("file_name")
    cleaned = clean(typed, table(spark, data_dir, "instruments"), id_col="upload_row_id")
    return cleaned.select(
        "upload_row_id", "asset_id", "asset_class", "date", "open", "high", "low", "close", "volume", GAP_COL
    )


def clean_uploaded_bars(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage-one cleaning of desk uploads: typed, classed, de-copied, with gaps; written."""
    out = output_dir or new_output_dir(spark, "clean_uploads")
    write_parquet(cleaned_uploads(spark, data_dir), f"{out}/cleaned_uploads")
    return spark.read.parquet(f"{out}/cleaned_uploads")


BAR_TEXT_COLUMNS = ("bar_id", "asset_id", "date", "open", "high", "low", "close", "volume", "feed", "batch_id", "ingested_at", "note")


def import_csv_bars(spark: SparkSession, csv_path: str, output_dir: str | None = None) -> DataFrame:
    """Raw bars from comma-separated text files into the typed bar table, which is written.

    Column names are matched whatever their case, outer spaces and order; a missing or doubled
    one is an error. Numbers and times that can't be read become null, as do NaN and empty
    text; feed and note keep every character.
    """
    text = require_columns(normalize_columns(read_raw_csv(spark, csv_path)), BAR_TEXT_COLUMNS)
    numbers = {c: parse_number_text(c) for c in ("open", "high", "low", "close", "volume")}
    times = {c: parse_exact_timestamp(c) for c in ("date", "ingested_at")}
    whole = {c: strip_ws(c).try_cast("bigint") for c in ("bar_id", "batch_id")}
    kept = {c: F.when(F.col(c) != "", F.col(c)) for c in ("feed", "note")}
    typed = {"asset_id": clean_id("asset_id"), **numbers, **times, **whole, **kept}
    out = output_dir or new_output_dir(spark, "csv_bars")
    write_parquet(text.select(*[typed[c].alias(c) for c in BAR_TEXT_COLUMNS]), f"{out}/bars")
    return spark.read.parquet(f"{out}/bars")


def feed_delivery_report(spark: SparkSession, data_dir: str, late_minutes: float = 24 * 60.0) -> DataFrame:
    """Per vendor feed: delivered batches, reloads and row-count mismatches, rows, and how
    late rows arrive (minutes from a bar's start to its batch's arrival).

    Lateness quantiles are approximate (a bounded-memory sketch per feed, so a feed carrying
    a large share of all rows never gathers its values in one task); counts are exact.
    """
    feeds = table(spark, data_dir, "feeds")
    audit = audit_of(table(spark, data_dir, "feed_batches"), table(spark, data_dir, "bars"))
    per_feed_batches = audit.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("status") == "reload").alias("n_reload_batches"),
        F.count_if("row_mismatch").alias("n_row_mismatch_batches"),
        F.count_if("superseded").alias("n_superseded_batches"),
    )
    lateness = (F.timestamp_diff("MICROSECOND", F.col("date"), F.col("ingested_at")) / F.lit(60_000_000.0))
    per_feed_rows = (
        table(spark, data_dir, "bars")
        .select("feed", lateness.alias("_late"))
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_late") > late_minutes).alias("n_late_rows"),
            F.percentile_approx("_late", [0.5, 0.99], 10000).alias("_q"),
            F.max("_late").alias("max_lateness_minutes"),
        )
    )
    return (
        feeds.select("feed", "provider", "delivery")
        .join(per_feed_batches, "feed", "left")
        .join(per_feed_rows, "feed", "left")
        .select(
            "feed", "provider", "delivery",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("n_batches", "n_reload_batches", "n_row_mismatch_batches", "n_superseded_batches", "n_rows", "n_late_rows")],
            F.col("_q")[0].alias("median_lateness_minutes"),
            F.col("_q")[1].alias("p99_lateness_minutes"),
            "max_lateness_minutes",
        )
    )
