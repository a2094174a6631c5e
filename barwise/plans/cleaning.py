"""Stage one: type, class and de-copy raw bars, flag their quality and report on gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.gaps import GAP_COL, gap_summary, time_gaps, top_gaps
from barwise.operators.quality import (
    CORE,
    copy_groups,
    drop_exact_duplicates,
    missing_profile,
    quality_flags,
    quality_report,
    quality_totals as totals_of,
    report_on_groups,
    standardize_bars,
    suspicious_in_groups,
    suspicious_rows,
    with_asset_class,
)
from barwise.session import new_output_dir
from barwise.sources import table, write_parquet

CLEAN_COLUMNS = ("bar_id", "asset_id", "asset_class", *CORE[1:], GAP_COL)


def standardized_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with trimmed ids and NaN values as nulls (only the columns cleaning needs)."""
    return standardize_bars(table(spark, data_dir, "bars").select("bar_id", *CORE))


def clean(std: DataFrame, instruments: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """Stage one on standardised bars: drop exact copies, add the class and each row's gap."""
    return with_gaps(drop_exact_duplicates(std, id_col), instruments, id_col)


def with_gaps(deduped: DataFrame, instruments: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """Bars without copies, with their class and each row's gap."""
    classed = with_asset_class(deduped, instruments).drop("_known")
    return time_gaps(classed, tiebreak=id_col)


def bar_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar with its class and seven quality flags."""
    flagged = quality_flags(standardized_bars(spark, data_dir), table(spark, data_dir, "instruments"))
    return flagged.select(
        "bar_id",
        "asset_id",
        "asset_class",
        "is_exact_duplicate",
        "is_duplicate_timestamp",
        "has_missing_required",
        "is_invalid_date",
        "is_ohlc_invalid",
        "is_negative_volume",
        "is_unknown_asset",
    )


SUSPICIOUS_COLUMNS = ("bar_id", "issues", "asset_id", "asset_class", *CORE[1:])


def suspicious_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars carrying any quality flag, with the list of their flags."""
    flagged = quality_flags(standardized_bars(spark, data_dir), table(spark, data_dir, "instruments"))
    return suspicious_rows(flagged).select(*SUSPICIOUS_COLUMNS)


def quality_report_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, raw rows and rows per quality flag, counted before copies are removed."""
    return quality_report(standardized_bars(spark, data_dir), table(spark, data_dir, "instruments"))


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table counts of raw rows and of rows per quality flag."""
    return totals_of(quality_report_by_asset(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw bars, largest first."""
    return missing_profile(table(spark, data_dir, "bars"))


def cleaned_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-one cleaned bars (not written)."""
    cleaned = clean(standardized_bars(spark, data_dir), table(spark, data_dir, "instruments"))
    return cleaned.select(*CLEAN_COLUMNS)


def clean_bars_stage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run stage one and publish its tables.

    Writes the cleaned bars, the per-asset quality report (counted before copies are
    removed), the suspicious rows with their issue lists, and the gap summaries by asset and
    by class cut to their ten most frequent lengths. Returns the cleaned bars as written.
    Copies are folded once, into a working table that all of these read.
    """
    out = output_dir or new_output_dir(spark, "clean_bars_stage")
    std = standardized_bars(spark, data_dir)
    instruments = table(spark, data_dir, "instruments")
    groups = spark.read.parquet(write_parquet(copy_groups(std), new_output_dir(spark, "copy_groups")))
    write_parquet(with_gaps(groups.select("bar_id", *CORE), instruments).select(*CLEAN_COLUMNS), f"{out}/cleaned_bars")
    cleaned = spark.read.parquet(f"{out}/cleaned_bars")
    write_parquet(report_on_groups(groups, instruments), f"{out}/quality_report_by_asset")
    write_parquet(suspicious_in_groups(std, groups, instruments).select(*SUSPICIOUS_COLUMNS), f"{out}/suspicious_rows")
    for by in ("asset_id", "asset_class"):
        summary = top_gaps(gap_summary(cleaned, by), by).drop("rank")
        write_parquet(summary, f"{out}/gap_summary_by_{by.split('_')[1]}")
    return cleaned


def gap_summary_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and gap length between cleaned bars: counts and long-gap shares."""
    return gap_summary(cleaned_bars(spark, data_dir), "asset_id")


def gap_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and gap length (gaps always within one asset): counts and long-gap shares."""
    return gap_summary(cleaned_bars(spark, data_dir), "asset_class")


def top_gap_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent gap lengths of each asset, shares over all its gaps."""
    ranked = top_gaps(gap_summary_by_asset(spark, data_dir), "asset_id")
    return ranked.select(
        "asset_id", F.col("rank").cast("int").alias("rank"), GAP_COL,
        "count", "total_gaps", "n_gaps_gt_5m", "pct_gaps_gt_5m", "pct_of_gaps",
    )


def top_unmapped_assets(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most frequent non-null asset ids (raw rows, copies included) the universe lacks."""
    std = standardized_bars(spark, data_dir)
    counts = std.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    unmapped = counts.join(table(spark, data_dir, "instruments").select("asset_id"), "asset_id", "left_anti")
    top = unmapped.orderBy(F.desc("n_rows"), F.asc("asset_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("asset_id"))).cast("int").alias("rank"),
        "asset_id",
        "n_rows",
    )
