"""Typing, classing, copy detection and quality flags for raw bars.

Raw bars can hold many exact copies of one row (a whole batch delivered again, say). Copy
detection therefore never partitions raw rows by asset: rows are first folded into *copy
groups* by an aggregation whose partial (map-side) step collapses copies before any shuffle.
Reports are weighted sums over those groups, so a hot group costs one row, not millions.
Per-row flags join each row back to its group on a null-safe key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barwise.functions import clean_id, nan_to_null, strip_ws

# The columns that define a bar and the value columns among them.
CORE = ("asset_id", "date", "open", "high", "low", "close", "volume")
VALUES = ("open", "high", "low", "close", "volume")
UNKNOWN_CLASS = "unknown"
# Group label that quality reports give to rows without an asset id.
MISSING_ASSET_LABEL = "<MISSING_ASSET_ID>"

# Quality flag names in the order the issue list spells them.
FLAG_NAMES = (
    "is_exact_duplicate",
    "is_duplicate_timestamp",
    "has_missing_required",
    "is_invalid_date",
    "is_ohlc_invalid",
    "is_negative_volume",
    "is_unknown_asset",
)


def standardize_bars(df: DataFrame) -> DataFrame:
    """Strip asset ids (empty becomes null), read dates and turn NaN values into nulls.

    Text dates are cast leniently (bad text becomes null); other columns pass through.
    """
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name == "asset_id":
            cols.append(clean_id(F.col(name)).alias(name))
        elif name == "date" and isinstance(field.dataType, StringType):
            cols.append(strip_ws(F.col(name)).try_cast("timestamp_ntz").alias(name))
        elif name in VALUES:
            value = F.col(name)
            if isinstance(field.dataType, StringType):
                value = strip_ws(value).try_cast("double")
            cols.append(nan_to_null(value.cast("double")).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def with_asset_class(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``asset_class`` from the universe (``unknown`` when unmapped or null) and ``_known``.

    The universe is a dimension table; Spark broadcasts it when its measured size is under
    the broadcast threshold and falls back to a shuffle join otherwise.
    """
    universe = instruments.select("asset_id", F.col("asset_class").alias("_universe_class"))
    return (
        df.join(universe, on="asset_id", how="left")
        .withColumn("_known", F.col("_universe_class").isNotNull())
        .withColumn("asset_class", F.coalesce(F.col("_universe_class"), F.lit(UNKNOWN_CLASS)))
        .drop("_universe_class")
    )


def copy_groups(std: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """One row per distinct (asset_id, date, five values), nulls equal.

    ``id_col`` keeps the lowest row id of the group (the copy that survives cleaning) and
    ``n_copies`` its size. ``n_same_ts`` counts all rows, copies included, that share the
    group's non-null asset and date (null when either is null). It is a window over the
    groups themselves: copies are already folded, so an (asset, date) holds only its few
    differing versions, and the raw rows are read once. Groups without an asset or date each
    form a partition of their own, so that many of them do not meet in one task.
    """
    groups = std.groupBy(*CORE).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("n_copies"))
    keyed = F.col("asset_id").isNotNull() & F.col("date").isNotNull()
    same_ts = Window.partitionBy("asset_id", "date", F.when(~keyed, F.col(id_col)))
    return groups.withColumn("n_same_ts", F.when(keyed, F.sum("n_copies").over(same_ts)))


def drop_exact_duplicates(std: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """Keep one row per copy group: the one with the lowest id. Differing rows all stay."""
    return std.groupBy(*CORE).agg(F.min(id_col).alias(id_col)).select(id_col, *CORE)


def _missing_required() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in CORE])


def ohlc_invalid_all_operands() -> Column:
    """High below low, or open or close outside [low, high]; a test counts only with all its operands."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    both = h.isNotNull() & l.isNotNull()
    return (
        F.coalesce(h < l, F.lit(False))
        | F.coalesce(F.when(both & o.isNotNull(), (o < l) | (o > h)), F.lit(False))
        | F.coalesce(F.when(both & c.isNotNull(), (c < l) | (c > h)), F.lit(False))
    )


def price_violation_either_bound() -> Column:
    """High below low, or open or close beyond a bound; each comparison needs only its two operands."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    tests = [h < l, o < l, o > h, c < l, c > h]
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests])


def _group_flags() -> dict[str, Column]:
    """Flags that are a function of a copy group's key (shared by all of its rows)."""
    return {
        "is_duplicate_timestamp": F.coalesce(F.col("n_same_ts") > 1, F.lit(False)),
        "has_missing_required": _missing_required(),
        "is_invalid_date": F.col("date").isNull(),
        "is_ohlc_invalid": ohlc_invalid_all_operands(),
        "is_negative_volume": F.coalesce(F.col("volume") < 0, F.lit(False)),
        "is_unknown_asset": F.col("asset_id").isNotNull() & ~F.col("_known"),
    }


def quality_flags(std: DataFrame, instruments: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """Every raw row with its class and the seven quality flags (never null)."""
    groups = copy_groups(std, id_col)
    g = groups.select(
        *[F.col(c).alias(f"_g_{c}") for c in CORE],
        F.col(id_col).alias("_first_id"),
        "n_same_ts",
    )
    on = [std[c].eqNullSafe(g[f"_g_{c}"]) for c in CORE]
    joined = std.join(g, on=on, how="left").drop(*[f"_g_{c}" for c in CORE])
    flagged = with_asset_class(joined, instruments)
    flags = _group_flags()
    return flagged.select(
        *std.columns,
        "asset_class",
        (F.col(id_col) != F.col("_first_id")).alias("is_exact_duplicate"),
        *[flags[name].alias(name) for name in FLAG_NAMES[1:]],
    )


def suspicious_rows(flagged: DataFrame) -> DataFrame:
    """Rows with at least one true flag; ``issues`` names them, joined by ';' in flag order."""
    any_flag = reduce(lambda a, b: a | b, [F.col(n) for n in FLAG_NAMES])
    issues = F.concat_ws(";", *[F.when(F.col(n), F.lit(n)) for n in FLAG_NAMES])
    return flagged.where(any_flag).withColumn("issues", issues)


def suspicious_in_groups(std: DataFrame, groups: DataFrame, instruments: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """:func:`suspicious_rows` of the raw rows, given their copy groups.

    A group of one row is that row, so only rows that have copies are looked up in ``std``.
    """
    copied = groups.where("n_copies > 1").select(*[F.col(c).alias(f"_g_{c}") for c in CORE], F.col(id_col).alias("_first_id"), "n_same_ts")
    looked_up = std.select(id_col, *CORE).join(copied, on=[std[c].eqNullSafe(copied[f"_g_{c}"]) for c in CORE])
    columns = [id_col, *CORE, "n_same_ts"]
    rows = groups.where("n_copies = 1").select(*columns, F.lit(False).alias("is_exact_duplicate")).unionByName(
        looked_up.select(*columns, (F.col(id_col) != F.col("_first_id")).alias("is_exact_duplicate"))
    )
    flags = _group_flags()
    classed = with_asset_class(rows, instruments)
    return suspicious_rows(classed.select(id_col, *CORE, "asset_class", "is_exact_duplicate", *[flags[name].alias(name) for name in FLAG_NAMES[1:]]))


def quality_report(std: DataFrame, instruments: DataFrame, id_col: str = "bar_id") -> DataFrame:
    """Per asset, before copies are removed: rows, rows per flag, first and last date."""
    return report_on_groups(copy_groups(std, id_col), instruments)


def report_on_groups(groups: DataFrame, instruments: DataFrame) -> DataFrame:
    """:func:`quality_report` from copy groups weighted by their size; null ids form one labelled group."""
    flags = _group_flags()
    n = F.col("n_copies")

    def rows_where(flag: Column) -> Column:
        return F.sum(F.when(flag, n).otherwise(F.lit(0)))

    per_asset = groups.groupBy("asset_id").agg(
        F.sum(n).alias("n_rows"),
        F.sum(n - 1).alias("n_exact_duplicate_rows"),
        rows_where(flags["is_duplicate_timestamp"]).alias("n_duplicate_timestamp_rows"),
        rows_where(flags["has_missing_required"]).alias("n_rows_missing_required"),
        rows_where(flags["is_invalid_date"]).alias("n_rows_invalid_date"),
        rows_where(flags["is_ohlc_invalid"]).alias("n_rows_invalid_ohlc"),
        rows_where(flags["is_negative_volume"]).alias("n_rows_negative_volume"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    classed = with_asset_class(per_asset, instruments)
    return classed.select(
        F.coalesce(F.col("asset_id"), F.lit(MISSING_ASSET_LABEL)).alias("asset_id"),
        "asset_class",
        "n_rows",
        "n_exact_duplicate_rows",
        "n_duplicate_timestamp_rows",
        "n_rows_missing_required",
        "n_rows_invalid_date",
        "n_rows_invalid_ohlc",
        "n_rows_negative_volume",
        F.when(F.col("asset_id").isNotNull() & ~F.col("_known"), F.col("n_rows"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("n_rows_unknown_asset"),
        "min_date",
        "max_date",
    )


def quality_totals(report: DataFrame) -> DataFrame:
    """Whole-table counts: the sums of a per-asset quality report (one row)."""
    counts = [c for c in report.columns if c.startswith("n_")]
    return report.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def missing_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column, with their percentage of rows, largest first.

    Missing means null, NaN in a double column, or an asset id that is empty once stripped.
    """
    exprs = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        if field.name == "asset_id":
            missing = missing | (strip_ws(c) == "")
        exprs.append(F.count_if(missing).alias(field.name))
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    long = wide.unpivot(["_rows"], [f.name for f in raw.schema.fields], "column_name", "n_missing")
    return long.select(
        "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.round(F.try_divide(F.col("n_missing") * 100.0, F.col("_rows")), 4).alias("pct_missing"),
    ).orderBy(F.desc("n_missing"), F.asc("column_name"))
