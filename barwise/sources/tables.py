"""Table access: Parquet and CSV readers, schema checks and sinks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header, every column read as text (types are cast explicitly later).

    Text comes back character by character: quotes are doubled inside quotes, a backslash is a
    plain character, and quoted fields keep outer spaces and line breaks. A file with quoted
    line breaks cannot be split, so large deliveries should come in many files.
    """
    if not path.lower().rstrip("/").endswith(".csv"):
        raise ValueError(f"expected a .csv file, got {path!r}")
    options = {"header": True, "inferSchema": False, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "maxCharsPerColumn": -1}
    return spark.read.options(**options).csv(path)


def read_table(spark: SparkSession, path: str, required: Iterable[str] = ()) -> DataFrame:
    """Parquet or CSV chosen by suffix; otherwise Parquet is tried first, then CSV.

    Column names are normalised and the required columns checked before any job runs.
    """
    lowered = path.lower().rstrip("/")
    if lowered.endswith(".csv"):
        df = read_raw_csv(spark, path)
    elif lowered.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        try:
            df = spark.read.parquet(path)
        except Exception:
            df = spark.read.option("header", True).csv(path)
    df = normalize_columns(df)
    return require_columns(df, required)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names; two names that collide are an error."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Fail, naming every missing column, when the frame lacks any required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Overwrite a Parquet dataset and return its path."""
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """UTF-8 CSV with a header, even when empty; values are written as they are (white space
    kept). Intervals and timestamps are written as text."""
    out = df.select(
        *[
            F.col(f.name).cast("string").alias(f.name)
            if f.dataType.typeName() in ("day_time_interval", "timestamp_ntz", "timestamp")
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet dataset that an earlier run may have written, else an empty table.

    Only a missing or still empty folder counts as absent; any other fault is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
