"""Readers and writers for bar tables, desk uploads and delivered batches."""

from barwise.sources.tables import (
    normalize_columns,
    read_raw_csv,
    read_table,
    require_columns,
    table,
    write_csv,
    write_parquet,
)

__all__ = [
    "normalize_columns",
    "read_raw_csv",
    "read_table",
    "require_columns",
    "table",
    "write_csv",
    "write_parquet",
]
