"""Column expressions shared by the operators (all built-in Spark functions)."""

from barwise.functions.columns import (
    clean_id,
    clip,
    is_finite,
    minutes_between,
    nan_to_null,
    parse_exact_timestamp,
    parse_number_text,
    parse_timestamp_text,
    same_sign,
    strip_ws,
)

__all__ = [
    "clean_id",
    "clip",
    "is_finite",
    "minutes_between",
    "nan_to_null",
    "parse_exact_timestamp",
    "parse_number_text",
    "parse_timestamp_text",
    "same_sign",
    "strip_ws",
]
