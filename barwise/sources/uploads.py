"""Desk spreadsheet uploads: every value arrives as text and is typed row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import clean_id, is_finite, parse_number_text, parse_timestamp_text
from barwise.sources.tables import require_columns

UPLOAD_COLUMNS = ("upload_row_id", "file_name", "asset_id", "date", "open", "high", "low", "close", "volume")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def type_uploads(uploads: DataFrame) -> DataFrame:
    """Typed upload rows; unparseable text becomes null instead of an error. Repeats all stay.

    Ids are stripped (empty becomes null, case kept); each date is parsed from the accepted
    forms on its own; numbers lose white space and thousands commas, and anything that is
    not a finite decimal number (``x``, ``NaN``, ``#N/A``, infinities) becomes null.
    """
    require_columns(uploads, UPLOAD_COLUMNS)
    values = []
    for c in VALUE_COLUMNS:
        number = parse_number_text(F.col(c))
        values.append(F.when(is_finite(number), number).alias(c))
    return uploads.select(
        "upload_row_id", "file_name",
        clean_id(F.col("asset_id")).alias("asset_id"),
        parse_timestamp_text(F.col("date")).alias("date"),
        *values,
    )
