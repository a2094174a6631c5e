"""Scalar column expressions. All are JVM-side built-ins, so they stay inside code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of text: space, tab, line feed, vertical tab, form feed
# and carriage return (the \s class of Java patterns). `trim` alone keeps tabs.
_EDGE_WS = " \t\n\u000b\f\r"

# The text forms a desk upload may use for a bar's start time, with the pattern that reads
# each: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm, yyyy/MM/dd HH:mm and yyyy-MM-dd HH:mm:ss.SSS.
UPLOAD_DATE_PATTERNS = (
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})()$",
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})()()$",
    r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2})()()$",
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})$",
)

# Number pattern accepted from text after commas and white space are removed.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip_ws(col: Column | str) -> Column:
    """Remove white space at both ends of a string (a plain character trim, no pattern)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_EDGE_WS))


def clean_id(col: Column | str) -> Column:
    """Strip an identifier; an empty result becomes null. Case is kept."""
    stripped = strip_ws(col)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def nan_to_null(col: Column | str) -> Column:
    """Spark treats NaN as a value (and `NaN > 80` is true); the bar model treats it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_finite(col: Column | str) -> Column:
    """True for a value that is neither null, NaN nor infinite. Never null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def minutes_between(later: Column, earlier: Column) -> Column:
    """Minutes from `earlier` to `later` as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(60_000_000.0)


def parse_number_text(col: Column | str) -> Column:
    """Read a decimal number from text: white space stripped, thousands commas removed.

    Empty text, `x`, `NaN`, `#N/A`, infinities and anything else that is not a plain decimal
    number become null instead of raising.
    """
    text = F.regexp_replace(strip_ws(col), ",", "")
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_timestamp_text(col: Column | str, patterns: tuple[str, ...] = UPLOAD_DATE_PATTERNS) -> Column:
    """Parse each row's text on its own against a list of forms into a zone-free timestamp.

    Each pattern captures year, month, day, hour, minute, second and milliseconds (the last two
    may be empty). The parts go to `try_make_timestamp_ntz`, so the wall-clock value is kept
    whatever the session zone, and impossible dates such as month 13 give null, not an error.
    So do a second of 60 and white space around the text.
    """
    text = F.col(col) if isinstance(col, str) else col
    parsed = []
    for pattern in patterns:
        part = [F.regexp_extract(text, pattern, i) for i in range(1, 8)]
        seconds = F.concat(
            F.when(part[5] == "", F.lit("0")).otherwise(part[5]),
            F.lit("."),
            F.when(part[6] == "", F.lit("0")).otherwise(part[6]),
        ).cast("decimal(9,6)")
        made = F.try_make_timestamp_ntz(
            part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
            part[3].cast("int"), part[4].cast("int"), seconds,
        )
        parsed.append(F.when(text.rlike(pattern) & (seconds < 60), made))
    return F.coalesce(*parsed)


def parse_exact_timestamp(col: Column | str) -> Column:
    """Read ``2026-01-05 09:30:00.123456`` (T instead of the blank, seconds and fraction optional)
    as a zone-free timestamp, to the microsecond; null for anything else."""
    text = strip_ws(col)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"), text.try_cast("timestamp_ntz"))


def clip(col: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Bound a value to [lo, hi]; a null stays null (unlike least/greatest, which drop it)."""
    return F.when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)


def same_sign(a: Column, b: Column) -> Column:
    """Whether two differences have the same sign, zero counting as its own sign."""
    return F.signum(a) == F.signum(b)
