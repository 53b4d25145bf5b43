"""Generic text and fingerprint expressions shared by the cleansing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"\s"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True for NULL or whitespace-only text."""
    c = col_(c)
    return c.isNull() | c.rlike(r"^\s*$")


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(~is_blank(c), c)


def empty_to_null(c) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def collapse_ws(c) -> Column:
    """Every run of whitespace becomes one space."""
    return F.regexp_replace(col_(c), r"\s+", " ")


def plain_number(c) -> Column:
    """A double as plain decimal text with no exponent: 900.0 -> '900.0', 1e7 -> '10000000.0'."""
    c = col_(c)
    as_text = c.cast("string")
    via_decimal = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,9)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(as_text.rlike("[eE]"), via_decimal).otherwise(as_text)


def fingerprint(*fields) -> Column:
    """Lower-case hex SHA-256 of the fields joined by '|', NULL fields as empty strings."""
    parts = [F.coalesce(col_(f).cast("string"), F.lit("")) for f in fields]
    return F.sha2(F.concat_ws("|", *parts), 256)


def ts_text(c) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS' for fingerprints."""
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def day_text(c) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd")


EPOCH = "1970-01-01 00:00:00"


def micros(c) -> Column:
    """Microseconds from 1970-01-01 of a wall-clock timestamp; no time zone (and so no
    daylight-saving shift) takes part."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col_(c).cast("timestamp_ntz"))


def whole_days(a, b) -> Column:
    """Whole days from ``b`` to ``a`` (truncated toward zero), NULL if either is NULL."""
    return ((micros(a) - micros(b)) / F.lit(86400000000)).cast("bigint")
