"""Column rules for lab results: result typing, parsed numbers, biomarker stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinimerge.functions.text import col_, strip_ws

NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TAG_PATTERN = r"<[^>]*>"
HTML_MIN_LENGTH = 75


def result_type(raw) -> Column:
    """'n' numeric, 'h' HTML (long and tagged), 't' text, NULL for NULL."""
    v = col_(raw)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(strip_ws(v).rlike(NUMERIC_PATTERN), "n")
        .when((F.length(v) > HTML_MIN_LENGTH) & v.rlike(TAG_PATTERN), "h")
        .otherwise("t")
    )


def result_text(raw) -> Column:
    """Tags replaced by spaces and whitespace runs collapsed; not trimmed."""
    return F.regexp_replace(F.regexp_replace(col_(raw), TAG_PATTERN, " "), r"\s+", " ")


def result_number(raw) -> Column:
    """The numeric value as decimal(38,9), rounded half up; NULL unless the value is numeric."""
    t = strip_ws(col_(raw))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("decimal(38,9)"))


def _stamp_part(c) -> Column:
    return F.coalesce(F.regexp_replace(F.lower(col_(c)), r"[^a-z0-9&-]", ""), F.lit(""))


def biomarker_stamp(testname, biomarkername, unit) -> Column:
    """'test__biomarker__unit' key into the biomarker mapping; NULL when all three are NULL."""
    u = F.coalesce(F.regexp_replace(F.lower(col_(unit)), r"\s", ""), F.lit(""))
    stamp = F.concat(_stamp_part(testname), F.lit("__"), _stamp_part(biomarkername), F.lit("__"), u)
    all_null = col_(testname).isNull() & col_(biomarkername).isNull() & col_(unit).isNull()
    return F.when(~all_null, stamp)
