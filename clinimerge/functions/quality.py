"""Bad-row flags: a row is good only when every source flag is false and every required field is present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinimerge.functions.text import is_blank

# Source flags and required fields of each feed, in the order reasons are listed.
REGISTRATION_FLAGS = ("srcbaddata",)
REGISTRATION_REQUIRED = ("joiningdate", "patientid")
BILL_FLAGS = ("srcbaddata", "srcbaddata1", "srcbaddata2")
BILL_REQUIRED = ("bookingid", "patientid", "bookingdate", "testid")
RESULT_FLAGS = ("srcbaddata", "srcbaddata1", "srcbaddata2")
RESULT_REQUIRED = ("bookingid", "patientid", "result", "resultdate", "biomarkername", "testname")


def _missing(df: DataFrame, field: str) -> Column:
    c = F.col(field)
    if isinstance(df.schema[field].dataType, StringType):
        return is_blank(c)
    return c.isNull()


def bad_row_columns(df: DataFrame, flags, required) -> tuple[Column, Column]:
    """(baddata, badreasons) for the rows of ``df``.

    Reasons list each source flag that is not false, then '<field> does not exist' for
    each missing field, joined by ' || '; NULL for a good row.
    """
    flag_hits = [F.coalesce(F.col(f), F.lit(True)) for f in flags]
    missing = [_missing(df, f) for f in required]
    reasons = [F.when(h, F.lit(f)) for h, f in zip(flag_hits, flags)]
    reasons += [F.when(m, F.lit(f"{f} does not exist")) for m, f in zip(missing, required)]
    bad = F.lit(False)
    for h in flag_hits + missing:
        bad = bad | h
    joined = F.concat_ws(" || ", *reasons)
    return bad, F.when(joined != "", joined)


def with_bad_rows(df: DataFrame, flags, required) -> DataFrame:
    bad, reasons = bad_row_columns(df, flags, required)
    return df.withColumn("baddata", bad).withColumn("badreasons", reasons)
