"""Incremental extraction: reading each feed between its stored mark and a cut-off, and
computing the next marks.

A mark is one scalar per feed. It is read on the driver and applied as a literal bound, so
the predicate reaches the Parquet scan (row-group skipping, partition pruning).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FLOOR_MARK = "2000-01-01 00:00:00"


@dataclass(frozen=True)
class Feed:
    """A landing feed: its table, the columns giving its event time (first non-NULL wins) and
    how many days before the run date its cut-off lies."""

    name: str
    time_columns: tuple[str, ...]
    lag_days: int


FEEDS = {
    "registrations": Feed("registrations", ("updateddate", "joiningdate"), 0),
    "bill_lines": Feed("bill_lines", ("bookingdate",), 1),
    "lab_results": Feed("lab_results", ("authenticateddate", "resultdate"), 1),
}


def event_time(feed: Feed) -> Column:
    return F.coalesce(*[F.col(c) for c in feed.time_columns])


def parse_mark(text: Column) -> Column:
    """Mark text 'yyyy-MM-dd HH:mm:ss', with or without a fraction, as a timestamp without zone; anything else is NULL."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    return F.when(ok, text.try_cast("timestamp_ntz"))


def read_mark(marks: DataFrame, taskname: str) -> dt.datetime:
    """The stored mark of one feed; a missing, NULL or unreadable mark is the floor date."""
    row = marks.where(F.col("taskname") == taskname).select(parse_mark(F.col("value")).alias("m")).first()
    if row is None or row["m"] is None:
        return dt.datetime.fromisoformat(FLOOR_MARK)
    return row["m"]


def cutoff(as_of: dt.date, lag_days: int) -> dt.datetime:
    """Midnight starting ``as_of - lag_days``; the exclusive upper bound of a batch."""
    d = as_of - dt.timedelta(days=lag_days)
    return dt.datetime(d.year, d.month, d.day)


def between_marks(feed: Feed, lower: dt.datetime, upper: dt.datetime) -> Column:
    """``lower < coalesce(time columns) < upper`` written as an OR of plain comparisons,
    which Parquet filter pushdown understands (a coalesce would not be pushed)."""
    lo = F.lit(lower.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(upper.isoformat(sep=" ")).cast("timestamp_ntz")
    cond = None
    earlier_null = F.lit(True)
    for c in feed.time_columns:
        term = earlier_null & (F.col(c) > lo) & (F.col(c) < hi)
        cond = term if cond is None else cond | term
        earlier_null = earlier_null & F.col(c).isNull()
    return cond


def incremental_extract(source: DataFrame, feed: Feed, mark: dt.datetime, as_of: dt.date) -> DataFrame:
    """Rows strictly after the mark and strictly before the cut-off, unchanged (a bag)."""
    return source.where(between_marks(feed, mark, cutoff(as_of, feed.lag_days)))


def next_marks(marks: DataFrame, archives: dict[str, DataFrame]) -> DataFrame:
    """New mark per feed: the greatest event time in its archive, else the old mark.

    One row per stored mark (taskname, old_mark, new_mark, no_data, stop_run). Feeds with
    no archived time are flagged ``no_data``; ``stop_run`` is set on every row when the
    registrations feed has none.
    """
    spark = marks.sparkSession
    cands = None
    for name, df in archives.items():
        m = df.agg(F.max(event_time(FEEDS[name])).alias("candidate")).select(F.lit(name).alias("taskname"), "candidate")
        cands = m if cands is None else cands.unionByName(m)
    if cands is None:
        cands = spark.createDataFrame([], "taskname string, candidate timestamp_ntz")
    out = marks.join(cands, "taskname", "left").select(
        "taskname",
        F.col("value").alias("old_mark"),
        F.coalesce(F.col("candidate"), parse_mark(F.col("value"))).alias("new_mark"),
        (F.col("taskname").isin(list(archives)) & F.col("candidate").isNull()).alias("no_data"),
    )
    stop = out.agg(
        F.coalesce(F.bool_or((F.col("taskname") == "registrations") & F.col("no_data")), F.lit(False)).alias("stop_run")
    )
    return out.crossJoin(stop)
