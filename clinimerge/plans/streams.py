"""Streaming jobs over a table folder: each runs its stream until the input is drained
(available-now trigger) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinimerge.plans.registrations import CLEANSED_REGISTRATIONS_CTES
from clinimerge.session import scratch_dir
from clinimerge.sources.tables import table_path
from clinimerge.streaming import jobs


def stream_cleanse_registrations(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    root = state or scratch_dir(spark, "stream-cleanse")
    sink, progress = f"{root}/cleansed", f"{root}/progress"
    q = jobs.cleanse_registrations_stream(jobs.stream_source(spark, table_path(folder, "registrations")), sink, progress)
    q.awaitTermination()
    return spark.read.parquet(sink).select("encounterid", "patientid", "labname", "name", "mobile", "email", "baddata")


def stream_bill_line_upsert(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    root = state or scratch_dir(spark, "stream-lines")
    target, quarantine, progress = f"{root}/lines", f"{root}/quarantine", f"{root}/progress"
    q = jobs.upsert_lines_stream(jobs.stream_source(spark, table_path(folder, "bill_lines")), target, quarantine, progress)
    q.awaitTermination()
    return spark.read.parquet(target).select(*jobs.LINE_COLUMNS)


# Reference SQL (DuckDB dialect): what each stream leaves behind once its input is drained.

STREAM_CLEANSE_REGISTRATIONS_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES}
select encounterid, patientid, labname, c_name as name, c_mobile as mobile, c_email as email, c_baddata as baddata
from cleansed
"""

STREAM_BILL_LINE_UPSERT_SQL = """
select labname, bookingid, testid, productcode, encounterid, netamount, insertedon from (
  select *, row_number() over (partition by labname, bookingid, testid, productcode
    order by insertedon desc nulls last, netamount desc nulls last, encounterid desc nulls last) as rn
  from bill_lines where bookingid is not null and testid is not null) z
where rn = 1
"""
