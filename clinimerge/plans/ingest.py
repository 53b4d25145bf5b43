"""Ingestion jobs: incremental extraction with archive and marks, mark advancement, master
files and checked table refreshes.

State (archives, marks, refreshed tables) lives under a state folder; jobs given none use
a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.session import scratch_dir
from clinimerge.sinks import tables as sinks
from clinimerge.sources import extract
from clinimerge.sources.master import load_centre_master
from clinimerge.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _state(spark: SparkSession, state: str | None, name: str) -> str:
    return f"{state.rstrip('/')}/{name}" if state else scratch_dir(spark, name)


def current_marks(spark: SparkSession, folder: str, state: str | None) -> DataFrame:
    """The marks table: the latest written version under the state folder, else the folder's table."""
    stored = sinks.read_current(spark, f"{state.rstrip('/')}/marks") if state else None
    if stored is not None:
        return stored.select("taskname", F.date_format("new_mark", extract.MARK_FORMAT).alias("value"))
    return read_table(spark, folder, "watermarks")


def archive_folder(spark: SparkSession, state: str) -> str:
    """Folder of the current feed archives under a state folder; each feed is ``<name>.parquet`` in it.

    A rebuilt archive has a folder of its own and becomes current when :func:`use_archive` names it.
    """
    current = sinks.read_current(spark, f"{state.rstrip('/')}/current_archive")
    return f"{state.rstrip('/')}/{current.first()['folder'] if current is not None else 'archive'}"


def use_archive(spark: SparkSession, state: str, folder: str) -> None:
    sinks.write_version(spark.createDataFrame([(folder,)], "folder string"), f"{state.rstrip('/')}/current_archive")


def extract_increment(
    spark: SparkSession, folder: str, feed_name: str, as_of: dt.date = DEFAULT_AS_OF, state: str | None = None,
    marks: DataFrame | None = None, archive: str | None = None,
) -> DataFrame:
    """Reads one feed's new batch, archives it under the run date, then advances its mark.

    The batch id is the run date, so a retry of the same run replaces its own batch and
    adds nothing. The new mark is written only after the archive. An empty batch is
    logged; for registrations it raises, which stops the run. ``archive`` names another
    folder than the current archive.
    """
    feed = extract.FEEDS[feed_name]
    if marks is None:
        marks = current_marks(spark, folder, state)
    mark = extract.read_mark(marks, feed_name)
    batch = extract.incremental_extract(read_table(spark, folder, feed_name), feed, mark, as_of)
    folder_of_feeds = archive or (archive_folder(spark, state) if state else scratch_dir(spark, "archive"))
    archive_root = f"{folder_of_feeds}/{feed_name}.parquet"
    batch_id = as_of.isoformat()
    sinks.archive_batch(batch, archive_root, batch_id)
    archived = sinks.read_archive(spark, archive_root)
    base = current_marks(spark, folder, state)
    new = extract.next_marks(base, {feed_name: archived.drop("batch_id")})
    sinks.write_version(new, _state(spark, state, "marks"))
    this_batch = archived.where(F.col("batch_id") == batch_id).drop("batch_id")
    if this_batch.isEmpty():
        log.warning("no new rows for feed %s after %s", feed_name, mark)
        if feed_name == "registrations":
            raise RuntimeError(f"no new registrations after {mark}: stopping the run")
    return this_batch


def extract_registrations_increment(spark: SparkSession, folder: str) -> DataFrame:
    return extract_increment(spark, folder, "registrations")


def extract_bill_lines_increment(spark: SparkSession, folder: str) -> DataFrame:
    return extract_increment(spark, folder, "bill_lines")


def extract_lab_results_increment(spark: SparkSession, folder: str) -> DataFrame:
    return extract_increment(spark, folder, "lab_results")


def advance_watermarks(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Next mark per feed from its archive (here the whole feed table); replaces the marks
    table and logs feeds that had no data."""
    archives = {name: read_table(spark, folder, name) for name in extract.FEEDS}
    marks = extract.next_marks(read_table(spark, folder, "watermarks"), archives)
    root = _state(spark, state, "marks")
    version = sinks.write_version(marks, root)
    written = spark.read.parquet(sinks.version_path(root, version))
    empty = [r["taskname"] for r in written.where("no_data").select("taskname").collect()]
    if empty:
        log.warning("feeds with no data: %s", ", ".join(sorted(empty)))
    return written


def load_master_file(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Types the raw centre master and replaces the master table with it."""
    typed = load_centre_master(read_table(spark, folder, "centre_master"))
    return sinks.refresh_table(typed, _state(spark, state, "centre_master"))


REFRESH_QUERY = "select encounterid, patientid, labname, joiningdate from registrations"


def refresh_table(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Replaces a table with a query result, failing on NULL required columns, clustered by tenant and date."""
    read_table(spark, folder, "registrations").createOrReplaceTempView("registrations")
    result = spark.sql(REFRESH_QUERY)
    return sinks.refresh_table(
        result, _state(spark, state, "registrations_snapshot"), required=["encounterid", "labname"],
        cluster_by=["labname", "joiningdate"],
    )


# Reference SQL (DuckDB dialect) stating what some of the jobs above return.


def _increment_sql(feed: str, event: str, cutoff: str) -> str:
    return f"""
with m as (
  select coalesce(
    (select case when regexp_full_match(value, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                 then try_strptime(value, '%Y-%m-%d %H:%M:%S') end
     from watermarks where taskname = '{feed}'),
    timestamp '2000-01-01 00:00:00') as mark)
select f.* from {feed} f, m where {event} > m.mark and {event} < timestamp '{cutoff}'
"""


EXTRACT_REGISTRATIONS_INCREMENT_SQL = _increment_sql("registrations", "coalesce(f.updateddate, f.joiningdate)", "2025-01-01 00:00:00")
EXTRACT_BILL_LINES_INCREMENT_SQL = _increment_sql("bill_lines", "f.bookingdate", "2024-12-31 00:00:00")
EXTRACT_LAB_RESULTS_INCREMENT_SQL = _increment_sql("lab_results", "coalesce(f.authenticateddate, f.resultdate)", "2024-12-31 00:00:00")

ADVANCE_WATERMARKS_SQL = """
with c as (
  select 'registrations' as taskname, max(coalesce(updateddate, joiningdate)) as candidate from registrations
  union all select 'bill_lines', max(bookingdate) from bill_lines
  union all select 'lab_results', max(coalesce(authenticateddate, resultdate)) from lab_results),
x as (
  select w.taskname, w.value as old_mark,
    coalesce(c.candidate, case when regexp_full_match(w.value, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                               then try_strptime(w.value, '%Y-%m-%d %H:%M:%S') end) as new_mark,
    c.taskname is not null and c.candidate is null as no_data
  from watermarks w left join c on c.taskname = w.taskname)
select taskname, old_mark, new_mark, no_data,
  coalesce((select bool_or(taskname = 'registrations' and no_data) from x), false) as stop_run
from x
"""

LOAD_MASTER_FILE_SQL = """
select lower(centreid) as centreid, lower(centrecode) as centrecode, lower(centrename) as centrename,
  lower(city) as city, lower(state) as state,
  case when departmentcode = '' then null when length(departmentcode) < 4 then lpad(lower(departmentcode), 4, '0')
       else lower(departmentcode) end as departmentcode,
  lower(regioncode) as regioncode,
  case when lower(isactive) in ('true', '1') then true when lower(isactive) in ('false', '0') then false end as isactive,
  case when regexp_full_match(openedon, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') then try_strptime(openedon, '%Y-%m-%d %H:%M:%S')
       when regexp_full_match(openedon, '\\d{4}-\\d{2}-\\d{2}') then try_strptime(openedon, '%Y-%m-%d') end as openedon,
  case when regexp_full_match(capacity, '[0-9]+') then try_cast(capacity as bigint) end as capacity
from centre_master
"""

REFRESH_TABLE_SQL = REFRESH_QUERY
