"""The daily incremental load and subject backfills.

One run folds the day's batches into the state folder:

1. extract each feed after its mark (marks as they stood when this run date first ran, so
   a rerun of the same day reads the same batches) and archive it under the run date;
2. match the batch's registrations against related stored records and log redirects of
   retired person ids (see :mod:`clinimerge.plans.persons`);
3. bring stored facts to their present persons, then add catalogs, visits, bills, bill lines,
   results and marts of the batch (see :mod:`clinimerge.plans.batches`);
4. fail if a stored fact belongs to no stored person.

Every table is versioned (see :mod:`clinimerge.sinks.tables`); nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators import audit, identity, master, quality
from clinimerge.operators.common import checkpoint
from clinimerge.plans import batches, ingest
from clinimerge.plans.batches import StoredTables
from clinimerge.plans.persons import match_persons
from clinimerge.session import scratch_dir
from clinimerge.sinks import tables as sinks
from clinimerge.sources import extract
from clinimerge.sources.tables import read_table

SUBJECT_TABLES = {
    "landing": (),
    "merged": ("person_records", "encounter_persons"),
    "billing": batches.BILLING_TABLES,
    "results": batches.RESULT_TABLES,
}
SUBJECT_FEEDS = {"billing": "bill_lines", "results": "lab_results"}
FLOOR_MARKS = {"registrations": "2000-01-01 00:00:00", "bill_lines": "2022-01-01 00:00:00", "lab_results": "2022-01-01 00:00:00"}
PUBLISHED = ("identifier_index", "person_records", "persons", "redirects", *batches.REPORTED, "visit_summary")


def run_marks(spark: SparkSession, folder: str, state: str, as_of: dt.date) -> DataFrame:
    """The marks this run date starts from, frozen the first time the date runs."""
    root = f"{state.rstrip('/')}/run_marks/{as_of.isoformat()}"
    frozen = sinks.read_current(spark, root)
    if frozen is not None:
        return frozen
    sinks.write_version(ingest.current_marks(spark, folder, state), root)
    return sinks.read_current(spark, root)


def published_counts(spark: SparkSession, state: str, names=PUBLISHED) -> DataFrame:
    tables = StoredTables(spark, state)
    return quality.table_row_counts({n: t for n in names if (t := tables.read(n)) is not None})


def check_fact_persons(spark: SparkSession, state: str) -> None:
    """Fail the load if a stored fact belongs to no stored person."""
    tables, loaded = StoredTables(spark, state), None
    for name in batches.FACTS:
        columns = [F.lit(name).alias("facttable"), F.lit(None).cast("string").alias("factid"), "labname", "personid", "bookingid"]
        table = tables.read(name).select(*columns)
        loaded = table if loaded is None else loaded.unionByName(table)
    redirects = tables.read("redirects").select(F.lit(None).cast("string").alias("labname"), F.col("src").alias("retiredid"), "applied")
    audit.require_consistent_facts(audit.fact_person_consistency(loaded, tables.read("persons"), redirects))


def finish_redirects(spark: SparkSession, state: str) -> None:
    """Mark the logged redirects as applied, once every stored fact is with its present person."""
    check_fact_persons(spark, state)
    tables = StoredTables(spark, state)
    redirects = tables.read("redirects")
    tables.write("redirects", master.mark_applied(redirects, redirects))


def daily_load(spark: SparkSession, folder: str, as_of: dt.date = ingest.DEFAULT_AS_OF, state: str | None = None) -> DataFrame:
    """Runs one day's load into ``state`` and returns the row counts of the published tables.

    ``load_reports/<day>`` in the state keeps each table's rows before and after the load, and its duration.
    """
    state = state or scratch_dir(spark, "daily-load")
    marks, day = run_marks(spark, folder, state, as_of), as_of.isoformat()
    feeds = [ingest.extract_increment(spark, folder, feed, as_of, state, marks=marks) for feed in ("registrations", "bill_lines", "lab_results")]
    report = batches.load_batch(spark, state, day, *feeds, read_table(spark, folder, "biomarker_map"), day, find_persons=match_persons)
    sinks.write_version(report, f"{state.rstrip('/')}/load_reports/{day}")
    finish_redirects(spark, state)
    return published_counts(spark, state)


def daily_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    return daily_load(spark, folder)


def reread_landing(spark: SparkSession, folder: str, state: str, as_of: dt.date) -> DataFrame:
    """Read every feed from its floor into a new archive and make that the current one."""
    name = scratch_dir(spark, "archive").rsplit("/", 1)[1]
    floor = spark.createDataFrame(list(FLOOR_MARKS.items()), "taskname string, value string")
    for feed in extract.FEEDS:
        ingest.extract_increment(spark, folder, feed, as_of, state, marks=floor, archive=f"{state.rstrip('/')}/{name}")
    ingest.use_archive(spark, state, name)
    return quality.table_row_counts({f: read_table(spark, ingest.archive_folder(spark, state), f) for f in extract.FEEDS})


def backfill(spark: SparkSession, folder: str, subject: str, state: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """Rebuilds one subject from nothing and returns the row counts of its tables.

    landing: every feed is read again from its floor into a new archive. merged: persons are
    matched afresh over all stored registrations, and facts follow them. billing and results:
    the subject's facts are built from every archived batch, and the feed's mark becomes the
    archive's latest time. Until a table's new version is whole, readers see the last one.
    """
    if subject not in SUBJECT_TABLES:
        raise ValueError(f"unknown subject {subject!r}")
    if subject == "landing":
        return reread_landing(spark, folder, state, as_of)
    tables, day = StoredTables(spark, state, afresh=SUBJECT_TABLES[subject]), f"backfill-{as_of.isoformat()}"
    registrations = batches.cleansed_registrations(spark, state).drop("batch_id")
    good = registrations.where(~F.col("baddata"))
    shared = checkpoint(identity.find_shared_identifiers(tables.read("identifier_evidence")), "shared-identifiers")
    cleansed = f"{batches.cleansed_archive(state)}/{day}"
    if subject == "merged":
        _, moved = match_persons(tables, registrations, shared)
        batches.move_facts(tables, moved)
    else:
        feed = SUBJECT_FEEDS[subject]
        archived = read_table(spark, ingest.archive_folder(spark, state), feed).drop("batch_id")
        if subject == "billing":
            batches.load_billing(tables, good, archived, tables.read("persons"), cleansed, day)
        else:
            batches.load_results(tables, archived, read_table(spark, folder, "biomarker_map"), tables.read("persons"), cleansed, day)
        marks = extract.next_marks(ingest.current_marks(spark, folder, state), {feed: archived})
        sinks.write_version(marks, f"{state.rstrip('/')}/marks")
    batches.load_marts(tables, good, shared, as_of.isoformat())
    finish_redirects(spark, state)
    return published_counts(spark, state, SUBJECT_TABLES[subject])


def backfill_subject(spark: SparkSession, folder: str, subject: str = "billing") -> DataFrame:
    """Loads one day into a fresh state, then backfills ``subject`` from its archive."""
    state = scratch_dir(spark, "backfill")
    daily_load(spark, folder, state=state)
    return backfill(spark, folder, subject, state)
