"""Folding batches of the feeds into stored catalogs, persons, facts and marts.

A load reads its batch and the stored tables, never earlier batches of the bill or result feed:

* facts whose patient isn't registered yet wait in a table of their own and are tried again with
  every load;
* facts keep, of each line's versions, the newest; stored rows compete with those of the batch;
* a package keeps the member line that stands for it, so that later members can still replace it.

Loading a batch again under its name changes no row. Every table is written as a new version.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators import cleanse, dimensions, facts, identity, marts
from clinimerge.operators.common import checkpoint, dense_ids, side_by_side
from clinimerge.sinks import tables as sinks

ITEM_COLUMNS = (
    "bookinghash", "labname", "patientid", "encounterid", "bookingid", "testid", "testname", "packageid", "packagename", "linetype", "bookingdate",
    "netamount", "centreid", "centrename", "channelid", "channel", "billstatusid", "departmentid", "department", "insertedon",
)
RESULT_COLUMNS = (
    "biomarkerhash", "labname", "patientid", "encounterid", "bookingid", "testid", "biomarkerid", "stamp", "code", "resulttype_c", "resultnumber", "resulttext",
    "resultdate", "rawtestname", "rawbiomarkername", "insertedon",
)
#: Tables that each load reports on.
REPORTED = (
    "centres", "referrers", "item_catalog", "biomarker_catalog", "golden_records", "visits", "bills", "bill_items", "numeric_results", "text_results",
    "latest_activity", "person_summary", "contact_directory", "billing_detail", "biomarker_history", "latest_biomarkers", "text_result_history",
    "item_name_groups",
)


#: Stored facts with a person id.
FACTS = ("visits", "bills", "bill_items", "numeric_results", "text_results")
BILLING_TABLES = ("visits", "waiting_visits", "bills", "waiting_bills", "bill_items", "waiting_bill_items", "package_members")
RESULT_TABLES = ("numeric_results", "text_results", "waiting_results")


class StoredTables:
    """Versioned tables of one folder, with the row counts that writing them has shown.

    Tables named in ``afresh`` count as missing until they are written, so they are built from
    nothing while others still read their last version.
    """

    def __init__(self, spark: SparkSession, state: str, afresh: Iterable[str] = ()):
        self.spark, self.root, self.rows, self.afresh = spark, f"{state.rstrip('/')}/tables", {}, set(afresh)

    def read(self, name: str) -> DataFrame | None:
        return None if name in self.afresh else sinks.read_current(self.spark, f"{self.root}/{name}")

    def write(self, name: str, table: DataFrame) -> DataFrame:
        seen = Observation()
        sinks.write_version(table.observe(seen, F.count(F.lit(1)).alias("rows")), f"{self.root}/{name}")
        self.rows[name] = seen.get["rows"]
        self.afresh.discard(name)
        return self.read(name)

    def write_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Write tables that don't read each other at the same time."""
        return side_by_side(self.spark, *(partial(self.write, name, table) for name, table in tables.items()))

    def extend(self, name: str, new: DataFrame) -> DataFrame:
        """The stored rows and new ones of the same columns."""
        stored = self.read(name)
        return new if stored is None else stored.unionByName(new.select(*stored.columns))


def extend_persons(stored: DataFrame | None, good_registrations: DataFrame) -> DataFrame:
    """A person id for each new patient code of a tenant; ids once given never change."""
    keys = ["labname", "patientid"]
    new = good_registrations.where("patientid IS NOT NULL").select(*keys).distinct()
    if stored is None:
        return dense_ids(new, keys, id_col="personid").select(*keys, "personid")
    last = stored.agg(F.max("personid")).first()[0] or 0
    found = dense_ids(new.join(stored, keys, "left_anti"), keys, id_col="personid", base=last)
    return stored.unionByName(found.select(*stored.columns))


def persons_by_code(tables: StoredTables, cleansed: DataFrame, shared: DataFrame) -> tuple[DataFrame, None]:
    """One person for each patient code of a tenant; no stored fact ever changes its person."""
    return tables.write("persons", extend_persons(tables.read("persons"), cleansed.where(~F.col("baddata")))), None


def _with_waiting(tables: StoredTables, name: str, new: DataFrame, persons: DataFrame) -> DataFrame:
    """New facts and those that have waited, as far as they have a person now; the others wait on."""
    came, keys = tables.extend(f"waiting_{name}", new), [c for c in persons.columns if c != "personid"]
    placed = checkpoint(came.join(persons, keys, "left").select(*came.columns, "personid"), f"{name}-to-load")
    # Only facts that wait must be free of repeats here: of the others each table keeps one version.
    tables.write(f"waiting_{name}", placed.where("personid IS NULL").drop("personid").distinct())
    return placed.where("personid IS NOT NULL")


def _load_items(tables: StoredTables, lines: DataFrame, persons: DataFrame, archive: str, batch_id: str) -> DataFrame:
    """Bill lines of the batch; packages that it touches are weighed anew and lose their earlier package row."""
    touched = lines.where("packageid IS NOT NULL").select(*cleanse.PACKAGE_KEYS).distinct()
    on_package = [F.col(f"stored.{k}").eqNullSafe(F.col(f"touched.{k}")) for k in cleanse.PACKAGE_KEYS]
    members = tables.read("package_members")
    if members is not None:
        lines = lines.unionByName(members.alias("stored").join(touched.alias("touched"), on_package, "left_semi"))
        members = members.alias("stored").join(touched.alias("touched"), on_package, "left_anti")
    chosen = cleanse.package_members(lines).select(*lines.columns)
    cleansed = sinks.archive_batch(cleanse.cleanse_bill_lines_full(lines), f"{archive}/bill_lines", batch_id)
    tables.write("package_members", chosen if members is None else members.unionByName(chosen))
    for name in ("waiting_bill_items", "bill_items"):
        stored = tables.read(name)
        if stored is not None:
            packages = stored.where("linetype = 'package'").alias("stored").join(touched.alias("touched"), on_package, "left_anti")
            tables.write(name, stored.where("linetype != 'package'").unionByName(packages))
    new = _with_waiting(tables, "bill_items", facts.item_candidates(cleansed).select(*ITEM_COLUMNS), persons)
    return tables.write("bill_items", facts.newest_items(tables.extend("bill_items", new)))


def load_billing(tables: StoredTables, registrations: DataFrame, lines: DataFrame, persons: DataFrame, archive: str, batch_id: str) -> None:
    """Visits, bills and bill lines of new bill lines and good registrations."""

    def visits() -> None:
        came = facts.visits_from(facts.bill_headers(lines), registrations)
        tables.write("visits", tables.extend("visits", _with_waiting(tables, "visits", came, persons)).distinct())

    def bills() -> None:
        billed = _with_waiting(tables, "bills", facts.bill_candidates(lines), persons)
        tables.write("bills", facts.newest_bills(tables.extend("bills", billed.select(*facts.BILL_KEYS, "personid", "bookingdate", "total", "channelid", "centreid"))))

    side_by_side(tables.spark, lambda: _load_items(tables, lines, persons, archive, batch_id), visits, bills)


def load_results(tables: StoredTables, results: DataFrame, mapping: DataFrame, persons: DataFrame, archive: str, batch_id: str) -> None:
    """Numeric and text results of new lab results."""
    keyed = sinks.archive_batch(facts.with_result_keys(cleanse.cleanse_lab_results_full(results), mapping), f"{archive}/lab_results", batch_id)
    measured = _with_waiting(tables, "results", keyed.where("NOT baddata AND resulttype_c IN ('n', 't')").select(*RESULT_COLUMNS), persons)

    def load(name: str, kind: str) -> None:
        tables.write(name, facts.newest_results(tables.extend(name, measured.where(F.col("resulttype_c") == kind))))

    side_by_side(tables.spark, lambda: load("numeric_results", "n"), lambda: load("text_results", "t"))


def move_facts(tables: StoredTables, moved: DataFrame | None) -> None:
    """Bring stored facts to the present persons of their encounters."""
    if moved is None or moved.isEmpty():
        return
    stored = {name: table for name in FACTS if (table := tables.read(name)) is not None}
    tables.write_all({name: facts.follow_persons(table, moved) for name, table in stored.items()})


def load_marts(tables: StoredTables, registrations: DataFrame, shared: DataFrame, as_of: str) -> None:
    """Build the marts from the stored facts and all good cleansed registrations."""
    persons = tables.read("persons")
    items = tables.read("bill_items")
    numeric = tables.read("numeric_results").withColumn("value", F.col("resultnumber").cast("double"))
    texts = tables.read("text_results").withColumn("text", F.col("resulttext"))
    known = registrations.join(persons, [c for c in persons.columns if c != "personid"])
    golden, summary = tables.write_all({"golden_records": marts.golden_records(known), "visit_summary": facts.summarize_visits(tables.read("visits"))})
    tables.write_all({
        "latest_activity": marts.latest_activity(items, golden, summary),
        "person_summary": marts.person_summary(golden, summary, shared, as_of),
        "contact_directory": marts.contact_directory(golden, summary, shared),
        "billing_detail": marts.billing_detail(items),
        "biomarker_history": marts.biomarker_history(numeric),
        "latest_biomarkers": marts.latest_biomarkers(numeric),
        "text_result_history": marts.text_result_history(texts, tables.read("biomarker_catalog")),
        "item_name_groups": facts.item_name_groups(tables.read("item_catalog")),
    })


def cleansed_archive(state: str) -> str:
    """Folder of the cleansed feeds, by batch."""
    return f"{state.rstrip('/')}/cleansed"


def cleansed_registrations(spark: SparkSession, state: str) -> DataFrame:
    """Cleansed registrations of all batches, with ``batch_id`` as text."""
    return sinks.read_archive(spark, f"{cleansed_archive(state)}/registrations").withColumn("batch_id", F.col("batch_id").cast("string"))


def load_batch(
    spark: SparkSession, state: str, batch_id: str, registrations: DataFrame, lines: DataFrame, results: DataFrame, mapping: DataFrame, as_of: str,
    find_persons: Callable[[StoredTables, DataFrame, DataFrame], tuple[DataFrame, DataFrame | None]] = persons_by_code,
) -> DataFrame:
    """Fold one batch of each feed into the tables under ``state``; ``tablename, rowsbefore, rowsafter, seconds``.

    An empty table counts as -1. A batch that is loaded again must come under the same ``batch_id``.
    ``find_persons`` takes the stored tables, the batch's cleansed registrations and the identifiers
    that many people share; it returns the person of each key and the keys whose person changed.
    """
    began, archive = time.monotonic(), cleansed_archive(state)
    tables = StoredTables(spark, state)
    before = {name: stored.count() for name in REPORTED if (stored := tables.read(name)) is not None}

    sinks.archive_batch(cleanse.with_dedupe_key(cleanse.with_clean_registration_fields(registrations)), f"{archive}/registrations", batch_id)
    # A batch without registrations has no part files, so its own rows are found by the folder's column.
    cleansed = cleansed_registrations(spark, state)
    arrived = cleansed.where(F.col("batch_id") == batch_id).drop("batch_id")
    evidence = tables.write("identifier_evidence", identity.collect_identifier_evidence(tables.read("identifier_evidence"), arrived))
    shared = checkpoint(identity.find_shared_identifiers(evidence), "shared-identifiers")
    persons, moved = find_persons(tables, arrived, shared)
    move_facts(tables, moved)

    side_by_side(
        spark,
        lambda: load_results(tables, results, mapping, persons, archive, batch_id),
        lambda: load_billing(tables, arrived.where(~F.col("baddata")), lines, persons, archive, batch_id),
        lambda: tables.write("biomarker_catalog", dimensions.extend_biomarker_catalog(tables.read("biomarker_catalog"), results, mapping)),
        lambda: tables.write("centres", dimensions.extend_centres(tables.read("centres"), registrations, lines, results)),
        lambda: tables.write("referrers", dimensions.extend_referrers(tables.read("referrers"), lines)),
        lambda: tables.write("item_catalog", dimensions.extend_item_catalog(tables.read("item_catalog"), lines)),
    )
    load_marts(tables, cleansed.where(~F.col("baddata")), shared, as_of)

    seconds = time.monotonic() - began
    counts = [(name, before.get(name) or -1, tables.rows[name] or -1, seconds) for name in REPORTED]
    return spark.createDataFrame(counts, "tablename string, rowsbefore long, rowsafter long, seconds double")


Batch = tuple[str, DataFrame, DataFrame, DataFrame]


def catch_up(spark: SparkSession, state: str, batches: Sequence[Batch], mapping: DataFrame, as_of: str) -> DataFrame:
    """Load missed batches (name, registrations, bill lines, lab results) in turn; the report of each, numbered from 1."""
    reports = [load_batch(spark, state, name, *feeds, mapping, as_of).withColumn("batch", F.lit(number).cast("long")) for number, (name, *feeds) in enumerate(batches, 1)]
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report.select("batch", "tablename", "rowsbefore", "rowsafter", "seconds")
