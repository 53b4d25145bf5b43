"""Loading in batches: the same facts as from all rows at once, and a retry that changes no stored row."""

from pyspark.sql import functions as F

from clinimerge.operators import cleanse, facts
from clinimerge.plans import batches
from clinimerge.sources.tables import read_table
from tests.oracle import bag


def test_batches_add_up_and_a_retry_changes_nothing(spark, small, scratch):
    feeds = [read_table(spark, small, name) for name in ("registrations", "bill_lines", "lab_results")]
    late = F.col("insertedon") >= F.lit("2024-04-01").cast("timestamp_ntz")
    mapping = read_table(spark, small, "biomarker_map")
    parts = {"early": [feed.where(~late) for feed in feeds], "late": [feed.where(late) for feed in feeds]}
    tables = batches.StoredTables(spark, scratch)
    reports, rows = [], []
    for name in ("early", "late", "late"):
        reports.append({r.tablename: (r.rowsbefore, r.rowsafter) for r in batches.load_batch(spark, scratch, name, *parts[name], mapping, "2025-01-01").collect()})
        rows.append({table: bag(tables.read(table).collect()) for table in (*batches.REPORTED, "persons", "waiting_bills", "package_members")} if len(reports) > 1 else None)
    assert all(before == -1 for before, _ in reports[0].values())
    assert all(reports[1][t][0] == after for t, (_, after) in reports[0].items())
    assert rows[1] == rows[2] and all(before == after for before, after in reports[2].values())

    whole = cleanse.cleanse_bill_lines_full(feeds[1])
    persons = tables.read("persons")
    columns = ("bookinghash", "patientid", "personid", "testid", "testname", "netamount", "department", "centreid")
    assert bag(tables.read("bill_items").select(*columns).collect()) == bag(facts.load_bill_items(whole, persons)[0].select(*columns).collect())
    assert bag(tables.read("bills").collect()) == bag(facts.load_bills(feeds[1], persons)[0].select(*tables.read("bills").columns).collect())
