"""Revenue, trends and the load's consistency check, against plain loops. Small rows are made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from clinimerge.operators import audit, facts, marts
from clinimerge.sources.tables import read_table


def test_trend_compares_with_the_result_before(spark):
    day = dt.datetime
    rows = [
        (1, "lab", "hb", day(2024, 3, 1, 23), 5.0), (1, "lab", "hb", day(2024, 3, 2, 1), 7.0), (1, "lab", "hb", day(2024, 3, 2, 1), 7.5),
        (1, "lab", "hb", day(2024, 3, 12), 6.5), (1, "lab", None, day(2024, 3, 13), 9.0), (2, "lab", "hb", day(2024, 3, 1), 1.0),
    ]
    got = marts.biomarker_trend(spark.createDataFrame(rows, "personid bigint, labname string, code string, resultdate timestamp_ntz, value double"))
    assert [(r["personid"], r["change"], r["days"]) for r in got.orderBy("resultdate").collect()] == [(1, 2.5, 1), (1, -1.0, 10)]


def test_attribute_history_is_newest_first(spark):
    rows = [
        (1, "lab", dt.datetime(2024, 1, 1), None, None, "e1", "a@x.in", dt.date(1980, 2, 3)),
        (1, "lab", dt.datetime(2024, 5, 1), None, None, "e2", None, None),
        (1, "lab", None, dt.datetime(2024, 9, 1), None, "e3", "", None),
        (2, "lab", None, None, None, "e4", None, None),
    ]
    schema = "personid bigint, labname string, updateddate timestamp_ntz, joiningdate timestamp_ntz, insertedon timestamp_ntz, encounterid string, email string, birthdate date"
    got = marts.attribute_history(spark.createDataFrame(rows, schema), ("encounterid", "email", "birthdate"))
    assert {(r.personid, r.attribute): (r.currentvalue, r.history) for r in got.collect()} == {
        (1, "encounterid"): ("e2", ["e2", "e1", "e3"]),
        (1, "email"): ("a@x.in", ["a@x.in", ""]),
        (1, "birthdate"): ("1980-02-03", ["1980-02-03"]),
        (2, "encounterid"): ("e4", ["e4"]),
    }


def test_revenue_counts_each_package_once(spark, small):
    lines = read_table(spark, small, "bill_lines")
    packages, single = {}, {}
    for r in facts.good_bill_lines(lines).collect():
        if r.packageid is not None:
            rank = (-r.bookingdate.timestamp(), r.netamount is None, -(r.netamount or 0), r.testid or "~", r.centreid is None, r.centreid or "")
            key = (r.labname, r.bookingid, r.packageid)
            packages[key] = min(packages.get(key, (rank, r)), (rank, r), key=lambda pair: pair[0])
        else:
            key = (r.labname, r.bookingid, r.encounterid, r.patientid, r.bookingdate.date(), r.testid, r.netamount)
            single[key] = min(single.get(key, r), r, key=lambda row: (row.centreid is None, row.centreid or ""))
    want = defaultdict(Decimal)
    for r in [*single.values(), *(row for _, row in packages.values())]:
        want[r.labname, r.centreid, r.bookingdate.date()] += Decimal(str(r.netamount or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    got = facts.centre_daily_revenue(lines)
    assert dict(got.dtypes)["net"] == "decimal(38,2)"
    assert packages and single and {(r.labname, r.centreid, r.day): r.net for r in got.collect()} == want


def test_a_load_with_lost_facts_fails(spark):
    lost = spark.createDataFrame([("bills",), ("visits",), ("bills",)], "facttable string")
    with pytest.raises(ValueError, match="bills 2, visits 1"):
        audit.require_consistent_facts(lost)
    audit.require_consistent_facts(lost.limit(0))
