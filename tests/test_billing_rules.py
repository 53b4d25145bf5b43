"""Bill-line and invoice rules on small hand-built rows (amounts and codes are made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clinimerge.functions import billing as B
from clinimerge.operators import cleanse, facts

LINE_SCHEMA = (
    "labname string, bookingid string, packageid string, packagename string, testid string, srcbaddata boolean, "
    "bookingdate timestamp_ntz, grossamount double, discount double, netamount double, tax double"
)


def test_line_amounts(spark):
    rows = [(100.0, -10.0, 0.0, 120.0, 5.0), (100.0, None, 80.0, 50.0, 5.0), (100.0, 3.0, None, 90.0, None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "l double, a double, o double, b double, t double")
    am = B.line_amounts("l", "a", "o", "b", "t")
    out = [tuple(r) for r in df.select(am["gross"], am["discount"], am["net"]).collect()]
    assert out == [(105.0, 10.0, 95.0), (105.0, 20.0, 80.0), (None, 10.0, 90.0), (None, 0.0, 0.0)]


def test_codes_decode_case_insensitively(spark):
    df = spark.createDataFrame([("W",), ("o",), ("z",), (None,)], "c string")
    assert [r[0] for r in df.select(B.decode("c", B.CHANNEL_LABELS)).collect()] == ["walk-in", "on-site camp ", None, None]


def test_numeric_codes_lose_leading_zeros(spark):
    df = spark.createDataFrame([("000012345",), ("000",), ("ab0012",), ("0a1",)], "c string")
    assert [r[0] for r in df.select(B.strip_numeric_zeros("c")).collect()] == ["12345", "0", "ab0012", "0a1"]


def test_package_amount_counts_once(spark):
    day = dt.datetime(2024, 3, 1, 9)
    rows = [
        ("l", "b1", "p1", "Pack One", "t1", False, day, 1000.0, 100.0, 900.0, 0.0),
        ("l", "b1", "p1", "Pack One", "t2", False, day, 1000.0, 100.0, 900.0, 0.0),
        ("l", "b1", "p1", "Pack One", "t3", False, day, 1000.0, 100.0, 900.0, 0.0),
        ("l", "b1", None, None, "t9", False, day, 200.0, 0.0, 200.0, 0.0),
        ("l", "b1", None, None, "t9", False, day, 200.0, 0.0, 200.0, 0.0),
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    out = cleanse.allocate_package_amounts(df, as_set=True)
    assert out.count() == 5
    assert out.where("ignoreitemamount").count() == 3
    pkg = out.where("linetype = 'package'").first()
    assert pkg.testid == "Pack One" and pkg.netamount == 900.0
    totals = facts.booking_net_totals(out).collect()
    assert [(r.bookingid, r.net) for r in totals] == [("b1", Decimal("1100.00"))]


def test_package_source_prefers_unflagged_latest_highest(spark):
    rows = [
        ("l", "b", "p", "P", "t1", True, dt.datetime(2024, 5, 1), 9.0, 0.0, 999.0, 0.0),
        ("l", "b", "p", "P", "t2", False, dt.datetime(2024, 4, 1), 5.0, 0.0, 500.0, 0.0),
        ("l", "b", "p", "P", "t3", False, dt.datetime(2024, 4, 1), 6.0, 0.0, 600.0, 0.0),
        ("l", "b", "p", "P", "t4", False, None, 7.0, 0.0, 700.0, 0.0),
    ]
    out = cleanse.allocate_package_amounts(spark.createDataFrame(rows, LINE_SCHEMA))
    assert out.where("linetype = 'package'").first().netamount == 600.0


def test_labels_are_idempotent(spark, small):
    res = spark.read.parquet(f"{small}/lab_results.parquet")
    once = res.select(B.clean_label("testname").alias("t"))
    twice = once.select(B.clean_label("t").alias("t2"), "t")
    assert twice.where(~F.col("t").eqNullSafe(F.col("t2"))).count() == 0


def test_slug(spark):
    df = spark.createDataFrame([('Fit {Pro}, "Plus" O\'\'Neil',), (None,)], "p string")
    assert [r[0] for r in df.select(B.package_slug("p")).collect()] == ["fitpro;plusoneil", None]
