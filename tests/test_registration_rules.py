"""Cleaning rules for registrations, on small hand-built rows (names and numbers are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinimerge.functions import quality as Q
from clinimerge.functions import registration as R
from clinimerge.operators import cleanse


NAME_CASES = [
    ("dr. ravi  kumar (vip)", None, "ravi kumar"),
    ("a.k.verma", None, "a k verma"),
    ("meena", "b/o", "bo meena"),
    ("12345", None, None),
    ("Mrs. SITA devi", "mrs", "sita devi"),
    ("baby of asha", "baby", "baby of asha"),
    ("asha", "baby of", "baby of asha"),
    ("smt. kamla [old] rani", None, "kamla rani"),
    ("w/o raju", None, "wo raju"),
    ("mr\tmohan\t\tlal", None, "mohan lal"),
    ("mastermind sen", None, "mastermind sen"),
    ("", None, None),
    (None, "baby", None),
    ("  prof.dr. anil", None, "anil"),
]


@pytest.mark.parametrize("name,salutation,expected", NAME_CASES)
def test_clean_name(spark, name, salutation, expected):
    df = spark.createDataFrame([(name, salutation)], "name string, salutation string")
    staged = R.add_clean_name(df, "name", "salutation", "clean").select("clean").first()[0]
    direct = df.select(R.clean_name("name", "salutation")).first()[0]
    assert staged == expected
    assert direct == expected


PHONE_CASES = [
    ("919000000001", "9000000001"),
    ("+91-9000000001", "9000000001"),
    ("09000000001", "9000000001"),
    ("90000-00001", "9000000001"),
    ("+91 90000 00001", None),
    ("9000000001/9000000002", "9000000001"),
    ("5000000001", None),
    ("90000001", None),
    ("", None),
    (None, None),
    ("9999999999", "9999999999"),
    ("0091 9876543210", None),
]


@pytest.mark.parametrize("raw,expected", PHONE_CASES)
def test_valid_phone(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "mobile string")
    assert R.add_valid_phone(df, "mobile", "out").select("out").first()[0] == expected
    assert df.select(R.valid_phone("mobile")).first()[0] == expected


def test_primary_falls_back_to_alternate(spark):
    rows = [("x1", "123", "9876543210"), ("x2", "9123456789", "8123456789"), ("x3", None, None)]
    df = spark.createDataFrame(rows, "encounterid string, mobile string, alternatemobile string")
    out = R.add_valid_phone(R.add_valid_phone(df, "mobile", "p"), "alternatemobile", "a")
    got = {r.encounterid: (r.m, r.a) for r in out.select("encounterid", F.coalesce("p", "a").alias("m"), "a").collect()}
    assert got == {"x1": ("9876543210", "9876543210"), "x2": ("9123456789", "8123456789"), "x3": (None, None)}


EMAIL_CASES = [
    ("mailto: a.b@example.com", "a.b@example.com"),
    ("a+b@example.com", None),
    ("a@host.example", None),
    ("A@example.com", None),
    (" x_y-z@mail.example.org ", "x_y-z@mail.example.org"),
    ("na", None),
    ("a@b.c", None),
    ("first.last@sub.domain.info", "first.last@sub.domain.info"),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", EMAIL_CASES)
def test_clean_email(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "email string")
    assert R.add_clean_email(df, "email", "out").select("out").first()[0] == expected


def test_demographics(spark):
    rows = [
        ("f", dt.datetime(1990, 5, 1, 10, 0), "12 road", " ", "town"),
        (" M ", None, None, None, None),
        ("male", dt.datetime(2001, 1, 1), "\t", "lane", None),
        ("u", None, "a", None, None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "gender string, dob timestamp_ntz, address string, address1 string, address2 string")
    out = df.select(
        R.clean_gender("gender").alias("g"), R.birth_year("dob").alias("y"), R.birth_date("dob").alias("d"),
        R.join_address("address", "address1", "address2").alias("a"),
    ).collect()
    assert [r.g for r in out] == ["female", "male", "others", "others", None]
    assert [r.y for r in out] == [1990, None, 2001, None, None]
    assert out[0].d == dt.date(1990, 5, 1)
    assert [r.a for r in out] == ["12 road || town", None, "lane", "a", None]


def test_bad_row_reasons_in_order(spark):
    rows = [
        (False, dt.datetime(2024, 1, 1), "p1"),
        (None, dt.datetime(2024, 1, 1), "p1"),
        (True, None, "  "),
        (False, None, None),
    ]
    df = spark.createDataFrame(rows, "srcbaddata boolean, joiningdate timestamp_ntz, patientid string")
    out = Q.with_bad_rows(df, Q.REGISTRATION_FLAGS, Q.REGISTRATION_REQUIRED).select("baddata", "badreasons").collect()
    assert [tuple(r) for r in out] == [
        (False, None),
        (True, "srcbaddata"),
        (True, "srcbaddata || joiningdate does not exist || patientid does not exist"),
        (True, "joiningdate does not exist || patientid does not exist"),
    ]


def test_fingerprint_is_stable_and_tenant_bound(spark, small):
    regs = spark.read.parquet(f"{small}/registrations.parquet")
    c = cleanse.with_clean_registration_fields(regs)
    twice = c.unionByName(c).groupBy("encounterid", "labname", "insertedon").agg(F.count_distinct("patienthash").alias("n"))
    assert twice.where("n > 1").count() == 0
    assert c.where(F.length("patienthash") != 64).count() == 0
    moved = cleanse.with_clean_registration_fields(regs.withColumn("labname", F.concat("labname", F.lit("x"))))
    same = c.select("encounterid", "insertedon", "patienthash").intersect(moved.select("encounterid", "insertedon", "patienthash"))
    assert same.count() == 0


def test_dedupe_collapses_reread_copies(spark):
    base = dict(
        srcbaddata=False, encounterid="e1", patientid="p1", salutation=None, name="ravi", mobile="9876543210",
        alternatemobile=None, email=None, gender="m", dob=None, address=None, address1=None, address2=None,
        centreid=None, centrename=None, centrecode=None, labname="lab", joiningdate=dt.datetime(2024, 1, 1),
        updateddate=dt.datetime(2024, 1, 2),
    )
    rows = [dict(base, insertedon=dt.datetime(2024, 1, 3)), dict(base, insertedon=dt.datetime(2024, 2, 3))]
    rows.append(dict(base, encounterid="e0", updateddate=dt.datetime(2024, 1, 2), insertedon=dt.datetime(2024, 1, 3)))
    schema = (
        "srcbaddata boolean, encounterid string, patientid string, salutation string, name string, mobile string, "
        "alternatemobile string, email string, gender string, dob timestamp_ntz, address string, address1 string, "
        "address2 string, centreid string, centrename string, centrecode string, labname string, "
        "joiningdate timestamp_ntz, updateddate timestamp_ntz, insertedon timestamp_ntz"
    )
    names = [f.split()[0] for f in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)
    out = cleanse.dedupe_registrations(cleanse.with_clean_registration_fields(df))
    # e0 and e1 have different fingerprints (the encounter is part of it), copies of e1 collapse.
    assert sorted(r.encounterid for r in out.collect()) == ["e0", "e1"]
