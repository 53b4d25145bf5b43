"""Cleansing: landing rows to cleansed rows with normalised fields, fingerprints and bad-row flags.

Every operator here is a narrow projection (no shuffle) except package allocation and
registration deduplication, which group by booking and by fingerprint respectively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimerge.functions import billing as B
from clinimerge.functions import quality as Q
from clinimerge.functions import registration as R
from clinimerge.functions import results as RS
from clinimerge.functions.text import day_text, empty_to_null, fingerprint, micros, plain_number
from clinimerge.operators.common import asc_nulls_last, desc_nulls_last, top1


# ---------------------------------------------------------------- registrations


def with_clean_registration_fields(df: DataFrame) -> DataFrame:
    """Adds the cleaned fields of a registrations row, keeping the landing columns.

    Added: sourcename, name, validprimary (primary phone before fallback), mobile,
    alternatemobile, email, gender, birthyear, birthdate, address, patienthash, centrehash,
    baddata, badreasons. ``name`` and ``gender`` are replaced by their cleaned forms.
    """
    out = df.select(
        "*",
        F.col("name").alias("sourcename"),
        R.birth_year("dob").alias("birthyear"),
        R.birth_date("dob").alias("birthdate"),
        R.join_address("address", "address1", "address2").alias("_address"),
    )
    out = R.add_clean_name(out, "name", "salutation", "_name")
    out = R.add_valid_phone(out, "mobile", "validprimary")
    out = R.add_valid_phone(out, "alternatemobile", "_alt")
    out = R.add_clean_email(out, "email", "_email")
    out = R.add_clean_gender(out, "gender", "_gender")
    bad, reasons = Q.bad_row_columns(df, Q.REGISTRATION_FLAGS, Q.REGISTRATION_REQUIRED)
    out = (
        out.drop("name", "gender", "email", "address", "mobile", "alternatemobile")
        .withColumnRenamed("_name", "name")
        .withColumnRenamed("_gender", "gender")
        .withColumnRenamed("_email", "email")
        .withColumnRenamed("_address", "address")
        .withColumnRenamed("_alt", "alternatemobile")
    )
    out = out.select(
        "*",
        F.coalesce("validprimary", "alternatemobile").alias("mobile"),
        fingerprint("labname", "encounterid", "patientid", "validprimary", "name", "birthyear", "gender").alias("patienthash"),
        F.when(F.col("centreid").isNotNull(), fingerprint("labname", "centreid", "centrename", "centrecode")).alias("centrehash"),
        bad.alias("baddata"),
        reasons.alias("badreasons"),
    )
    return out


def cleanse_registrations(registrations: DataFrame) -> DataFrame:
    """Cleansed registrations, one row per landing row; bad rows are kept and flagged."""
    return with_clean_registration_fields(registrations).select(
        "encounterid", "patientid", "labname", "sourcename", "name", "mobile", "alternatemobile", "email",
        "gender", "birthyear", "patienthash", "baddata", "badreasons",
    )


DEDUPE_KEYS = ("labname", "patienthash", "name", "mobile", "email", "alternatemobile")


def group_key(*fields) -> Column:
    """Exact, NULL-aware key of several fields (NULL and '' stay distinct)."""
    return F.sha2(F.to_json(F.struct(*[F.col(f) for f in fields])), 256)


def with_dedupe_key(cleansed: DataFrame) -> DataFrame:
    """Empty match fields become NULL, and ``groupkey`` names the row's deduplication group."""
    out = cleansed
    for k in ("name", "mobile", "email", "alternatemobile", "patienthash"):
        out = out.withColumn(k, empty_to_null(k))
    return out.withColumn("groupkey", group_key(*DEDUPE_KEYS))


def dedupe_registrations(cleansed: DataFrame) -> DataFrame:
    """The newest good registration per fingerprint and match fields.

    Empty match fields count as NULL and NULLs group together. Newest is by update time,
    then joining time, then the smallest encounter id; insert time plays no part, so a
    re-read copy of a row collapses into it.
    """
    good = with_dedupe_key(cleansed.where(~F.col("baddata")))
    return top1(
        good,
        list(DEDUPE_KEYS),
        [desc_nulls_last("updateddate"), desc_nulls_last("joiningdate"), asc_nulls_last("encounterid")],
    )


# ---------------------------------------------------------------- bill lines

AMOUNTS = ("grossamount", "discount", "netamount", "tax")
PACKAGE_KEYS = ("labname", "bookingid", "packageid")


def package_members(lines: DataFrame) -> DataFrame:
    """For each package of a booking the member line whose amounts stand for the whole.

    Choosing again among chosen members and further lines gives what choosing among all would.
    """
    choice = F.struct(
        F.when(F.col("srcbaddata") == F.lit(False), 0).otherwise(1).alias("k0"),
        F.col("bookingdate").isNull().alias("k1"),
        (-micros("bookingdate")).alias("k2"),
        F.col("netamount").isNull().alias("k3"),
        (-F.col("netamount")).alias("k4"),
        F.col("testid").isNull().alias("k5"),
        F.col("testid").alias("k6"),
        *[k for a in ("grossamount", "discount", "tax") for k in (F.col(a).isNull().alias(a + "_null"), (-F.col(a)).alias(a + "_neg"))],
        *[k for a in ("encounterid", "patientid") if a in lines.columns
          for k in (F.col(a).isNull().alias(a + "_null"), F.col(a).alias(a + "_asc"))],
        *([F.col("insertedon").isNull().alias("insertedon_null"), (-micros("insertedon")).alias("insertedon_neg")]
          if "insertedon" in lines.columns else []),
    )
    other_cols = [c for c in lines.columns if c not in PACKAGE_KEYS]
    chosen = lines.where("packageid IS NOT NULL").groupBy(*PACKAGE_KEYS).agg(F.min_by(F.struct(*[F.col(c) for c in other_cols]), choice).alias("_m"))
    return chosen.select(*PACKAGE_KEYS, "_m.*")


def allocate_package_amounts(lines: DataFrame, as_set: bool = True) -> DataFrame:
    """Counts each package's amount once per booking.

    Adds one row per (tenant, booking, package) with linetype 'package', testid = package
    name and the four amounts of one member: an unflagged one if any, then the latest
    booking date, the highest net amount and the smallest test id (remaining ties: the
    highest gross, discount and tax, the smallest encounter and patient id, the latest insert). Members keep their
    columns with zero amounts, linetype 'member' and ``ignoreitemamount``; lines outside a
    package are linetype 'test'. ``as_set`` collapses exact repeats first.
    """
    src = lines.distinct() if as_set else lines
    in_pkg = F.col("packageid").isNotNull()
    packages = package_members(src).withColumn("testid", F.col("packagename")).withColumn("linetype", F.lit("package"))
    rest = src.withColumn("linetype", F.when(in_pkg, "member").otherwise("test"))
    for a in AMOUNTS:
        rest = rest.withColumn(a, F.when(in_pkg, F.lit(0.0)).otherwise(F.col(a)))
    out = rest.unionByName(packages.select(*rest.columns))
    return out.withColumn("ignoreitemamount", F.col("linetype") == "member")


def booking_hash(df: DataFrame):
    return fingerprint(
        "labname", "bookingid", "encounterid", "patientid", day_text("bookingdate"), "testid", plain_number("netamount")
    )


def with_bookinghash(df: DataFrame) -> DataFrame:
    return df.withColumn("bookinghash", booking_hash(df))


def cleanse_bill_lines_full(lines: DataFrame) -> DataFrame:
    """Allocated bill lines with cleaned test names, item type, line fingerprint and flags; all columns kept."""
    allocated = allocate_package_amounts(lines, as_set=False)
    out = (
        allocated.withColumn("testname", B.clean_label("testname"))
        .withColumn("itemtype", F.when(F.col("packageid").isNotNull(), "package").otherwise("test"))
    )
    out = with_bookinghash(out)
    return Q.with_bad_rows(out, Q.BILL_FLAGS, Q.BILL_REQUIRED)


def cleanse_bill_lines(lines: DataFrame) -> DataFrame:
    return cleanse_bill_lines_full(lines).select(
        "bookingid", "encounterid", "patientid", "labname", "testid", "testname", "packageid", "itemtype",
        "netamount", "ignoreitemamount", "bookinghash", "baddata", "badreasons",
    )


# ---------------------------------------------------------------- lab results


def cleanse_lab_results_full(results: DataFrame) -> DataFrame:
    """Typed result values, cleaned labels, biomarker stamp and flags; all landing columns kept."""
    bad, reasons = Q.bad_row_columns(results, Q.RESULT_FLAGS, Q.RESULT_REQUIRED)
    return results.select(
        *[c for c in results.columns if c not in ("testname", "biomarkername")],
        F.col("testname").alias("rawtestname"),
        F.col("biomarkername").alias("rawbiomarkername"),
        B.clean_label("testname").alias("testname"),
        B.clean_label("biomarkername").alias("biomarkername"),
        RS.result_type("result").alias("resulttype_c"),
        RS.result_text("result").alias("resulttext"),
        RS.result_number("result").alias("resultnumber"),
        RS.biomarker_stamp("testname", "biomarkername", "unit").alias("stamp"),
        bad.alias("baddata"),
        reasons.alias("badreasons"),
    )


def cleanse_lab_results(results: DataFrame) -> DataFrame:
    return cleanse_lab_results_full(results).select(
        "bookingid", "encounterid", "patientid", "labname", "testid", "biomarkerid", "testname", "biomarkername",
        "unit", "resultdate", "resulttype_c", "resulttext", "resultnumber", "stamp", "baddata", "badreasons",
    )
