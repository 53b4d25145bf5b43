"""Facts: visits, bills, bill lines and results keyed by person, plus booking-level summaries.

Every fact finds its person through a lookup DataFrame (``persons``) joined on
``person_keys``; rows without a person are returned apart as a quarantine instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinimerge.functions import billing as B
from clinimerge.functions import quality as Q
from clinimerge.functions.text import fingerprint, micros, ts_text
from clinimerge.operators.cleanse import cleanse_lab_results_full
from clinimerge.operators.common import asc_nulls_last, checkpoint, desc_nulls_last, top1
from clinimerge.operators.conform import conform_results, derive_line_amounts
from clinimerge.operators.dimensions import stamp_codes

PERSON_KEYS = ("labname", "patientid")


def attach_person(df: DataFrame, persons: DataFrame, person_keys=PERSON_KEYS) -> tuple[DataFrame, DataFrame]:
    """(rows with a person id, rows without one)."""
    p = persons.select(*person_keys, "personid")
    joined = df.join(p, list(person_keys), "left")
    return joined.where(F.col("personid").isNotNull()), joined.where(F.col("personid").isNull()).drop("personid")


def follow_persons(table: DataFrame, moved: DataFrame) -> DataFrame:
    """Stored facts under the present person of their key; ``moved`` has a row for each key whose person changed."""
    keys = [c for c in moved.columns if c != "personid"]
    found = table.join(moved.withColumnRenamed("personid", "_person"), keys, "left")
    return found.withColumn("personid", F.coalesce("_person", "personid")).select(*table.columns)


# ---------------------------------------------------------------- bookings


def booking_net_totals(allocated: DataFrame) -> DataFrame:
    """Net amount per booking as an exact decimal; ignored package members do not count."""
    amount = F.when(~F.col("ignoreitemamount"), F.col("netamount").cast("decimal(38,2)"))
    return (
        allocated.where(F.col("bookingid").isNotNull())
        .groupBy("labname", "bookingid")
        .agg(F.sum(amount).cast("decimal(38,2)").alias("net"))
    )


def earliest_versions(lines: DataFrame, key: str = "bookinghash", version: str = "insertedon") -> DataFrame:
    """Rows whose version time is the earliest of their key, keeping ties and repeats.

    The minimum is a partial aggregate joined back on the key, which adaptive execution
    splits when one key is hot.
    """
    first = lines.groupBy(key).agg(F.min(version).alias("_first"))
    return lines.join(first, key).where(F.col(version) == F.col("_first")).drop("_first")


def item_name_groups(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("testname").agg(
        F.max("id").alias("maxid"), F.sort_array(F.collect_set("id")).alias("ids")
    )


HEADER_FIELDS = ("labname", "patientid", "encounterid", "bookingid", "bookingdate", "centreid", "referalid", "channelid")


def good_bill_lines(lines: DataFrame) -> DataFrame:
    return Q.with_bad_rows(lines, Q.BILL_FLAGS, Q.BILL_REQUIRED).where(~F.col("baddata"))


def bill_headers(lines: DataFrame) -> DataFrame:
    """Distinct header fields of good bill lines."""
    return good_bill_lines(lines).select(*HEADER_FIELDS).distinct()


def daily_distinct_counts(lines: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct patients and bookings and all lines per tenant and booking day.

    ``approximate`` uses HyperLogLog++ sketches, which merge map-side and never hold the
    distinct values of a hot day in one task.
    """
    if approximate:
        patients = F.approx_count_distinct("patientid", rsd)
        bookings = F.approx_count_distinct("bookingid", rsd)
    else:
        patients = F.count_distinct("patientid")
        bookings = F.count_distinct("bookingid")
    return (
        lines.where(F.col("bookingdate").isNotNull())
        .groupBy("labname", F.to_date("bookingdate").alias("day"))
        .agg(patients.cast("bigint").alias("patients"), bookings.cast("bigint").alias("bookings"), F.count(F.lit(1)).alias("lines"))
    )


# ---------------------------------------------------------------- visits

VISIT_FIELDS = ("labname", "patientid", "encounterid", "bookingid", "centreid", "referalid", "channelid", "src", "visittime")


def visits_from(headers: DataFrame, good_registrations: DataFrame) -> DataFrame:
    """Bill headers as visits (src 2, at the booking time) and registrations as visits (src 1, at joining)."""
    billed = headers.select(
        "labname", "patientid", "encounterid", "bookingid", "centreid", "referalid", "channelid",
        F.lit(2).cast("bigint").alias("src"), F.col("bookingdate").alias("visittime"),
    )
    registered = good_registrations.select(
        "labname", "patientid", "encounterid", F.lit(None).cast("string").alias("bookingid"), "centreid",
        F.lit(None).cast("string").alias("referalid"), F.lit(None).cast("string").alias("channelid"),
        F.lit(1).cast("bigint").alias("src"), F.col("joiningdate").alias("visittime"),
    )
    return billed.unionByName(registered)


def load_visits(headers: DataFrame, good_registrations: DataFrame, persons: DataFrame, person_keys=PERSON_KEYS):
    """(distinct visits with a person, visits without one)."""
    visits = visits_from(headers, good_registrations).distinct()
    return attach_person(visits, persons, person_keys)


def summarize_visits(visits: DataFrame) -> DataFrame:
    """Per person: first and last visit, gap in days, visit count, latest attributes and bookings.

    Visits are first reduced to one row per source row with earliest and latest time. The
    count is the number of distinct days, less the days on which a booking that began earlier
    went on, so a booking continued on a later day counts once.
    """
    grain = ["patientid", "encounterid", "bookingid", "referalid", "centreid", "channelid", "src", "labname", "personid"]
    rows = (
        visits.where(F.col("visittime").isNotNull())
        .groupBy(*grain)
        .agg(F.min("visittime").alias("earliest"), F.max("visittime").alias("latest"))
    )
    rank = F.dense_rank().over(Window.partitionBy("personid", "bookingid").orderBy("latest"))
    ranked = rows.withColumn("_rank", F.when(F.col("bookingid").isNull(), 1).otherwise(rank)).withColumn("_day", F.to_date("latest"))
    per_person = ranked.groupBy("personid").agg(
        F.first("labname").alias("labname"),
        F.min("earliest").alias("firstvisit"),
        F.max("latest").alias("lastvisit"),
        (F.count_distinct("_day") - F.count_distinct(F.when(F.col("_rank") > 1, F.col("_day")))).cast("bigint").alias("visitcount"),
        F.sort_array(F.collect_set("bookingid")).alias("bookings"),
    )
    tie = [asc_nulls_last(c) for c in ("encounterid", "src", "bookingid", "centreid", "channelid", "referalid", "patientid")]
    last = top1(rows, ["personid"], [F.col("latest").desc(), *tie]).select(
        "personid", F.col("centreid").alias("lastcentreid"), F.col("channelid").alias("lastchannelid")
    )
    last_booking = top1(
        rows.where(F.col("bookingid").isNotNull()),
        ["personid"],
        [F.col("latest").desc(), *tie],
    ).select("personid", F.col("bookingid").alias("lastbookingid"))
    return (
        per_person.join(last, "personid", "left")
        .join(last_booking, "personid", "left")
        .select(
            "personid", "labname", "firstvisit", "lastvisit",
            F.datediff(F.to_date("lastvisit"), F.to_date("firstvisit")).cast("bigint").alias("visitgap"),
            "visitcount", "lastcentreid", "lastchannelid", "lastbookingid", "bookings",
        )
    )


# ---------------------------------------------------------------- bills and bill lines

BILL_KEYS = ("labname", "patientid", "encounterid", "bookingid")


def bill_candidates(lines: DataFrame) -> DataFrame:
    """Header fields of good bill lines with the booking total read from its text."""
    return (
        good_bill_lines(lines)
        .select(*HEADER_FIELDS, B.plain_amount("totalnetamount").alias("total"))
        .distinct()
    )


def load_bills(lines: DataFrame, persons: DataFrame, person_keys=PERSON_KEYS):
    """(one bill per patient, encounter, booking and tenant with its person, bills without a person).

    The chosen version has the latest date, then the highest total, then the highest
    channel code, then the smallest centre.
    """
    with_person, orphans = attach_person(bill_candidates(lines), persons, person_keys)
    return newest_bills(with_person), orphans


def newest_bills(versions: DataFrame) -> DataFrame:
    order = [desc_nulls_last("bookingdate"), desc_nulls_last("total"), desc_nulls_last("channelid"), asc_nulls_last("centreid")]
    return top1(versions, list(BILL_KEYS), order).select(*BILL_KEYS, "personid", "bookingdate", "total", "channelid", "centreid")


ITEM_ORDER = ("bookingdate", "centrename", "channel", "department", "insertedon")
# Remaining ties (rows equal in the order above) go to the greatest of these, so the pick is stable.
ITEM_TIES = ("centreid", "channelid", "departmentid", "encounterid", "testname")


PACKAGE_LABEL = "amount_on_package"


def load_bill_items(cleansed_lines: DataFrame, persons: DataFrame, person_keys=PERSON_KEYS):
    """(one line per line fingerprint and patient with its person, lines without a person).

    Keeps the latest version, then the greatest centre, channel and department labels. A row
    that stands for a whole package belongs to no single test or department; it is labelled so.
    """
    with_person, orphans = attach_person(item_candidates(cleansed_lines), persons, person_keys)
    return newest_items(with_person), orphans


def item_candidates(cleansed_lines: DataFrame) -> DataFrame:
    good = cleansed_lines.where(~F.col("baddata"))
    for label in ("testname", "departmentid", "department"):
        good = good.withColumn(label, F.when(F.col("linetype") == "package", PACKAGE_LABEL).otherwise(F.col(label)))
    return good


def newest_items(versions: DataFrame) -> DataFrame:
    return top1(versions, ["bookinghash", "patientid"], [desc_nulls_last(c) for c in ITEM_ORDER + ITEM_TIES])


# ---------------------------------------------------------------- results


def with_result_keys(cleansed_results: DataFrame, mapping: DataFrame) -> DataFrame:
    """Adds the result fingerprint and the canonical code of the biomarker stamp."""
    out = cleansed_results.withColumn(
        "biomarkerhash",
        fingerprint(
            "labname", "bookingid", "patientid", ts_text("resultdate"), "testid", "rawtestname", "biomarkerid",
            "rawbiomarkername", "resulttext", "unit",
        ),
    )
    return out.join(stamp_codes(mapping), "stamp", "left")


def _latest_results(results: DataFrame, persons: DataFrame, kind: str, person_keys):
    typed = results.where(~F.col("baddata") & (F.col("resulttype_c") == kind))
    with_person, orphans = attach_person(typed, persons, person_keys)
    return newest_results(with_person), orphans


def newest_results(versions: DataFrame) -> DataFrame:
    return top1(versions, ["biomarkerhash", "patientid"], [desc_nulls_last(c) for c in ("resultdate", "insertedon", "encounterid")])


def load_numeric_results(keyed_results: DataFrame, persons: DataFrame, person_keys=PERSON_KEYS):
    """(latest numeric result per patient and fingerprint with person and code, results without a person)."""
    chosen, orphans = _latest_results(keyed_results, persons, "n", person_keys)
    return chosen.withColumn("value", F.col("resultnumber").cast("double")), orphans


def load_text_results(keyed_results: DataFrame, persons: DataFrame, person_keys=PERSON_KEYS):
    """(latest text result per patient and fingerprint, results without a person); HTML reaches neither."""
    chosen, orphans = _latest_results(keyed_results, persons, "t", person_keys)
    return chosen.withColumn("text", F.col("resulttext")), orphans


def summarize_result_types(results: DataFrame, cleansed_registrations: DataFrame) -> DataFrame:
    """Booking-level flags of result kinds, a gender code (1 female, 2 male, 3 others) and a patient key."""
    typed = cleanse_lab_results_full(results).where(~F.col("baddata"))
    kinds = typed.groupBy("labname", "bookingid", "patientid").agg(
        F.bool_or(F.col("resulttype_c") == "t").alias("hastext"),
        F.bool_or(F.col("resulttype_c") == "n").alias("hasnumeric"),
        F.bool_or(F.col("resulttype_c") == "h").alias("hashtml"),
    )
    order = F.struct("updateddate", "joiningdate", "insertedon", "encounterid")
    genders = (
        cleansed_registrations.where(F.col("gender").isNotNull())
        .groupBy("labname", "patientid")
        .agg(F.max_by("gender", order).alias("_g"))
    )
    code = F.when(F.col("_g") == "female", 1).when(F.col("_g") == "male", 2).when(F.col("_g").isNotNull(), 3)
    return kinds.join(genders, ["labname", "patientid"], "left").select(
        "labname", "bookingid", "patientid",
        F.coalesce("hastext", F.lit(False)).alias("hastext"),
        F.coalesce("hasnumeric", F.lit(False)).alias("hasnumeric"),
        F.coalesce("hashtml", F.lit(False)).alias("hashtml"),
        code.cast("bigint").alias("gendercode"),
        F.concat(F.col("labname"), F.lit(":"), F.col("patientid")).alias("patientkey"),
    )


def _money(amount: str) -> Column:
    """An amount with two decimal places, rounded half up; NULL counts as nothing."""
    return F.coalesce(F.col(amount).cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))


def counted_lines(lines: DataFrame) -> DataFrame:
    """``labname, bookingid, centreid, day, net`` of the good lines that revenue counts; a package counts once.

    A package takes amount, centre and day of its latest member. Other lines that only repeat
    a booking's test on the same day count once.
    """
    good = good_bill_lines(lines).withColumn("day", F.to_date("bookingdate"))
    order = [desc_nulls_last("bookingdate"), desc_nulls_last("netamount"), asc_nulls_last("testid"), asc_nulls_last("centreid")]
    packages = top1(good.where("packageid IS NOT NULL"), ["labname", "bookingid", "packageid"], order)
    line = ("labname", "bookingid", "encounterid", "patientid", "day", "testid", "netamount")
    single = good.where("packageid IS NULL").groupBy(*line).agg(F.min("centreid").alias("centreid"))
    counted = [part.select("labname", "bookingid", "centreid", "day", _money("netamount").alias("net")) for part in (packages, single)]
    return counted[0].unionByName(counted[1])


def centre_daily_revenue(lines: DataFrame) -> DataFrame:
    """Net billed amount per tenant, centre and day (see :func:`counted_lines`)."""
    return counted_lines(lines).groupBy("labname", "centreid", "day").agg(F.sum("net").alias("net"))


def reconcile_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each booking's billed amount against the sum of its invoice positions.

    Positions that differ in their insertion time only count once. A side without rows is
    NULL and named by ``status``.
    """
    keys = ["labname", "bookingid"]
    billed = counted_lines(lines).groupBy(*keys).agg(F.sum("net").alias("billed"))
    positions = derive_line_amounts(invoices.drop("insertedon").distinct())
    invoiced = positions.groupBy(*keys).agg(F.sum(_money("net")).alias("invoiced"))
    difference = (F.col("invoiced") - F.col("billed")).cast("decimal(38,2)")
    status = (
        F.when(F.col("invoiced").isNull(), "no invoice")
        .when(F.col("billed").isNull(), "no bill")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return billed.join(invoiced, keys, "full").withColumn("difference", difference).withColumn("status", status)


# ---------------------------------------------------------------- how the laboratory works


def result_turnaround(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Per tenant and test: reports, pending reports, and the minutes from booking to authentication.

    A report is a booking's test. The median and the 95th percentile are minutes that occur,
    over finished reports.
    """
    good = Q.with_bad_rows(results, Q.RESULT_FLAGS, Q.RESULT_REQUIRED).where(~F.col("baddata"))
    reports = good.groupBy("labname", "bookingid", "testid").agg(F.max("authenticateddate").alias("ready"))
    taken = F.floor((micros("ready") - micros("bookingdate")) / F.lit(60_000_000))
    reports = conform_results(reports, lines).select("labname", "testid", "ready", taken.alias("minutes"))
    return reports.groupBy("labname", "testid").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("ready").isNull()).alias("pending"),
        F.expr("percentile_disc(0.5) within group (order by minutes)").cast("long").alias("medianminutes"),
        F.expr("percentile_disc(0.95) within group (order by minutes)").cast("long").alias("p95minutes"),
    )


def visit_retention(visits: DataFrame) -> DataFrame:
    """Of the persons who first came in a month (their cohort), how many came in each month since.

    ``visits`` has one tenant per person. Months in which nobody came have no row.
    """
    came = visits.where("visittime IS NOT NULL").select("labname", "personid", F.trunc("visittime", "month").alias("month")).distinct()
    came = came.withColumn("cohort", F.min("month").over(Window.partitionBy("labname", "personid")))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    persons = came.groupBy("labname", "cohort", after.cast("long").alias("monthsafter")).agg(F.count(F.lit(1)).alias("persons"))
    everyone = F.max(F.when(F.col("monthsafter") == 0, F.col("persons"))).over(Window.partitionBy("labname", "cohort"))
    return persons.withColumn("cohortsize", everyone).withColumn("share", F.col("persons") / F.col("cohortsize"))


def tests_booked_together(lines: DataFrame) -> DataFrame:
    """Pairs of tests that people book singly in one booking, with how much more often than chance.

    ``lift`` is 1 for tests that have nothing to do with each other. ``packaged`` tells whether
    one of the tenant's packages already holds both tests.
    """
    good = good_bill_lines(lines).select("labname", "bookingid", "packageid", "testid")
    single = checkpoint(good.where("packageid IS NULL").select("labname", "bookingid", "testid").distinct(), "single-tests")
    tests = single.groupBy("labname", "testid").agg(F.count(F.lit(1)).alias("bookings"))
    everything = single.groupBy("labname").agg(F.count_distinct("bookingid").alias("n"))

    def pairs(table: DataFrame, group: str) -> DataFrame:
        a, b = (table.select("labname", group, F.col("testid").alias(name)) for name in ("testa", "testb"))
        return a.join(b, ["labname", group]).where("testa < testb")

    together = pairs(single, "bookingid").groupBy("labname", "testa", "testb").agg(F.count(F.lit(1)).alias("together"))
    offered = pairs(good.where("packageid IS NOT NULL").select("labname", "packageid", "testid").distinct(), "packageid")
    offered = offered.select("labname", "testa", "testb", F.lit(True).alias("packaged")).distinct()
    for side in ("a", "b"):
        together = together.join(tests.select("labname", F.col("testid").alias(f"test{side}"), F.col("bookings").alias(f"bookings{side}")), ["labname", f"test{side}"])
    lift = F.col("together") * F.col("n") / (F.col("bookingsa") * F.col("bookingsb"))
    return together.join(everything, "labname").join(offered, ["labname", "testa", "testb"], "left").select(
        "labname", "testa", "testb", "together", "bookingsa", "bookingsb", lift.alias("lift"), F.coalesce("packaged", F.lit(False)).alias("packaged")
    )
