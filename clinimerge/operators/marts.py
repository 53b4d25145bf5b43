"""Person master and reporting marts: golden records, summaries, contact lists, bill and result views.

Marts are fully rebuilt from the facts; each is a handful of joins on the person id plus
per-person aggregates that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinimerge.functions import billing as B
from clinimerge.functions.results import result_number
from clinimerge.operators.common import asc_nulls_last, desc_nulls_last, newest_non_null, top1

GOLDEN_ATTRIBUTES = ("patientid", "name", "gender", "birthyear", "mobile", "email", "city", "nationality")
GOLDEN_HISTORY = ("name", "mobile")
NEWEST_FIRST = ("updateddate", "joiningdate", "insertedon", "encounterid")


def golden_records(records: DataFrame, attributes=GOLDEN_ATTRIBUTES, history=GOLDEN_HISTORY) -> DataFrame:
    """One row per person: the newest non-NULL value of each attribute separately,
    newest-first arrays of all values (duplicates kept), and the latest joining and update dates.

    ``records`` holds the cleansed registrations with their ``personid``.
    """
    order = F.struct(*[F.col(c) for c in NEWEST_FIRST])
    aggs = [newest_non_null(a, order).alias(a) for a in attributes]
    aggs += [
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col(h).isNotNull(), F.struct(order.alias("o"), F.col(h).alias("v")))), asc=False),
            lambda x: x["v"],
        ).alias(h + "s")
        for h in history
    ]
    aggs += [F.max("joiningdate").alias("joiningdate"), F.max("updateddate").alias("updateddate"), F.first("labname").alias("labname")]
    return records.groupBy("personid").agg(*aggs)


#: Attributes beyond the names and phones whose history the golden record keeps.
OTHER_ATTRIBUTES = (
    "gender", "birthyear", "birthdate", "address", "alternatemobile", "email", "patientid", "encounterid", "salutation",
    "maritalstatus", "state", "country", "pin", "remarks", "centreid", "nationality",
)


def attribute_history(records: DataFrame, attributes=OTHER_ATTRIBUTES) -> DataFrame:
    """Per person and attribute: the newest value, and all values as text, newest first and with repeats.

    Attributes without any value have no row; an empty text is a value.
    """
    def text(name: str) -> Column:
        return (F.to_date(name) if name == "birthdate" else F.col(name)).cast("string")

    values = F.array(*[F.struct(F.lit(a).alias("attribute"), text(a).alias("value")) for a in attributes])
    rows = records.select("personid", "labname", F.struct(*NEWEST_FIRST).alias("order"), F.inline(values)).where("value IS NOT NULL")
    newest = F.sort_array(F.collect_list(F.struct("order", "value")), asc=False)
    history = rows.groupBy("personid", "labname", "attribute").agg(F.transform(newest, lambda x: x["value"]).alias("history"))
    return history.select("personid", "labname", "attribute", F.col("history")[0].alias("currentvalue"), "history")


def latest_activity(items: DataFrame, golden: DataFrame, visits_summary: DataFrame) -> DataFrame:
    """Each person's latest bill line with labels, last visit, nationality and deceased flag."""
    latest = top1(
        items,
        ["personid"],
        [desc_nulls_last("bookingdate"), desc_nulls_last("netamount"), asc_nulls_last("bookinghash")],
    )
    return (
        latest.join(visits_summary.select("personid", "lastvisit"), "personid", "left")
        .join(golden.select("personid", "nationality"), "personid", "left")
        .select(
            "personid", "labname", "bookingid", "testid", B.clean_label("testname").alias("testname"),
            B.clean_label("department").alias("department"), "bookingdate", "netamount", "lastvisit", "nationality",
            F.lit(None).cast("boolean").alias("deceased"),
        )
    )


REPEAT_AFTER_DAYS = 7


def _contact_flags(golden: DataFrame, visits_summary: DataFrame, blacklist: DataFrame) -> DataFrame:
    phones = blacklist.where(F.col("kind") == "mobile").select(
        F.col("identifier").alias("mobile"), "labname", F.lit(True).alias("_phone_listed")
    )
    emails = blacklist.where(F.col("kind") == "email").select(
        F.col("identifier").alias("email"), "labname", F.lit(True).alias("_email_listed")
    )
    v = visits_summary.select("personid", "firstvisit", "lastvisit", "visitgap", "bookings")
    out = golden.join(v, "personid", "left").join(phones, ["mobile", "labname"], "left").join(emails, ["email", "labname"], "left")
    repeat = F.coalesce(F.datediff(F.to_date("lastvisit"), F.to_date("firstvisit")) > REPEAT_AFTER_DAYS, F.lit(False))
    return out.select(
        "*",
        (F.col("mobile").isNotNull() & F.col("_phone_listed").isNull() & F.col("mobile").rlike("^[5-9]")).alias("validphone"),
        (F.col("email").isNotNull() & F.col("_email_listed").isNull()).alias("validemail"),
        repeat.alias("_repeat"),
    )


def person_summary(golden: DataFrame, visits_summary: DataFrame, blacklist: DataFrame, as_of: str) -> DataFrame:
    """Age, new or repeat patient, contact validity and last visit, falling back to the golden record."""
    flags = _contact_flags(golden, visits_summary, blacklist)
    return flags.select(
        "personid", "labname",
        (F.year(F.lit(as_of).cast("date")) - F.col("birthyear")).cast("bigint").alias("age"),
        F.when(F.col("_repeat"), "repeat").otherwise("new").alias("patienttype"),
        "validphone", "validemail", "mobile", "email",
        F.coalesce(F.col("lastvisit"), F.col("joiningdate")).alias("lastvisit"),
    )


def contact_directory(golden: DataFrame, visits_summary: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Contact list per person with validity flags, birth year, bookings and visit gap."""
    flags = _contact_flags(golden, visits_summary, blacklist)
    return flags.select(
        "personid", "labname", "patientid", "name", "mobile", "email", "birthyear", "validphone", "validemail",
        F.when(F.col("_repeat"), "r").otherwise("n").alias("patienttype"),
        F.coalesce(F.col("bookings"), F.array().cast("array<string>")).alias("bookings"),
        "visitgap",
    )


def billing_detail(items: DataFrame) -> DataFrame:
    """Bill lines with decoded channel and status labels and a package slug."""
    return items.select(
        "bookinghash", "patientid", "personid", "labname", "bookingid", "testid",
        B.decode("channelid", B.CHANNEL_LABELS).alias("channel_label"),
        B.decode("billstatusid", B.BILL_STATUS_LABELS).alias("billstatus_label"),
        "department",
        B.package_slug("packagename").alias("packageslug"),
    )


def biomarker_history(numeric: DataFrame, panel=None) -> DataFrame:
    """Mapped numeric results with their test, optionally limited to a panel of codes."""
    out = numeric.where(F.col("code").isNotNull())
    if panel is not None:
        out = out.where(F.col("code").isin(list(panel)))
    return out.select("personid", "labname", "code", "testid", F.col("rawtestname").alias("testname"), "value", "resultdate")


def latest_biomarkers(numeric: DataFrame, panel=None) -> DataFrame:
    """Latest value per (person, code); the higher value wins a tie; NULL codes form one group."""
    src = numeric if panel is None else numeric.where(F.col("code").isin(list(panel)))
    return top1(src, ["personid", "code"], [desc_nulls_last("resultdate"), desc_nulls_last("value")]).select(
        "personid", "code", "value", "resultdate"
    )


def out_of_range_follow_up(results: DataFrame, visits: DataFrame) -> DataFrame:
    """Persons whose newest value of a biomarker lies outside its printed range, and whether they came again later.

    ``results`` are good numeric results with person, ``code`` and ``value``. The newest counts,
    then the highest value, the latest insert and the smallest bounds. A bound that is missing or no
    number doesn't limit; a value on a bound is inside.
    """
    bounded = results.where("code IS NOT NULL").select(
        "personid", "labname", "code", "value", "resultdate", "insertedon",
        result_number("rangestart").cast("double").alias("low"), result_number("rangeend").cast("double").alias("high"),
    )
    order = [desc_nulls_last("resultdate"), desc_nulls_last("value"), desc_nulls_last("insertedon"), asc_nulls_last("low"), asc_nulls_last("high")]
    newest = top1(bounded, ["personid", "code"], order)
    side = F.when(F.col("value") < F.col("low"), "low").when(F.col("value") > F.col("high"), "high")
    last = visits.groupBy("personid").agg(F.to_date(F.max("visittime")).alias("lastday"))
    returned = F.coalesce(F.col("lastday") > F.to_date("resultdate"), F.lit(False))
    outside = newest.withColumn("side", side).where("side IS NOT NULL").join(last, "personid", "left")
    return outside.select("personid", "labname", "code", "value", "low", "high", "side", "resultdate", returned.alias("returned"))


def text_result_history(text: DataFrame, catalog: DataFrame) -> DataFrame:
    """Text results joined to text-typed catalog rows of the same tenant, test and biomarker name."""
    cat = catalog.where(F.col("resulttype_c") == "t").select(
        "labname", "testid", F.col("biomarkername").alias("_bm"), F.col("id").alias("catalogid")
    )
    return text.join(cat, (text.labname == cat.labname) & (text.testid == cat.testid) & (text.rawbiomarkername == cat._bm)).select(
        "personid", text.labname, text.testid, F.col("rawbiomarkername").alias("biomarkername"), "text", "resultdate", "catalogid"
    )


def biomarker_trend(numeric: DataFrame) -> DataFrame:
    """Each numeric result of a person and biomarker code against the one before it.

    Results at the same time count as one, with the highest value. ``days`` counts calendar days.
    """
    results = numeric.where("code IS NOT NULL AND resultdate IS NOT NULL").groupBy("personid", "labname", "code", "resultdate").agg(
        F.max("value").alias("value")
    )
    before = Window.partitionBy("personid", "code").orderBy("resultdate")
    return (
        results.withColumn("previousdate", F.lag("resultdate").over(before))
        .withColumn("previousvalue", F.lag("value").over(before))
        .where("previousdate IS NOT NULL")
        .withColumn("change", F.col("value") - F.col("previousvalue"))
        .withColumn("days", F.datediff("resultdate", "previousdate").cast("long"))
    )
