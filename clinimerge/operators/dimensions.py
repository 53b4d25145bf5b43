"""Dimensions and surrogate keys.

All share one rule: a new key gets ``max(existing id, or 0) + its rank in key order`` and
existing ids never change. Numbering goes through :func:`dense_ids`, which never moves all
rows into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimerge.functions import billing as B
from clinimerge.functions import quality as Q
from clinimerge.functions import results as RS
from clinimerge.functions.text import empty_to_null, fingerprint, strip_ws
from clinimerge.operators.common import dense_ids


def _max_id(dim: DataFrame | None, group=()) -> DataFrame | int:
    if dim is None:
        return 0
    if group:
        return dim.groupBy(*group).agg(F.max("id").alias("base"))
    return dim.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base"))


def extend_dictionary(dim: DataFrame | None, values: DataFrame) -> DataFrame:
    """Grow a value dictionary (id, value, sourcecode) with unseen non-empty values.

    ``values`` has columns value and code. New values get dense ids after the largest
    existing one in ascending value order; every entry's sourcecode becomes the greatest
    code seen for it. ``isnew`` tells the appended entries apart.
    """
    v = values.select(F.col("value"), F.col("code")).where(F.col("value").isNotNull() & (F.col("value") != ""))
    codes = v.groupBy("value").agg(F.max("code").alias("_code"))
    if dim is None:
        dim = values.sparkSession.createDataFrame([], "id bigint, value string, sourcecode string")
    new = codes.select("value").join(dim.select("value"), "value", "left_anti")
    numbered = dense_ids(new, ["value"], base=_max_id(dim)).withColumn("isnew", F.lit(True))
    old = dim.select("id", "value", "sourcecode").withColumn("isnew", F.lit(False))
    allv = old.unionByName(numbered.withColumn("sourcecode", F.lit(None).cast("string")))
    return (
        allv.join(codes, "value", "left")
        .select("id", "value", F.greatest("sourcecode", "_code").alias("sourcecode"), "isnew")
    )


def channel_values(lines: DataFrame) -> DataFrame:
    """Channel labels of bill lines as dictionary values: lower-cased and trimmed, empty as NULL."""
    return lines.select(empty_to_null(F.lower(strip_ws("channel"))).alias("value"), F.col("channelid").alias("code"))


def feed_labels(registrations: DataFrame, lines: DataFrame, results: DataFrame) -> DataFrame:
    """``dictionary, value, code, insertedon`` of the good rows' departments, item types, indicators and nationalities.

    Labels are lower-cased and trimmed; empty ones are left out. Only departments have a code.
    """
    def label(name: str) -> Column:
        return empty_to_null(F.lower(strip_ws(name)))

    item = F.when(F.col("packageid").isNotNull(), "package").otherwise("test")
    department = ("department", label("department"), F.col("departmentid").cast("string"))
    feeds = [
        (registrations, Q.REGISTRATION_FLAGS, Q.REGISTRATION_REQUIRED, [("nationality", label("nationality"), None)]),
        (lines, Q.BILL_FLAGS, Q.BILL_REQUIRED, [department, ("itemtype", item, None)]),
        (results, Q.RESULT_FLAGS, Q.RESULT_REQUIRED, [department, ("itemtype", item, None), ("indicator", label("indicator"), None)]),
    ]
    found = []
    for feed, flags, required, labels in feeds:
        entries = [
            F.struct(F.lit(name).alias("dictionary"), value.alias("value"), (F.lit(None).cast("string") if code is None else code).alias("code"))
            for name, value, code in labels
        ]
        good = Q.with_bad_rows(feed, flags, required).where(~F.col("baddata"))
        found.append(good.select("insertedon", F.inline(F.array(*entries))).where("value IS NOT NULL"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def extend_dictionaries(stored: DataFrame | None, labels: DataFrame) -> DataFrame:
    """Grow several dictionaries at once (``dictionary, id, value, sourcecode, isnew``); see :func:`extend_dictionary`.

    Ids are dense within each dictionary and never change once given.
    """
    keys = ["dictionary", "value"]
    codes = labels.groupBy(*keys).agg(F.max("code").alias("_code"))
    if stored is None:
        stored = labels.sparkSession.createDataFrame([], "dictionary string, id bigint, value string, sourcecode string")
    new = codes.select(*keys).join(stored.select(*keys), keys, "left_anti")
    new = dense_ids(new, ["value"], group=["dictionary"], base=_max_id(stored, ["dictionary"]))
    new = new.select("dictionary", "id", "value", F.lit(None).cast("string").alias("sourcecode"), F.lit(True).alias("isnew"))
    entries = stored.select("dictionary", "id", "value", "sourcecode", F.lit(False).alias("isnew")).unionByName(new)
    return entries.join(codes, keys, "left").select(
        "dictionary", "id", "value", F.greatest("sourcecode", "_code").alias("sourcecode"), "isnew"
    )


CENTRE_FIELDS = ("labname", "centreid", "centrename", "centrecode")


def centre_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("centreid").isNotNull()).select(
        fingerprint(*CENTRE_FIELDS).alias("centrehash"), *CENTRE_FIELDS
    )


def extend_centres(dim: DataFrame | None, *feeds: DataFrame) -> DataFrame:
    """Adds one centre row per unseen centre fingerprint found in any feed."""
    rows = None
    for f in feeds:
        r = centre_rows(f)
        rows = r if rows is None else rows.unionByName(r)
    rows = rows.groupBy("centrehash").agg(*[F.min(c).alias(c) for c in CENTRE_FIELDS])
    if dim is not None:
        rows = rows.join(dim.select("centrehash"), "centrehash", "left_anti")
    new = dense_ids(rows, ["centrehash"], base=_max_id(dim)).select("id", "centrehash", *CENTRE_FIELDS)
    return new if dim is None else dim.select(*new.columns).unionByName(new)


def referrer_rows(lines: DataFrame) -> DataFrame:
    name = F.coalesce("referalname", "referal1")
    present = F.col("referalid").isNotNull() | F.col("referalname").isNotNull() | F.col("referal1").isNotNull()
    return lines.where(present).select(
        fingerprint("labname", "referalid", name, "centreid", F.lit("ref")).alias("refhash"),
        "labname",
        "referalid",
        name.alias("name"),
        "centreid",
        F.lit("ref").alias("entitytype"),
    )


def extend_referrers(dim: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Adds one referrer entity (type 'ref') per unseen referrer fingerprint of the bill lines."""
    rows = referrer_rows(lines).groupBy("refhash").agg(
        *[F.min(c).alias(c) for c in ("labname", "referalid", "name", "centreid", "entitytype")]
    )
    if dim is not None:
        rows = rows.join(dim.select("refhash"), "refhash", "left_anti")
    new = dense_ids(rows, ["refhash"], base=_max_id(dim)).select(
        "id", "refhash", "labname", "referalid", "name", "centreid", "entitytype"
    )
    return new if dim is None else dim.select(*new.columns).unionByName(new)


IDENTIFIER_KINDS = ("patientid", "mobile", "email", "patienthash")


def identifier_pairs(cleansed: DataFrame, kinds=IDENTIFIER_KINDS) -> DataFrame:
    """Distinct (kind, value, labname) identifiers of cleansed registrations.

    Both valid phones feed the one 'mobile' kind, so the two phone columns share ids.
    """
    sources = {
        "patientid": [empty_to_null("patientid")],
        "mobile": [F.col("validprimary"), F.col("alternatemobile")],
        "email": [F.col("email")],
        "patienthash": [F.col("patienthash")],
    }
    structs = [F.struct(F.lit(k).alias("kind"), c.alias("value")) for k in kinds for c in sources[k]]
    return (
        cleansed.select("labname", F.inline(F.array(*structs)))
        .where(F.col("value").isNotNull())
        .select("kind", "value", "labname")
        .distinct()
    )


def extend_identifier_index(index: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """Surrogate ids per (kind, value, labname); new pairs continue each kind's sequence."""
    new = pairs.select("kind", "value", "labname").distinct()
    if index is not None:
        new = new.join(index.select("kind", "value", "labname"), ["kind", "value", "labname"], "left_anti")
    numbered = dense_ids(new, ["value", "labname"], group=["kind"], base=_max_id(index, ["kind"]))
    numbered = numbered.select("kind", "value", "labname", "id")
    return numbered if index is None else index.select(*numbered.columns).unionByName(numbered)


def item_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("testid").isNotNull()).withColumn(
        "itemhash", fingerprint("labname", "testid", "testname", B.package_key("packagename"))
    )


def extend_item_catalog(dim: DataFrame | None, lines: DataFrame) -> DataFrame:
    """One catalog row per unseen billed item fingerprint, with cleaned test name,
    greatest package name and item type ('package' when any line has a package)."""
    grouped = item_rows(lines).groupBy("itemhash").agg(
        F.min("labname").alias("labname"),
        F.min("testid").alias("testid"),
        B.clean_label(F.min("testname")).alias("testname"),
        F.max("packagename").alias("packagename"),
        F.when(F.max(F.col("packageid").isNotNull().cast("int")) == 1, "package").otherwise("test").alias("itemtype"),
    )
    if dim is not None:
        grouped = grouped.join(dim.select("itemhash"), "itemhash", "left_anti")
    new = dense_ids(grouped, ["itemhash"], base=_max_id(dim)).select(
        "id", "itemhash", "labname", "testid", "testname", "packagename", "itemtype"
    )
    return new if dim is None else dim.select(*new.columns).unionByName(new)


def stamp_codes(mapping: DataFrame) -> DataFrame:
    """Smallest non-NULL canonical code per biomarker stamp of the mapping master."""
    return (
        mapping.where(F.col("code").isNotNull())
        .groupBy(F.col("biomarkerstampid").alias("stamp"))
        .agg(F.min("code").alias("code"))
    )


BIOMARKER_FIELDS = ("labname", "testid", "testname", "biomarkername", "unit")


def extend_biomarker_catalog(dim: DataFrame | None, results: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per unseen (biomarker fingerprint, result type) of raw lab results, with its canonical code."""
    typed = results.select(*BIOMARKER_FIELDS, RS.result_type("result").alias("resulttype_c"))
    rows = (
        typed.select(fingerprint(*BIOMARKER_FIELDS, "resulttype_c").alias("bmhash"), "resulttype_c", *BIOMARKER_FIELDS)
        .groupBy("bmhash", "resulttype_c")
        .agg(*[F.min(c).alias(c) for c in BIOMARKER_FIELDS])
    )
    if dim is not None:
        rows = rows.join(
            dim.select("bmhash", "resulttype_c"),
            (rows.bmhash == dim.bmhash) & rows.resulttype_c.eqNullSafe(dim.resulttype_c),
            "left_anti",
        )
    rows = rows.withColumn("stamp", RS.biomarker_stamp("testname", "biomarkername", "unit"))
    rows = rows.join(stamp_codes(mapping), "stamp", "left")
    new = dense_ids(rows, ["bmhash", "resulttype_c"], base=_max_id(dim)).select(
        "id", "bmhash", "resulttype_c", *BIOMARKER_FIELDS, "stamp", "code"
    )
    return new if dim is None else dim.select(*new.columns).unionByName(new)
