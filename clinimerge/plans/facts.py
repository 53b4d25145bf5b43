"""Fact and mart jobs over a person lookup.

Each job takes the session, the table folder and a ``persons`` DataFrame that maps
(labname, patientid) - or any ``person_keys`` - to a person id. In production that lookup
is :func:`clinimerge.plans.identity.encounter_lookup`; any other mapping of the same
shape works, which keeps the facts testable on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators import cleanse, dimensions, facts, marts
from clinimerge.operators.common import checkpoint
from clinimerge.plans.identity import RegistrationState
from clinimerge.plans.registrations import CLEANSED_REGISTRATIONS_CTES
from clinimerge.plans.results import TYPED_RESULTS_CTES
from clinimerge.sources.tables import read_table


class FactState:
    """Cleansed inputs and facts of one folder for one person lookup, built lazily once."""

    def __init__(self, spark: SparkSession, folder: str, persons: DataFrame, person_keys=facts.PERSON_KEYS, batch_id=None):
        self.batch_id = batch_id
        self.spark = spark
        self.folder = folder
        self.persons = persons
        self.person_keys = tuple(person_keys)
        self.registrations = RegistrationState(spark, folder)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _feed(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.folder, name)
        if self.batch_id is not None:
            # Rows that came before their registration had no person; they return with it.
            arrived = read_table(self.spark, self.folder, "registrations").where(F.col("batch_id") == self.batch_id)
            earlier = df.where(F.col("batch_id") < self.batch_id)
            earlier = earlier.join(arrived.select(*self.person_keys).distinct(), list(self.person_keys), "left_semi")
            df = df.where(F.col("batch_id") == self.batch_id).unionByName(earlier)
        return df.drop("batch_id") if "batch_id" in df.columns else df

    @property
    def lines(self) -> DataFrame:
        return self._feed("bill_lines")

    @property
    def good_registrations(self) -> DataFrame:
        good = self.registrations.good()
        if self.batch_id is not None:
            good = good.where(F.col("batch_id") == self.batch_id)
        return good

    @property
    def visits(self) -> DataFrame:
        return self._get("visits", lambda: checkpoint(self.load_visits()[0], "visits"))

    def load_visits(self):
        headers = facts.bill_headers(self.lines)
        return facts.load_visits(headers, self.good_registrations, self.persons, self.person_keys)

    @property
    def visit_summary(self) -> DataFrame:
        return self._get("visit_summary", lambda: facts.summarize_visits(self.visits))

    def load_bill_items(self):
        cleansed = cleanse.cleanse_bill_lines_full(self.lines)
        return facts.load_bill_items(cleansed, self.persons, self.person_keys)

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: checkpoint(self.load_bill_items()[0], "items"))

    @property
    def keyed_results(self) -> DataFrame:
        def build():
            results = cleanse.cleanse_lab_results_full(self._feed("lab_results"))
            return checkpoint(facts.with_result_keys(results, read_table(self.spark, self.folder, "biomarker_map")), "results")

        return self._get("keyed_results", build)

    def load_numeric_results(self):
        return facts.load_numeric_results(self.keyed_results, self.persons, self.person_keys)

    def load_text_results(self):
        return facts.load_text_results(self.keyed_results, self.persons, self.person_keys)

    @property
    def golden(self) -> DataFrame:
        def build():
            regs = self.good_registrations.join(self.persons.select(*self.person_keys, "personid"), list(self.person_keys))
            return checkpoint(marts.golden_records(regs), "golden")

        return self._get("golden", build)


GOLDEN_COLUMNS = (
    "personid", "labname", "patientid", "name", "gender", "birthyear", "mobile", "email", "city", "joiningdate",
    "updateddate", "names", "mobiles",
)


def golden_records(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return FactState(spark, folder, persons).golden.select(*GOLDEN_COLUMNS)


def load_visits(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return FactState(spark, folder, persons).load_visits()[0].select(*facts.VISIT_FIELDS, "personid")


def visit_retention(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return facts.visit_retention(FactState(spark, folder, persons).load_visits()[0])


def person_attribute_history(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    good = RegistrationState(spark, folder).good().withColumnRenamed("marital_status", "maritalstatus")
    return marts.attribute_history(good.join(persons, list(facts.PERSON_KEYS)))


def summarize_visits(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return FactState(spark, folder, persons).visit_summary


def load_bills(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return facts.load_bills(read_table(spark, folder, "bill_lines"), persons)[0]


def load_bill_items(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return FactState(spark, folder, persons).load_bill_items()[0].select(
        "bookinghash", "patientid", "personid", "labname", "bookingid", "testid", "bookingdate", "netamount",
        "centreid", "channelid", "departmentid",
    )


def load_numeric_results(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return FactState(spark, folder, persons).load_numeric_results()[0].select(
        "biomarkerhash", "patientid", "personid", "labname", "bookingid", "testid", "biomarkerid", "stamp", "code",
        "value", "resultdate",
    )


def load_text_results(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return FactState(spark, folder, persons).load_text_results()[0].select(
        "biomarkerhash", "patientid", "personid", "labname", "bookingid", "testid", "biomarkerid", "text", "resultdate"
    )


def latest_activity(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    st = FactState(spark, folder, persons)
    return marts.latest_activity(st.items, st.golden, st.visit_summary)


def person_summary(spark: SparkSession, folder: str, persons: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    st = FactState(spark, folder, persons)
    return marts.person_summary(st.golden, st.visit_summary, st.registrations.blacklist, as_of)


def contact_directory(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    st = FactState(spark, folder, persons)
    return marts.contact_directory(st.golden, st.visit_summary, st.registrations.blacklist)


def billing_detail(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return marts.billing_detail(FactState(spark, folder, persons).items)


def biomarker_history(spark: SparkSession, folder: str, persons: DataFrame, panel=None) -> DataFrame:
    numeric = FactState(spark, folder, persons).load_numeric_results()[0]
    return marts.biomarker_history(numeric, panel)


def biomarker_trend(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    return marts.biomarker_trend(FactState(spark, folder, persons).load_numeric_results()[0])


def latest_biomarkers(spark: SparkSession, folder: str, persons: DataFrame, panel=None) -> DataFrame:
    numeric = FactState(spark, folder, persons).load_numeric_results()[0]
    return marts.latest_biomarkers(numeric, panel)


def out_of_range_follow_up(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    st = FactState(spark, folder, persons)
    numeric = st.keyed_results.where("NOT baddata AND resulttype_c = 'n'").withColumn("value", F.col("resultnumber").cast("double"))
    return marts.out_of_range_follow_up(facts.attach_person(numeric, persons, st.person_keys)[0], st.visits)


def text_result_history(spark: SparkSession, folder: str, persons: DataFrame) -> DataFrame:
    st = FactState(spark, folder, persons)
    catalog = dimensions.extend_biomarker_catalog(
        None, read_table(spark, folder, "lab_results"), read_table(spark, folder, "biomarker_map")
    )
    return marts.text_result_history(st.load_text_results()[0], catalog)


def encounter_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The production person lookup: resolved person per (labname, patientid, encounterid)."""
    from clinimerge.plans.identity import encounter_lookup

    return encounter_lookup(spark, folder)


def summarize_result_types(spark: SparkSession, folder: str) -> DataFrame:
    regs = RegistrationState(spark, folder).cleansed
    return facts.summarize_result_types(read_table(spark, folder, "lab_results"), regs)


def persons_by_patient(lookup: DataFrame) -> DataFrame:
    """Collapse an encounter-level lookup to (labname, patientid): the smallest person id."""
    return lookup.groupBy("labname", "patientid").agg(F.min("personid").alias("personid"))


# Reference SQL (DuckDB dialect) stating what summarize_result_types returns.

SUMMARIZE_RESULT_TYPES_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES}, {TYPED_RESULTS_CTES},
kinds as (
  select labname, bookingid, patientid, bool_or(c_type = 't') as hastext, bool_or(c_type = 'n') as hasnumeric,
    bool_or(c_type = 'h') as hashtml
  from typed where c_badreasons is null group by labname, bookingid, patientid),
g as (
  select labname, patientid,
    first(c_gender order by updateddate desc nulls last, joiningdate desc nulls last, insertedon desc nulls last,
      encounterid desc nulls last) as gender
  from cleansed where c_gender is not null group by labname, patientid)
select k.labname, k.bookingid, k.patientid, coalesce(k.hastext, false) as hastext, coalesce(k.hasnumeric, false) as hasnumeric,
  coalesce(k.hashtml, false) as hashtml,
  case when g.gender = 'female' then 1 when g.gender = 'male' then 2 when g.gender is not null then 3 end as gendercode,
  k.labname || ':' || k.patientid as patientkey
from kinds k left join g on k.labname = g.labname and k.patientid = g.patientid
"""
