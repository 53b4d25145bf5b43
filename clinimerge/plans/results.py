"""Jobs over lab results: labels, result typing, biomarker stamps, flags, conformance and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinimerge.operators import cleanse, conform, dimensions, facts
from clinimerge.sources.tables import read_table


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lab_results")


def _cleansed(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.cleanse_lab_results_full(_results(spark, folder))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _cleansed(spark, folder).select("labname", "bookingid", "biomarkerid", "testname", "biomarkername")


def type_results(spark: SparkSession, folder: str) -> DataFrame:
    return _cleansed(spark, folder).select(
        "labname", "bookingid", "biomarkerid", "resulttype_c", "resulttext", "resultnumber"
    )


def stamp_biomarkers(spark: SparkSession, folder: str) -> DataFrame:
    return _cleansed(spark, folder).select("labname", "bookingid", "biomarkerid", "stamp")


def flag_bad_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    return _cleansed(spark, folder).select("encounterid", "bookingid", "biomarkerid", "labname", "baddata", "badreasons")


def cleanse_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.cleanse_lab_results(_results(spark, folder))


def conform_results(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_results(_results(spark, folder), read_table(spark, folder, "bill_lines")).select(
        "labname", "bookingid", "encounterid", "patientid", "testid", "biomarkerid", "result", "bookingdate"
    )


def result_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """How long each test takes from booking to authenticated report, and how many reports are pending."""
    return facts.result_turnaround(_results(spark, folder), read_table(spark, folder, "bill_lines"))


def extend_biomarker_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.extend_biomarker_catalog(None, _results(spark, folder), read_table(spark, folder, "biomarker_map"))


# Reference SQL (DuckDB dialect) stating what some of the jobs above return.

CLEAN_LABELS_SQL = """
select labname, bookingid, biomarkerid,
  translate(regexp_replace(testname, '\\s+', ' ', 'g'), ',{}', ';[]') as testname,
  translate(regexp_replace(biomarkername, '\\s+', ' ', 'g'), ',{}', ';[]') as biomarkername
from lab_results
"""

STAMP_BIOMARKERS_SQL = """
select labname, bookingid, biomarkerid,
  case when testname is null and biomarkername is null and unit is null then null else
    coalesce(regexp_replace(lower(testname), '[^a-z0-9&-]', '', 'g'), '') || '__' ||
    coalesce(regexp_replace(lower(biomarkername), '[^a-z0-9&-]', '', 'g'), '') || '__' ||
    coalesce(regexp_replace(lower(unit), '\\s', '', 'g'), '') end as stamp
from lab_results
"""

CONFORM_RESULTS_SQL = """
with b as (
  select labname, bookingid, min(bookingdate) as bookingdate from bill_lines
  where bookingdate > timestamp '2022-01-01 00:00:00' group by 1, 2)
select r.labname, r.bookingid, r.encounterid, r.patientid, r.testid, r.biomarkerid, r.result, b.bookingdate
from lab_results r join b on r.labname = b.labname and r.bookingid = b.bookingid
"""

FLAG_BAD_LAB_RESULTS_SQL = """
with f as (
  select encounterid, bookingid, biomarkerid, labname,
    nullif(concat_ws(' || ',
      case when coalesce(srcbaddata, true) then 'srcbaddata' end,
      case when coalesce(srcbaddata1, true) then 'srcbaddata1' end,
      case when coalesce(srcbaddata2, true) then 'srcbaddata2' end,
      case when bookingid is null or regexp_matches(bookingid, '^\\s*$') then 'bookingid does not exist' end,
      case when patientid is null or regexp_matches(patientid, '^\\s*$') then 'patientid does not exist' end,
      case when result is null or regexp_matches(result, '^\\s*$') then 'result does not exist' end,
      case when resultdate is null then 'resultdate does not exist' end,
      case when biomarkername is null or regexp_matches(biomarkername, '^\\s*$') then 'biomarkername does not exist' end,
      case when testname is null or regexp_matches(testname, '^\\s*$') then 'testname does not exist' end), '') as badreasons
  from lab_results)
select encounterid, bookingid, biomarkerid, labname, badreasons is not null as baddata, badreasons from f
"""

_NUMERIC = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Every lab_results row with its typed value (c_*), cleaned labels, stamp and bad-row flags.
TYPED_RESULTS_CTES = f"""
t0 as (select *, regexp_replace(result, '^\\s+|\\s+$', '', 'g') as _t from lab_results),
typed as (
  select *,
    case when result is null then null when regexp_full_match(_t, {_NUMERIC}) then 'n'
         when length(result) > 75 and regexp_matches(result, '<[^>]*>') then 'h' else 't' end as c_type,
    regexp_replace(regexp_replace(result, '<[^>]*>', ' ', 'g'), '\\s+', ' ', 'g') as c_text,
    case when regexp_full_match(_t, {_NUMERIC}) then try_cast(_t as decimal(38, 9)) end as c_number,
    translate(regexp_replace(testname, '\\s+', ' ', 'g'), ',{{}}', ';[]') as c_testname,
    translate(regexp_replace(biomarkername, '\\s+', ' ', 'g'), ',{{}}', ';[]') as c_biomarkername,
    case when testname is null and biomarkername is null and unit is null then null else
      coalesce(regexp_replace(lower(testname), '[^a-z0-9&-]', '', 'g'), '') || '__' ||
      coalesce(regexp_replace(lower(biomarkername), '[^a-z0-9&-]', '', 'g'), '') || '__' ||
      coalesce(regexp_replace(lower(unit), '\\s', '', 'g'), '') end as c_stamp,
    nullif(concat_ws(' || ',
      case when coalesce(srcbaddata, true) then 'srcbaddata' end,
      case when coalesce(srcbaddata1, true) then 'srcbaddata1' end,
      case when coalesce(srcbaddata2, true) then 'srcbaddata2' end,
      case when bookingid is null or regexp_matches(bookingid, '^\\s*$') then 'bookingid does not exist' end,
      case when patientid is null or regexp_matches(patientid, '^\\s*$') then 'patientid does not exist' end,
      case when result is null or regexp_matches(result, '^\\s*$') then 'result does not exist' end,
      case when resultdate is null then 'resultdate does not exist' end,
      case when biomarkername is null or regexp_matches(biomarkername, '^\\s*$') then 'biomarkername does not exist' end,
      case when testname is null or regexp_matches(testname, '^\\s*$') then 'testname does not exist' end), '') as c_badreasons
  from t0)"""

RESULT_TURNAROUND_SQL = f"""with {TYPED_RESULTS_CTES},
reports as (
  select labname, bookingid, testid, max(authenticateddate) as ready from typed where c_badreasons is null group by 1, 2, 3),
bookings as (
  select labname, bookingid, min(bookingdate) as bookingdate from bill_lines
  where bookingdate > timestamp '2022-01-01 00:00:00' group by 1, 2),
timed as (
  select r.*, cast(floor(date_diff('microsecond', b.bookingdate, r.ready) / 60000000.0) as bigint) as minutes
  from reports r join bookings b on r.labname = b.labname and r.bookingid = b.bookingid)
select labname, testid, count(*) as reports, count(*) filter (where ready is null) as pending,
  quantile_disc(minutes, 0.5) as medianminutes, quantile_disc(minutes, 0.95) as p95minutes
from timed group by 1, 2
"""

TYPE_RESULTS_SQL = f"""with {TYPED_RESULTS_CTES}
select labname, bookingid, biomarkerid, c_type as resulttype_c, c_text as resulttext, c_number as resultnumber from typed
"""

CLEANSE_LAB_RESULTS_SQL = f"""with {TYPED_RESULTS_CTES}
select bookingid, encounterid, patientid, labname, testid, biomarkerid, c_testname as testname,
  c_biomarkername as biomarkername, unit, resultdate, c_type as resulttype_c, c_text as resulttext,
  c_number as resultnumber, c_stamp as stamp, c_badreasons is not null as baddata, c_badreasons as badreasons
from typed
"""

EXTEND_BIOMARKER_CATALOG_SQL = f"""with {TYPED_RESULTS_CTES},
h as (
  select sha256(concat_ws('|', coalesce(labname, ''), coalesce(testid, ''), coalesce(testname, ''),
      coalesce(biomarkername, ''), coalesce(unit, ''), coalesce(c_type, ''))) as bmhash, c_type as resulttype_c,
    labname, testid, testname, biomarkername, unit
  from typed),
g as (
  select bmhash, resulttype_c, min(labname) as labname, min(testid) as testid, min(testname) as testname,
    min(biomarkername) as biomarkername, min(unit) as unit
  from h group by bmhash, resulttype_c),
s as (
  select *, case when testname is null and biomarkername is null and unit is null then null else
      coalesce(regexp_replace(lower(testname), '[^a-z0-9&-]', '', 'g'), '') || '__' ||
      coalesce(regexp_replace(lower(biomarkername), '[^a-z0-9&-]', '', 'g'), '') || '__' ||
      coalesce(regexp_replace(lower(unit), '\\s', '', 'g'), '') end as stamp
  from g),
codes as (select biomarkerstampid as stamp, min(code) as code from biomarker_map where code is not null group by biomarkerstampid)
select row_number() over (order by s.bmhash, s.resulttype_c nulls first) as id, s.bmhash, s.resulttype_c, s.labname,
  s.testid, s.testname, s.biomarkername, s.unit, s.stamp, codes.code
from s left join codes on s.stamp = codes.stamp
"""
