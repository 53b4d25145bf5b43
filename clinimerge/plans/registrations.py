"""Jobs over the registrations feed: cleaning rules, fingerprints, flags, conformance and deduplication.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators import cleanse, conform
from clinimerge.sources.tables import read_table


def _regs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registrations")


def _cleansed(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.with_clean_registration_fields(_regs(spark, folder))


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned registration names next to the source name."""
    return _cleansed(spark, folder).select("encounterid", "labname", "salutation", "sourcename", "name")


def clean_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-digit mobile numbers; an invalid primary falls back to the alternate."""
    return _cleansed(spark, folder).select("encounterid", "labname", "mobile", "alternatemobile")


def clean_emails(spark: SparkSession, folder: str) -> DataFrame:
    return _cleansed(spark, folder).select("encounterid", "labname", "email")


def clean_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return _cleansed(spark, folder).select("encounterid", "labname", "gender", "birthyear", "birthdate", "address")


def registration_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.with_clean_registration_fields(_regs(spark, folder)).select(
        "encounterid", "labname", "patienthash", "centrehash"
    )


def flag_bad_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.with_clean_registration_fields(_regs(spark, folder)).select(
        "encounterid", "labname", "baddata", "badreasons"
    )


def cleanse_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.cleanse_registrations(_regs(spark, folder))


def dedupe_registrations(spark: SparkSession, folder: str) -> DataFrame:
    cleansed = cleanse.with_clean_registration_fields(_regs(spark, folder))
    return cleanse.dedupe_registrations(cleansed).select(
        "labname", "patienthash", "name", "mobile", "email", "alternatemobile", "encounterid", "patientid", "updateddate"
    )


def conform_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_registrations(_regs(spark, folder)).select(
        "encounterid", "patientid", "name", "mobile", "email", "gender", "joiningdate", "labname"
    )


def flag_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return conform.flag_key_conflicts(_regs(spark, folder))


def current_patient_code(spark: SparkSession, folder: str) -> DataFrame:
    return conform.current_patient_code(_regs(spark, folder))


# Reference SQL (DuckDB dialect) stating what some of the jobs above return.

CURRENT_PATIENT_CODE_SQL = """
select labname, encounterid, patientid, updateddate from (
  select *, row_number() over (partition by labname, encounterid
    order by updateddate desc nulls last, upd_dt desc nulls last, patientid asc nulls last) as rn
  from registrations) where rn = 1
"""

FLAG_KEY_CONFLICTS_SQL = """
with per_code as (
  select labname, encounterid, patientid, count(distinct name) as names_count
  from registrations group by 1, 2, 3),
per_enc as (
  select labname, encounterid, count(distinct patientid) as codes_count from registrations group by 1, 2)
select c.labname, c.encounterid, c.patientid, c.names_count, c.names_count > 1 as name_conflict,
       e.codes_count, e.codes_count > 1 as code_conflict
from per_code c join per_enc e on c.labname = e.labname and c.encounterid = e.encounterid
"""

FLAG_BAD_REGISTRATIONS_SQL = """
with f as (
  select encounterid, labname,
    nullif(concat_ws(' || ',
      case when coalesce(srcbaddata, true) then 'srcbaddata' end,
      case when joiningdate is null then 'joiningdate does not exist' end,
      case when patientid is null or regexp_matches(patientid, '^\\s*$') then 'patientid does not exist' end), '') as badreasons
  from registrations)
select encounterid, labname, badreasons is not null as baddata, badreasons from f
"""

CLEAN_DEMOGRAPHICS_SQL = """
with r as (
  select *, lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) as g from registrations)
select encounterid, labname,
  case when g = 'f' then 'female' when g = 'm' then 'male' when g is not null then 'others' end as gender,
  cast(year(dob) as bigint) as birthyear, cast(dob as date) as birthdate,
  nullif(concat_ws(' || ',
    case when not regexp_matches(coalesce(address, ''), '^\\s*$') then address end,
    case when not regexp_matches(coalesce(address1, ''), '^\\s*$') then address1 end,
    case when not regexp_matches(coalesce(address2, ''), '^\\s*$') then address2 end), '') as address
from r
"""


def _conformed(col: str) -> str:
    return f"nullif(lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), '')"


CONFORM_REGISTRATIONS_SQL = f"""
select {_conformed('encounterid')} as encounterid,
  coalesce({_conformed('patientid')}, {_conformed('encounterid')}) as patientid,
  coalesce({_conformed('name')}, nullif(concat_ws(' ', {_conformed('firstname')}, {_conformed('lastname')}), '')) as name,
  {_conformed('mobile')} as mobile, {_conformed('email')} as email, {_conformed('gender')} as gender,
  coalesce(joiningdate, updateddate) as joiningdate, {_conformed('labname')} as labname
from registrations
"""

_TITLES = "doctor|dr|er|mast|master|md|miss|mohd|mr|mrs|ms|mst|prof|shri|smt|sri"
_PREFIX = "'^(\\+91[\\s-]*|91[\\s-]+|0+)'"


def _phone_steps(col: str) -> tuple[str, str]:
    """Two CTE select lists reducing phone column ``col`` to a valid number ``c_<col>``."""
    first = (
        f"regexp_replace({col}, {_PREFIX}, '') as _{col}_np, "
        f"regexp_replace(regexp_replace({col}, '[^0-9]', '', 'g'), {_PREFIX}, '') as _{col}_dnp, "
        f"regexp_extract({col}, '^[^/,;]*') as _{col}_p"
    )
    second = (
        f"regexp_replace(_{col}_p, {_PREFIX}, '') as _{col}_pnp, "
        f"regexp_replace(regexp_replace(_{col}_p, '[^0-9]', '', 'g'), {_PREFIX}, '') as _{col}_pdnp"
    )
    return first, second


def _phone_case(v: str, np_: str, dnp: str) -> str:
    return (
        f"case when length({v}) = 12 and starts_with({v}, '91') then substr({v}, 3, 10) "
        f"when length({np_}) = 10 then {np_} when length({dnp}) = 10 then {dnp} end"
    )


def _phone_candidate(col: str) -> str:
    return (
        f"coalesce({_phone_case(col, f'_{col}_np', f'_{col}_dnp')}, "
        f"case when length({col}) >= 12 then {_phone_case(f'_{col}_p', f'_{col}_pnp', f'_{col}_pdnp')} end)"
    )


_M1, _M2 = _phone_steps("mobile")
_A1, _A2 = _phone_steps("alternatemobile")

# Every registrations row with its cleaned fields (c_*), fingerprint and bad-row flags.
CLEANSED_REGISTRATIONS_CTES = f"""
r0 as (select *, lower(name) as _x0, lower(salutation) as _sal, {_M1}, {_A1} from registrations),
r1 as (
  select *,
    case when (starts_with(_sal, 'baby') or starts_with(_sal, 'b/o'))
              and not (starts_with(_x0, 'baby ') or starts_with(_x0, 'b/o')) then _sal || ' ' || _x0 else _x0 end as _x1,
    {_M2}, {_A2},
    replace(replace(regexp_replace(email, '\\s', '', 'g'), 'mailto:', ''), ':', '') as _e,
    lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) as _g
  from r0),
r2 as (
  select *,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(_x1,
      '\\b({_TITLES})[.|\\s]+', '', 'g'), '\\.', ' ', 'g'), '\\([^)]*\\)|\\[[^\\]]*\\]|\\{{[^}}]*\\}}', '', 'g'),
      '[^a-zA-Z\\s]', '', 'g'), '\\s+', ' ', 'g'), '\\b({_TITLES})\\s+', '', 'g')) as _nm,
    {_phone_candidate('mobile')} as _mc,
    {_phone_candidate('alternatemobile')} as _ac
  from r1),
cleaned as (
  select *,
    nullif(_nm, '') as c_name,
    case when regexp_full_match(_mc, '[6-9][0-9]{{9}}') then _mc end as c_validprimary,
    case when regexp_full_match(_ac, '[6-9][0-9]{{9}}') then _ac end as c_alternatemobile,
    case when regexp_full_match(_e, '[a-z0-9_-]+(\\.[a-z0-9_-]+)*@([a-z0-9-]+\\.)+[a-z]{{2,4}}') then _e end as c_email,
    case when _g = 'f' then 'female' when _g = 'm' then 'male' when _g is not null then 'others' end as c_gender,
    cast(year(dob) as bigint) as c_birthyear,
    nullif(concat_ws(' || ',
      case when coalesce(srcbaddata, true) then 'srcbaddata' end,
      case when joiningdate is null then 'joiningdate does not exist' end,
      case when patientid is null or regexp_matches(patientid, '^\\s*$') then 'patientid does not exist' end), '') as c_badreasons
  from r2),
cleansed as (
  select *, coalesce(c_validprimary, c_alternatemobile) as c_mobile, c_badreasons is not null as c_baddata,
    sha256(concat_ws('|', coalesce(labname, ''), coalesce(encounterid, ''), coalesce(patientid, ''),
      coalesce(c_validprimary, ''), coalesce(c_name, ''), coalesce(cast(c_birthyear as varchar), ''),
      coalesce(c_gender, ''))) as c_patienthash,
    case when centreid is not null then sha256(concat_ws('|', coalesce(labname, ''), coalesce(centreid, ''),
      coalesce(centrename, ''), coalesce(centrecode, ''))) end as c_centrehash
  from cleaned)
"""

CLEAN_NAMES_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES}
select encounterid, labname, salutation, name as sourcename, c_name as name from cleansed
"""

CLEAN_EMAILS_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES}
select encounterid, labname, c_email as email from cleansed
"""

CLEAN_PHONES_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES}
select encounterid, labname, c_mobile as mobile, c_alternatemobile as alternatemobile from cleansed
"""

REGISTRATION_FINGERPRINTS_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES}
select encounterid, labname, c_patienthash as patienthash, c_centrehash as centrehash from cleansed
"""

CLEANSE_REGISTRATIONS_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES}
select encounterid, patientid, labname, name as sourcename, c_name as name, c_mobile as mobile,
  c_alternatemobile as alternatemobile, c_email as email, c_gender as gender, c_birthyear as birthyear,
  c_patienthash as patienthash, c_baddata as baddata, c_badreasons as badreasons
from cleansed
"""

DEDUPE_REGISTRATIONS_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES},
ranked as (
  select *, row_number() over (
    partition by labname, c_patienthash, c_name, c_mobile, c_email, c_alternatemobile
    order by updateddate desc nulls last, joiningdate desc nulls last, encounterid asc nulls last) as rn
  from cleansed where not c_baddata)
select labname, c_patienthash as patienthash, c_name as name, c_mobile as mobile, c_email as email,
  c_alternatemobile as alternatemobile, encounterid, patientid, updateddate
from ranked where rn = 1
"""

COLLECT_IDENTIFIER_EVIDENCE_SQL = f"""with {CLEANSED_REGISTRATIONS_CTES},
ids as (
  select 'patientid' as kind, nullif(patientid, '') as identifier, labname, c_patienthash as patienthash, c_name as name from cleansed
  union all select 'mobile', c_validprimary, labname, c_patienthash, c_name from cleansed
  union all select 'mobile', c_alternatemobile, labname, c_patienthash, c_name from cleansed
  union all select 'email', c_email, labname, c_patienthash, c_name from cleansed)
select distinct kind, identifier, labname, patienthash, name from ids where name is not null and identifier is not null
"""

FIND_SHARED_IDENTIFIERS_SQL = f"""with e as ({COLLECT_IDENTIFIER_EVIDENCE_SQL})
select kind, identifier, labname, count(distinct name) as names_count, false as deceased
from e group by kind, identifier, labname
having count(distinct name) > case when kind in ('mobile', 'email') then 10 else 4 end
"""
