"""Identity jobs: identifier indexes and blacklists, match keys, exact merging and the person view.

The flagship, :func:`distinct_people`, answers how many real people stand behind the
registrations and what the best-known name and contact of each is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators import cleanse, dimensions, identity
from clinimerge.operators.common import checkpoint, newest_non_null
from clinimerge.plans.registrations import CLEANSED_REGISTRATIONS_CTES
from clinimerge.sources.tables import read_table

RECORD_COLUMNS = ("personid", "labname", "patienthash", "name", "birthyear", "gender", "joiningdate", "pid", "mobileid", "alternatemobileid")
#: What jobs need of a deduplicated registration; the landing row's other columns stay behind.
MATCHED_COLUMNS = ("groupkey", "encounterid", "patientid", "mobile", "alternatemobile", "email", *RECORD_COLUMNS)


class RegistrationState:
    """Cleansed registrations and what identity resolution derives from them, built lazily once."""

    def __init__(self, spark: SparkSession, folder: str, stored_index: DataFrame | None = None):
        """``stored_index``: an identifier index kept from earlier loads. When given, it is
        extended (existing ids never change) and person ids are fingerprint ids from it."""
        self.spark = spark
        self.folder = folder
        self.stored_index = stored_index
        self._cleansed = None
        self._index = None
        self._evidence = None
        self._blacklist = None
        self._records = None

    @property
    def cleansed(self) -> DataFrame:
        if self._cleansed is None:
            cleansed = cleanse.with_clean_registration_fields(read_table(self.spark, self.folder, "registrations"))
            self._cleansed = checkpoint(cleanse.with_dedupe_key(cleansed), "cleansed")
        return self._cleansed

    @property
    def index(self) -> DataFrame:
        if self._index is None:
            self._index = dimensions.extend_identifier_index(self.stored_index, dimensions.identifier_pairs(self.cleansed))
            if self.stored_index is not None:
                self._index = checkpoint(self._index, "identifier-index")
        return self._index

    @property
    def evidence(self) -> DataFrame:
        if self._evidence is None:
            self._evidence = identity.identifier_evidence(self.cleansed)
        return self._evidence

    @property
    def blacklist(self) -> DataFrame:
        if self._blacklist is None:
            # Few identifiers are shared: as a stored table they can travel to the records.
            self._blacklist = checkpoint(identity.find_shared_identifiers(self.evidence), "shared-identifiers")
        return self._blacklist

    @property
    def records(self) -> DataFrame:
        """Deduplicated registrations with initial person ids and usable match keys."""
        if self._records is None:
            records = identity.match_records(self.cleansed, self.index, self.blacklist, self.stored_index is not None)
            self._records = checkpoint(records.select(*MATCHED_COLUMNS), "match-records")
        return self._records

    def good(self) -> DataFrame:
        """Good cleansed registrations with their deduplication group key."""
        return self.cleansed.where(~F.col("baddata"))


def extend_identifier_index_full(spark: SparkSession, folder: str) -> DataFrame:
    """The identifier index built over all registrations at once."""
    return RegistrationState(spark, folder).index


def collect_identifier_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return RegistrationState(spark, folder).evidence.select("kind", "identifier", "labname", "patienthash", "name")


def find_shared_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return identity.find_shared_identifiers(RegistrationState(spark, folder).evidence).select(
        "kind", "identifier", "labname", "names_count", "deceased"
    )


def attach_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    return RegistrationState(spark, folder).records.select(*RECORD_COLUMNS)


def attach_email_ids(spark: SparkSession, folder: str) -> DataFrame:
    st = RegistrationState(spark, folder)
    return identity.attach_email_ids(st.records, st.index, st.blacklist).select("personid", "labname", "email", "emailid")


def exact_match_edges(spark: SparkSession, folder: str) -> DataFrame:
    recs = RegistrationState(spark, folder).records
    out = None
    for key in identity.EXACT_KEYS:
        e = identity.exact_match_edges(recs, key)
        out = e if out is None else out.unionByName(e)
    return out


def propagate_min_id(spark: SparkSession, folder: str) -> DataFrame:
    edges = identity.exact_match_edges(RegistrationState(spark, folder).records, "pid")
    return identity.propagate_min_id(edges, hops=4)


def relabel_person_ids(spark: SparkSession, folder: str) -> DataFrame:
    recs = RegistrationState(spark, folder).records
    mapping = identity.propagate_min_id(identity.exact_match_edges(recs, "pid"), hops=4)
    return identity.relabel(recs, mapping).select(
        "personid", "labname", "patienthash", "name", "birthyear", "gender", "pid", "mobileid", "alternatemobileid"
    ).distinct()


def person_clusters_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest id reachable along all exact-match edges, iterating until nothing changes."""
    edges = exact_match_edges(spark, folder)
    return identity.propagate_min_id(edges, hops=None)


def blocking_keys(spark: SparkSession, folder: str) -> DataFrame:
    return identity.blocking_keys(RegistrationState(spark, folder).records)


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    recs = RegistrationState(spark, folder).records
    return identity.candidate_pairs(identity.blocking_keys(recs), recs)


def match_by_edit_distance(spark: SparkSession, folder: str) -> DataFrame:
    return identity.match_by_edit_distance(candidate_pairs(spark, folder)).select(
        "labname", "a_personid", "b_personid", "a_name", "b_name", "matched"
    )


def final_person_records(st: RegistrationState) -> DataFrame:
    """Records after the exact passes on patient id, then primary and alternate phone (4 hops each)."""
    final, _ = identity.exact_merge(st.records, identity.EXACT_KEYS, hops=4)
    return final


def person_of_registrations(st: RegistrationState, final: DataFrame) -> DataFrame:
    """Good registrations with the final person id of their deduplication group's record."""
    return st.good().join(final.select("groupkey", F.col("personid").alias("finalpersonid")), "groupkey")


def distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person after exact merges, with record count and best-known name and contact."""
    st = RegistrationState(spark, folder)
    final = final_person_records(st)
    counts = final.groupBy("labname", "personid").agg(F.count(F.lit(1)).alias("records"))
    regs = person_of_registrations(st, final)
    order = F.struct("updateddate", "joiningdate", "insertedon", "encounterid")
    best = regs.groupBy("labname", F.col("finalpersonid").alias("personid")).agg(
        newest_non_null("name", order).alias("name"),
        newest_non_null("mobile", order).alias("mobile"),
        newest_non_null("email", order).alias("email"),
    )
    return counts.join(best, ["labname", "personid"], "left").select(
        "labname", "personid", "records", "name", "mobile", "email"
    )


def encounter_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum resolved person id per (labname, patientid, encounterid)."""
    st = RegistrationState(spark, folder)
    regs = person_of_registrations(st, final_person_records(st))
    return (
        regs.where(F.col("patientid").isNotNull())
        .groupBy("labname", "patientid", "encounterid")
        .agg(F.min("finalpersonid").alias("personid"))
    )


def impute_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return identity.impute_demographics(RegistrationState(spark, folder).records)


def attach_nameless_records(spark: SparkSession, folder: str) -> DataFrame:
    return identity.attach_nameless_records(RegistrationState(spark, folder).records).select(
        "personid", "labname", "pid", "name", "newpersonid"
    )


def min_person_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return identity.min_person_per_patient(RegistrationState(spark, folder).records)




def score_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs with the edit-distance decision and, for unmatched pairs, the name grade."""
    from clinimerge.operators import fuzzy

    pairs = candidate_pairs(spark, folder).where("candidate")
    return fuzzy.score_candidate_pairs(identity.match_by_edit_distance(pairs)).select(
        "labname", "a_personid", "b_personid", "a_name", "b_name", "a_birthyear", "b_birthyear", "a_gender",
        "b_gender", "matched", "score",
    )


def accepted_match_edges(spark: SparkSession, folder: str) -> DataFrame:
    from clinimerge.operators import fuzzy

    return fuzzy.accepted_match_edges(score_name_pairs(spark, folder))


def resolved_records(st: RegistrationState, rounds: int = 2):
    from clinimerge.operators import fuzzy

    return fuzzy.resolve_identities(st.records, rounds=rounds)


def resolve_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated registration with its initial and final person id after two rounds."""
    st = RegistrationState(spark, folder)
    recs, _ = resolved_records(st)
    return recs.select("labname", "encounterid", "patientid", "patienthash", "name", "initialpersonid", "personid")


def review_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Near-miss pairs in phone or e-mail blocks whose person ids survive resolution, one row per side."""
    from clinimerge.operators import fuzzy

    st = RegistrationState(spark, folder)
    final, _ = resolved_records(st)
    # Only ids that still exist are reviewed, so no other record is paired.
    alive = identity.undated(st.records).join(final.select("personid").distinct(), "personid", "left_semi")
    recs = identity.attach_email_ids(alive, st.index, st.blacklist)
    pairs = fuzzy.block_pairs(recs, with_email=True).where(F.col("candidate") & F.col("keytype").isin("mobile", "email"))
    scored = fuzzy.score_candidate_pairs(identity.match_by_edit_distance(pairs))
    return fuzzy.near_misses(scored)


def match_by_sound(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs whose names sound alike token by token."""
    from clinimerge.operators import fuzzy

    return fuzzy.match_by_sound(candidate_pairs(spark, folder).where("candidate"))


# Reference SQL (DuckDB dialect) stating what the identity jobs above return.

def _surrogate_sql(kind: str, value: str) -> str:
    return (
        f"(select id from idx where idx.kind = '{kind}' and idx.value = {value} and idx.labname = dd.labname "
        f"and not exists (select 1 from bl where bl.kind = '{kind}' and bl.identifier = {value} and bl.labname = dd.labname))"
    )


MATCH_RECORDS_CTES = f"""{CLEANSED_REGISTRATIONS_CTES},
ranked as (
  select *, row_number() over (
    partition by labname, c_patienthash, c_name, c_mobile, c_email, c_alternatemobile
    order by updateddate desc nulls last, joiningdate desc nulls last, encounterid asc nulls last) as rn
  from cleansed where not c_baddata),
dd as (select * from ranked where rn = 1),
pairs as (
  select distinct kind, value, labname from (
    select 'patientid' as kind, nullif(patientid, '') as value, labname from cleansed
    union all select 'mobile', c_validprimary, labname from cleansed
    union all select 'mobile', c_alternatemobile, labname from cleansed
    union all select 'email', c_email, labname from cleansed
    union all select 'patienthash', c_patienthash, labname from cleansed) where value is not null),
idx as (select kind, value, labname, row_number() over (partition by kind order by value, labname) as id from pairs),
ev as (
  select distinct kind, identifier, labname, name from (
    select 'patientid' as kind, nullif(patientid, '') as identifier, labname, c_patienthash, c_name as name from cleansed
    union all select 'mobile', c_validprimary, labname, c_patienthash, c_name from cleansed
    union all select 'mobile', c_alternatemobile, labname, c_patienthash, c_name from cleansed
    union all select 'email', c_email, labname, c_patienthash, c_name from cleansed) where name is not null and identifier is not null),
bl as (
  select kind, identifier, labname from ev group by kind, identifier, labname
  having count(distinct name) > case when kind in ('mobile', 'email') then 10 else 4 end),
recs as (
  select dense_rank() over (order by dd.c_patienthash, dd.labname) as personid, dd.labname, dd.c_patienthash as patienthash,
    dd.c_name as name, dd.c_birthyear as birthyear, dd.c_gender as gender, dd.joiningdate, dd.patientid,
    dd.c_email as email, dd.c_mobile as mobile, dd.c_alternatemobile as alternatemobile,
    {_surrogate_sql('patientid', 'dd.patientid')} as pid,
    {_surrogate_sql('mobile', 'dd.c_mobile')} as mobileid,
    {_surrogate_sql('mobile', 'dd.c_alternatemobile')} as alternatemobileid,
    {_surrogate_sql('email', 'dd.c_email')} as emailid
  from dd)"""

ATTACH_MATCH_KEYS_SQL = f"""with {MATCH_RECORDS_CTES}
select personid, labname, patienthash, name, birthyear, gender, joiningdate, pid, mobileid, alternatemobileid from recs
"""

ATTACH_EMAIL_IDS_SQL = f"""with {MATCH_RECORDS_CTES}
select personid, labname, email, emailid from recs
"""


def _edges_sql(source: str, keys) -> str:
    parts = " union all ".join(
        f"select '{k}' as keykind, labname, {k} as k, name, personid from {source} where {k} is not null and name is not null"
        for k in keys
    )
    return f"""select distinct e.keykind, e.labname, e.personid as src, g.dst
from ({parts}) e
join (select keykind, labname, k, name, min(personid) as dst from ({parts}) x group by keykind, labname, k, name) g
  on e.keykind = g.keykind and e.labname = g.labname and e.k = g.k and e.name = g.name
where e.personid <> g.dst"""


def _reach_sql(edges: str, hops: int, prefix: str) -> str:
    """CTEs {prefix}1 .. {prefix}{hops}: smallest id reachable within k directed edges."""
    ctes = [f"{prefix}e as (select distinct src, dst from ({edges}) z)",
            f"{prefix}1 as (select src, min(dst) as dst from {prefix}e group by src)"]
    for k in range(2, hops + 1):
        ctes.append(
            f"{prefix}{k} as (select e.src, min(least(e.dst, coalesce(p.dst, e.dst))) as dst "
            f"from {prefix}e e left join {prefix}{k - 1} p on e.dst = p.src group by e.src)"
        )
    return ",\n".join(ctes)


EXACT_MATCH_EDGES_SQL = f"""with {MATCH_RECORDS_CTES}
{_edges_sql('recs', ('pid', 'mobileid', 'alternatemobileid'))}
"""

PROPAGATE_MIN_ID_SQL = f"""with {MATCH_RECORDS_CTES},
{_reach_sql(_edges_sql('recs', ('pid',)), 4, 'p')}
select src, dst from p4
"""

RELABEL_PERSON_IDS_SQL = f"""with {MATCH_RECORDS_CTES},
{_reach_sql(_edges_sql('recs', ('pid',)), 4, 'p')}
select distinct coalesce(p4.dst, r.personid) as personid, r.labname, r.patienthash, r.name, r.birthyear, r.gender,
  r.pid, r.mobileid, r.alternatemobileid
from recs r left join p4 on r.personid = p4.src
"""

PERSON_CLUSTERS_FIXPOINT_SQL = f"""with recursive {MATCH_RECORDS_CTES},
ed as (select distinct src, dst from ({_edges_sql('recs', ('pid', 'mobileid', 'alternatemobileid'))}) z),
reach(src, dst) as (select src, dst from ed union select r.src, e.dst from reach r join ed e on r.dst = e.src)
select src, min(dst) as dst from reach group by src
"""

BLOCKING_KEYS_SQL = f"""with {MATCH_RECORDS_CTES}
select distinct personid, labname, keytype, keyvalue from (
  select personid, labname, 'pid' as keytype, pid as keyvalue from recs
  union all select personid, labname, 'mobile', mobileid from recs
  union all select personid, labname, 'mobile', alternatemobileid from recs) b
where keyvalue is not null
"""

_PAIRS_CTES = f"""{MATCH_RECORDS_CTES},
blocks as (
  select distinct personid, labname, keytype, keyvalue from (
    select personid, labname, 'pid' as keytype, pid as keyvalue from recs
    union all select personid, labname, 'mobile', mobileid from recs
    union all select personid, labname, 'mobile', alternatemobileid from recs) b
  where keyvalue is not null),
side as (
  select distinct b.labname, b.keytype, b.keyvalue, r.personid, r.name, r.birthyear, r.gender, r.joiningdate
  from blocks b join recs r on b.personid = r.personid and b.labname = r.labname where r.name is not null),
cand as (
  select distinct a.labname, a.personid as a_personid, b.personid as b_personid, a.name as a_name, b.name as b_name,
    a.birthyear as a_birthyear, b.birthyear as b_birthyear, a.gender as a_gender, b.gender as b_gender,
    abs(epoch_us(a.joiningdate) - epoch_us(b.joiningdate)) // 86400000000 as days_apart,
    a.birthyear is null or b.birthyear is null or abs(a.birthyear - b.birthyear) < 15 as candidate
  from side a join side b on a.labname = b.labname and a.keytype = b.keytype and a.keyvalue = b.keyvalue
  where a.personid > b.personid)"""

CANDIDATE_PAIRS_SQL = f"""with {_PAIRS_CTES}
select * from cand
"""

MATCH_BY_EDIT_DISTANCE_SQL = f"""with {_PAIRS_CTES}
select labname, a_personid, b_personid, a_name, b_name,
  a_name = b_name or ((
      (length(a_name) > 5 and length(b_name) > 5 and levenshtein(a_name, b_name) <= 1 and substr(a_name, 1, 3) = substr(b_name, 1, 3))
      or (length(a_name) > 8 and length(b_name) > 8 and levenshtein(a_name, b_name) <= 2 and substr(a_name, 1, 4) = substr(b_name, 1, 4)))
    and coalesce(abs(a_birthyear - b_birthyear) <= 5, true) and coalesce(a_gender = b_gender, true)) as matched
from cand where candidate
"""


def _exact_passes_sql() -> str:
    """CTEs rec0 .. rec3: the records after exact passes on pid, mobileid, alternatemobileid."""
    ctes = ["rec0 as (select * from recs)"]
    for i, key in enumerate(("pid", "mobileid", "alternatemobileid")):
        ctes.append(_reach_sql(_edges_sql(f"rec{i}", (key,)), 4, f"x{i}_"))
        ctes.append(
            f"rec{i + 1} as (select coalesce(m.dst, r.personid) as personid, r.* exclude (personid) "
            f"from rec{i} r left join x{i}_4 m on r.personid = m.src)"
        )
    return ",\n".join(ctes)


PEOPLE_CTES = f"""{MATCH_RECORDS_CTES},
{_exact_passes_sql()},
regs as (
  select c.*, f.personid as finalpersonid
  from cleansed c join rec3 f
    on c.labname = f.labname and c.c_patienthash = f.patienthash and c.c_name is not distinct from f.name
   and c.c_mobile is not distinct from f.mobile and c.c_email is not distinct from f.email
   and c.c_alternatemobile is not distinct from f.alternatemobile
  where not c.c_baddata)"""

DISTINCT_PEOPLE_SQL = f"""with {PEOPLE_CTES},
counts as (select labname, personid, count(*) as records from rec3 group by labname, personid),
best as (
  select labname, finalpersonid as personid,
    first(c_name order by updateddate desc nulls last, joiningdate desc nulls last, insertedon desc nulls last, encounterid desc nulls last) filter (where c_name is not null) as name,
    first(c_mobile order by updateddate desc nulls last, joiningdate desc nulls last, insertedon desc nulls last, encounterid desc nulls last) filter (where c_mobile is not null) as mobile,
    first(c_email order by updateddate desc nulls last, joiningdate desc nulls last, insertedon desc nulls last, encounterid desc nulls last) filter (where c_email is not null) as email
  from regs group by labname, finalpersonid)
select c.labname, c.personid, c.records, b.name, b.mobile, b.email
from counts c left join best b on c.labname = b.labname and c.personid = b.personid
"""

ENCOUNTER_LOOKUP_SQL = f"""with {PEOPLE_CTES}
select labname, patientid, encounterid, min(finalpersonid) as personid
from regs where patientid is not null group by labname, patientid, encounterid
"""

ATTACH_NAMELESS_RECORDS_SQL = f"""with {MATCH_RECORDS_CTES},
g as (
  select labname, pid,
    case when count(distinct case when name is not null then personid end) = 1 then min(case when name is not null then personid end)
         when count(name) = 0 then min(personid) end as target
  from recs where pid is not null group by labname, pid)
select r.personid, r.labname, r.pid, r.name, coalesce(g.target, r.personid) as newpersonid
from recs r left join g on r.labname = g.labname and r.pid = g.pid
"""

MIN_PERSON_PER_PATIENT_SQL = f"""with {MATCH_RECORDS_CTES},
ph as (
  select labname, patientid, name, personid, mobileid as phone from recs where mobileid is not null
  union all select labname, patientid, name, personid, alternatemobileid from recs where alternatemobileid is not null),
cands as (
  select labname, patientid, personid from recs where patientid is not null
  union all
  select a.labname, a.patientid, b.personid from ph a join ph b on a.labname = b.labname and a.name = b.name and a.phone = b.phone
  where a.patientid is not null)
select labname, patientid, min(personid) as minpersonid from cands group by labname, patientid
"""
