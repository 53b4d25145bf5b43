"""Review jobs over the stored person records, merges, facts and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinimerge.operators import audit, publish
from clinimerge.session import scratch_dir
from clinimerge.sinks import tables as sinks
from clinimerge.sources.tables import read_table


def person_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.person_merge_audit(read_table(spark, folder, "person_records"), read_table(spark, folder, "person_merges"))


def fact_person_consistency(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("person_facts", "person_records", "person_redirects"))
    return audit.fact_person_consistency(*tables)


def publish_person_merges(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Publish the run under review and return the facts whose person changed.

    Writes the next versions of ``person_records``, ``person_facts`` and ``person_redirects``
    under ``state``, and the merges held back for review as ``held_back_merges``.
    """
    state = state or scratch_dir(spark, "published-run")
    tables = (read_table(spark, folder, name) for name in ("person_records", "person_merges", "person_redirects", "person_facts"))
    run = publish.publish_run(*tables)
    written = {"person_records": run.records, "person_facts": run.facts, "person_redirects": run.redirects, "held_back_merges": run.held_back}
    for name, table in written.items():
        sinks.write_version(table, f"{state.rstrip('/')}/{name}")
    return run.moves


FACT_PERSON_CONSISTENCY_SQL = """
SELECT facttable, factid, labname, personid, bookingid,
       EXISTS (SELECT 1 FROM person_redirects r WHERE r.labname = f.labname AND r.retiredid = f.personid) AS retired,
       (SELECT bool_or(coalesce(r.applied, false)) FROM person_redirects r
        WHERE r.labname = f.labname AND r.retiredid = f.personid) AS applied
FROM person_facts f
WHERE NOT EXISTS (SELECT 1 FROM person_records p WHERE p.labname = f.labname AND p.personid = f.personid)
"""

PERSON_MERGE_AUDIT_SQL = """
WITH RECURSIVE steps AS (
  SELECT * FROM person_merges
  QUALIFY row_number() OVER (PARTITION BY labname, passno, fromid
                             ORDER BY toid NULLS LAST, grade NULLS LAST, pass NULLS LAST) = 1
), walk AS (
  SELECT DISTINCT labname, personid AS startid, personid AS nowid, CAST(NULL AS BIGINT) AS passno,
         CAST(NULL AS VARCHAR) AS pass, CAST(NULL AS BIGINT) AS grade, CAST(NULL AS BIGINT) AS fromid
  FROM person_records
  UNION ALL
  SELECT w.labname, w.startid, s.toid, s.passno, s.pass, s.grade, s.fromid
  FROM walk w JOIN steps s ON s.labname = w.labname AND s.fromid = w.nowid AND s.fromid <> s.toid
   AND s.passno = (SELECT min(n.passno) FROM steps n WHERE n.labname = w.labname AND n.fromid = w.nowid
                   AND n.fromid <> n.toid AND n.passno > coalesce(w.passno, -1))
), last_id AS (
  SELECT labname, startid, arg_max(nowid, coalesce(passno, -1)) AS personid FROM walk GROUP BY ALL
)
SELECT DISTINCT r.labname, l.personid, r.recordid, r.name, w.passno, w.pass, w.grade, w.fromid, w.nowid AS toid,
       EXISTS (SELECT 1 FROM person_records p WHERE p.published AND p.labname = w.labname AND p.personid = w.fromid) AS redirect
FROM person_records r
JOIN walk w ON w.labname = r.labname AND w.startid = r.personid AND w.passno IS NOT NULL
JOIN last_id l ON l.labname = r.labname AND l.startid = r.personid
"""
