"""Person master: the redirect log, late registrations and large blocks. All rows are made up for the tests."""

from pyspark.sql import functions as F

from clinimerge.operators import identity, master
from clinimerge.plans.facts import FactState


def _redirects(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint, applied boolean")


def test_log_keeps_one_successor_for_each_retired_id(spark):
    logged = _redirects(spark, [(9, 5, True), (8, 4, False), (7, 6, True)])
    new = _redirects(spark, [(9, 3, False), (4, 2, False)])
    got = {tuple(r) for r in master.extend_redirects(logged, new).collect()}
    assert got == {(9, 3, False), (4, 2, False), (8, 2, False), (7, 6, True)}
    assert {tuple(r) for r in master.extend_redirects(None, new).collect()} == {(9, 3, False), (4, 2, False)}


def test_applied_redirects_are_marked(spark):
    log = _redirects(spark, [(9, 3, False), (4, 2, False)])
    marked = master.mark_applied(log, log.where("src = 9"))
    assert {r["src"]: r["applied"] for r in marked.collect()} == {9: True, 4: False}


def test_lines_return_when_their_registration_arrives(spark, scratch):
    lines = [("lab", "p1", "e1", "2024-01-01"), ("lab", "p2", "e2", "2024-01-01"), ("lab", "p3", "e3", "2024-01-02"), ("lab", "p1", "e1", "2024-01-03")]
    columns = "labname string, patientid string, encounterid string, batch_id string"
    spark.createDataFrame(lines, columns).write.parquet(f"{scratch}/bill_lines.parquet")
    spark.createDataFrame([("lab", "p1", "e1", "2024-01-02")], columns).write.parquet(f"{scratch}/registrations.parquet")
    state = FactState(spark, scratch, None, ("labname", "patientid", "encounterid"), batch_id="2024-01-02")
    assert sorted(r["patientid"] for r in state.lines.collect()) == ["p1", "p3"]


def test_a_frequent_visitor_keeps_every_pair(spark):
    people = spark.range(1, 41).select(
        F.col("id").alias("personid"), F.lit("lab").alias("labname"), F.lit("asha rao").alias("name"), F.lit(1980).alias("birthyear"),
        F.lit("F").alias("gender"), F.lit("2024-01-01").cast("timestamp").alias("joiningdate"),
    )
    blocks = people.select("personid", "labname", F.lit("mobile").alias("keytype"), F.lit("7").alias("keyvalue"))
    pairs = identity.candidate_pairs(blocks, people).select("a_personid", "b_personid").collect()
    assert sorted(map(tuple, pairs)) == [(a, b) for a in range(2, 41) for b in range(1, a)]
