"""Identity operators: propagation, exact edges, blacklists, dense ids, blocking."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from clinimerge.operators import identity
from clinimerge.operators.common import dense_ids


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _as_dict(df):
    return {r.src: r.dst for r in df.collect()}


def test_propagation_is_bounded_and_directed(spark):
    chain = _edges(spark, [(6, 5), (5, 4), (4, 3), (3, 2), (2, 1)])
    assert _as_dict(identity.propagate_min_id(chain, hops=4)) == {6: 2, 5: 1, 4: 1, 3: 1, 2: 1}
    fork = _edges(spark, [(3, 1), (3, 2)])
    assert _as_dict(identity.propagate_min_id(fork, hops=4)) == {3: 1}


def test_fixpoint_reaches_the_end_of_any_chain(spark):
    chain = _edges(spark, [(i + 1, i) for i in range(1, 12)] + [(30, 20), (20, 25)])
    got = _as_dict(identity.propagate_min_id(chain, hops=None))
    assert all(got[i] == 1 for i in range(2, 13))
    assert got[30] == 20 and got[20] == 25
    # Applying the mapping again changes nothing: no target is itself mapped lower.
    assert all(got.get(d, d) >= d for d in got.values())


def brute_reach(pairs, hops):
    adj = {}
    for s, d in pairs:
        adj.setdefault(s, set()).add(d)
    out = {}
    for s in adj:
        frontier, seen = {s}, set()
        for _ in range(hops):
            frontier = {d for f in frontier for d in adj.get(f, ())}
            seen |= frontier
        out[s] = min(seen)
    return out


@pytest.mark.parametrize("hops", [1, 2, 4, 6])
def test_propagation_matches_brute_force(spark, hops):
    import random

    rnd = random.Random(hops)
    pairs = sorted({(a, b) for a, b in ((rnd.randint(2, 60), rnd.randint(1, 59)) for _ in range(120)) if a > b})
    assert _as_dict(identity.propagate_min_id(_edges(spark, pairs), hops=hops)) == brute_reach(pairs, hops)


def test_exact_edges_point_to_group_minimum(spark):
    recs = spark.createDataFrame(
        [(5, "l", 1, "ana"), (3, "l", 1, "ana"), (9, "l", 1, "ana"), (4, "l", 1, "bob"), (7, "m", 1, "ana"), (8, "l", None, "ana"), (2, "l", 1, None)],
        "personid bigint, labname string, pid bigint, name string",
    )
    got = sorted(tuple(r) for r in identity.exact_match_edges(recs, "pid").select("src", "dst").collect())
    assert got == [(5, 3), (9, 3)]


def test_shared_identifier_thresholds(spark):
    rows = []
    for n, kind, ident in ((10, "mobile", "m10"), (11, "mobile", "m11"), (4, "patientid", "p4"), (5, "patientid", "p5")):
        rows += [(kind, ident, "lab", f"h{i}", f"name{i}", None) for i in range(n)]
    ev = spark.createDataFrame(rows, "kind string, identifier string, labname string, patienthash string, name string, deceased boolean")
    got = {(r.identifier, r.names_count) for r in identity.find_shared_identifiers(ev).collect()}
    assert got == {("m11", 11), ("p5", 5)}


@pytest.mark.parametrize("partitions", ["1", "3", "8"])
def test_dense_ids_match_a_global_rank(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.range(0, 500).select(
            (F.col("id") % 3).cast("string").alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("value")
        )
        got = dense_ids(df, ["value"], group=["kind"], base=10)
        want = df.withColumn("want", F.row_number().over(Window.partitionBy("kind").orderBy("value")) + 10)
        joined = got.join(want, ["kind", "value"])
        assert joined.count() == 500
        assert joined.where(F.col("id") != F.col("want")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_candidate_pairs_use_an_equi_join(spark):
    recs = spark.createDataFrame(
        [(1, "l", "ana", 1990, "female", None, 7, None, None), (2, "l", "anna", 1991, "female", None, 7, None, None)],
        "personid bigint, labname string, name string, birthyear bigint, gender string, joiningdate timestamp_ntz, "
        "pid bigint, mobileid bigint, alternatemobileid bigint",
    )
    pairs = identity.candidate_pairs(identity.blocking_keys(recs), recs)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert [(r.a_personid, r.b_personid, r.candidate) for r in pairs.collect()] == [(2, 1, True)]


def test_nameless_records_follow_their_patient_id(spark):
    recs = spark.createDataFrame(
        [(1, "l", 10, "ana"), (1, "l", 10, "ana"), (4, "l", 10, None), (6, "l", 11, None), (5, "l", 11, None),
         (7, "l", 12, "x"), (8, "l", 12, "y"), (9, "l", 12, None)],
        "personid bigint, labname string, pid bigint, name string",
    )
    got = {(r.personid, r.pid): r.newpersonid for r in identity.attach_nameless_records(recs).collect()}
    assert got[(4, 10)] == 1 and got[(6, 11)] == 5 and got[(5, 11)] == 5 and got[(9, 12)] == 9
