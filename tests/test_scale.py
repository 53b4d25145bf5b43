"""What keeps jobs small on large tables: narrow records, few pairs, nothing large on Spark's driver. All people are made up for the test."""

from threading import Barrier

from clinimerge.operators import fuzzy, identity, publish
from clinimerge.operators.common import side_by_side
from clinimerge.plans import identity as jobs
from clinimerge.sources.tables import read_table


def test_publishing_gathers_no_table_on_the_driver(spark, small):
    run = publish.publish_run(*(read_table(spark, small, name) for name in ("person_records", "person_merges", "person_redirects", "person_facts")))
    for table in (run.moves, run.records, run.facts):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_only_blocks_of_several_persons_are_paired(spark):
    rows = [(1, "a", "pid", 7), (2, "a", "pid", 7), (3, "a", "pid", 8), (4, "b", "pid", 7), (5, "a", "mobile", 7)]
    blocks = spark.createDataFrame(rows, "personid long, labname string, keytype string, keyvalue long")
    assert sorted(r.personid for r in identity.shared_blocks(blocks).collect()) == [1, 2]


def test_related_records_travel_without_other_columns(spark):
    schema = "personid long, labname string, name string, birthyear long, gender string, joiningdate timestamp_ntz, pid long, mobileid long, alternatemobileid long, address string"
    people = spark.createDataFrame([(2, "a", "asha rao", 1980, "female", None, 7, None, None, "1 Main Road")], schema)
    seen = []
    identity.retired_by_batch(people, people.limit(0), merge=lambda related: seen.extend(related.columns) or related)
    assert "pid" in seen and "address" not in seen


def test_match_records_leave_other_columns_behind(spark, small):
    records = jobs.RegistrationState(spark, small).records
    assert {"groupkey", "mobile", "pid"} <= set(records.columns) and not {"address", "sourcename"} & set(records.columns)


def test_shared_identifiers_are_found_once(spark, small):
    listed = jobs.RegistrationState(spark, small).blacklist
    assert "Aggregate" not in listed._jdf.queryExecution().optimizedPlan().toString()


def test_only_surviving_persons_are_reviewed(spark, small, monkeypatch):
    paired, pair = [], fuzzy.block_pairs
    monkeypatch.setattr(fuzzy, "block_pairs", lambda records, with_email: paired.append(records) or pair(records, with_email))
    jobs.review_near_misses(spark, small)
    final = jobs.resolve_identities(spark, small).select("personid").distinct()
    assert paired[0].join(final, "personid", "left_anti").isEmpty()


def test_steps_run_at_the_same_time(spark):
    met = Barrier(2, timeout=60)
    assert side_by_side(spark, lambda: (met.wait(), spark.range(3).count())[1], lambda: (met.wait(), spark.range(5).count())[1]) == [3, 5]
