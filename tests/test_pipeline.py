"""The daily load: a rerun of the same day changes nothing, a later day extends the state, and backfills rebuild it."""

import datetime as dt
import shutil
import tempfile

import pytest

from clinimerge.plans import pipeline
from tests.oracle import bag

FIRST, NEXT = dt.date(2024, 11, 1), dt.date(2025, 1, 1)


def _rows(spark, state, names):
    tables = pipeline.StoredTables(spark, state)
    return {name: bag(tables.read(name).collect()) for name in names}


@pytest.fixture(scope="module")
def loaded(spark, small):
    """A state after the first day, the same day again and the next; stored rows after each load."""
    state, rows = tempfile.mkdtemp(prefix="run-"), []
    for day in (FIRST, FIRST, NEXT):
        pipeline.daily_load(spark, small, day, state)
        rows.append(_rows(spark, state, pipeline.PUBLISHED))
    return state, rows


@pytest.fixture()
def state(loaded, scratch):
    return shutil.copytree(loaded[0], f"{scratch}/state")


def test_rerun_changes_nothing_and_next_day_keeps_ids(loaded):
    _, (first, again, later) = loaded
    assert first == again
    # Existing surrogate ids never change when the index grows.
    assert not first["identifier_index"] - later["identifier_index"]
    assert sum(later["persons"].values()) > sum(first["persons"].values())


def test_facts_of_all_days_stand_under_the_person_of_their_encounter(spark, loaded):
    tables = pipeline.StoredTables(spark, loaded[0])
    persons = tables.read("persons").withColumnRenamed("personid", "present")
    for name in pipeline.batches.FACTS:
        placed = tables.read(name).join(persons, ["labname", "patientid", "encounterid"], "left")
        assert placed.count() == tables.read(name).count() > 0
        assert placed.where("personid IS DISTINCT FROM present").count() == 0
    assert tables.read("redirects").where("NOT applied").count() == 0


@pytest.mark.parametrize("subject", ["billing", "results"])
def test_facts_are_rebuilt_as_they_were(spark, small, state, subject):
    names = [name for name in pipeline.SUBJECT_TABLES[subject] if name in pipeline.batches.FACTS]
    before = _rows(spark, state, names)
    pipeline.backfill(spark, small, subject, state)
    assert _rows(spark, state, names) == before


def test_landing_is_read_again_into_a_new_archive(spark, small, state):
    before = pipeline.ingest.archive_folder(spark, state)
    read = {r.tablename: r.rowcount for r in pipeline.backfill(spark, small, "landing", state).collect()}
    assert pipeline.ingest.archive_folder(spark, state) != before and min(read.values()) > 0


def test_moved_encounters_take_their_facts_along(spark):
    """Small rows are made up for the test."""
    facts = spark.createDataFrame([("a", "p", "e1", 5, "x"), ("a", "p", "e2", 5, "y"), ("b", "p", "e1", 5, "z")], "labname string, patientid string, encounterid string, personid long, fact string")
    moved = spark.createDataFrame([("a", "p", "e1", 2)], "labname string, patientid string, encounterid string, personid long")
    assert {r.fact: r.personid for r in pipeline.batches.facts.follow_persons(facts, moved).collect()} == {"x": 2, "y": 5, "z": 5}
