"""Publishing a merge run against a plain walk over the same rows."""

from collections import defaultdict

from clinimerge.operators import publish
from clinimerge.plans import audit
from clinimerge.sources.tables import read_table

RECORDS = "labname string, recordid long, personid long, birthyear long, published boolean"
MERGES = "fromid long, toid long, labname string, passno long, pass string, grade long"
REDIRECTS = "retiredid long, successorid long, labname string, applied boolean"
FACTS = "factid long, facttable string, personid long, labname string, bookingid string"


def plain_moves(records, merges, redirects, facts):
    now = {(r.labname, r.personid): r.personid for r in records}
    live = set(now)
    for passno in sorted({m.passno for m in merges}):
        years = defaultdict(set)
        for r in records:
            if r.birthyear is not None:
                years[r.labname, now[r.labname, r.personid]].add(r.birthyear)
        steps = {}
        for m in merges:
            apart = any(abs(a - b) >= 15 for a in years[m.labname, m.fromid] for b in years[m.labname, m.toid])
            if m.passno == passno and not (m.grade is not None and apart):
                steps[m.labname, m.fromid] = min(m.toid, steps.get((m.labname, m.fromid), m.toid))
        now = {(lab, start): steps.get((lab, person), person) for (lab, start), person in now.items()}
    log = {}
    for r in redirects:
        if r.successorid is not None:
            log[r.labname, r.retiredid] = min(r.successorid, log.get((r.labname, r.retiredid), r.successorid))
    moves = set()
    for f in facts:
        person, seen = f.personid, set()
        while (f.labname, person) not in live and person is not None and person not in seen:
            seen.add(person)
            person = log.get((f.labname, person))
        end = now.get((f.labname, person))
        if end is not None and end != f.personid:
            moves.add((f.facttable, f.factid, f.labname, f.personid, end, (f.labname, f.personid) not in live))
    return moves


def test_facts_reach_surviving_persons(spark):
    """Small rows are made up: a chain of redirects, a circle, a dead end, a contradictory merge and another tenant."""
    records = [("a", 1, 3, 1980, True), ("a", 2, 7, 1981, True), ("a", 3, 8, 2010, True), ("b", 4, 7, None, True)]
    merges = [(7, 3, "a", 1, "pid", None), (8, 3, "a", 2, "fuzzy", 2), (8, 3, "a", 2, "fuzzy", 2)]
    redirects = [(9, 7, "a", True), (10, 9, "a", False), (11, 12, "a", False), (12, 11, "a", False), (13, 14, "a", False)]
    facts = [(i, "bills", person, lab, None) for i, (person, lab) in enumerate([(9, "a"), (10, "a"), (11, "a"), (13, "a"), (7, "a"), (8, "a"), (7, "b"), (None, "a"), (3, "a")])]
    run = publish.publish_run(*(spark.createDataFrame(rows, schema) for rows, schema in ((records, RECORDS), (merges, MERGES), (redirects, REDIRECTS), (facts, FACTS))))
    assert {(r.factid, r.oldpersonid, r.personid, r.redirected) for r in run.moves.collect()} == {(0, 9, 3, True), (1, 10, 3, True), (4, 7, 3, False)}
    assert sorted((r.recordid, r.personid) for r in run.records.collect()) == [(1, 3), (2, 3), (3, 8), (4, 7)]
    assert [(r.fromid, r.toid) for r in run.held_back.collect()] == [(8, 3)]
    assert {(r.retiredid, r.successorid) for r in run.redirects.where("applied").collect()} == {(9, 3), (10, 3), (7, 3)}
    assert run.facts.count() == len(facts)


def test_stored_run_matches_a_plain_walk(spark, small):
    tables = [read_table(spark, small, name).collect() for name in ("person_records", "person_merges", "person_redirects", "person_facts")]
    moves = list(map(tuple, audit.publish_person_merges(spark, small).collect()))
    assert set(moves) == plain_moves(*tables) and len(set(moves)) == len(moves) > 0
