"""New records against stored persons, donors of missing attributes, and long chains of merges. All people are made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clinimerge.operators import identity

SCHEMA = (
    "groupkey string, personid long, labname string, name string, birthyear long, gender string, joiningdate timestamp_ntz, "
    "pid long, mobileid long, alternatemobileid long"
)
DAY = datetime(2024, 1, 1)


def record(key, person, name, pid=None, mobile=None, birthyear=None, gender=None, joined=DAY, lab="a"):
    return key, person, lab, name, birthyear, gender, joined, pid, mobile, None


def test_batch_carries_merges_to_unrelated_records(spark):
    stored = [
        record("a", 1, "asha rao", pid=10),
        record("b", 5, "asha rao", mobile=7),
        record("c", 5, "asha rao", pid=30),  # shares nothing with the batch, but is person 5
        record("d", 6, "vikram sen", pid=40),
        record("e", 2, "asha rao", mobile=7, lab="b"),
    ]
    batch = [record("x", 9, "asha rao", pid=10, mobile=7), record("y", 11, "meera iyer", pid=50)]
    records, retired = identity.match_new_batch(spark.createDataFrame(batch, SCHEMA), spark.createDataFrame(stored, SCHEMA))
    assert {r.groupkey: (r.personid, r.from_history) for r in records.collect()} == {
        "a": (1, True), "b": (1, True), "c": (1, True), "d": (6, True), "e": (2, True), "x": (1, False), "y": (11, False),
    }
    assert sorted(map(tuple, retired.collect())) == [(5, 1), (9, 1)]


def test_only_related_records_are_matched_again(spark):
    """Two stored records that a full match would join stay apart while no new record touches them."""
    stored = [record("a", 1, "asha rao", pid=10), record("b", 2, "asha rao", pid=10)]
    records, retired = identity.match_new_batch(spark.createDataFrame([record("x", 3, "meera iyer", pid=11)], SCHEMA), spark.createDataFrame(stored, SCHEMA))
    assert retired.count() == 0 and {r.personid for r in records.collect()} == {1, 2, 3}


def plain_donor(recipient, donors):
    """Donor of one recipient by looking at all."""
    _, _, lab, name, _, _, joined, pid, mobile, _ = recipient

    def choose(found, most=None):
        ranked = []
        for via, d in found:
            days = None if joined is None or d[6] is None else abs(joined - d[6]) // timedelta(days=1)
            if most is None or days is not None and days <= most:
                ranked.append((days is None, days or 0, via, d[1]))
        return min(ranked)[3] if ranked else None

    own = [d for d in donors if d[2] == lab]
    close = [(0, d) for d in own if mobile is not None and d[8] == mobile and d[3] == name] + [(1, d) for d in own if pid is not None and d[7] == pid and d[3] == name]
    return choose(close) or choose([(1, d) for d in own if pid is not None and d[7] == pid], 180)


def test_nearest_donor_matches_a_look_at_all(spark):
    draw, rows = random.Random(4), []
    for i in range(400):
        joined = draw.choice([None] + [DAY + timedelta(hours=draw.randint(0, 9000))] * 9)
        known = draw.random() < 0.5
        rows.append(
            record(str(i), i + 1, draw.choice(["asha", "meera", None]), draw.choice([None, *range(12)]), draw.choice([None, *range(12)]),
                   1980 + i % 30 if known else None, "female" if known and i % 3 else None, joined, draw.choice("ab"))
        )
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.personid: (r.donorid, r.birthyear, r.gender) for r in identity.impute_demographics(table).collect()}
    donors = {r[1]: r for r in rows if r[4] is not None or r[5] is not None}
    want = {}
    for row in rows:
        if row[3] is not None and row[1] not in donors:
            donor = donors.get(plain_donor(row, donors.values()))
            want[row[1]] = (donor[1], donor[4], donor[5]) if donor else (None, None, None)
    assert got == want and any(d for d, *_ in want.values()) and any(d is None for d, *_ in want.values())


def test_a_long_chain_settles_in_few_levels(spark, monkeypatch):
    levels, write = [], identity.checkpoint
    monkeypatch.setattr(identity, "checkpoint", lambda df, name="x": levels.append(name) or write(df, name))
    chain = spark.range(2, 1001).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    reached = identity.propagate_min_id(chain, hops=None)
    assert [r.dst for r in reached.select("dst").distinct().collect()] == [1] and reached.count() == 999
    assert levels.count("reach") <= 12
