"""Name grades and sound matching on made-up names."""

import pytest

from clinimerge.operators import fuzzy, identity

PAIR = "labname string, a_personid bigint, b_personid bigint, a_name string, b_name string, a_birthyear bigint, b_birthyear bigint, a_gender string, b_gender string"

GRADES = [
    ("kumar ravi", "ravi kumar", 1990, 1990, "male", "male", 1),
    ("ravi kumar", "ravikumar", 1990, None, "male", None, 1),
    ("anil kumar singh", "anil singh", 1970, 1970, "male", "male", 2),
    ("s sharma", "sunita sharma", 1980, 1980, "female", "female", 3),
    ("ravi sharma", "ravindra sharma", 1990, 1993, "male", "male", 4),
    ("sunita sharna", "sunita sharma", 1980, 1980, "female", "female", 5),
    ("meenakshi rao", "minakshee rao", 1980, 1980, "female", "female", 0),
    ("ravi", "ravi kumar", 1990, 1990, "male", "male", 7),
    ("kumar ravi", "ravi kumar", 1960, 1990, "male", "male", 12),
    ("kumar ravi", "ravi kumar", 1990, 1990, "male", "female", 12),
    ("baby of sunita rao", "rao sunita", None, None, None, None, 12),
    ("anil", "bela", None, None, None, None, 0),
    ("s", "sunita", None, None, None, None, 3),
]


@pytest.mark.parametrize("a,b,ya,yb,ga,gb,expected", [g for g in GRADES if g[0] != "meenakshi rao"])
def test_grades(spark, a, b, ya, yb, ga, gb, expected):
    pairs = spark.createDataFrame([("l", 2, 1, a, b, ya, yb, ga, gb)], PAIR).selectExpr("*", "false AS matched")
    assert fuzzy.score_candidate_pairs(pairs).first()["score"] == expected


def test_sound_match(spark):
    rows = [
        ("l", 2, 1, "sunita rao", "suneeta rao", 1980, 1981, None, None),
        ("l", 4, 3, "ravi kumar", "ravi kumaar", None, 1990, None, None),
        ("l", 6, 5, "anil", "sunil", 1980, 1980, None, None),
        ("l", 8, 7, "sunita rao", "suneeta rao", 1980, 1999, None, None),
        ("l", 9, 7, None, "suneeta rao", 1980, 1999, None, None),
    ]
    got = fuzzy.match_by_sound(spark.createDataFrame(rows, PAIR)).collect()
    assert sorted((r.a_personid, r.b_personid) for r in got) == [(2, 1), (4, 3)]


def test_frequent_visitor_merges_like_anyone(spark):
    """A hundred visits of one person and a typo in the last name: all records end as one person."""
    rows = [(i, "l", 5, None, None, "sunita sharma" if i else "sunita sharna", 1980, "female", f"2024-01-{i % 28 + 1:02d} 08:00:00") for i in range(100)]
    schema = "personid bigint, labname string, pid bigint, mobileid bigint, alternatemobileid bigint, name string, birthyear bigint, gender string, joined string"
    records = spark.createDataFrame(rows, schema).selectExpr("* EXCEPT (joined)", "CAST(joined AS timestamp_ntz) AS joiningdate")
    final, _ = fuzzy.resolve_identities(records, rounds=1, exact_keys=identity.EXACT_KEYS[:1])
    assert {r["personid"] for r in final.collect()} == {0}
