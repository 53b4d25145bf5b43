"""Visit counts, package lines and ranges on a few rows made up for the test."""

from datetime import datetime

import pytest

from clinimerge.operators import facts, marts

VISIT = "patientid string, encounterid string, bookingid string, referalid string, centreid string, channelid string, src long, labname string, personid long, visittime timestamp_ntz"


def at(day, hour=9):
    return datetime(2024, 3, day, hour)


@pytest.mark.parametrize(
    ("visits", "count"),
    [
        ([("b1", "w", at(1)), ("b2", "w", at(8))], 2),
        ([("b1", "w", at(1, 9)), ("b1", "m", at(1, 10))], 0),
        ([("b1", "w", at(1)), ("b1", "m", at(3)), ("b2", "w", at(1)), ("b2", "m", at(2))], 1),
        ([(None, "w", at(1)), (None, "m", at(2)), (None, "a", at(3))], 3),
    ],
)
def test_visit_count(spark, visits, count):
    rows = [("p", "e", booking, None, "c", channel, 2, "a", 1, time) for booking, channel, time in visits]
    assert facts.summarize_visits(spark.createDataFrame(rows, VISIT)).first().visitcount == count


def test_newest_value_outside_its_range(spark):
    rows = [
        (1, "a", "hba1c", 5.7, at(2), at(3), "2", "5.6"),
        (1, "a", "hba1c", 9.0, at(1), at(3), "2", "5.6"),
        (2, "a", "hba1c", 5.7, at(2), at(3), "2", None),
        (3, "a", "hba1c", 5.6, at(2), at(3), "2", "5.6"),
        (4, "a", "hba1c", 1.0, at(2), at(3), " 2.0 ", "up to 5"),
        (5, "a", None, 1.0, at(2), at(3), "2", "5"),
    ]
    results = spark.createDataFrame(rows, "personid long, labname string, code string, value double, resultdate timestamp_ntz, insertedon timestamp_ntz, rangestart string, rangeend string")
    visits = spark.createDataFrame([(1, at(2, 23)), (4, at(3))], "personid long, visittime timestamp_ntz")
    got = {r.personid: (r.side, r.value, r.low, r.high, r.returned) for r in marts.out_of_range_follow_up(results, visits).collect()}
    assert got == {1: ("high", 5.7, 2.0, 5.6, False), 4: ("low", 1.0, 2.0, None, True)}
