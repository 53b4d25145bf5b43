"""Physical plans: what reaches the scan, where shuffles happen, where Python runs."""

import datetime as dt

from clinimerge.operators.common import dense_ids
from clinimerge.plans import billing, registrations, results
from clinimerge.sources import extract
from clinimerge.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top1_limits_before_the_shuffle(spark, small):
    plan = _plan(registrations.current_patient_code(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_extraction_bounds_reach_the_scan(spark, small):
    feed = extract.FEEDS["registrations"]
    batch = extract.incremental_extract(read_table(spark, small, "registrations"), feed, dt.datetime(2024, 10, 1), dt.date(2025, 1, 1))
    plan = _plan(batch)
    assert "PushedFilters: [Or(And(GreaterThan(updateddate" in plan


def test_projection_prunes_columns(spark, small):
    plan = _plan(billing.daily_distinct_counts(spark, small))
    assert "ReadSchema: struct<patientid:string,bookingid:string,bookingdate:timestamp_ntz,labname:string>" in plan


def test_cleansing_stays_in_the_jvm(spark, small):
    for df in (registrations.cleanse_registrations(spark, small), billing.cleanse_bill_lines(spark, small), results.cleanse_lab_results(spark, small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dense_ids_avoid_a_single_partition(spark):
    df = spark.range(0, 100).selectExpr("cast(id as string) as value")
    plan = _plan(dense_ids(df, ["value"]))
    # Only the per-partition counts meet in one partition, never the rows themselves.
    assert plan.count("Exchange SinglePartition") <= 1
    if "Exchange SinglePartition" in plan:
        after = plan.split("Exchange SinglePartition", 1)[1]
        assert after.split("\n", 2)[1].strip().startswith("+- HashAggregate(keys=[_part")
    assert "row_number" not in plan
