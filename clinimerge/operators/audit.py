"""Checks and reviews of a merge run: what moved a record, and which facts lost their person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimerge.operators.common import asc_nulls_last, checkpoint, top1

MOVE = ("passno", "pass", "grade", "fromid", "toid")


def person_merge_audit(records: DataFrame, merges: DataFrame) -> DataFrame:
    """One row per source record and merge pass that gave it another person id.

    Passes apply in ascending order, each at most once to a record. Of several merges of one
    id in a pass the smallest successor counts. ``personid`` is the id after the last pass;
    ``redirect`` tells whether the retired id was published, so that a redirect is due.
    """
    order = [asc_nulls_last("toid"), asc_nulls_last("grade"), asc_nulls_last("pass")]
    steps = checkpoint(top1(merges, ["labname", "passno", "fromid"], order).where("fromid != toid"), "merges")
    start = records.select("labname", F.col("personid").alias("startid")).distinct()
    # Only ids that some merge retires can move; the others stay out of the passes.
    moved = start.join(steps.select("labname", F.col("fromid").alias("startid")).distinct(), ["labname", "startid"], "left_semi")
    none = F.array().cast("array<struct<passno:bigint,pass:string,grade:bigint,fromid:bigint,toid:bigint>>")
    moved = moved.select("labname", "startid", F.col("startid").alias("personid"), none.alias("moves"))
    for passno in sorted(r["passno"] for r in steps.where("passno IS NOT NULL").select("passno").distinct().collect()):
        step = steps.where(F.col("passno") == passno).select("labname", F.col("fromid").alias("personid"), F.struct(*MOVE).alias("move"))
        moved = moved.join(step, ["labname", "personid"], "left").select(
            "labname",
            "startid",
            F.coalesce("move.toid", "personid").alias("personid"),
            F.when(F.col("move").isNull(), F.col("moves")).otherwise(F.concat("moves", F.array("move"))).alias("moves"),
        )
    published = records.where("published").select("labname", F.col("personid").alias("fromid")).distinct().withColumn("_published", F.lit(True))
    rows = records.select("labname", F.col("personid").alias("startid"), "recordid", "name").distinct()
    rows = rows.join(moved, ["labname", "startid"]).select("labname", "personid", "recordid", "name", F.inline("moves"))
    return rows.join(published, ["labname", "fromid"], "left").select(
        "labname", "personid", "recordid", "name", *MOVE, F.col("_published").isNotNull().alias("redirect")
    )


def fact_person_consistency(facts: DataFrame, records: DataFrame, redirects: DataFrame) -> DataFrame:
    """Facts whose person id is missing or belongs to no person of their tenant.

    ``retired``: the redirect log names the id. ``applied``: a redirect of it is marked
    applied, so the rewrite missed this fact; NULL where the id was never retired.
    """
    live = records.select("labname", "personid").distinct()
    log = redirects.groupBy("labname", F.col("retiredid").alias("personid")).agg(
        F.max(F.coalesce("applied", F.lit(False))).alias("applied")
    )
    lost = facts.join(live, ["labname", "personid"], "left_anti").join(log, ["labname", "personid"], "left")
    return lost.select("facttable", "factid", "labname", "personid", "bookingid", F.col("applied").isNotNull().alias("retired"), "applied")


def require_consistent_facts(lost: DataFrame) -> None:
    """Pass a load that left no fact without a person; else fail it with the count per fact table."""
    counts = {r["facttable"]: r["count"] for r in lost.groupBy("facttable").count().orderBy("facttable").collect()}
    if counts:
        raise ValueError("facts without a live person: " + ", ".join(f"{table} {n}" for table, n in counts.items()))
