"""Data-quality checks: stored validation rules, their report and log, row counts, slow tasks.

Only rule text reaches the driver. Each rule's measure is a one-row DataFrame; they are
united and judged as one distributed frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATIO_LIMIT = 10
SLOW_TASK_MINUTES = 15


def _num(df: DataFrame, name: str):
    return F.col(name).cast("double") if name in df.columns else F.lit(None).cast("double")


def rule_measures(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Runs each enabled rule's SQL over the registered views: (id, measure, part, whole).

    A query that returns no row gives no measure row; one that returns several fails the run,
    naming the rule.
    """
    texts = rules.where(F.col("enabled")).select("id", "query").collect()
    out = None
    for r in texts:
        res = spark.sql(r["query"])
        names = ("measure", "part", "whole")
        one = res.agg(F.count(F.lit(1)).alias("n"), *(F.max(_num(res, c)).alias(c) for c in names)).where("n > 0")
        several = F.raise_error(F.lit(f"rule {r['id']} returns more than one row"))
        m = one.select(F.when(F.col("n") > 1, several).otherwise(F.lit(r["id"])).cast("bigint").alias("id"), *names)
        out = m if out is None else out.unionByName(m)
    if out is None:
        out = spark.createDataFrame([], "id bigint, measure double, part double, whole double")
    return out


def judge_rules(rules: DataFrame, measures: DataFrame, limit: float = RATIO_LIMIT) -> DataFrame:
    """Pass or fail per enabled rule in zero, equality or ratio mode."""
    enabled = rules.where(F.col("enabled")).select("id", "queryid", "comparison", "percenttype")
    j = enabled.join(measures, "id", "left")
    mode = F.when(F.col("percenttype"), "ratio").when(F.col("comparison"), "equality").otherwise("zero")
    part0, whole0 = F.coalesce("part", F.lit(0.0)), F.coalesce("whole", F.lit(0.0))
    percent = F.when(F.col("whole") != 0, F.round(F.lit(100.0) * F.col("part") / F.col("whole"), 2))
    ratio_pass = (F.col("part") == F.col("whole")) | ((F.col("whole") != 0) & (F.lit(100.0) * F.col("part") / F.col("whole") < limit))
    j = j.withColumn("mode", mode)
    return j.select(
        "id", "queryid", "mode",
        F.when(F.col("mode") == "zero", F.col("measure")).alias("measure"),
        F.when(F.col("mode") != "zero", F.col("part")).alias("part"),
        F.when(F.col("mode") != "zero", F.col("whole")).alias("whole"),
        F.when(F.col("mode") == "ratio", percent).alias("percent"),
        F.coalesce(
            F.when(F.col("mode") == "zero", F.col("measure") == 0)
            .when(F.col("mode") == "equality", part0 == whole0)
            .otherwise(ratio_pass),
            F.lit(False),
        ).alias("ispass"),
    )


def validation_report(run: DataFrame, rules: DataFrame, history: DataFrame, as_of: str) -> DataFrame:
    """Per priority: rules, failures and waived failures; overall success; freshness of the last run."""
    j = run.join(rules.select("id", "priority", "ignorereason"), "id")
    waived = ~F.col("ispass") & F.col("ignorereason").isNotNull()
    failed = ~F.col("ispass") & F.col("ignorereason").isNull()
    groups = j.groupBy("priority").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(failed).alias("failed"),
        F.count_if(waived).alias("waived"),
    )
    totals = groups.agg(
        F.ceil(F.lit(100.0) - F.lit(100.0) * F.sum("failed") / F.sum("rules")).cast("bigint").alias("success")
    )
    fresh = history.agg((F.to_date(F.max("creationdate")) == F.lit(as_of).cast("date")).alias("fresh"))
    return (
        groups.crossJoin(totals)
        .crossJoin(fresh)
        .select("priority", "rules", "failed", "waived", "success", F.coalesce("fresh", F.lit(False)).alias("fresh"))
        .orderBy(F.col("failed").desc(), "priority")
    )


def _plain(c):
    return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def validation_log_rows(run: DataFrame, rules: DataFrame, history: DataFrame) -> DataFrame:
    """New log rows: ids continue from the stored maximum in rule-id order; outcome before waivers."""
    from pyspark.sql import Window

    base = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    value = F.when(F.col("mode") == "zero", F.col("measure")).when(F.col("mode") == "ratio", F.col("percent")).otherwise(F.col("part"))
    j = run.join(rules.select("id", "testname", "query"), "id").crossJoin(base)
    rank = F.row_number().over(Window.orderBy("id"))
    return j.select(
        (F.col("_base") + rank).cast("bigint").alias("id"),
        "queryid", "testname", "query", _plain(value).alias("result"), "ispass",
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table (repeats counted); an empty table is recorded as -1."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("tablename"), F.when(F.col("n") == 0, F.lit(-1)).otherwise(F.col("n")).cast("bigint").alias("rowcount")
        )
        out = c if out is None else out.unionByName(c)
    return out


def slow_task_report(audit: DataFrame, as_of=None, minutes: int = SLOW_TASK_MINUTES) -> DataFrame:
    """Distinct audited tasks of the day that ran ``minutes`` or more, with HH:MM:SS durations.

    Without ``as_of`` the day is the latest audit date.
    """
    if as_of is None:
        day = audit.agg(F.max("currentdate").alias("_day"))
    else:
        day = audit.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_day"))
    secs = F.col("totalexecutiontime")
    duration = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("bigint"), ((secs % 3600) / 60).cast("bigint"), secs % 60)
    return (
        audit.crossJoin(day)
        .where((F.col("currentdate") == F.col("_day")) & (secs >= 60 * minutes))
        .select("pipelineid", "taskname", "starttime", "endtime", "status", duration.alias("duration"))
        .distinct()
    )
