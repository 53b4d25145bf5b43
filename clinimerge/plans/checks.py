"""Check and control jobs: stored validation rules, their report and log, row counts,
slow tasks and stored derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators import quality
from clinimerge.operators.common import checkpoint
from clinimerge.session import scratch_dir
from clinimerge.sinks.tables import path_exists
from clinimerge.sources.tables import read_table, register_views

RULE_TABLES = ("registrations", "bill_lines", "invoice_lines", "lab_results", "audit_log")
COUNTED_TABLES = ("registrations", "bill_lines", "invoice_lines", "lab_results", "audit_log", "biomarker_map", "centre_master")
REPORT_DAY = "2024-12-31"


def run_validation(spark: SparkSession, folder: str) -> DataFrame:
    register_views(spark, folder, RULE_TABLES)
    rules = read_table(spark, folder, "check_rules")
    return quality.judge_rules(rules, quality.rule_measures(spark, rules))


def validation_report(spark: SparkSession, folder: str, as_of: str = REPORT_DAY) -> DataFrame:
    rules = read_table(spark, folder, "check_rules")
    return quality.validation_report(run_validation(spark, folder), rules, read_table(spark, folder, "check_results"), as_of)


def log_validation_results(spark: SparkSession, folder: str, log_root: str | None = None) -> DataFrame:
    """Appends this run's outcomes to the results log and returns the appended rows; ids go on from the log's."""
    rules = read_table(spark, folder, "check_rules")
    ids = read_table(spark, folder, "check_results").select("id")
    root = log_root or scratch_dir(spark, "check_results_log")
    if path_exists(spark, root):
        ids = ids.unionByName(spark.read.parquet(root).select("id"))
    rows = checkpoint(quality.validation_log_rows(run_validation(spark, folder), rules, ids), "validation-log")
    rows.withColumn("creationdate", F.localtimestamp()).write.mode("append").parquet(root)
    return rows


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts({t: read_table(spark, folder, t) for t in COUNTED_TABLES})


def slow_task_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.slow_task_report(read_table(spark, folder, "audit_log"))


DERIVED_SOURCES = ("bill_lines", "registrations")


def derive_tables(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Materialises enabled stored SQL definitions in ascending priority (ties by name).

    Each result replaces its table and is registered under its name, so later definitions
    can read it. A failing definition stops the job with an error naming it. Only the
    definitions' text reaches the driver.
    """
    register_views(spark, folder, DERIVED_SOURCES)
    defs = (
        read_table(spark, folder, "derived_defs")
        .where(F.col("enable"))
        .orderBy("priority", "tablename")
        .select("tablename", "query", "priority")
        .collect()
    )
    root = state or scratch_dir(spark, "derived")
    out = None
    for d in defs:
        path = f"{root.rstrip('/')}/{d['tablename']}"
        try:
            spark.sql(d["query"]).write.mode("overwrite").parquet(path)
        except Exception as exc:
            raise RuntimeError(f"derived table {d['tablename']!r} failed: {exc}") from exc
        table = spark.read.parquet(path)
        table.createOrReplaceTempView(d["tablename"])
        row = table.agg(F.count(F.lit(1)).alias("rowcount")).select(
            F.lit(d["tablename"]).alias("tablename"), F.lit(d["priority"]).cast("bigint").alias("priority"), "rowcount"
        )
        out = row if out is None else out.unionByName(row)
    if out is None:
        out = spark.createDataFrame([], "tablename string, priority bigint, rowcount bigint")
    return out


# Reference SQL (DuckDB dialect) stating what some of the jobs above return.

TABLE_ROW_COUNTS_SQL = " union all ".join(
    f"select '{t}' as tablename, case when count(*) = 0 then -1 else count(*) end as rowcount from {t}" for t in COUNTED_TABLES
)

SLOW_TASK_REPORT_SQL = """
select distinct pipelineid, taskname, starttime, endtime, status,
  printf('%02d:%02d:%02d', totalexecutiontime // 3600, (totalexecutiontime % 3600) // 60, totalexecutiontime % 60) as duration
from audit_log
where currentdate = (select max(currentdate) from audit_log) and totalexecutiontime >= 900
"""
