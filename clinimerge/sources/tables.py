"""Reading the landing feeds, master files and control tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("registrations", "bill_lines", "invoice_lines", "lab_results")
MASTERS = ("biomarker_map", "centre_master")
CONTROL = ("audit_log", "check_rules", "check_results", "derived_defs", "watermarks")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; Parquet scans push filters and prune columns."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names) -> None:
    """Register tables as temporary views under their own names, for stored SQL."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
