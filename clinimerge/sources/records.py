"""Conformance of JSON-lines bill-line records onto a fixed column list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.functions.billing import plain_amount

# Columns a conformed bill-line record carries, with their types.
RECORD_SCHEMA = "encounterid string, bookingid string, testid string, testname string, netamount double, totalnetamount string"
DEFAULT_TENANT = "northlab"


def conform_records(spark: SparkSession, path: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Reads JSON lines with a fixed schema (no inference pass over the data).

    Missing or empty text becomes NULL (whitespace is kept), the total is read as a plain
    number, 0 and false stay as they are, and every record is stamped with the tenant.
    """
    raw = spark.read.schema(RECORD_SCHEMA).json(path)
    text = ["encounterid", "bookingid", "testid", "testname"]
    return raw.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in text],
        F.col("netamount"),
        plain_amount(F.when(F.col("totalnetamount") != "", F.col("totalnetamount"))).alias("totalnetamount"),
        F.lit(tenant).alias("labname"),
    )


def emit_records(records: DataFrame, path: str) -> None:
    """Write conformed records as JSON lines (NULL fields omitted)."""
    records.write.mode("errorifexists").json(path)
