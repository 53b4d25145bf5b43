"""Master-file loading: raw text columns to a typed lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEPARTMENT_CODE_WIDTH = 4
TRUE_WORDS = ("true", "1")
FALSE_WORDS = ("false", "0")


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """A master file exported as CSV with a header row, every column read as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def parse_flag(c) -> F.Column:
    v = F.lower(c)
    return F.when(v.isin(*TRUE_WORDS), True).when(v.isin(*FALSE_WORDS), False)


def parse_time(c) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' as a timestamp without zone; anything else NULL."""
    full = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    day = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return (
        F.when(full, F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(day, F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
        .cast("timestamp_ntz")
    )


def pad_code(c, width: int = DEPARTMENT_CODE_WIDTH) -> F.Column:
    """Codes shorter than ``width`` are left-padded with zeros; longer ones stay; empty is NULL."""
    return F.when(c == "", None).when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def load_centre_master(raw: DataFrame) -> DataFrame:
    """Typed centre master: lower-cased text, parsed flag and opening time, integer capacity,
    zero-padded department code."""
    lowered = raw.select(
        *[F.lower(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in raw.schema.fields]
    )
    return lowered.select(
        "centreid", "centrecode", "centrename", "city", "state",
        pad_code(F.col("departmentcode")).alias("departmentcode"),
        "regioncode",
        parse_flag(F.col("isactive")).alias("isactive"),
        parse_time(F.col("openedon")).alias("openedon"),
        F.when(F.col("capacity").rlike(r"^[0-9]+$"), F.col("capacity").try_cast("bigint")).alias("capacity"),
    )
