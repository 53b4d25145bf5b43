"""Structured Streaming versions of the cleansing and bill-line upsert jobs.

Both keep their progress in a checkpoint folder, so a stopped query resumes where it left
off: the file sink commits each micro-batch exactly once, and the upsert is idempotent
(the newest version of a line wins however often it is replayed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators.cleanse import cleanse_registrations
from clinimerge.operators.common import checkpoint, top1
from clinimerge.sinks.tables import archive_batch, is_folder, path_exists

LINE_KEY = ("labname", "bookingid", "testid", "productcode")
LINE_COLUMNS = ("labname", "bookingid", "testid", "productcode", "encounterid", "netamount", "insertedon")
BUCKETS = 64


def stream_source(spark: SparkSession, path: str, max_files: int = 1000) -> DataFrame:
    """A table as a stream of its files, with the schema taken from the data once.

    The table is a folder of part files or a single file; Spark streams folders only, so a
    single file is picked by name from the folder around it.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def cleanse_registrations_stream(source: DataFrame, sink: str, progress: str):
    """Cleanses arriving registrations and appends them to the cleansed table exactly once."""
    out = cleanse_registrations(source)
    return (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", progress)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _newest_per_line(df: DataFrame) -> DataFrame:
    return top1(
        df,
        list(LINE_KEY),
        [F.col("insertedon").desc_nulls_last(), F.col("netamount").desc_nulls_last(), F.col("encounterid").desc_nulls_last()],
    )


def _bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(*[F.col(k) for k in LINE_KEY]), F.lit(buckets)).cast("int"))


def upsert_lines_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str, buckets: int = BUCKETS) -> None:
    """Folds one micro-batch into the target, rewriting only the hash buckets it touches.

    Rows with a NULL booking or test id go to the quarantine folder instead, under the
    micro-batch's id, so that a replay after a failure adds none twice.
    """
    spark = batch.sparkSession
    bad = F.col("bookingid").isNull() | F.col("testid").isNull()
    archive_batch(batch.where(bad), quarantine, str(batch_id))
    fresh = _bucket(_newest_per_line(batch.where(~bad).select(*LINE_COLUMNS)), buckets)
    touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
    if not touched:
        return
    if path_exists(spark, target):
        current = spark.read.parquet(target).where(F.col("bucket").isin(touched))
        merged = _newest_per_line(current.unionByName(fresh)).select(*LINE_COLUMNS, "bucket")
    else:
        merged = fresh.select(*LINE_COLUMNS, "bucket")
    staged = checkpoint(merged, "line-upsert")
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(target)
    )


def upsert_lines_stream(source: DataFrame, target: str, quarantine: str, progress: str, buckets: int = BUCKETS):
    """Keeps the newest version of every bill line in ``target`` as lines stream in."""
    return (
        source.writeStream.foreachBatch(lambda df, batch_id: upsert_lines_batch(df, batch_id, target, quarantine, buckets))
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
