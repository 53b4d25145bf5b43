"""Streams over tables stored as folders, stopped and started again with new files in between."""

from pyspark.sql import functions as F

from clinimerge.plans import streams
from clinimerge.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_resume_on_new_files_of_a_folder(spark, small, scratch):
    jobs = {"bill_lines": streams.stream_bill_line_upsert, "registrations": streams.stream_cleanse_registrations}
    for table, job in jobs.items():
        rows = read_table(spark, small, table)
        early = F.col("insertedon") < F.lit("2024-03-01").cast("timestamp_ntz")
        folder, state = f"{scratch}/{table}-in", f"{scratch}/{table}-state"
        rows.where(early).repartition(2).write.parquet(f"{folder}/{table}.parquet")
        assert 0 < job(spark, folder, state).count() < rows.count()
        rows.where(~early).write.mode("append").parquet(f"{folder}/{table}.parquet")
        assert _same(job(spark, folder, state), job(spark, small, f"{scratch}/{table}-whole"))
    lost = spark.read.parquet(f"{scratch}/bill_lines-state/quarantine")
    assert lost.count() == read_table(spark, small, "bill_lines").where("bookingid IS NULL OR testid IS NULL").count()
