"""Shared building blocks: ordering keys, top-1 per group, dense surrogate ids, checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinimerge.session import scratch_dir


def cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def desc_nulls_last(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def asc_nulls_last(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    Written as ``row_number() == 1``, which Spark plans as a WindowGroupLimit that already
    keeps only the leader of each group before the shuffle, so a hot key costs little.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def newest_non_null(value, order: Column) -> Column:
    """Aggregate: the value of the greatest ``order`` among rows where the value is not NULL.

    ``order`` is a struct; NULL fields sort lowest, so NULL times lose (descending, NULLs last).
    A partial aggregate, so it combines map-side.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.when(v.isNotNull(), order))


def checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``DataFrame.checkpoint`` but computes the frame once (an RDD
    checkpoint recomputes it unless cached) and keeps column pruning and filter pushdown
    on the re-read. Survives lost executors because the files live in the shared folder.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(spark: SparkSession, *steps: Callable[[], object], most: int = 4) -> list:
    """Run steps that don't need each other at the same time; their results in order.

    A job's last tasks and its planning leave cores idle, which the other steps then use.
    """
    with ThreadPoolExecutor(most) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def dense_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str = "id",
    group: Sequence[str] = (),
    base: DataFrame | int | None = None,
) -> DataFrame:
    """Number the (distinct) rows of ``df`` 1, 2, ... in ascending ``order``, per ``group``.

    ``base`` shifts the numbering: an int, or a DataFrame of ``group`` columns and ``base``
    (the largest id already used per group). No single-partition window over the rows:
    they are range-partitioned on the sort key, sorted within partitions and stamped with
    their position, then checkpointed so the sampled boundaries stay fixed. Ids are the
    position within the (partition, group) plus the row counts of earlier partitions; only
    those per-partition counts (one row per partition and group) are gathered together.
    """
    spark = df.sparkSession
    keys = list(group) + list(order)
    sort = [F.col(k).asc_nulls_first() for k in keys]
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    staged = checkpoint(
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "dense-ids",
    )
    counts = staged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", *group, "_offset", "_first")
    out = staged.join(F.broadcast(offsets), ["_part", *group])
    idc = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    if isinstance(base, DataFrame):
        if group:
            out = out.join(base.withColumnRenamed("base", "_base"), list(group), "left")
        else:
            out = out.crossJoin(base.select(F.col("base").alias("_base")))
        idc = idc + F.coalesce(F.col("_base"), F.lit(0))
        out = out.withColumn(id_col, idc.cast("bigint")).drop("_base")
    else:
        out = out.withColumn(id_col, (idc + F.lit(base or 0)).cast("bigint"))
    return out.drop("_part", "_pos", "_offset", "_first")
