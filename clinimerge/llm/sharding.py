"""Sharding by sampled splitters: even shards from a range partition of the records.

Keys are sampled in proportion to the records' sizes, quantiles of the sample become range
boundaries, ranges that came out too full are sampled again and cut further, and the shards'
borders are then placed exactly, from running sums within the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint, documents, unsigned_crc32

Key = tuple[int, int]


def _draw(rows: DataFrame, total: float, wanted: int, seed: int) -> list[tuple[Key, float]]:
    """About ``wanted`` keys with the weight each stands for, drawn with chance proportional to weight.

    The draw is a function of the id, so a task that runs again draws the same rows.
    """
    chance = F.least(F.lit(1.0), F.col("weight") * F.lit(wanted / total))
    dice = F.pmod(F.xxhash64("place", "id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.withColumn("chance", chance).where(dice < F.col("chance"))
    return sorted(
        ((r["place"], r["id"]), r["weight"] / r["chance"]) for r in drawn.select("place", "id", "weight", "chance").toLocalIterator()
    )


def _quantiles(sample: list[tuple[Key, float]], parts: int) -> list[Key]:
    """Keys that cut the weighted sample into ``parts`` of about equal weight."""
    step, passed, cuts = sum(w for _, w in sample) / max(parts, 1), 0.0, []
    for key, weight in sample:
        passed += weight
        if passed >= step * (len(cuts) + 1) and len(cuts) < parts - 1:
            cuts.append(key)
    return cuts


def _range_of(cuts: list[Key], low: int = 0, high: int | None = None) -> Column:
    """Number of the range a record's key falls in: a balanced tree of comparisons."""
    high = len(cuts) if high is None else high
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    place, id_ = cuts[middle]
    above = (F.col("place") > place) | ((F.col("place") == place) & (F.col("id") > id_))
    return F.when(above, _range_of(cuts, middle + 1, high)).otherwise(_range_of(cuts, low, middle))


def assign_shards(
    rows: DataFrame, n_shards: int, ranges_per_shard: int = 8, drawn_per_range: int = 64, passes: int = 3
) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard) to records.

    ``rows`` has the columns ``place`` (long; records of equal place lie side by side, as far
    as the balance allows), ``id`` (long, tells records of one place apart) and ``size``
    (long). Shards hold near equal sums of size: off by no more than one record. NULL ids
    and places count as 0, sizes of NULL as 0. Extra columns stay, but an earlier ``shard`` or ``slot`` is replaced. Records that repeat a whole key stay
    within one range, so ids should be unique. An empty table stays empty.

    The driver sees the sample (``n_shards * ranges_per_shard * drawn_per_range`` keys) and one
    total for each range, however large the table is.
    """
    kept = [c for c in rows.columns if c not in ("place", "id", "size", "shard", "slot")]
    rows = checkpoint(
        rows.select(*(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("place", "id", "size")), F.struct(F.lit(0).alias("none"), *kept).alias("rest")),
        "shard-input",
    )
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")).first()
    if not totals["rows"]:
        return rows.select("place", "id", "size", *(f"rest.{c}" for c in kept), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # Half of a record's weight is its share of the bytes, half its share of the rows: tiny records need room too.
    rows = rows.withColumn("weight", F.col("size") / F.lit(float(max(totals["size"], 1))) + F.lit(1.0 / totals["rows"]))
    ranges = n_shards * ranges_per_shard
    cuts = _quantiles(_draw(rows, 2.0, ranges * drawn_per_range, seed=0), ranges)
    for again in range(1, passes + 1):
        ranged = rows.withColumn("range", _range_of(cuts))
        found = ranged.groupBy("range").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("rows")).collect()
        full = {r["range"]: r["weight"] for r in found if r["weight"] > 2 * 2.0 / ranges and r["rows"] > 1}
        if not full:
            break
        sample = _draw(ranged.where(F.col("range").isin(list(full))), sum(full.values()), len(full) * drawn_per_range * 4, seed=again)
        parts = max(2, round(sum(full.values()) * ranges / 2.0))
        cuts = sorted({*cuts, *_quantiles(sample, parts)})

    ranged = rows.withColumn("range", _range_of(cuts))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.sum("size").alias("sizes"), F.count(F.lit(1)).alias("rows")).select(
        "range",
        F.coalesce(F.sum("sizes").over(before), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range").orderBy("place", "id")
    running = inside.rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("size_before") + F.coalesce(F.sum("size").over(running), F.lit(0)) + F.col("size") / 2
    placed = checkpoint(
        ranged.join(F.broadcast(offsets), "range")
        .withColumn("position", F.col("rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.lit(max(totals["size"], 1)))).cast("int"))
        .select("place", "id", "size", "rest", "shard", "position"),
        "shards",
    )
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "place", "id", "size", *(f"rest.{c}" for c in kept), "shard", (F.col("position") - F.col("first")).cast("long").alias("slot")
    )


def write_shards(records: DataFrame, shards: DataFrame, id_col: str, path: str) -> None:
    """Write ``records`` as one folder per shard, in slot order; ``shards`` comes from :func:`assign_shards`."""
    places = shards.select(F.col("id").alias(id_col), "shard", "slot")
    n = shards.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (
        records.join(places, id_col)
        .repartitionByRange(int(n), "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Put every document into one of the shards, near equal in bytes; copies of a text lie side by side."""
    docs = documents(spark, folder).select(
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("place"),
        F.col("doc_id").alias("id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        unsigned_crc32("text").alias("text_crc32"),
    )
    return assign_shards(docs, n_shards).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
