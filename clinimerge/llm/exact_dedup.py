"""Exact duplicates by progressive refinement: length, then a hash of the start, then a hash of all.

Each level looks only at rows that some other row still matches on the level before. The
levels talk through a small table of crowded buckets whose size is fixed, so a level never
moves texts between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint, documents, match_ids


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _mark_crowded(rows: DataFrame, keys: list[str], flag: str, buckets: int, among: Column) -> DataFrame:
    """Set ``flag`` on rows (among those given) whose keys may be shared with another row.

    Two keys can fall into one bucket, so a flagged row may still be alone; a row without
    the flag certainly is. The table sent around has at most ``buckets`` numbers.
    """
    crowded = (
        rows.where(among)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select(_bucket(keys, buckets).alias("bucket"))
        .distinct()
    )
    hit = F.col("bucket").isNotNull() & among
    return (
        rows.join(F.broadcast(crowded), _bucket(keys, buckets) == F.col("bucket"), "left")
        .withColumn(flag, hit)
        .drop("bucket")
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 64,
    buckets: int = 1 << 18,
    digest_all: bool = False,
) -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, digest``.

    Texts are equal when identical; NULL counts as empty. Of equal texts the row with the
    largest id stays. ``digest`` is the SHA-256 of the text where the refinement had to
    compute it, or everywhere with ``digest_all``; else NULL. Rows with a NULL id take part
    and stay only if all ids of their group are NULL. Rows that repeat the kept id stay too.
    An empty table gives an empty result. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.withColumn("n_bytes", F.octet_length("body"))
    rows = _mark_crowded(rows, ["n_bytes"], "same_length", buckets, F.lit(True))
    rows = rows.withColumn("head", F.when(F.col("same_length"), F.xxhash64(F.substring("body", 1, prefix_chars))))
    rows = _mark_crowded(rows, ["n_bytes", "head"], "same_head", buckets, F.col("same_length"))
    full = F.sha2(F.col("body").cast("binary"), 256)
    hashed = checkpoint(
        rows.select("id", "same_head", (full if digest_all else F.when(F.col("same_head"), full)).alias("digest")),
        "exact-dedup",
    )
    alone = hashed.where(~F.col("same_head")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    among = hashed.where("same_head")
    groups = among.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return alone.unionByName(
        among.join(groups, "digest").select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a larger id repeats; all columns stay."""
    dropped = exact_duplicates(docs, id_col, text_col).where("not kept").select("id")
    return match_ids(docs, dropped, id_col, "left_anti")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    found = exact_duplicates(documents(spark, folder), digest_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: The same result as one statement.
DOCUMENT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
