"""How text filters interact: what each removes, in every order in which they could run.

Word counts come from a document-term matrix. Each document is reduced to the set of filters
it fails; counts of these sets within each part of the corpus are enough to replay all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint, documents
from clinimerge.llm.term_matrix import PARTS, matrix_arrays, term_matrix

#: Too short, repetitive, too many capitals, signs of markup or code, copy of an earlier document.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id, part, fails`` for every row; bit 0 of ``fails`` stands for filter A, bit 4 for E.

    A: under 50 words. B: fewer than 65 distinct words in 100. C: more than 5 capitals A-Z in 100
    characters. D: any of ``#$%&*|``. E: the text of a row with a smaller id, whether or not
    other filters remove that. A NULL text counts as empty, a NULL part as the empty string.
    A row with a NULL id fails E only where a row with an id has the same text. Rows may repeat.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        (capitals * 100 > F.length(text) * 5).alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("signs"),
        text.alias("text"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ends, _, counts = matrix_arrays(*(batch.column(c)[i].as_py() for c in PARTS))
                found = pa.RecordBatch.from_struct_array(batch.column("rows")[i].values)
                distinct = np.diff(ends, prepend=0)
                words = np.diff(np.append(0, counts.cumsum(dtype="int64"))[ends], prepend=0)
                more = [found.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("capitals", "signs")]
                fails = (words < 50) + 2 * (100 * distinct < 65 * words) + 4 * more[0] + 8 * more[1]
                yield pa.RecordBatch.from_arrays([*(found.column(c) for c in ("id", "part", "digest")), pa.array(fails, pa.int32())], ["id", "part", "digest", "fails"])

    judged = checkpoint(term_matrix(rows, "text")[1].mapInArrow(judge, "id long, part string, digest binary, fails int"), "filter-failures")
    # A row is the first with its text if its id and text meet here; ids spread over the cluster even where texts don't.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 16).otherwise(0)
    first = first.select("id", F.col("digest").alias("same"), "first")
    met = judged.join(first, judged["id"].eqNullSafe(first["id"]) & (F.col("digest") == F.col("same")), "left")
    return met.select(judged["id"], "part", (F.col("fails") + copy).cast("int").alias("fails"))


def removals_by_order(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order: ``part, filter_order, step`` and counts.

    ``failures`` has ``part``, ``fails`` (a bit for each letter of ``filters``), ``good`` and ``toxic``
    (0 or 1). ``kept`` and ``removed`` follow the order; ``redundant`` rows fail the step's filter but
    were removed before; ``unique_fails`` fail no other; ``good_lost`` and ``toxic_lost`` are among
    the removed; ``shapley`` adds up what the filter removes over all orders. Zeros are included.
    """
    orders = ["".join(p) for p in permutations(filters)]
    steps = pd.DataFrame([(order, step + 1, filters.index(x), sum(1 << filters.index(y) for y in order[:step])) for order in orders for step, x in enumerate(order)])
    steps.columns = ["filter_order", "step", "filter", "before"]
    fails, own, before = np.arange(1 << len(filters)), 1 << steps[["filter"]].to_numpy(), steps[["before"]].to_numpy()
    hit, passed = fails & own > 0, fails & before == 0
    which = {"kept": ~hit & passed, "removed": hit & passed, "redundant": hit & ~passed, "unique_fails": fails == own}

    def replay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, found in zip(frame["part"], frame["found"], strict=True):
                found = np.array([[r[c] for c in ("fails", "n", "good", "toxic")] for r in found], "int64")
                n, good, toxic = np.zeros((3, len(fails)), "int64")
                for total, column in zip((n, good, toxic), found.T[1:], strict=True):
                    total[found[:, 0]] = column
                out = steps[["filter_order", "step"]].assign(part=part, **{c: w @ n for c, w in which.items()}, good_lost=which["removed"] @ good, toxic_lost=which["removed"] @ toxic)
                yield out.assign(shapley=out["removed"].groupby(steps["filter"]).transform("sum"))

    sums = failures.groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    found = sums.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("found"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return found.mapInPandas(replay, f"part string, filter_order string, step int, {counts}")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each source, what five text filters remove in each of their 120 orders, and which labelled documents go."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    failures = filter_failures(documents(spark, folder)).join(labels, F.col("id") == F.col("labelled"), "left")
    return removals_by_order(failures.select("part", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


#: The same result as one statement.
DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), failed AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, [
        len(words) < 50, 100 * len(list_distinct(words)) < 65 * len(words), 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * len(text),
        regexp_matches(text, '[#$%&*|]'), doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
    FROM docs LEFT JOIN labels USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS own, ascii(filter_order[step]) - 64 AS place,
           list_transform(string_split(filter_order[1 : step - 1], ''), lambda x: ascii(x) - 64) AS before
    FROM orders, range(1, 6) AS r(step)
), sets AS (SELECT part, fails, good, toxic, count(*) AS n FROM failed GROUP BY ALL), played AS (
    SELECT part, n, good, toxic, filter_order, step, own, fails[place] AS hit, len(list_filter(before, lambda i: i > 0 AND fails[i])) > 0 AS gone,
           len(list_filter(fails, lambda f: f)) = 1 AS once
    FROM sets, steps
), summed AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT hit AND NOT gone), 0) AS kept, coalesce(sum(n) FILTER (hit AND NOT gone), 0) AS removed,
           coalesce(sum(n) FILTER (hit AND gone), 0) AS redundant, coalesce(sum(n) FILTER (hit AND once), 0) AS unique_fails,
           coalesce(sum(n) FILTER (hit AND NOT gone AND good), 0) AS good_lost, coalesce(sum(n) FILTER (hit AND NOT gone AND toxic), 0) AS toxic_lost
    FROM played GROUP BY ALL
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own) AS shapley FROM summed
"""
