"""Exact top-k search by inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it. Sorted by that key, vectors
form annuli around the pivots, cut into leaves of bounded size. By the triangle inequality a
leaf whose distances to its pivot run from ``lo`` to ``hi`` holds nothing nearer to a query
than the query's own distance to that interval, which bounds every inner product in it. A query
first searches the shelf (the leaves of one pivot in one partition of the index) that promises
most, then moves outward to the shelves and leaves whose bound still reaches what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint

MATCH = "query_id long, rank int, match_id long, score long"
#: No score yet; below every score.
NONE = np.iinfo("int64").min


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row for each vector; short vectors end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype("float64") * scale)
    return rows


def _rows(vectors: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(-1, width)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers, exact also where floating point isn't; cut to 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype("int64")
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, NONE + 1, -(NONE + 1)).astype("int64")


def _choose_pivots(sample: np.ndarray, n: int, passes: int = 8) -> np.ndarray:
    """Centres of the sample: distinct vectors to begin with, then moved to the mean of what is nearest."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(n, len(pivots))).astype(int)]
    for _ in range(passes):
        nearest = _distances(sample, pivots).argmin(1)
        counts = np.bincount(nearest, minlength=len(pivots))
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        pivots = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], pivots)
    return pivots


def _highest(queries: np.ndarray, pivots: np.ndarray, of: pd.DataFrame) -> np.ndarray:
    """No inner product of a query with a vector of a leaf or shelf exceeds this; a little slack covers rounding."""
    own = (queries**2).sum(1)[:, None]
    away = _distances(queries, pivots)[:, of["pivot"]]
    gap = np.maximum(np.maximum(of["lo"].to_numpy() - away, away - of["hi"].to_numpy()), 0)
    size = own + of["top"].to_numpy()
    return (size - gap**2) / 2 + 1e-6 * size + 1


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` highest scores of each row, one column at a time; of equal ones the smallest id, as ``ids`` ascend."""
    every = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(1)
        found = scores[every, at]
        real = np.flatnonzero(found > NONE)
        yield real, ids[at[real]], found[real]
        scores[every, at] = NONE


def _index(keyed: DataFrame, width: int, n_pivots: int, leaf_rows: int) -> DataFrame:
    """Leaves of the sorted keys: vectors of one pivot at similar distances, by ascending id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            pivots = batch.column("pivot").to_numpy()
            edges = np.flatnonzero(np.diff(pivots)) + 1
            cuts = np.unique(np.concatenate([np.arange(0, len(batch), leaf_rows), edges, [len(batch)]]))
            leaves = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                rows, radius = batch.slice(a, b - a), batch.column("radius").to_numpy()[a:b]
                rows = rows.take(pc.sort_indices(rows.column("id")))
                vectors = _rows(rows.column("vector").to_pylist(), width)
                span = {"lo": radius.min(), "hi": radius.max(), "top": (vectors**2).sum(1).max(), "rows": b - a}
                ids = rows.column("id").to_numpy()
                leaves.append({"shelf": part * n_pivots + int(pivots[a]), "pivot": pivots[a]} | span | {"ids": ids.tobytes(), "vectors": vectors.tobytes()})
            if leaves:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(leaves).astype({"rows": "int64"}), preserve_index=False)

    n = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(n, "pivot", "radius", "id").sortWithinPartitions("pivot", "radius", "id")
    return ordered.mapInArrow(pack, "shelf long, pivot int, lo double, hi double, top double, rows long, ids binary, vectors binary")


def top_matches(
    vectors: DataFrame,
    asks: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: float = 1.0,
    n_pivots: int = 64,
    drawn: int = 8_192,
    leaf_rows: int = 4_096,
    pack_rows: int = 1_024,
) -> DataFrame:
    """``query_id, rank, match_id, score``: for each row where ``asks`` holds, the ``k`` other rows of highest score.

    The score is the inner product of the vectors after ``floor(scale * x)`` of each component;
    ties go to the smaller id, ranks begin at 1. With fewer other rows all are returned. Rows
    with a NULL id, a NULL vector, or a component that is NULL, NaN or infinite take no part;
    a shorter vector counts as if it ended in zeros. Ids should be unique: no row meets one with
    its own id, and of query rows with one id only one asks. An empty table gives an empty
    result. Other columns are not read.

    Pivots come from ``drawn`` vectors; any choice gives the same result. The driver sees these
    and one line for each partition and pivot of the index, however many vectors there are.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(sound)
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], MATCH)
    width = max(width, 1)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(drawn).select("vector").toArrow().column("vector").combine_chunks()
    pivots = _choose_pivots(_matrix(sample, width, scale), n_pivots)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width, scale)
            away = _distances(rows, pivots)
            nearest = away.argmin(1)
            columns = [pa.array(nearest.astype("int32")), pa.array(away[np.arange(len(rows)), nearest]), pa.array([r.tobytes() for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("asks"), *columns], ["id", "asks", "pivot", "radius", "vector"])

    keyed = usable.mapInArrow(key, "id long, asks boolean, pivot int, radius double, vector binary")
    leaves = checkpoint(_index(keyed, width, len(pivots), leaf_rows), "vector-leaves")
    shelves = leaves.groupBy("shelf", "pivot").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("top").alias("top")).orderBy("shelf").toPandas()
    queries = keyed.where("asks").groupBy("id").agg(F.max("vector").alias("vector")).withColumn("floor", F.lit(NONE))

    def visit(first: bool):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The shelves to search: the most promising one first, then all others that may hold a better match."""
            for batch in batches:
                if not len(batch):
                    continue
                bound = _highest(_rows(batch.column("vector").to_pylist(), width), pivots, shelves)
                home = np.arange(len(shelves)) == bound.argmax(1)[:, None]
                go = home if first else ~home & (bound >= batch.column("floor").to_numpy()[:, None])
                chosen = pa.array([shelves["shelf"].to_numpy()[g] for g in go], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, chosen], [*batch.schema.names, "shelves"])

        return route

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries of one shelf in packs, so that each leaf meets many of them at once."""
        for batch in batches:
            shelf = batch.column("shelf").to_numpy()
            cuts = np.unique(np.concatenate([np.arange(0, len(batch), pack_rows), np.flatnonzero(np.diff(shelf)) + 1, [len(batch)]]))
            packs = [
                (shelf[a], *(batch.column(c).to_numpy()[a:b].tobytes() for c in ("id", "floor")), b"".join(batch.column("vector")[a:b].to_pylist()))
                for a, b in zip(cuts, cuts[1:], strict=False)
            ]
            if packs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packs, strict=True)], ["shelf", "asking", "floors", "asked"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asking, floors = (np.frombuffer(row[c], "int64") for c in ("asking", "floors"))
                asked, ids = _rows([row["asked"]], width), np.frombuffer(row["ids"], "int64")
                near = np.flatnonzero(_highest(asked, pivots, pd.DataFrame([{c: row[c] for c in ("pivot", "lo", "hi", "top")}]))[:, 0] >= floors)
                if not len(near):
                    continue
                scores = _products(asked[near], _rows([row["vectors"]], width))
                scores[scores < floors[near, None]] = NONE
                same = np.searchsorted(ids, asking[near]), np.searchsorted(ids, asking[near], "right")
                for i in np.flatnonzero(same[0] < same[1]):
                    scores[i, same[0][i] : same[1][i]] = NONE
                for i, match, score in _best(scores, ids, k):
                    yield pa.RecordBatch.from_arrays([pa.array(asking[near][i]), pa.array(match), pa.array(score)], ["query_id", "match_id", "score"])

    def search(queries: DataFrame, first: bool) -> DataFrame:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        visits = queries.mapInArrow(visit(first), "id long, vector binary, floor long, shelves array<long>")
        visits = visits.select(F.explode("shelves").alias("shelf"), "id", "floor", "vector").repartitionByRange(n, "shelf", "id")
        packs = visits.sortWithinPartitions("shelf", "id").mapInArrow(gather, "shelf long, asking binary, floors binary, asked binary")
        return leaves.join(packs, "shelf").mapInArrow(compare, "query_id long, match_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    ranked = F.row_number().over(best).alias("rank")
    home = checkpoint(search(queries, True).select("*", ranked).where(F.col("rank") <= k), "home-matches")
    found = home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
    queries = queries.drop("floor").join(found, "id", "left").select("id", "vector", F.coalesce("reached", F.lit(NONE)).alias("floor"))
    every = home.drop("rank").unionByName(search(queries, False))
    return every.select("query_id", ranked, "match_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the five others most like it, in steps of 1/256 for each component."""
    found = top_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, scale=256)
    return found.withColumnRenamed("match_id", "vec_id")


#: The same result as one statement that compares every query with every vector.
NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT q.vec_id AS query_id, row_number() OVER best AS rank, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND c.vec_id != q.vec_id
WINDOW best AS (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id)
QUALIFY rank <= 5
"""
