"""Exact search against comparing every query with every vector."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinimerge.llm.vector_search import NEAREST_EMBEDDINGS_SQL, nearest_embeddings, top_matches
from tests.oracle import assert_same_bag

SCHEMA = "vec_id long, embedding array<float>, shelf string, id int"


def plain(rows, k, scale):
    whole = {}
    for key, vector in rows:
        if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[key] = [math.floor(float(np.float32(x)) * scale) for x in vector]
    found = []
    for query in (q for q in whole if q % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=False)), key) for key, v in whole.items() if key != query)
        found += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_statement(spark, data_dir, folder):
    assert_same_bag(nearest_embeddings(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", NEAREST_EMBEDDINGS_SQL)


def test_odd_vectors_and_ties(spark):
    """Vectors of several lengths and norms, one of them in a third of the rows, tiny leaves and packs."""
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=6) * draw.choice([0.1, 1, 30])).tolist()) for i in range(400)]
    rows += [(i, [0.5, 0.25, -1.0]) for i in range(400, 600)]
    rows += [(600, None), (601, []), (602, [1.0, None]), (603, [float("nan")]), (604, [float("inf"), 1.0]), (650, [1e8, 2.0]), (651, [1e8]), (None, [1.0])]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = top_matches(table, F.col("vec_id") % 50 == 0, k=7, scale=16, n_pivots=5, leaf_rows=16, pack_rows=3)
    assert sorted(map(tuple, got.collect())) == plain(rows, 7, 16)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], "x", 1), (1, [2.0], "x", 1)], SCHEMA)
    assert [tuple(r) for r in top_matches(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert top_matches(table.limit(0), F.lit(True)).count() == 0
