"""Top-k search against brute force, over several shards."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import neighbours


def brute_force(rows, k):
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v in usable)
    vectors = {i: np.floor(64 * np.pad(np.array(v, dtype=float), (0, width - len(v)))).astype(int) for i, v in usable}
    out = []
    for q in (i for i in vectors if i % 5 == 0):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [1000, 30])
def test_equals_brute_force(spark, shard_rows):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(120)]
    rows += [(i, rows[3][1]) for i in range(120, 140)]  # ties
    rows += [(140, None), (145, [1.0, None]), (150, [float("nan")] * 6), (155, [float("inf")] * 6), (160, [1.0, 2.0]), (None, [1.0] * 6)]
    repeated = [rows[0], rows[7], rows[7]]
    df = spark.createDataFrame(rows + repeated, "vec_id long, embedding array<float>")
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = neighbours.top_k(df, F.col("vec_id") % 5 == 0, 4, shard_rows=shard_rows)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4)


def test_fewer_candidates_than_asked_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-2.0])], "vec_id long, embedding array<double>")
    everyone = F.lit(True)
    assert sorted(map(tuple, neighbours.top_k(df, everyone, 20).collect())) == [(0, 1, 1, -8192), (1, 1, 0, -8192)]
    assert neighbours.top_k(df.limit(0), everyone, 20).collect() == []


def test_large_components_stay_exact(spark):
    df = spark.createDataFrame([(0, [3e6, 1.0]), (1, [3e6, 1.0]), (2, [3e6, 2.0])], "vec_id long, embedding array<double>")
    big = int(64 * 3e6) ** 2
    found = neighbours.top_k(df, F.col("vec_id") == 0, 2).collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, big + 64 * 128), (1, big + 64 * 64)]
