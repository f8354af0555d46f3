"""Top-k search against every pair scored one by one."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import exact_search


def test_search_equals_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([0.0, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # ties
    rows += [(500, None), (550, [1.0, None]), (600, [math.nan, 1.0]), (650, [math.inf]), (700, []), (750, [0.5]), (None, [1.0])]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = exact_search.top_k(docs, F.col("vec_id") % 50 == 0, block=64, queries=3).collect()
    used = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in docs.collect()
            if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected = set()
    for q, v in used:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in used if i != q)[:5]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert exact_search.top_k(docs.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_large_components_and_clashing_columns(spark):
    rows = [(0, [2.0**25, 1.0], 1), (1, [2.0**21, 0.0], 1), (2, [2.0**21, 1.0], 1), (3, [2.0**33, 0.0], 1), (4, [-(2.0**20), 2.0**33], 1)]
    docs = spark.createDataFrame([r for r in rows if r[0] != 3], "vec_id bigint, embedding array<double>, weights int")
    found = exact_search.top_k(docs, F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 2**62 + 2**16), (1, 2**62), (4, 2**49 - 2**61)]
    with pytest.raises(Exception):  # 2**33 * 2**25 * 2**16 doesn't fit
        exact_search.top_k(spark.createDataFrame(rows, docs.schema), F.col("vec_id") == 0).collect()
