"""Exact top-k search by inner product, term at a time.

A vector's components are scaled, rounded down and kept as sparse integer weights: component i is
term i.  Queries and vectors meet in blocks.  In a block every term's postings, weighted by the
queries that hold the term, are added into a dense array of scores; a partition of each query's
scores selects its best, and the blocks' selections are merged.  Every pair of query and vector is
scored, so nothing is missed; the work grows with their product, the memory of a task does not.

Vectors that are null or hold a null or non-finite component take no part.  Missing components count
as 0.  Scores are exact; one that doesn't fit 64 bits is an error.  Ties go to the smaller id.  A repeated row is a candidate of its own, but rows with the
query's id are not; if a query's row is repeated, it is answered once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
QUERIES = 512
VECTORS = 8192


def integer_weights(vector: Column) -> Column:
    """The scaled components, null unless all are finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * SCALE)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    too_large = F.exists(scaled, lambda x: F.abs(x) >= 2.0**63)
    return F.when(finite, F.when(too_large, F.raise_error(F.lit("a component is too large to be scored"))).otherwise(F.transform(scaled, lambda x: F.floor(x))))


def _largest(weights: pa.Array) -> int:
    values = weights.flatten().to_numpy()
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _postings(weights: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Non-zero weights sorted by term: terms, rows, weights, and where each term begins."""
    sizes = np.diff(weights.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = weights.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    order = order[values[order] != 0]
    terms = terms[order]
    return terms, rows[order], values[order], np.flatnonzero(np.diff(terms, prepend=-1))


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asked = table.filter(pc.field("is_query"))
        held = table.filter(~pc.field("is_query")).sort_by("vec_id")
        query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        if not len(query_ids) or not len(ids):
            return schema.empty_table()
        of_queries, of_vectors = asked["weights"].combine_chunks(), held["weights"].combine_chunks()
        q_terms, q_rows, q_weights, q_starts = _postings(of_queries)
        terms, rows, weights, starts = _postings(of_vectors)
        kind = np.int64
        if _largest(of_queries) * _largest(of_vectors) * len(q_starts) >= 1 << 63:  # a sum could exceed 64 bits on its way
            kind, q_weights, weights = object, q_weights.astype(object), weights.astype(object)
        scores = np.zeros((len(query_ids), len(ids)), kind)
        place = {int(terms[a]): (a, b) for a, b in zip(starts, [*starts[1:], len(terms)])}
        for a, b in zip(q_starts, [*q_starts[1:], len(q_terms)]):
            if found := place.get(int(q_terms[a])):
                at, weight = rows[slice(*found)], weights[slice(*found)]
                for query, asks in zip(q_rows[a:b], q_weights[a:b]):
                    scores[query, at] += asks * weight
        out = []
        for query, of in zip(query_ids, scores):
            of, own = (of[ids != query], ids[ids != query]) if query in ids else (of, ids)
            of = of.astype(np.int64, copy=False)  # an error if a score doesn't fit
            if len(of) > k:
                least = np.partition(of, -k)[-k]
                above = np.flatnonzero(of > least)
                best = np.append(above, np.flatnonzero(of == least)[: k - len(above)])
            else:
                best = np.arange(len(of))
            out.append((np.full(len(best), query), own[best], of[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], schema=schema)

    return run


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "weights"), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, queries: int = QUERIES, block: int = VECTORS) -> DataFrame:
    """The ``k`` best vectors for each row of ``vectors`` (vec_id, embedding) that ``is_query`` holds for."""
    weighted = vectors.select("vec_id", integer_weights(F.col("embedding")).alias("weights"), is_query.alias("asks")).where("weights is not null and vec_id is not null")
    n_vectors, n_queries = vectors.select(F.count(F.lit(1)), F.count_if(is_query)).first()
    n_blocks, n_query_blocks = max(1, math.ceil(n_vectors / block)), max(1, math.ceil(n_queries / queries))
    asked = weighted.where("asks").dropDuplicates(["vec_id", "weights"]).select(
        _one_of(n_query_blocks).alias("query_block"), _each_of(n_blocks).alias("block"), F.lit(True).alias("is_query"), "vec_id", "weights"
    )
    held = weighted.select(_each_of(n_query_blocks).alias("query_block"), _one_of(n_blocks).alias("block"), F.lit(False).alias("is_query"), "vec_id", "weights")
    best = asked.union(held).groupBy("query_block", "block").applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
