"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

A vector is a sparse row: its non-zero components are the terms. Within a block of
candidates every dimension has a posting list. Each query's weight for a dimension is
scattered over that list into a dense array of scores, so after the last dimension every
candidate has its exact score. A partition selects the best of the block, and the best of
all blocks are merged per query.

Queries and candidates meet in cells of bounded size, one for each pair of blocks, so a
task's memory does not depend on the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecframe.storage import read_table

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
SCORES_AT_ONCE = 1 << 21
RESULT = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null if any component is not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def postings(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(dimension, row, value)`` of all non-zero components, ordered by dimension."""
    lists = vectors.combine_chunks()
    ends = np.asarray(lists.offsets)
    values = lists.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    rows = np.repeat(np.arange(len(lists)), np.diff(ends))
    dims = np.arange(len(values)) - (ends[:-1] - ends[0])[rows]
    order = np.argsort(dims, kind="stable")
    order = order[values[order] != 0]
    return dims[order], rows[order], values[order]


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of this block for each query, ties to the smaller id."""
    found: list[tuple[np.ndarray, ...]] = []
    candidates = candidates.sort_by("vec_id")
    ids, asked = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    if len(ids) and len(asked):
        dims, rows, values = postings(candidates["vector"])
        q_dims, q_rows, q_values = postings(queries["vector"])
        step = max(1, SCORES_AT_ONCE // len(ids))
        for lo in range(0, len(asked), step):
            names = asked[lo : lo + step]
            scores = np.zeros((len(names), len(ids)), np.int64)
            here = (q_rows >= lo) & (q_rows < lo + step)
            terms, who, weights = q_dims[here], q_rows[here] - lo, q_values[here]
            for dim in np.unique(terms):
                a, b = np.searchsorted(dims, [dim, dim + 1])
                c, d = np.searchsorted(terms, [dim, dim + 1])
                gained = weights[c:d, None] * values[None, a:b]
                if b - a == len(ids):
                    scores[who[c:d]] += gained
                else:
                    scores[who[c:d, None], rows[None, a:b]] += gained
            for name, row in zip(names, scores):
                others = np.flatnonzero(ids != name)
                if len(others) > k:
                    got = row[others]
                    others = others[got >= np.partition(got, len(got) - k)[len(got) - k]]
                top = others[np.lexsort((ids[others], -row[others]))][:k]
                found.append((np.full(len(top), name), ids[top], row[top]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best candidates per query.

    Both inputs have ``vec_id`` (bigint) and ``vector`` (array of bigint). A candidate with
    the query's own id is left out. Vectors of unequal length are compared over the shorter
    one. Rows that are equal throughout count once.
    """

    def blocks(df: DataFrame, size: int) -> int:
        return df.count() // size + 1

    def spread(df: DataFrame, name: str, n: int, other: str, copies: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)
        return df.select("*", own, F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))

    queries, candidates = queries.distinct(), candidates.distinct()
    n_q, n_c = blocks(queries, QUERIES_PER_BLOCK), blocks(candidates, CANDIDATES_PER_BLOCK)
    left = spread(queries, "q", n_q, "c", n_c).groupBy("q", "c")
    right = spread(candidates, "c", n_c, "q", n_q).groupBy("q", "c")
    merged = left.cogroup(right).applyInArrow(lambda a, b: best_of_block(a, b, k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` embeddings with the highest inner product for every ``every``-th id.

    Components are compared as whole numbers, ``floor(1024 * x)``. A vector that is null, or
    holds a null or non-finite component, takes no part, nor does a row without id.
    """
    rows = read_table(spark, tables, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    rows = rows.where("vec_id is not null and vector is not null")
    return top_k(rows.where(F.col("vec_id") % every == 0), rows, k)
