"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

A hard negative of an anchor and one of its positives is a row of another label that scores
almost as high as the positive, but not so high that it may be a positive itself.

Candidates are sorted by each dimension. For an anchor all lists are read together, from
their high end where its component is positive and from their low end where it is negative.
Rows met for the first time are scored in full. No unread row can score more than the
threshold, the score of the values last read. Reading ends once the threshold is below the
last score wanted in every window of scores.

Anchors and candidates meet in cells of bounded size, one for each pair of blocks, so no
task's memory depends on the size of the table or of a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecframe.llm.topk import whole_numbers

ROWS_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 2_048
FIRST_DEPTH = 32
NO_LIMIT = 1 << 62


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one array, the shorter ones filled up with 0."""
    lists = vectors.combine_chunks()
    ends = np.asarray(lists.offsets)
    sizes = np.diff(ends)
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = at < width
    out[row[fits], at[fits]] = lists.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]][fits]
    return out


class SortedLists:
    """Candidates in order of id, with a list of them sorted by each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, out: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(rows, scores)`` of the ``k`` best rows with scores from ``low`` to ``high``, per window.

        Rows marked in ``out`` take no part. Ties go to the first row.
        """
        n, dims = len(self.vectors), np.flatnonzero(anchor)
        seen, depth, step = out.copy(), 0, FIRST_DEPTH
        rising = anchor[dims] < 0  # read from the low end
        scores = np.zeros(n, np.int64)
        while depth < n:
            stop = min(n, depth + step)
            met = np.zeros(n, bool)
            for dim, up in zip(dims, rising):
                met[self.order[dim, depth:stop] if up else self.order[dim, n - stop : n - depth]] = True
            if not len(dims):
                met[:], stop = True, n
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen |= met
            depth, step = stop, 2 * step
            threshold = int(anchor[dims] @ np.where(rising, self.values[dims, stop - 1], self.values[dims, n - stop]))
            if seen.all() or all(self.settled(scores[seen & ~out], a, b, k, threshold) for a, b in zip(low, high)):
                break
        rows = np.flatnonzero(seen & ~out)
        found = []
        for a, b in zip(low, high):
            some = rows[(scores[rows] >= a) & (scores[rows] <= b)]
            if len(some) > k:
                least = np.partition(scores[some], len(some) - k)[len(some) - k]
                some = some[scores[some] >= least]
            some = some[np.argsort(-scores[some], kind="stable")][:k]
            found.append((some, scores[some]))
        return found

    @staticmethod
    def settled(scores: np.ndarray, low: int, high: int, k: int, threshold: int) -> bool:
        """Whether no row that scores ``threshold`` or less can be among the best of a window."""
        if threshold < low:
            return True
        return np.count_nonzero((scores > threshold) & (scores <= high)) >= k


def in_blocks(rows: DataFrame, own: str, n, other: str, copies) -> DataFrame:
    """Give each row its block among ``n`` and a copy for each of the other side's blocks."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n) if isinstance(n, int) else n).alias(own)
    last = F.lit(copies) if isinstance(copies, int) else copies
    return rows.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long") - 1)).alias(other))


def first_rows(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each group by ``score``, ties to the smaller ``vec_id``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``vec_id``, ``score``: the ``k`` best other rows of each anchor's label."""

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        given = given.sort_by("vec_id")
        ids, found = given["vec_id"].to_numpy(), []
        if len(asked) and len(given):
            width = max(map(len, given["vector"].to_pylist()), default=0)
            lists = SortedLists(matrix(given["vector"], width))
            for name, anchor in zip(asked["vec_id"].to_numpy(), matrix(asked["vector"], width)):
                ((at, score),) = lists.best(anchor, ids == name, [-NO_LIMIT], [NO_LIMIT], k)
                found.append((np.full(len(at), name), ids[at], score))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "vec_id", "score"])

    # A label has as many blocks as it needs, so that small ones meet in one cell each.
    count = lambda df, name, size: df.groupBy("label").agg((F.floor(F.count(F.lit(1)) / size) + 1).alias(name))
    sizes = count(rows, "n_c", ROWS_PER_BLOCK).join(count(anchors, "n_a", ANCHORS_PER_BLOCK), "label")
    left = in_blocks(anchors.join(sizes, "label"), "a", F.col("n_a"), "c", F.col("n_c"))
    right = in_blocks(rows.join(sizes, "label"), "c", F.col("n_c"), "a", F.col("n_a"))
    cells = [df.select("label", "a", "c", "vec_id", "vector").groupBy("label", "a", "c") for df in (left, right)]
    found = cells[0].cogroup(cells[1]).applyInArrow(search, "anchor_id bigint, vec_id bigint, score bigint")
    return first_rows(found, ["anchor_id"], k).drop("rank")


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, n_positives: int = 5, n_negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that
    score ``least`` to ``most`` percent of the positive.

    Both inputs have ``vec_id`` (bigint), ``label`` and ``vector`` (array of bigint), without
    nulls, and an id stands for one row; rows that are equal throughout count once. Scores are
    inner products, over the shorter vector if lengths differ. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    A positive without rows in its window gives none.
    """
    columns = ["vec_id", "label", "vector"]
    anchors, rows = anchors.select(columns).distinct().toDF(*columns), rows.select(columns).distinct()
    pairs = positives(anchors, rows, n_positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives")  # at most ``n_positives``
    )

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        given = given.sort_by("vec_id")
        ids, labels, found = given["vec_id"].to_numpy(), np.array(given["label"].to_pylist(), object), []
        if len(asked) and len(given):
            width = max(map(len, given["vector"].to_pylist()), default=0)
            lists = SortedLists(matrix(given["vector"], width))
            same = {label: labels == label for label in set(asked["label"].to_pylist())}
            columns = asked["vec_id"].to_numpy(), asked["label"].to_pylist(), asked["positives"].to_pylist(), matrix(asked["vector"], width)
            for name, label, known, anchor in zip(*columns):
                score = np.array([x["score"] for x in known])
                windows = zip(known, lists.best(anchor, same[label], -(-least * score // 100), most * score // 100, n_negatives))
                found += [(np.full(len(at), name), np.full(len(at), x["vec_id"]), np.full(len(at), x["score"]), ids[at], got) for x, (at, got) in windows]
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    n_a, n_c = anchors.count() // ANCHORS_PER_BLOCK + 1, rows.count() // ROWS_PER_BLOCK + 1
    left = in_blocks(anchors.join(pairs, "vec_id"), "a", n_a, "c", n_c).groupBy("a", "c")
    right = in_blocks(rows, "c", n_c, "a", n_a).groupBy("a", "c")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
    found = left.cogroup(right).applyInArrow(search, schema)
    return first_rows(found, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def usable(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: components as whole numbers, ``floor(scale * x)``.

    Rows without id or label are left out, as are null vectors and those that hold a null or
    non-finite component.
    """
    rows = embeddings.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("vector"))
    return rows.dropna()
