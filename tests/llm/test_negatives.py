"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecframe.llm import negatives


def expected(rows, asked, n_pos, n_neg, least=50, most=95):
    out = []
    for a in asked:
        label, q = rows[a]
        scored = sorted((-int(np.dot(q, x)), i, other) for i, (other, x) in rows.items() if i != a)
        for ps, p, _ in [x for x in scored if x[2] == label][:n_pos]:
            fit = [(-s, i) for s, i, other in scored if other != label and least * -ps <= 100 * -s <= most * -ps][:n_neg]
            out += [(a, p, k, i, -ps, s) for k, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, spread", [(16384, 3), (16384, 40), (25, 40)])
def test_windows_hold_the_best_rows_of_other_labels(spark, monkeypatch, block, spread):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", block // 3)
    monkeypatch.setattr(negatives, "FIRST_DEPTH", 4)
    rng = np.random.default_rng(block + spread)
    rows = {i: (int(rng.integers(0, 4) ** 2 // 3), rng.integers(-spread, spread + 1, 5).tolist()) for i in range(300)}
    rows[7] = (0, [0] * 5)
    rows[299] = (99, rows[5][1])
    table = spark.createDataFrame([(i, *x, "x") for i, x in rows.items()], "vec_id bigint, label bigint, vector array<bigint>, score string")
    table = table.union(table.limit(20))  # repeated rows count once
    found = negatives.hard_negatives(table.where("vec_id % 10 in (0, 7, 9)"), table, 4, 3)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, [i for i in rows if i % 10 in (0, 7, 9)], 4, 3)


def test_reading_stops_before_the_end():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-5, 6, (5000, 3)), rng.integers(90, 99, (40, 3))])
    lists = negatives.SortedLists(vectors)
    read = []
    lists.settled = lambda scores, *rest: read.append(len(scores)) or negatives.SortedLists.settled(scores, *rest)
    ((rows, scores),) = lists.best(np.array([3, 2, 1]), np.zeros(len(vectors), bool), [0], [1 << 40], 5)
    want = sorted((-(3 * x + 2 * y + z), i) for i, (x, y, z) in enumerate(vectors.tolist()))[:5]
    assert [(-int(s), int(r)) for r, s in zip(rows, scores)] == want
    assert read[-1] < 300


def test_vectors_with_gaps_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0, [1.0, 0.999]), (2, None, [1.0]), (None, 1, [1.0]), (3, 1, None), (4, 1, [None]), (5, 1, [nan]), (6, 1, [1.0, -inf]), (7, 1, [-0.001])]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")
    assert sorted((r.vec_id, r.vector) for r in negatives.usable(table).collect()) == [(1, [256, 255]), (7, [-1])]
    assert negatives.hard_negatives(negatives.usable(table), negatives.usable(table)).count() == 0
    nothing = negatives.usable(table.limit(0))
    assert negatives.hard_negatives(nothing, nothing).count() == 0
