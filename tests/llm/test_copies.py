"""Exact copies against a dictionary of texts. All texts are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vecframe.llm import copies

ROWS = [
    (5, "same"), (9, "same"), (2, "same"), (3, "Same"), (4, "same "), (7, None), (8, ""), (1, None), (6, "long " * 50_000),
    (10, "long " * 50_000), (11, "é"), (12, "é"), *((i, "hot") for i in range(20, 60)), *((i, f"only {i}") for i in range(60, 80)),
]
SCHEMA = "doc_id bigint, text string, keeper string, row int, digest int"


def documents(spark, rows, parts=1):
    return spark.createDataFrame([(i, x, "k", 1, None) for i, x in rows], SCHEMA).repartition(parts)


@pytest.mark.parametrize("parts, largest", [(1, True), (3, True), (40, True), (40, False)])
def test_one_row_of_each_text_stays(spark, parts, largest):
    groups = defaultdict(list)
    for i, x in ROWS:
        groups[x or ""].append(i)
    pick = max if largest else min
    found = {r.doc_id: tuple(r) for r in copies.copies(documents(spark, ROWS, parts), largest=largest).collect()}
    assert found == {
        i: (i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(x.encode()).hexdigest()) for x, ids in groups.items() for i in ids
    }


def test_documents_that_stay_keep_their_columns(spark):
    rows = documents(spark, ROWS + [(9, "same"), (None, "only 60"), (None, "no id")], 5)
    left = copies.without_copies(rows)
    assert left.columns == rows.columns
    texts = [r.text or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({x or "" for _, x in ROWS}) + 1


def test_repeated_rows_and_missing_ids(spark):
    rows = [(9, "a"), (9, "a"), (None, "a"), (None, "b"), (None, "b")]
    found = copies.copies(documents(spark, rows, 3)).collect()
    assert sorted((r.text_sha256[:2], r.keep_id, r.group_size, r.kept) for r in found) == sorted(
        [("ca", 9, 3, True), ("ca", 9, 3, False), ("ca", 9, 3, False), ("3e", None, 2, True), ("3e", None, 2, False)]
    )


def test_texts_can_be_compared_after_a_change(spark):
    found = copies.copies(documents(spark, [(1, "A b"), (2, "a B"), (3, "ab")]), F.lower("text"))
    assert sorted((r.doc_id, r.keep_id) for r in found.collect()) == [(1, 2), (2, 2), (3, 3)]


def test_no_documents(spark):
    assert copies.copies(documents(spark, [])).count() == copies.without_copies(documents(spark, [])).count() == 0
