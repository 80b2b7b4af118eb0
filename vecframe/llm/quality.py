"""Quality grades by ordinal regression on hashed text.

Every distinct word of a text, and a few marks of its make-up, has one weight. Their sum is
the text's score, and ordered thresholds cut the scores into grades: the chance of a grade
up to ``k`` is the logistic function of threshold ``k`` minus the score (cumulative link).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm.text_arrays import ASCII_LOWER, BYTE_VALUES, RollingHash, mixed, text_slices, words
from vecframe.storage import read_table

BUCKETS = 1 << 20
MARKS = 64  # buckets at the end for a text's make-up
NOT_IN_WORDS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, bucket)`` pairs of all distinct features, ordered by text.

    Besides words these are the shares of distinct words, capitals and punctuation and the
    mean length of a word, each in 16 steps.
    """
    owners, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, data, offsets in text_slices(texts):
        starts, stops, first = words(data, offsets, NOT_IN_WORDS)
        hashed = RollingHash(BYTE_VALUES[ASCII_LOWER[data]])(starts, stops)
        n = np.diff(first)
        owner = np.repeat(np.arange(len(n)), n)
        pairs = np.unique((owner << 32) + (mixed(hashed) % np.uint64(BUCKETS - MARKS)).astype(np.int64))
        owner, bucket = pairs >> 32, pairs & 0xFFFFFFFF
        size = np.maximum(1, np.diff(offsets))
        per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        shares = [
            np.bincount(owner, minlength=len(n)) / np.maximum(1, n),
            per_text((data >= 65) & (data < 91)) / size * 2,
            per_text(NOT_IN_WORDS[data]) / size * 2,
            size / np.maximum(1, n) / 24,
        ]
        for i, share in enumerate(shares):
            owner = np.append(owner, np.arange(len(n)))
            bucket = np.append(bucket, BUCKETS - MARKS + 16 * i + np.minimum(15, (16 * share).astype(np.int64)))
        order = np.argsort(owner, kind="stable")
        owners.append(row + owner[order])
        buckets.append(bucket[order])
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class CumulativeLink:
    """Shared feature weights and one threshold less than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, owner: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        """Chance of each grade or a lower one, a row per text; the last column is 1."""
        score = np.bincount(owner, self.weights[bucket], n)
        return np.column_stack([sigmoid(self.thresholds - score[:, None]), np.ones(n)])


def fit(
    owner: np.ndarray, bucket: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 150, least_texts: int = 10
) -> CumulativeLink:
    """Maximum likelihood by gradient descent (Adam); all grades weigh the same in total.

    Features of fewer than ``least_texts`` texts keep a weight of 0: they would only serve to
    tell the training texts apart.
    """
    n = len(grades)
    common = np.bincount(bucket, minlength=BUCKETS)[bucket] >= min(least_texts, n // 20 + 1)
    owner, bucket = owner[common], bucket[common]
    model = CumulativeLink(np.zeros(BUCKETS), np.linspace(-1, 1, n_grades - 1))
    importance = (1 / np.maximum(1, np.bincount(grades, minlength=n_grades)))[grades] / n_grades
    mean, square = [np.zeros(BUCKETS), np.zeros(n_grades - 1)], [np.zeros(BUCKETS), np.zeros(n_grades - 1)]
    for step in range(1, steps + 1):
        below = np.column_stack([np.zeros(n), model.at_most(owner, bucket, n)])
        high, low = below[np.arange(n), grades + 1], below[np.arange(n), grades]
        by_score = importance * (1 - high - low)
        chance = np.maximum(high - low, 1e-9)
        push = np.zeros(n_grades + 1)
        np.add.at(push, grades + 1, -importance * high * (1 - high) / chance)
        np.add.at(push, grades, importance * low * (1 - low) / chance)
        slopes = [np.bincount(bucket, by_score[owner], BUCKETS) + 1e-4 * model.weights, push[1:-1]]
        for i, (value, slope) in enumerate(zip((model.weights, model.thresholds), slopes)):
            mean[i] += 0.1 * (slope - mean[i])
            square[i] += 0.01 * (slope**2 - square[i])
            value -= 0.05 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
        model.thresholds.sort()
    return model


def train(rated: DataFrame, n_grades: int, sample: int = 15_000) -> CumulativeLink | None:
    """Learn from ``text`` and ``grade`` (0 to ``n_grades`` - 1) of at most ``sample`` rows."""
    chosen = rated.where("grade is not null and text is not null").select("text", F.col("grade").cast("long"))
    chosen = chosen.orderBy(F.xxhash64("text"), "grade").limit(sample).coalesce(1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([x]) for x in batches]
        if tables:
            table = pa.concat_tables(tables)
            model = fit(*text_features(table["text"]), table["grade"].to_numpy(), n_grades)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    made = chosen.mapInArrow(learn, "model binary").collect()
    return pickle.loads(made[0][0]) if made else None


def graded(documents: DataFrame, model: CumulativeLink | None, least: int) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``p_good``, the chance of grade ``least`` or better.

    Every word of every text counts. A null text counts as empty. Without a model, for want
    of ratings, both are null.
    """
    if model is None:
        return documents.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("p_good"))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at_most = model.at_most(*text_features(batch["text"]), len(batch))
            expected, good = (1 - at_most).sum(axis=1), 1 - at_most[:, least - 1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(expected), pa.array(good)], ["doc_id", "expected_grade", "p_good"])

    return documents.select("doc_id", "text").mapInArrow(grade, "doc_id bigint, expected_grade double, p_good double")


def document_grades(spark: SparkSession, tables: str, sample: int = 15_000, least: float = 0.2) -> DataFrame:
    """Grade all documents: 0 is toxic, 1 poor, 2 good.

    ``selected`` are those that are good with a chance of ``least`` or more. It is set low, as
    all grades weigh the same in training though good texts are the most frequent by far.
    """
    docs = read_table(spark, tables, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    ratings = read_table(spark, tables, "labels").select("doc_id", grade.alias("grade")).where("grade is not null")
    ratings = ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(sample)
    model = train(docs.join(F.broadcast(ratings), "doc_id"), 3, sample)
    return graded(docs, model, 2).withColumn("selected", F.coalesce(F.col("p_good") >= least, F.lit(True)))
