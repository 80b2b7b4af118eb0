"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from vecframe.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, chars=7, count=2, ratio=10):
    n = {w: c for w, c in Counter(words).items() if c >= count and len(w) >= chars}
    around = {w: sorted((-n[x], x) for x in n if near(w, x)) for w in n}
    form = {w: a[0][1] if a and -a[0][0] >= ratio * n[w] else None for w, a in around.items()}
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(around[w]), n[form[w]] if form[w] else None))
    return sorted(rows)


def table(spark, words):
    return spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)


def test_forms_follow_from_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abéz") for _ in range(rng.randint(6, 9))) for _ in range(150)]
    words = [w for k, w in enumerate(base) for _ in range(rng.choice([1, 2, 3, 30, 400]))]
    words += ["aaaaaaaa"] * 3 + ["aaaaaaa"] * 40 + ["baaaaaa"] * 5000 + ["x" * 300] * 2 + ["x" * 299] * 30 + ["x" * 299 + "y"] * 2 + [None, "", "ab"] * 3
    found = sorted(tuple(r) for r in spelling.variants(table(spark, words)).collect())
    assert found == expected([w for w in words if w])
    assert any(r[1] != r[2] and r[1] for r in found)  # some forms have a form of their own


def test_parts_of_a_large_vocabulary_give_the_same_pairs(spark, monkeypatch, tmp_path):
    rng = random.Random(4)
    words = {"".join(rng.choice("abc") for _ in range(7)) for _ in range(300)}
    monkeypatch.setattr(spelling, "WORDS_PER_FILTER", 100)
    spark.createDataFrame([(w, 2) for w in words], "word string, n bigint").write.parquet(f"{tmp_path}/words")
    found = [frozenset((r.word, r.other)) for r in spelling.near_words(spark.read.parquet(f"{tmp_path}/words")).collect()]
    assert len(found) == len(set(found)) and set(found) == {frozenset((a, b)) for a in words for b in words if near(a, b)}


def test_words_are_runs_of_letters(spark):
    rows = spark.createDataFrame([("It's ÀBC-x1y\n_Z", ), (None,), ("",), ("日本",)], "text string")
    words = [r[0] for r in rows.select(spelling.words_of(F.col("text"))).collect()]
    assert words == [["it", "s", "Àbc", "x", "y", "z"], None, [], []]


def test_no_words(spark):
    assert spelling.variants(table(spark, [])).count() == 0
    assert spelling.variants(table(spark, [None, "short", "lengthy"])).count() == 0
