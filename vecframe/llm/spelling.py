"""Group the spelling variants of words, over vocabularies of any size.

Two words are near if one letter inserted, deleted or replaced turns one into the other. To
find near words, every word's possible edits are generated and looked up in Bloom filters of
the vocabulary, which are small enough to send to every task. Only edits that a filter knows
are joined with the vocabulary, which removes the few false ones.

The filters are blocked: all bits of a word lie in one block of 64 bytes. Each length of
words has its own range of blocks, as an edit's length is known. A pair is generated from one
side only, by deleting from the longer word or by raising a letter.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.llm.text_arrays import mixed, powers
from vecframe.storage import new_output_dir, write_table

WORD = r"[A-Za-zÀ-ÿ]+"
LONGEST = 64  # words of this length and more share their blocks
WORDS_PER_FILTER = 1 << 24  # with 12 bits for each, a filter has at most 24 MB
WORDS_PER_BLOCK = 42
WORDS_PER_TASK = 1 << 14
EDITS_AT_ONCE = 1 << 20
ONE_BACK = powers(2, -1)[1]


def words_of(text: Column) -> Column:
    """All runs of letters in a text, with A to Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


class Edits:
    """Hashes of words and of their edits, each from sums over the word's letters."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.sizes = np.array(list(map(len, words)), np.int64)
        self.stops = np.cumsum(self.sizes)
        self.starts = self.stops - self.sizes
        self.letters = mixed(self.codes.astype(np.uint64), 9)
        self.sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.letters * powers(len(self.codes)), out=self.sums[1:])
        self.shift = powers(len(self.codes) + 1, -1)[self.starts]
        self.hashes = (self.sums[self.stops] - self.sums[self.starts]) * self.shift

    def deleted(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Deletions: ``(word, place, hash, 0)``; of a run of one letter only the first goes."""
        for lo in range(0, len(self.codes), EDITS_AT_ONCE):
            at = np.arange(lo, min(lo + EDITS_AT_ONCE, len(self.codes)))
            word = np.searchsorted(self.stops, at, "right")
            new = (at == self.starts[word]) | (self.codes[at] != self.codes[at - 1])
            at, word = at[new], word[new]
            behind = (self.sums[self.stops[word]] - self.sums[at + 1]) * ONE_BACK
            yield word, at - self.starts[word], (self.sums[at] - self.sums[self.starts[word]] + behind) * self.shift[word], 0

    def raised(self, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Replacements of a letter by a later one of ``alphabet``: ``(word, place, hash, letter)``."""
        for lo in range(0, len(self.codes), EDITS_AT_ONCE):
            at = np.arange(lo, min(lo + EDITS_AT_ONCE, len(self.codes)))
            word = np.searchsorted(self.stops, at, "right")
            place = at - self.starts[word]
            power, codes = powers(int(place.max()) + 1)[place], self.codes[at]
            for letter, value in zip(alphabet, mixed(alphabet.astype(np.uint64), 9)):
                some = np.flatnonzero(codes < letter)
                changed = self.hashes[word[some]] + (value - self.letters[at[some]]) * power[some]
                yield word[some], place[some], changed, int(letter)


class Blocks:
    """Where a word's bits lie in the filter: three in each of two numbers of one block."""

    def __init__(self, words_by_length: dict[int, int]):
        self.count = np.zeros(LONGEST + 1, np.uint64)
        for length, n in words_by_length.items():
            self.count[length] = n // WORDS_PER_BLOCK + 1
        self.first = np.cumsum(self.count) - self.count
        self.size = int(self.count.sum()) * 8

    def bits(self, hashes: np.ndarray, lengths: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """``(number, bits)`` of one half of the words' bits."""
        key = mixed(hashes, 2)
        length = np.minimum(lengths, LONGEST)
        block = self.first[length] + ((key >> np.uint64(32)) * self.count[length] >> np.uint64(32))
        key = mixed(key, 3 + half)
        bits = np.zeros(len(key), np.uint64)
        for shift in (0, 6, 12):
            bits |= np.uint64(1) << (key >> np.uint64(shift) & np.uint64(63))
        return (block * np.uint64(8) + (key >> np.uint64(18) & np.uint64(7))).astype(np.int64), bits


def known(blocks: Blocks, bloom: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which hashes the filter may hold. The second half is read where the first agrees."""
    left = np.flatnonzero(blocks.count[np.minimum(lengths, LONGEST)] > 0)
    for half in (0, 1):
        number, bits = blocks.bits(hashes[left], lengths[left], half)
        left = left[bloom[number] & bits == bits]
    return left


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other``, ``other_n``: each pair of near words, in one direction.

    ``vocabulary`` is a stored table of different words with their counts ``n``. A larger one
    than a filter holds is searched part by part.
    """
    spark = vocabulary.sparkSession
    sizes = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).agg(F.count(F.lit(1)))
    by_length = dict(map(tuple, sizes.collect()))  # at most ``LONGEST`` rows
    total = sum(by_length.values())
    parts = total // WORDS_PER_FILTER + 1
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect() if r.letter), np.uint32)  # those of ``WORD``
    blocks = Blocks({length: n // parts for length, n in by_length.items()})
    spread = vocabulary.repartition(total // WORDS_PER_TASK + 1)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = Edits(batch["word"].to_pylist())
            for half in (0, 1):
                number, bits = blocks.bits(edits.hashes, edits.sizes, half)
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(bits.view(np.int64))], ["number", "bits"])

    def probed(part: DataFrame) -> DataFrame:
        numbers = part.select("word").mapInArrow(set_bits, "number bigint, bits bigint").groupBy("number").agg(F.bit_or("bits").alias("bits"))
        filled = numbers.toArrow()  # no more rows than the filter has numbers
        bloom = np.zeros(blocks.size, np.uint64)
        bloom[filled["number"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        sent = spark.sparkContext.broadcast(bloom)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
                edits = Edits(words)
                for kind, shorter in ((edits.deleted(), 1), (edits.raised(alphabet), 0)):
                    for word, place, hashes, letter in kind:
                        found = known(blocks, sent.value, hashes, edits.sizes[word] - shorter)
                        word, place, new = word[found], place[found], chr(letter) if letter else ""
                        made = [f"{words[w][:i]}{new}{words[w][i + 1:]}" for w, i in zip(word.tolist(), place.tolist())]
                        if made:
                            near = [pa.array([words[w] for w in word]), pa.array(counts[word]), pa.array(made)]
                            yield pa.RecordBatch.from_arrays(near, ["word", "n", "other"])

        edits = spread.mapInArrow(probe, "word string, n bigint, other string")
        return edits.join(part.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")

    found = None
    for i in range(parts):
        part = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == i) if parts > 1 else vocabulary
        found = probed(part) if found is None else found.unionByName(probed(part))
    return found.select("word", "n", "other", "other_n")


def variants(words: DataFrame, least_chars: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of each word in the column ``word``, which has a row per occurrence.

    The words of texts are ``documents.select(F.explode(words_of(F.col("text"))).alias("word"))``.

    Words of fewer than ``least_chars`` letters or ``least_count`` occurrences, and nulls, are
    left out. Returns for each other word ``word``, ``form`` (its most frequent near word,
    if that is ``ratio`` (above 1) times as frequent, else null; ties go to the first in code-point
    order), ``root`` (where following forms ends), ``n``, ``n_near`` and ``form_n``.
    """
    spark = words.sparkSession
    folder = new_output_dir(spark, "spelling")
    counted = words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = write_table(counted.where(F.col("n") >= least_count), f"{folder}/words")
    pairs = write_table(near_words(vocabulary), f"{folder}/pairs")
    other = lambda n, word: F.struct((-F.col(n)).alias("less"), F.col(word).alias("word"))
    nothing = F.lit(None).cast("struct<less:bigint,word:string>")
    sides = vocabulary.select("word", "n", nothing.alias("near")).union(
        pairs.select("word", "n", other("other_n", "other"))).union(pairs.select("other", "other_n", other("n", "word")))
    best = sides.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = best.select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", "n_near", F.when(usual, -F.col("best.less")).alias("form_n")
    )
    forms = write_table(forms, f"{folder}/forms")

    # Each form is ``ratio`` times as frequent as the last, which bounds the number of steps.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("form_n")).first()[0] or 1
    reach, steps = 1, math.log(most, ratio) + 1
    while reach < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= 2
        roots = write_table(roots, f"{folder}/roots_{reach}")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
