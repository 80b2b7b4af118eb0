"""Pack tokenized documents into fixed-length training sequences by best fit decreasing.

Best fit decreasing takes the longest piece first and puts it into the open sequence with
the least room that still holds it. A segment tree over the possible amounts of room finds
that sequence in logarithmic time.

Only lengths matter to the packing, and there are no more of them than tokens in a
sequence. So the driver packs the histogram of lengths, placing equal pieces in one step,
and gets the same sequences as if it had placed all documents of the corpus one by one.
Tasks then look up the place of each piece by its number among the pieces of its length.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecframe.storage import new_output_dir, read_table, write_table

END_ID = 2
# How byte-level tokenizers of this family split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
PIECE_TYPES = {x.split()[0]: pa.int32() if x.endswith(" int") else pa.int64() for x in PIECES.split(", ")}
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE ``tokenizer.json``, run by the faster of the two libraries that can.

    The file spells each byte as a printable character: itself if it has a visible form in
    Latin-1, otherwise the next free one from 256 on.
    """
    model = json.loads(Path(path).read_text(encoding="utf-8"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    byte = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts.

    The faster library gives up on a run of about a million spaces or line breaks; the slower
    one encodes such a text.
    """

    def __init__(self, path: str):
        self.path, self.fast, self.slow = path, load_encoding(path), None

    def __call__(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_file(self.path)
            return self.slow.encode(text, add_special_tokens=False).ids


def cut_documents(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    """A row for each piece, numbered among this task's pieces of equal length."""
    encode, seen, task = Encoder(path), defaultdict(int), TaskContext.get().partitionId()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
            stop = (len(ids) - 1) % size + 1
            start = piece = 0
            while start < len(ids):
                length = stop - start
                rows.append((doc_id, piece, start, length, crc32(ids[start:stop]), task, seen[length]))
                seen[length] += 1
                start, stop, piece = stop, stop + size, piece + 1
        columns = zip(*rows) if rows else [[]] * len(PIECE_TYPES)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, PIECE_TYPES.values())], [*PIECE_TYPES])


class OpenSequences:
    """Runs of sequences by the room they have left, under a segment tree."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.any_open[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return ``(room, first, count)``, the tightest run with room for ``length``."""
        node = self.leaves + length
        while not self.any_open[node]:
            while node % 2:  # a right child: what follows it is beside an ancestor
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_decreasing(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``.

    Returns rows ``(length, first, count, sequence, offset)``: piece ``first + i`` of that
    length goes to ``offset`` in ``sequence + i``. The number of rows depends on ``size``
    and not on the number of pieces.
    """
    open_, made, places = OpenSequences(size), 0, []
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            run = open_.take(length)
            if run is None:
                run = size, made, -(-left // (size // length))
                made += run[2]
            room, first, count = run
            fits = min(room // length, left)  # equal pieces fill a sequence before they go to the next
            used = min(count, left // fits)
            for layer in range(fits):
                places.append((length, done, used, first, size - room + layer * length))
                done += used
            left -= used * fits
            open_.add(room, first + used, count - used)
            open_.add(room - fits * length, first, used)
    return np.array(places, np.int64).reshape(-1, 5)


def pack(documents: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as best fit needs.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read. A
    document is its text's ids and an end id; one that is longer than ``size`` is cut, with
    the shorter piece first. A null or empty text is its end id alone. Returns a row per
    piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    spark = documents.sparkSession
    cut = documents.select("doc_id", "text").mapInArrow(lambda x: cut_documents(x, tokenizer, size), PIECES)
    pieces = write_table(cut, new_output_dir(spark, "packing"))
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r[0]: r[1] for r in by_task.groupBy("length").agg(F.sum("n")).collect()}  # at most ``size`` rows
    places = best_fit_decreasing(counts, size)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    starts = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            row = np.searchsorted(starts, (batch["length"].to_numpy() << 48) + number, "right") - 1
            found = [places[row, 3] + number - places[row, 1], places[row, 4]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *map(pa.array, found)], [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number")
    )
    return numbered.mapInArrow(place, PLACED)


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables, "documents"), path)
