"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

A text is cut between letters that no piece has side by side, such as before a space. Each
distinct part is encoded once, and parts of equal length advance together, as do long parts
of any length: hashes of all
their substrings are looked up in the sorted hashes of the vocabulary's pieces, and at each
position the best last piece of every part is found with one vectorised maximum.

The segmentation with the highest sum of piece scores wins, as in SentencePiece's unigram
model. Characters outside the vocabulary are spelled in byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm.text_arrays import RollingHash, mixed
from vecframe.storage import read_table

GAP = "▁"  # stands for a space
UNKNOWN_PENALTY = 10
SLICE_CHARS = 1 << 21
CELLS_AT_ONCE = 1 << 21
TOGETHER = 48
PAIR_MASK = (1 << 22) - 1
FILTER_SHIFT = np.uint64(43)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def rolling(codes: np.ndarray) -> RollingHash:
    return RollingHash(mixed(codes.astype(np.uint64), 5))


def pairs(codes: np.ndarray) -> np.ndarray:
    """A number below ``PAIR_MASK`` for each letter and the one behind it; some pairs share one."""
    return (codes[:-1] * np.uint32(40_503) + codes[1:]) & np.uint32(PAIR_MASK)


class Pieces:
    """A SentencePiece vocabulary with byte fallback, read from its model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_ids = np.array([self.bytes[x] for x in range(256)])
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        texts = [model.id_to_piece(i) for i in plain]
        sizes = np.array(list(map(len, texts)))
        stops = np.cumsum(sizes)
        codes = code_points("".join(texts))
        keys = rolling(codes)(stops - sizes, stops)
        inside = np.ones(len(codes), bool)
        inside[stops - 1] = False  # the last letter of a piece has none behind it
        self.joined = np.zeros(PAIR_MASK + 1, bool)
        self.joined[pairs(codes)[inside[:-1]]] = True
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.maybe = np.zeros(1 << (64 - int(FILTER_SHIFT)), bool)  # tells most other substrings apart
        self.maybe[(keys >> FILTER_SHIFT).astype(np.int64)] = True
        self.scores = np.array([model.get_score(i) for i in plain])[order]
        self.sizes = np.unique(sizes)
        self.unknown = self.scores.min() - UNKNOWN_PENALTY
        self.spelling = [b""] * len(ids)
        for i, text in zip(plain, texts):
            self.spelling[i] = text.replace(GAP, " ").encode()
        for byte, i in self.bytes.items():
            self.spelling[i] = bytes([byte])

    def best_paths(self, hashes: RollingHash, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts ``codes[start:start + size]`` one after the other, and how many each has.

        All parts advance together. They are given longest first, so those not yet at their end
        are always the first few.
        """
        n, count = int(sizes[0]), len(starts)
        best = np.full((n + 1, count), -np.inf)
        best[0] = 0
        size_to, piece_to = np.zeros((n + 1, count), np.int32), np.zeros((n + 1, count), np.int32)
        for end in range(1, n + 1):
            here = self.sizes[self.sizes <= end]
            left = count if sizes[-1] >= end else int(np.searchsorted(-sizes, -end, "right"))
            stops = starts[:left] + end
            keys = hashes(stops - here[:, None], np.broadcast_to(stops, (len(here), left)))
            row, part = np.nonzero(self.maybe[(keys >> FILTER_SHIFT).astype(np.int64)])
            probed = keys[row, part]
            at = np.minimum(np.searchsorted(self.keys, probed), len(self.keys) - 1)
            known = self.keys[at] == probed
            at, row, part = at[known], row[known], part[known]
            total = np.full((len(here), left), -np.inf)
            total[0] = best[end - 1, :left] + self.unknown  # a single character can always be spelled
            total[row, part] = best[end - here[row], part] + self.scores[at]
            ids = np.full((len(here), left), -1, np.int32)
            ids[row, part] = self.ids[at]
            pick, everyone = total.argmax(axis=0), np.arange(left)
            best[end, :left] = total[pick, everyone]
            size_to[end, :left] = here[pick]
            piece_to[end, :left] = ids[pick, everyone]
        used = np.zeros((count, n + 1), bool)
        part, end = np.arange(count), sizes.copy()
        while len(part):
            used[part, end] = True
            end = end - size_to[end, part]
            part, end = part[end > 0], end[end > 0]
        part, stop = np.nonzero(used)
        found = piece_to[stop, part]
        new = np.flatnonzero(found < 0)
        if len(new):
            letters = codes[starts[part[new]] + stop[new] - 1]
            many = np.ones(len(found), np.int64)
            many[new] = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
            part, found = np.repeat(part, many), np.repeat(found, many)
            found[found < 0] = self.byte_ids[np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return found, np.bincount(part, minlength=count)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; as is usual, a text that is not empty gets a space in front."""
        texts = [GAP + x.replace(" ", GAP) if x else "" for x in texts]
        codes = code_points("".join(texts))
        if not len(codes):
            return [np.zeros(0, np.int64)] * len(texts)
        offsets = np.concatenate([[0], np.cumsum(list(map(len, texts)))])
        cut = np.ones(len(codes), bool)
        cut[1:] = ~self.joined[pairs(codes)]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(codes))
        hashes = rolling(codes)
        _, first, which = np.unique(hashes(starts, stops), return_index=True, return_inverse=True)
        sizes = (stops - starts)[first]
        order = np.argsort(-sizes, kind="stable")
        ids, many, lo = [], np.zeros(len(first), np.int64), 0
        while lo < len(order):
            longest = int(sizes[order[lo]])
            hi = lo + max(1, CELLS_AT_ONCE // (longest * (len(self.sizes) if longest <= TOGETHER else 1)))
            if longest <= TOGETHER:  # words of one length advance together, longer parts with any others
                hi = min(hi, int(np.searchsorted(-sizes[order], -longest, "right")))
            some = order[lo:hi]
            found, many[some] = self.best_paths(hashes, codes, starts[first[some]], sizes[some])
            ids.append(found)
            lo = hi
        flat, base = np.concatenate(ids), np.zeros(len(first), np.int64)
        base[order] = np.cumsum(many[order]) - many[order]
        counts = many[which]
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - base[which], counts)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return np.split(flat[place], ends[1:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space in front."""
        return b"".join([self.spelling[i] for i in ids]).decode(errors="replace")[1:]


def encoded(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``restored``: whether decoding the ids gives the text again.

    ``model`` is the path of a SentencePiece model that every executor can read. A null or
    empty text has no ids. Only texts that use the sign for a space itself are not restored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            texts = [x or "" for x in batch["text"].to_pylist()]
            row = 0
            while row < len(texts):
                stop, size = row + 1, len(texts[row])
                while stop < len(texts) and size + len(texts[stop]) <= SLICE_CHARS:
                    size += len(texts[stop])
                    stop += 1
                ids = pieces.encode(texts[row:stop])
                same = [pieces.decode(x.tolist()) == text for x, text in zip(ids, texts[row:stop])]
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(list(map(len, ids)))]).astype(np.int32), np.concatenate(ids).astype(np.int32)
                )
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row:stop], lists, pa.array(same)], ["doc_id", "ids", "restored"])
                row = stop

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents; the model's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded(read_table(spark, tables, "documents"), path).withColumn("n_ids", F.size("ids"))
