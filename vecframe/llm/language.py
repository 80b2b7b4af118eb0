"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read in segments. One half of the network reads a segment's bytes forwards, the
other backwards; together they give language probabilities at every byte. A document's
probabilities are the mean over all its bytes. Gates and states use clipped lines in place
of the logistic function and the hyperbolic tangent, which numpy computes much faster.

The network is trained here, in numpy, by backpropagation through time on a bounded sample
of labelled documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm.text_arrays import text_slices
from vecframe.storage import read_table

SEGMENT = 64
AT_ONCE = 1024
UNKNOWN = "und"


class ByteGru:
    """Weights, with a leading axis for the two directions wherever they have their own."""

    def __init__(self, classes: int, units: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
        self.units = units
        self.weights = {"byte": draw(2, 256, 3 * units), "state": draw(2, units, 3 * units), "out": draw(2, units, classes)}
        self.weights["byte"][:, :, :units] += 2  # keep most of the state at first
        self.weights["bias"] = np.zeros(classes, np.float32)

    def read(self, segments: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, ``(step, direction, segment, unit)``."""
        n, steps, u = len(segments), segments.shape[1], self.units
        columns = np.ascontiguousarray(np.stack([segments.T, segments.T[::-1]], axis=1))
        states = np.zeros((steps + 1, 2, n, u), np.float32)
        for t in range(steps):
            h = states[t]
            given = np.stack([self.weights["byte"][d].take(columns[t, d], axis=0) for d in (0, 1)])
            passed = h @ self.weights["state"]
            gates = given[..., : 2 * u] + passed[..., : 2 * u]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            new = gates[..., u:] * passed[..., 2 * u :]
            new += given[..., 2 * u :]
            raw = new.copy() if keep is not None else None
            np.clip(new, -1, 1, out=new)
            np.subtract(h, new, out=states[t + 1])
            states[t + 1] *= gates[..., :u]
            states[t + 1] += new
            if keep is not None:
                keep.append((columns[t], gates, passed[..., 2 * u :], raw, new))
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of each class at each byte, ``(step, segment, class)``."""
        forwards, backwards = states[1:, 0], states[:0:-1, 1]
        scores = forwards @ self.weights["out"][0] + backwards @ self.weights["out"][1] + self.weights["bias"]
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(axis=-1, keepdims=True)

    def gradients(self, segments: np.ndarray, classes: np.ndarray, used: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the ``used`` first bytes of each segment,
        back through time."""
        kept: list = []
        states = self.read(segments, kept)
        wrong = self.label(states)
        wrong[:, np.arange(len(classes)), classes] -= 1
        wrong *= (np.arange(len(wrong))[:, None] < used)[..., None] / np.float32(used.sum())
        u, w = self.units, self.weights
        both = np.stack([wrong, wrong[::-1]], axis=1)  # in each direction's own order
        grads = {"out": np.einsum("tdnu,tdnc->duc", states[1:], both), "bias": wrong.sum(axis=(0, 1))}
        grads["state"] = np.zeros_like(w["state"])
        given = np.zeros((len(kept), *states.shape[1:3], 3 * u), np.float32)
        later = np.zeros_like(states[0])
        for t in reversed(range(len(kept))):
            _, gates, passed, raw, new = kept[t]
            later += both[t] @ w["out"].transpose(0, 2, 1)
            inner = later * (1 - gates[..., :u]) * (np.abs(raw) < 1)
            slopes = 0.25 * ((gates > 0) & (gates < 1))
            given[t, ..., :u] = later * (states[t] - new) * slopes[..., :u]
            given[t, ..., u : 2 * u] = inner * passed * slopes[..., u:]
            given[t, ..., 2 * u :] = inner
            down = given[t].copy()
            down[..., 2 * u :] *= gates[..., u:]
            grads["state"] += states[t].transpose(0, 2, 1) @ down
            later = later * gates[..., :u] + down @ w["state"].transpose(0, 2, 1)
        seen = np.stack([x[0] for x in kept])
        grads["byte"] = np.stack([
            np.stack([np.bincount(seen[:, d].ravel(), given[:, d, :, i].ravel(), 256) for i in range(3 * u)], axis=1)
            for d in (0, 1)
        ])
        return grads

    def fit(
        self, segments: np.ndarray, classes: np.ndarray, used: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02
    ) -> None:
        """Adam on random batches, with as many segments of each class."""
        rng = np.random.default_rng(1)
        members = [np.flatnonzero(classes == c) for c in range(len(self.weights["bias"]))]
        mean = {k: np.zeros_like(x) for k, x in self.weights.items()}
        square = {k: np.zeros_like(x) for k, x in self.weights.items()}
        for step in range(1, steps + 1):
            some = np.concatenate([rng.choice(x, batch // len(members) + 1) for x in members])
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(segments[some], classes[some], used[some]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                size = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= (now * mean[k] / (1 - 0.9**step) / size).astype(np.float32)


def segments_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(segments, text, used)``: all texts in rows of ``SEGMENT`` bytes, filled up with 0."""
    sizes = np.diff(offsets)
    rows = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), rows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    start = offsets[text] + nth * SEGMENT
    used = np.minimum(SEGMENT, offsets[text + 1] - start)
    inside = np.arange(SEGMENT) < used[:, None]
    padded = np.concatenate([data, np.zeros(SEGMENT, np.uint8)])
    return np.where(inside, padded[start[:, None] + np.arange(SEGMENT)], 0), text, used


def train(labelled: DataFrame, sample: int = 2000, steps: int = 400) -> tuple[ByteGru, list[str]] | None:
    """A network for the values of ``lang``, or None without any labelled text.

    It learns from at most ``sample`` different rows, chosen by a hash of their text, in one
    task. Copies are left out by their hashes, so that no more texts than chosen ones move.
    """
    known = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    keys = known.select("hash", "lang").distinct().orderBy("hash", "lang").limit(sample)
    chosen = known.join(F.broadcast(keys), ["hash", "lang"]).dropDuplicates(["hash", "lang"])
    chosen = chosen.orderBy("hash", "lang").limit(sample).select("text", "lang").coalesce(1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, names, sizes = [], [], []
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for row, data, offsets in text_slices(batch["text"]):
                some, text, used = segments_of(data, offsets)
                segments.append(some)
                names.append(langs[row + text])
                sizes.append(used)
        if sum(map(len, segments)):
            known, classes = np.unique(np.concatenate(names).astype(str), return_inverse=True)
            model = ByteGru(len(known))
            model.fit(np.concatenate(segments), classes, np.concatenate(sizes), steps)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((model, known.tolist()))])], ["model"])

    made = chosen.mapInArrow(learn, "model binary").collect()
    return pickle.loads(made[0][0]) if made else None


def predicted(documents: DataFrame, trained: tuple[ByteGru, list[str]] | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language.

    They take the place of columns with these names. Every byte of every text counts. Texts that are null or have no letter are ``und`` with
    score 0, as are all texts without a trained network.
    """
    if trained is None:
        return documents.drop("lang_pred", "score").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    model, names = trained

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for _, data, offsets in text_slices(batch["given"].field("text")):
                segments, text, used = segments_of(data, offsets)
                total = np.zeros((len(offsets) - 1, len(names)))
                for lo in range(0, len(text), AT_ONCE):
                    part = slice(lo, lo + AT_ONCE)
                    found = model.label(model.read(segments[part]))
                    found *= (np.arange(SEGMENT)[:, None] < used[part])[..., None]
                    np.add.at(total, text[part], found.sum(axis=0))
                total /= np.maximum(1, np.diff(offsets))[:, None]
                best.extend(total.argmax(axis=1))
                score.extend(np.clip(total.max(axis=1), 0, 1))
            made = [pa.array([names[i] for i in best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["given"], *made], ["given", "lang_pred", "score"])

    rows = documents.select(F.struct("*").alias("given"))
    given = rows.schema["given"].dataType.simpleString()
    out = rows.mapInArrow(label, f"given {given}, lang_pred string, score double")
    readable = F.coalesce(F.col("given.text").rlike(r"\p{L}"), F.lit(False))
    return out.select(
        *[F.col("given")[c].alias(c) for c in documents.columns if c not in ("lang_pred", "score")],
        F.when(readable, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(readable, F.col("score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    trained = train(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    found = predicted(docs.select("doc_id", "text"), trained)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
