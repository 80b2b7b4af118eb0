"""Exact Jaccard join of documents on word shingles, by T-occurrence search.

Two sets of ``n`` and ``m`` shingles whose Jaccard similarity reaches the threshold share at
least ``T`` shingles, where ``T`` follows from ``n`` and ``m``. So the partners of a document
are those that occur in ``T`` or more of the inverted lists of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecframe.llm.graph import components
from vecframe.llm.text_arrays import ASCII_LOWER, BYTE_VALUES, RollingHash, mixed, text_slices, words
from vecframe.storage import new_output_dir, read_table, write_table

RUN = 3


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words.

    Letters A to Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a text without words has none.
    """
    for _, data, offsets in text_slices(texts):
        starts, stops, first = words(data, offsets)
        hashes = RollingHash(BYTE_VALUES[ASCII_LOWER[data]])(starts, stops)
        shingles = hashes
        for i in range(1, size):
            shingles = mixed(shingles[: max(0, len(hashes) - i)], i) + hashes[i:]
        shingles = mixed(shingles)
        for lo, hi in zip(first, first[1:]):
            if hi - lo >= size:
                yield np.unique(shingles[lo : hi - size + 1])
            else:
                whole = np.zeros(min(1, hi - lo), np.uint64)
                for i, x in enumerate(hashes[lo:hi]):
                    whole = mixed(whole, 1000 * (hi - lo) + i) + x
                yield mixed(whole)


@cache
def run_lengths(size: int, percent: int) -> set[int]:
    """Lengths of the rows that a set shares with any similar one, for each size of their union."""
    lengths = {RUN}
    for union in range(size, min(size * 100 // percent, RUN * (size + 1)) + 1):
        apart = union * (100 - percent) // 100
        lengths.add(min(RUN, -(-(union - apart) // (apart + 1))))
    return lengths - {0}


def run_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets with the required similarity share at least one.

    In a union of ``u`` hashes at most ``d = u * (100 - percent) / 100`` belong to one set
    only. They cut the sorted union into ``d + 1`` runs of shared hashes, so the first
    ``RUN * (d + 1)`` hashes hold ``RUN`` shared ones in a row, neighbours in both sets. A key
    is the hash of such a row. Smaller unions may hold shorter rows only, so a set that can be
    part of one has keys of that length too. Passages that occur in many documents hardly ever give equal
    keys, because other shingles of the documents come between theirs.
    """
    apart = len(shingles) * (100 - percent) // percent
    head = shingles[: RUN * (apart + 1)] if apart else shingles[:0]
    lengths = run_lengths(len(shingles), percent)
    keys, made = head, [head] if 1 in lengths else []
    for i in range(1, RUN):
        keys = mixed(keys[: max(0, len(head) - i)], i) + head[i:]
        if i + 1 in lengths:
            made.append(keys)
    return np.concatenate(made)


def shared_keys(ids: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows (set, key) over which the sets ``ids`` hang together as over all their ``keys``.

    Only the smallest set of each key keeps it. Another set of that key gets a key of its own
    instead, which it shares with the smallest one. So a key that very many sets have leaves
    one row for each batch of sets.
    """
    flat = np.concatenate([np.zeros(0, np.uint64), *keys])
    owner = np.repeat(ids, [len(x) for x in keys])
    order = np.argsort(flat)
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.concatenate([np.ones(len(flat[:1]), bool), flat[1:] != flat[:-1]]))
    least = np.minimum.reduceat(owner, starts) if len(starts) else owner
    leader = np.repeat(least, np.diff(np.append(starts, len(flat))))
    apart = owner != leader
    pairs = np.unique(np.stack([owner[apart], leader[apart]]), axis=1)
    own = mixed(pairs[0].view(np.uint64), 11)
    return np.concatenate([least, *pairs]), np.concatenate([flat[starts], own, own]).view(np.int64)


def set_ids(sets: list[np.ndarray]) -> pa.Array:
    """One number for equal sets; null for an empty one."""
    return pa.array([int(mixed(x, 7).sum(dtype=np.uint64).astype(np.int64)) if len(x) else None for x in sets], pa.int64())


class InvertedLists:
    """The inverted lists of some sets: for each shingle the sorted numbers of its sets."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((owner, shingles))
        self.shingles, first, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.first, self.owner = first, owner[order]
        self.places = (np.repeat(np.arange(len(first)), self.lengths) << 32) + self.owner

    def search(self, query: np.ndarray, least: int, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """DivideSkip: yield ``(sets, overlaps)`` for wanted sets on ``least`` lists or more.

        The longest lists are set aside. Merging the short ones leaves the sets that can still
        reach ``least``; these are looked up in the long lists by binary search. ``wanted`` is
        read anew before each batch of look-ups, so that the caller can narrow it.
        """
        lists = np.searchsorted(self.shingles, query)
        lists = lists[self.shingles[np.minimum(lists, len(self.shingles) - 1)] == query]
        if len(lists) < least:
            return
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        aside = min(least - 1, int(least / (0.02 * np.log2(self.lengths[lists[-1]]) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        merged = np.sort(np.concatenate([self.owner[self.first[x] : self.first[x] + self.lengths[x]] for x in short]), kind="stable")
        found, counts = np.unique(merged, return_counts=True)
        keep = counts >= least - aside
        found, counts = found[keep], counts[keep]
        order = np.argsort(-counts, kind="stable")
        found, counts = found[order], counts[order]
        while len(found):
            keep = wanted[found]
            found, counts = found[keep], counts[keep]
            some = found[:64]
            at = (long[:, None] << 32) + some
            hit = self.places[np.minimum(np.searchsorted(self.places, at), len(self.places) - 1)] == at
            overlap = counts[:64] + hit.sum(axis=0)
            yield some[overlap >= least], overlap[overlap >= least]
            found, counts = found[64:], counts[64:]


def links_in_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Links that join the cell's sets into the same components as all its links would.

    Rows with ``asks`` are compared with the rows before them that are ``listed``. Sets whose
    ``part`` is equal, or that were joined here already, need no further comparison: in a
    group of near copies each set is looked up about once, not once for every other one.
    """
    cell = cell.sort_by([("listed", "descending"), ("set_id", "ascending")]).combine_chunks()
    lists = cell["shingles"].combine_chunks()
    sizes, flat = np.diff(np.asarray(lists.offsets)), lists.flatten().to_numpy().view(np.uint64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    listed = int(np.count_nonzero(cell["listed"].to_numpy()))
    index = InvertedLists(flat[: ends[listed]], sizes[:listed])
    _, part = np.unique(cell["part"].to_numpy(), return_inverse=True)
    links = []
    for i in np.flatnonzero(cell["asks"].to_numpy()):
        n, m = sizes[i], sizes[:listed]
        wanted = (100 * m >= percent * n) & (100 * n >= percent * m) & (part[:listed] != part[i])
        wanted[i:] = False
        if not wanted.any():
            continue
        for others, overlap in index.search(flat[ends[i] : ends[i + 1]], -(-percent * n // 100), wanted):
            for j in others[100 * overlap >= percent * (n + sizes[others] - overlap)]:
                if part[j] != part[i]:
                    links.append((i, j))
                    part[part == part[j]] = part[i]
            wanted &= part[:listed] != part[i]
    ids = cell["set_id"].to_numpy()
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def linked_sets(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between sets (``group``, ``set_id``, ``shingles``) that make up all components.

    Groups of up to ``block`` sets are searched in one task. Larger ones are cut into blocks,
    and a set is also looked up in other blocks: first in those that hold the leader of one
    of its run keys, which joins near copies, then in those where it shares a key with a set
    that is still apart from it.
    """
    spark = sets.sparkSession
    sizes = sets.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block")
    sets = write_table(sets.join(sizes, "group").select("*", own), new_output_dir(spark, "jaccard"))
    search = lambda cell: links_in_cell(cell, percent)
    folder = new_output_dir(spark, "jaccard")

    def store(cells: DataFrame, keys: list[str], step: str) -> None:
        cells.groupBy(*keys).applyInArrow(search, "a bigint, b bigint").write.parquet(f"{folder}/step={step}")

    everyone = sets.select("*", F.lit(True).alias("listed"), F.lit(True).alias("asks"), F.col("set_id").alias("part"))
    store(everyone, ["group", "block"], "own")
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return spark.read.parquet(folder).select("a", "b")

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [run_keys(x.values.to_numpy().view(np.uint64), percent).view(np.int64) for x in batch["shingles"]]
            yield pa.RecordBatch.from_arrays(
                [batch["group"], batch["block"], batch["set_id"], pa.array(keys, pa.list_(pa.int64()))],
                ["group", "block", "set_id", "keys"],
            )

    keyed = large.mapInArrow(keys_of, "group bigint, block bigint, set_id bigint, keys array<bigint>")
    keyed = write_table(keyed, new_output_dir(spark, "jaccard"))
    for step in ("leaders", "others"):
        parts = components(spark.read.parquet(folder).select("a", "b")).withColumnsRenamed({"node": "set_id", "component": "part"})
        now = keyed.join(parts, "set_id", "left").select(
            "group", "block", "set_id", F.coalesce("part", "set_id").alias("part"), F.explode("keys").alias("key")
        )
        there = now.groupBy("group", "key")
        if step == "leaders":
            there = there.agg(F.min(F.struct("set_id", "block", "part")).alias("x")).select("group", "key", "x.block", "x.part")
        else:
            there = now.select("group", "key", "block", "part").distinct()
        apart = F.expr("a.group = b.group and a.key = b.key and a.part != b.part and a.block != b.block")
        asks = now.alias("a").join(there.alias("b"), apart).select("a.group", F.col("b.block").alias("to"), "a.set_id", "a.part")
        asks = write_table(asks.distinct(), new_output_dir(spark, "jaccard"))
        shares = asks.groupBy("group", "to").agg(F.ceil(F.count(F.lit(1)) / block).alias("shares"))
        share = F.pmod(F.xxhash64("set_id"), F.col("shares"))
        columns = ["group", "to", "share", "set_id", "shingles", "part", "listed", "asks"]
        asking = asks.join(shares, ["group", "to"]).join(large.select("set_id", "shingles"), "set_id")
        asking = asking.select("*", share.alias("share"), F.lit(False).alias("listed"), F.lit(True).alias("asks"))
        asked = large.withColumnRenamed("block", "to").join(shares, ["group", "to"]).join(parts, "set_id", "left")
        asked = asked.withColumn("share", F.explode(F.expr("sequence(0L, shares - 1)"))).select(
            "*", F.lit(True).alias("listed"), F.lit(False).alias("asks")
        ).withColumn("part", F.coalesce("part", "set_id"))
        store(asking.select(columns).union(asked.select(columns)), ["group", "to", "share"], step)
    return spark.read.parquet(folder).select("a", "b")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80, block: int = 2048) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``: documents joined by similar wording.

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id reachable over
    links. The join is exact, and copies are compared once for all of them.

    A null or empty text has no shingles and no links, and a row without ``doc_id`` no
    component. Repeated rows and ids keep a row each; ``text_hash``, the text's ``xxhash64``,
    tells them apart. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", "text")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(map(len, sets), pa.int64()), set_ids(sets)],
                ["doc_id", "text_hash", "n_shingles", "set_id"],
            )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task give their keys once
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            ids = set_ids(sets)
            new = [i for i, x in enumerate(ids.to_pylist()) if x is not None and x not in seen and not seen.add(x)]
            kept = ids.take(pa.array(new, pa.int64())).to_numpy(zero_copy_only=False).astype(np.int64)
            rows = shared_keys(kept, [run_keys(sets[i], percent) for i in new])
            made = pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["set_id", "key"])
            yield from (made.slice(i, 1 << 16) for i in range(0, len(made), 1 << 16))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            same = np.array([x == y for x, y in zip(set_ids(sets).to_pylist(), batch["set_id"].to_pylist())], bool)
            made = [batch["group"], batch["set_id"], pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(made, ["group", "set_id", "shingles"]).filter(pa.array(same))

    marked = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(mark, "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint")
    marked = write_table(marked, new_output_dir(spark, "jaccard"))
    keys = docs.where("doc_id is not null").mapInArrow(runs, "set_id bigint, key bigint")
    leader = keys.select(F.col("set_id").alias("a"), F.min("set_id").over(Window.partitionBy("key")).alias("b"))
    near = write_table(leader.where("a != b").distinct(), new_output_dir(spark, "jaccard"))
    groups = components(near).withColumnsRenamed({"node": "set_id", "component": "group"})

    named = marked.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.join(named.join(groups, "set_id"), "doc_id")
    sets = texts.mapInArrow(shingled, "group bigint, set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])
    joined = components(linked_sets(sets, percent, block)).withColumnRenamed("node", "set_id")
    smallest = joined.join(named, "set_id").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    known = named.join(joined.join(smallest, "component"), "set_id", "left").select(
        "set_id", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    return marked.join(known, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, tables, "documents"), size=4, percent=85).drop("text_hash")
