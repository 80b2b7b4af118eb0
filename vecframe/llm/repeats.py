"""Remove long passages that occur more than once, found with suffix arrays.

A window of ``length`` bytes repeats if the same bytes also start elsewhere. Each window has
an anchor, the 64-byte string in it with the smallest hash, and equal windows have equal
anchors at equal places. So only texts around the same anchor need comparing:

1. Every document is cut into stretches, one per anchor, with the windows it anchors.
2. A stretch that occurs twice repeats as a whole. One whose anchor occurs nowhere else has
   no repeats. Both are settled by counting hashes.
3. What is left, one copy of each distinct stretch around a shared anchor, goes into shards
   by anchor. A shard's suffix array, made by induced sorting, puts equal windows side by
   side, and the common prefixes of neighbours tell which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm.text_arrays import BYTE_VALUES, RollingHash, mixed, text_slices
from vecframe.storage import new_output_dir, read_table, remove_table, write_table

ANCHOR = 64
SHARD_BYTES = 1 << 20


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` keys in a row, the first among equals."""
    n = len(keys) - width + 1
    bits = np.uint64(max(20, len(keys).bit_length()))
    tagged = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(keys)] = tagged
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(text, first, last, anchor, content)`` of each run of windows with one anchor.

    ``first`` and ``last`` are window starts within the text; ``anchor`` and ``content`` are
    hashes of the anchor and of everything the windows cover.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    rolling = RollingHash(BYTE_VALUES[data])
    starts = np.arange(len(data) - ANCHOR + 1)
    anchors = rolling(starts, starts + ANCHOR)
    at = sliding_argmin(anchors, length - ANCHOR + 1)
    sizes = np.diff(offsets)
    left = np.repeat(offsets[1:], sizes)[: len(at)] - np.arange(len(at))  # bytes to the text's end
    fits = left >= length
    change = np.ones(len(at), bool)
    change[1:] = (at[1:] != at[:-1]) | ~fits[:-1]
    first = np.flatnonzero(change & fits)
    ends = np.ones(len(at), bool)
    ends[:-1] = change[1:] | ~fits[1:]
    last = np.flatnonzero(ends & fits)
    text = np.searchsorted(offsets, first, "right") - 1
    content = mixed(rolling(first, last + length) + (at[first] - first).astype(np.uint64), 3)
    base = offsets[text]
    return text, first - base, last - base, anchors[at[first]].view(np.int64), content.view(np.int64)


def induced_order(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the order of the leftmost S suffixes, ``seeds``.

    A suffix comes to its place in the bucket of its first symbol when the one after it is
    read. Buckets are read in turn, each in waves: what a wave adds to its own bucket, which
    takes a run of one symbol, is the next wave. ``stops`` are the ends of the buckets.
    """
    symbols = text.astype(np.uint16)  # numpy sorts these by radix
    starts = np.append(0, stops[:-1])
    order = np.zeros(len(text), np.int64)

    def ahead(wave: np.ndarray, kind: bool) -> tuple[np.ndarray, ...]:
        """The suffixes of a kind that start one before the wave's, by bucket, and their ranks there."""
        found = wave[wave > 0] - 1
        found = found[smaller[found] == kind]
        found = found[np.argsort(symbols[found], kind="stable")]
        counts = np.bincount(symbols[found], minlength=len(stops))
        return found, symbols[found], np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts), counts

    found, to, rank, seeded = ahead(seeds + 1, True)
    order[stops[to] - seeded[to] + rank] = found
    heads, tails = starts.copy(), stops.copy()
    for symbol, done in enumerate(starts):
        while done < heads[symbol]:
            wave, done = order[done : heads[symbol]], heads[symbol]
            found, to, rank, counts = ahead(wave, False)
            order[heads[to] + rank] = found
            heads += counts
        if seeded[symbol]:
            found, to, rank, counts = ahead(order[stops[symbol] - seeded[symbol] : stops[symbol]], False)
            order[heads[to] + rank] = found
            heads += counts
    for symbol in range(len(stops) - 1, 0, -1):
        done = stops[symbol]
        while done > tails[symbol]:
            wave, done = order[tails[symbol] : done], tails[symbol]
            found, to, rank, counts = ahead(wave[::-1], True)
            order[tails[to] - 1 - rank] = found
            tails -= counts
        if heads[symbol] > starts[symbol]:
            found, to, rank, counts = ahead(order[starts[symbol] : heads[symbol]][::-1], True)
            order[tails[to] - 1 - rank] = found
            tails -= counts
    return order


def ordered_names(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """Order of the suffixes of a text of names, of which the last occurs only once.

    Names that still repeat are joined with those ``reach`` places on, and the text of joined
    names is sorted in the same way. It takes at most as many turns as the length has bits.
    """
    order = np.argsort(names)
    new = names[order[1:]] != names[order[:-1]]
    if new.all():
        return order
    ranks = np.zeros(len(names), np.int64)
    ranks[order[1:]] = np.cumsum(new)
    joined = ranks * (len(names) + 1)
    joined[:-reach] += ranks[reach:] + 1
    return ordered_names(joined, 2 * reach)


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Order of the suffixes of ``text``, whose last symbol is 0 and occurs only there.

    Suffixes are classified as smaller (S) or larger (L) than the next one. The substrings
    between leftmost S suffixes are sorted by induction and named; if names repeat, the text
    of names is sorted first, recursively. The sorted leftmost S suffixes then induce the
    order of all others in linear time.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    turns = np.flatnonzero(text[1:] != text[:-1])  # an equal run is of its last symbol's kind
    rising = np.append(text[turns + 1] > text[turns], True)
    smaller = np.repeat(rising, np.diff(np.concatenate([[-1], turns, [n - 1]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    stops = np.cumsum(np.bincount(text, minlength=symbols))

    number = np.full(n, -1)
    number[leftmost] = np.arange(len(leftmost))
    seeds = number[induced_order(text, smaller, leftmost, stops)]
    seeds = seeds[seeds >= 0]
    ends = np.append(leftmost[1:], n - 1) + 1
    pieces = RollingHash(mixed(text.astype(np.uint64)))(leftmost, ends) + (ends - leftmost).astype(np.uint64)
    names = np.zeros(len(leftmost), np.int64)
    names[seeds[1:]] = np.cumsum(pieces[seeds[1:]] != pieces[seeds[:-1]])
    return induced_order(text, smaller, leftmost[ordered_names(names)], stops)


def common_prefixes(data: np.ndarray, previous: np.ndarray, places: np.ndarray, most: int) -> np.ndarray:
    """What the suffixes at ``places``, in text order, share with those at ``previous``.

    Lengths are cut at ``most``. Each is found by halving steps with rolling hashes.
    """
    rolling, shared = RollingHash(BYTE_VALUES[data]), np.zeros(len(places), np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        a, b = places + shared, previous + shared
        ok = np.flatnonzero((np.maximum(a, b) + step <= len(data)) & (shared + step <= most))
        same = rolling(a[ok], a[ok] + step) == rolling(b[ok], b[ok] + step)
        shared[ok[same]] += step
        step //= 2
    return shared


def repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Runs of repeated windows (``row``, ``first``, ``last``) in a shard's stretches."""
    texts = [np.frombuffer(x, np.uint8) for x in shard["bytes"].to_pylist()]
    ends = np.cumsum([len(x) + 1 for x in texts])
    symbols = np.zeros(ends[-1] + 1, np.int64)  # 1 parts the stretches, 0 ends the shard
    left = np.zeros(ends[-1] + 1, np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(x) + 1 for x in texts])
    for x, end in zip(texts, ends):
        symbols[end - 1 - len(x) : end - 1] = x.astype(np.int64) + 2
        symbols[end - 1] = 1
        left[end - 1 - len(x) : end - 1] = np.arange(len(x), 0, -1)
    order = suffix_array(symbols, 258)
    data = np.concatenate([np.append(x, np.uint8(0)) for x in [*texts, np.zeros(0, np.uint8)]])
    windows = left >= length  # equal ones stand side by side, with no shorter suffix between
    previous = np.full(len(order), -1)
    previous[order[1:]] = order[:-1]
    pair = np.flatnonzero(windows & windows[previous])
    pair = pair[common_prefixes(data, previous[pair], pair, length) >= length]
    repeated = np.zeros(len(order) + 1, bool)
    repeated[pair] = repeated[previous[pair]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated])))
    first, last = edges[::2], edges[1::2] - 1
    who = owner[first]
    base = ends[who] - 1 - np.array([len(x) for x in texts])[who] - shard["first"].to_numpy()[who]
    return pa.table({"row": shard["row"].to_numpy()[who], "first": first - base, "last": last - base})


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``row``, ``first``, ``last``: window starts in each text whose bytes occur again."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for row, data, offsets in text_slices(batch["text"]):
                text, *found = stretches(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[row + text], *found)], ["row", "first", "last", "anchor", "content"]
                )

    # Counted with partial sums, so that no task reads all places of a frequent anchor.
    folder = new_output_dir(spark, "repeats")
    parts = docs.mapInArrow(cut, "row bigint, first bigint, last bigint, anchor bigint, content bigint")
    parts = write_table(parts, f"{folder}/all")
    # Stored, since Spark splits a frequent anchor's rows only in a join of plain tables.
    again = write_table(parts.groupBy("anchor").count().where("count > 1").select("anchor"), f"{folder}/again")
    parts = write_table(parts.join(again, "anchor"), f"{folder}/shared")
    remove_table(spark, f"{folder}/all")
    place = F.min(F.struct("row", "first", "last")).alias("place")
    kinds = write_table(parts.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), place), f"{folder}/kinds")
    copied = kinds.where("copies > 1").select("anchor", "content")
    whole = parts.join(copied, ["anchor", "content"]).select("row", "first", "last")

    several = write_table(kinds.groupBy("anchor").count().where("count > 1").select("anchor"), f"{folder}/several")
    unclear = kinds.join(several, "anchor").select("anchor", "place.*")
    size = unclear.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    spots = unclear.groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("spots"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, spots in zip(batch["row"].to_pylist(), batch["text"], batch["spots"].to_pylist()):
                data = text.as_py().encode()
                found = [(row, x["first"], x["anchor"], data[x["first"] : x["last"] + length]) for x in spots]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["row", "first", "anchor", "bytes"])

    texts = docs.dropDuplicates(["row"]).join(spots, "row")
    shards = texts.mapInArrow(extract, "row bigint, first bigint, anchor bigint, bytes binary").groupBy(
        F.pmod("anchor", F.lit(size // SHARD_BYTES + 1)).alias("shard")
    )
    partly = shards.applyInArrow(lambda shard: repeats_in_shard(shard, length), "row bigint, first bigint, last bigint")
    return whole.union(partly)


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Take every passage of ``length`` bytes or more that occurs again out of all documents.

    Adds, in place of any columns with these names, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs) to the input's columns. All copies of a passage go, wherever they are; passages are
    judged on the texts as given and never cross documents. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents.select(F.struct("*").alias("given"), text.alias("text"))
    docs = docs.withColumn("row", F.xxhash64("given.doc_id", "text"))
    found = repeated_windows(docs.select("row", "text"), length)
    runs = found.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def clean(texts: pa.Array, runs: pa.Array) -> Iterator[tuple[bytes, int, int, int]]:
        for text, some in zip(texts, runs.to_pylist()):
            data = text.as_py().encode()
            marks = np.zeros(len(data) + 1, np.int64)
            for run in some or []:
                marks[run["first"]] += 1
                marks[run["last"] + length] -= 1
            gone = np.cumsum(marks)[:-1] > 0
            spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if spans else data
            yield kept, len(data), len(data) - len(kept), spans

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(x) for x in zip(*clean(batch["text"], batch["runs"]))] if len(batch) else []
            if made:
                yield pa.RecordBatch.from_arrays([batch["given"], *made], ["given", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.join(runs, "row", "left").select("given", "text", "runs")
    given = joined.schema["given"].dataType.simpleString()
    out = joined.mapInArrow(cleaned, f"given {given}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    made = ["kept", "n_bytes", "n_removed", "n_spans"]
    return out.select(*[F.col("given")[c].alias(c) for c in documents.columns if c not in made], *made)


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, what is left without passages of 200 bytes that occur more than once."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
