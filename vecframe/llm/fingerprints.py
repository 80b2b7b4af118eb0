"""Document fingerprints: SimHash, and a search for all fingerprints within a radius.

Every term of a text (a word together with the word after it) is hashed to 128 bits. Each
bit of the hash votes for or against the same bit of the fingerprint, with the term's
length as its weight, since long terms are rare and say more about a text than short ones.
Texts that share much of their weight agree in most bits; unrelated ones in about half.

Everything here is DataFrame functions. Votes are counted in one aggregation: two bits
share a 64-bit sum, 32 binary digits apart, so 128 bits need 64 sums.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecframe.storage import new_output_dir, read_table, write_table

BITS = 128
# Different texts that share 80 % of their five-word shingles lay 11 bits apart in the median, and
# none of 293 measured pairs more than 19.
RADIUS = 21
EDGES = (0, 21, 42, 64)  # the blocks of each half
DOCS_PER_RANGE = 1024
MOST_RANGES = 1 << 16
TWO_LANES = (1 << 32) + 1


def term_hashes(words: Column) -> Column:
    """Array of ``(a, b, weight)``: both hash halves and the weight of every word pair."""

    def term(word: Column, i: Column) -> Column:
        follower = F.coalesce(F.get(words, i + 1), F.lit(""))
        return F.struct(
            F.xxhash64(word, follower).alias("a"),
            F.xxhash64(follower, F.lit(1), word).alias("b"),
            (F.length(word) + F.length(follower)).cast("long").alias("weight"),
        )

    return F.transform(words, term)


def simhash(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys``, ``a`` and ``b``: the two halves of each text's fingerprint.

    ``keys`` must identify a row. Letter case and the kind of white space do not matter.
    A null text counts as empty; a text without words has a fingerprint of zeros.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+", " ")), " ")
    terms = texts.select(*keys, words.alias("words")).select(*keys, F.inline_outer(term_hashes(F.col("words"))))
    sums = [
        F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(TWO_LANES)) * F.col("weight")).alias(f"{half}{bit}")
        for half in "ab"
        for bit in range(32)
    ]
    votes = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def half(name: str) -> Column:
        low = [F.col(f"{name}{bit}").bitwiseAND(F.lit((1 << 32) - 1)) for bit in range(32)]
        high = [F.shiftrightunsigned(f"{name}{bit}", 32) for bit in range(32)]
        bits = [F.shiftleft((2 * ones > F.col("total")).cast("long"), i) for i, ones in enumerate(low + high)]
        return reduce(Column.bitwiseOR, bits).alias(name)

    return votes.select(*keys, half("a"), half("b"))


def distance(a1: Column, b1: Column, a2: Column, b2: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    return F.bit_count(a1.bitwiseXOR(a2)) + F.bit_count(b1.bitwiseXOR(b2))


def as_hex(a: Column, b: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def block(table: int, a: Column, b: Column) -> Column:
    """The bits of a fingerprint that a block table is ordered by."""
    start, stop = EDGES[table % 3 : table % 3 + 2]
    return F.shiftrightunsigned(a if table < 3 else b, start).bitwiseAND(F.lit((1 << stop - start) - 1))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every pair of a query's fingerprint and an indexed one within ``radius`` bits.

    Both inputs have columns ``a`` and ``b``; repeats count once, so a group of copies costs
    one entry. Returns ``query_a``, ``query_b``, ``a``, ``b``, ``distance``.

    Each of six permuted block tables holds every fingerprint under another block of its
    bits. The ``radius + 1`` bits that would be too many are dealt out over the blocks, so
    fingerprints within the radius differ in fewer than its share in one block at least. A
    query asks each table for its own block with up to that many bits exchanged.
    """
    spark = queries.sparkSession
    tables = 2 * (len(EDGES) - 1)
    most = [(radius + tables - i) // tables - 1 for i in range(tables)]
    widths = [stop - start for start, stop in zip(EDGES, EDGES[1:])] * 2
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("table"), F.lit(most[i]).alias("most"), F.lit(1 << widths[i]).alias("end")) for i in range(tables)]))
    exchanged = spark.range(1 << max(widths)).where(F.bit_count("id") <= max(most)).select("id", each)
    exchanged = exchanged.where("bit_count(id) <= most AND id < end").select("table", F.col("id").alias("bits"))

    blocks = F.array(*[block(i, F.col("a"), F.col("b")) for i in range(tables)])
    index = fingerprints.select("a", "b").distinct().select("a", "b", F.posexplode(blocks).alias("table", "block"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # few rows here become many
    asked = queries.select("a", "b").distinct().repartition(tasks).crossJoin(F.broadcast(exchanged))
    asked = asked.select(
        F.col("a").alias("query_a"), F.col("b").alias("query_b"), "table", F.get(blocks, F.col("table")).bitwiseXOR(F.col("bits")).alias("block")
    )
    a, b = (F.col(f"query_{half}").bitwiseXOR(F.col(half)) for half in "ab")
    first = F.coalesce(*[F.when(F.bit_count(block(i, a, b)) <= most[i], F.lit(i)) for i in range(tables)])
    apart = distance(F.col("query_a"), F.col("query_b"), F.col("a"), F.col("b"))
    same = (asked["table"] == index["table"]) & (asked["block"] == index["block"])
    met = asked.join(index, same & (apart <= radius) & (first == asked["table"]))
    return met.select("query_a", "query_b", "a", "b", apart.alias("distance"))


def in_ranges(docs: DataFrame) -> DataFrame:
    """Spread documents over ranges of ``doc_id``, each with the first document after it.

    Adds ``range`` and ``rank``: 0 for a document in its own range, 1 for the copy of the
    following range's first document (the first of all follows the last), 2 for a document
    without ``doc_id``, which has no neighbours. Range limits are ids that occur, found with
    one pass over the ids, so no task ever sorts more than a range.
    """
    n = docs.count()
    ranges = min(MOST_RANGES, n // DOCS_PER_RANGE + 1)
    marks = [i / ranges for i in range(ranges)]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", marks, max(10_000, 4 * ranges))).first()
    starts = sorted({x for x in [found[0], *(found[1] or [])] if x is not None}) or [0]
    limits = F.from_json(F.lit(json.dumps(starts)), "array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))])

    def further(at: Column, step: Column) -> Column:
        return F.when(F.get(limits, at + step) <= F.col("doc_id"), at + step).otherwise(at)

    own = F.aggregate(steps, F.lit(0), further)
    homes = docs.withColumn("own", own)
    first = F.get(limits, F.col("own")) == F.col("doc_id")
    before = F.pmod(F.col("own") - 1, F.lit(len(starts)))
    spread = F.pmod(F.xxhash64("text"), F.lit(len(starts))).cast("int")
    place = lambda where, rank: F.struct(where.alias("range"), F.lit(rank).alias("rank"))
    places = (
        F.when(F.col("doc_id").isNull(), F.array(place(spread, 2)))
        .when(first, F.array(place(F.col("own"), 0), place(before, 1)))
        .otherwise(F.array(place(F.col("own"), 0)))
    )
    return homes.select("doc_id", "text", F.inline(places))


def fingerprints_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half exchanged.

    The edited text keeps the first half and continues with as many characters from the
    start of the next document by ``doc_id``. Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``a``, ``b``, ``edited_a``, ``edited_b``, and ``next_a``, ``next_b``
    of the next document.

    Null texts count as empty. Repeated ids are ordered by text, and each row is kept. A row
    without id has no next document: its edited text is its first half, ``next_*`` are null.
    Other columns of the input are ignored.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("range").orderBy("rank", "doc_id", "text")
    alone = F.col("rank") == 2
    half = F.floor(F.length("text") / 2).cast("int")
    following = F.when(alone, "").otherwise(F.coalesce(F.lead("text").over(order), F.lit("")))
    rows = in_ranges(docs).select(
        "range", "rank", "doc_id", "text", F.row_number().over(order).alias("place"), following.alias("following")
    )
    edited = F.concat(F.left("text", F.length("text") - half), F.left("following", half))
    keys = ["range", "place", "rank", "doc_id", "n_chars", "edited_sha256", "version"]
    versions = rows.withColumn("edited", edited).select(
        "range", "place", "rank", "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    pick = lambda half, version: F.max(F.when(F.col("version") == version, F.col(half)))
    both = simhash(versions, "text", keys).groupBy(*keys[:-1]).agg(
        pick("a", 0).alias("a"), pick("b", 0).alias("b"), pick("a", 1).alias("edited_a"), pick("b", 1).alias("edited_b")
    )
    by_place = Window.partitionBy("range").orderBy("place")
    nexts = [F.when(~alone, F.lead(half).over(by_place)).alias(f"next_{half}") for half in "ab"]
    return both.select("*", *nexts).where("rank != 1").drop("range", "place", "rank")


def document_fingerprints(spark: SparkSession, tables: str, radius: int = RADIUS, every: int = 50) -> DataFrame:
    """Fingerprints of all documents, how far an edit moves them, and their near copies.

    ``near_edited`` and ``near_next`` are the shares of equal bits between a document's
    fingerprint and those of its edited text and of the next document. For every document
    whose id is divisible by ``every``, ``n_within`` counts the other documents with a
    fingerprint within ``radius`` bits; it is null for the rest.
    """
    made = fingerprints_with_edits(read_table(spark, tables, "documents"))
    rows = write_table(made, new_output_dir(spark, "fingerprints"))
    copies = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    asked = rows.where(F.col("doc_id") % every == 0)
    near = within_radius(asked, copies, radius).join(copies, ["a", "b"])
    near = near.groupBy(F.col("query_a").alias("a"), F.col("query_b").alias("b")).agg((F.sum("n") - 1).alias("within"))
    share = lambda a, b: 1 - distance(F.col("a"), F.col("b"), F.col(a), F.col(b)) / BITS
    return rows.join(near, ["a", "b"], "left").select(
        "doc_id", "n_chars", "edited_sha256",
        as_hex(F.col("a"), F.col("b")).alias("fingerprint"),
        as_hex(F.col("edited_a"), F.col("edited_b")).alias("edited_fingerprint"),
        share("edited_a", "edited_b").alias("near_edited"),
        share("next_a", "next_b").alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("within")).alias("n_within"),
    )
