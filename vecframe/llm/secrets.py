"""Find credentials in texts, with a random forest that removes false alarms.

Candidates are whatever follows a word such as ``password`` and ``=`` or ``:``, up to white
space or the closing quote; passwords in addresses; keys with a known prefix; words of 8 or
more characters that mix letters, digits and other signs; and any other run of 12 or more
letters and digits, if a digit is among the first 100. A forest judges them by their length,
their changes between kinds of characters, how much of them ordinary words cover, the path of
the document and the words beside them. It is trained on reviewed findings and then written
out as a Spark expression, so that scanning stays in the scan of the documents: no shuffle,
no Python. Ordinary words are those most frequent in the corpus and around the findings.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.storage import read_table

LABEL = r"(?i:pass(?:word|wd|wort|phrase)?|mot de passe|contraseña|pwd|secret|token|api.?key|access.?key|private.?key|credentials?|auth|bearer)"
GIVEN = r"[\"']?\s{0,3}[=:]\s{0,3}"
PREFIXED = r"(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|glpat-[\w-]{20}|xox[abprs]-[\w-]{10,}|[rs]k_live_\w{16,}|AIza[\w-]{35})(?![\w-])"
BEHIND_LABEL = "|".join([
    rf"(?<={LABEL}{GIVEN}\")[^\s\"]+",
    rf"(?<={LABEL}{GIVEN}')[^\s']+",
    rf"(?<={LABEL}{GIVEN})[^\s\"'=:]\S*(?<![.,;)}}\]])",
])
# A name that ends in a label is left to stand before its value.
RUN = rf"(?=[A-Za-z/+_-]{{0,99}}[0-9])[A-Za-z0-9/+_-]{{12,}}+(?:(?<!{LABEL})|(?!{GIVEN}))"
IN_ADDRESS = r"(?<=://[^\s/:@]{1,99}:)[^\s@]++(?=@)"
# Letters and digits with a sign among them or at the end, as in passwords written in prose.
MIXED = r"(?<=\s)(?=[^\s0-9]{0,99}[0-9])(?=[^\s\p{L}]{0,99}\p{L})(?=[\p{L}0-9]{0,99}[^\p{L}0-9\s.,;:)}\]/@'\"])[^\s\"'/:=()@]{8,}(?=\s|[.,;]\s|\z)(?<![.,;])"
CANDIDATE = rf"(?<![A-Za-z0-9/+_-])(?=\S)(?:(?<=[=:]\s{{0,3}}[\"']?)(?:{BEHIND_LABEL}|{IN_ADDRESS})|{PREFIXED}|{RUN}|{MIXED})"
BESIDE = 40
MASK = "[secret]"

# Words that make a long identifier readable, or stand where a value would; the corpus adds its own.
ORDINARY = (
    "account address article asset backup build cache chapter class client code common config content data date "
    "default demo document draft dummy error event example feature field figure file final frame group header "
    "image index info item label layer level library list local main manual message method model module name "
    "network note number object order output package page part placeholder print product profile project public "
    "record release report request resource response result sample schema section server service session "
    "source stage state status string style summary system table target template test text theme thread title "
    "type update user value version video view volume week window "
    "changed empty enter false forgot here invalid missing must never none null optional required reset should string true unknown your"
).split()
CREDENTIAL = rf"{LABEL}\W{{0,6}}$"
IDENTIFIER = r"(?i)(commit|sha(1|256)?|md5|hash|digest|checksum|etag|uuid|isbn|order|invoice|card|id|revision|build|version)\W{0,6}$"
REFERENCE = r"(?i)^([$%]?[{(<\[]|%s|[$][a-z_]+$|https?:|[a-z_]+([.][a-z_]+)*[(\[]|[a-z_]+([.][a-z_]+)+$|[*x.]+$)"
TEST_PATH = r"(?i)(^|[/_.-])(tests?|fixtures?|mocks?)([/_.-]|$)"
EXAMPLE_PATH = r"(?i)(^|[/_.-])(docs?|examples?|samples?)([/_.-]|$)"


def findings(text: Column) -> Column:
    """Array of ``(value, before, after)``: every candidate with the text on both sides."""
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    between = F.when(text.rlike(CANDIDATE), F.split(text, CANDIDATE, -1))
    beside = F.arrays_zip(values.alias("value"), between.alias("before"), F.slice(between, 2, F.length(text) + 1).alias("after"))
    return F.transform(
        F.filter(beside, lambda x: x["value"].isNotNull()),  # there is one text more between them than values
        lambda x: F.struct(
            x["value"].alias("value"), F.right(x["before"], F.lit(BESIDE)).alias("before"), F.left(x["after"], F.lit(BESIDE)).alias("after")
        ),
    )


def ordinary_words(texts: DataFrame, most: int = 500) -> list[str]:
    """The ``most`` frequent words of 3 letters or more in the column ``text``, in lower case."""
    words = texts.select(F.explode(F.regexp_extract_all(F.col("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(most).collect()]


def features(value: Column, before: Column, after: Column, path: Column, words: list[str]) -> Column:
    """What the forest knows of a finding, as an array of numbers."""
    n = F.length(value)
    kinds = [r"\p{Ll}+", r"\p{Lu}+", "[0-9]+", r"[^\p{L}0-9]+"]
    runs = [F.regexp_count(value, F.lit(kind)) for kind in kinds]
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / n
    flag = lambda where, pattern: F.coalesce(where.rlike(pattern), F.lit(False)).cast("double")
    ordinary = "|".join(sorted({*ORDINARY, *words}, key=len, reverse=True))
    return F.array(
        n.cast("double"),
        (reduce(Column.__add__, runs) - 1) / n,
        1 - share("[0-9]"),
        1 - share(r"\p{Lu}"),
        1 - share(r"[^\p{L}0-9]"),
        1 - share(f"(?iu)(?:{ordinary})"),
        flag(value, f"(?iu)^(?:{ordinary})$"),
        flag(value, "^[0-9]+$"),
        flag(value, "^[0-9a-f]+$"),
        flag(value, "^[0-9a-f]{8}-[0-9a-f-]{27}$"),
        flag(value, f"^{PREFIXED}"),
        flag(value, r"^\p{L}?\p{Ll}+$"),
        flag(value, REFERENCE),
        flag(before, r"(?i)(pass(word|wd|wort|phrase)?|mot de passe|contraseña|pwd)\W{0,6}$"),
        flag(before, CREDENTIAL),
        flag(before, IDENTIFIER),
        flag(before, r"[=:]\s*[\"']?$"),
        flag(before, r"://[^\s/]*:$"),
        flag(before, r"(?i)\b(the|an?|this|that|le|la|el|un|une|der|die|das)\s+\p{L}+\W{1,3}$"),
        flag(before, r"[/.&?#,]$"),
        flag(after, r"^[/.&?#][A-Za-z0-9]"),
        flag(after, "^@"),
        flag(after, r"^ \p{Ll}"),
        flag(path, TEST_PATH),
        flag(path, EXAMPLE_PATH),
    )


class Judge(NamedTuple):
    """A forest, or None without anything to learn from, and the ordinary words it knows."""

    forest: RandomForestClassificationModel | None
    words: list[str]


def train(findings: DataFrame, words: list[str], trees: int = 15, depth: int = 7) -> Judge:
    """A forest from ``findings`` with ``value``, ``before``, ``after``, ``path`` and
    ``is_credential``; those without a ruling are left out."""
    ruled = findings.where("is_credential IS NOT NULL AND value != ''")
    known = features(*map(F.col, ("value", "before", "after", "path")), words)
    rows = ruled.select(array_to_vector(known).alias("features"), F.col("is_credential").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return Judge(None, words)
    return Judge(RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=11).fit(rows), words)


def trained_on(spark: SparkSession, tables: str, documents: DataFrame) -> Judge:
    """A judge from the reviewed table ``secret_findings`` and the words of the documents."""
    findings = read_table(spark, tables, "secret_findings")
    beside = findings.select(F.concat_ws(" ", "before", "value", "after").alias("text"))
    return train(findings, sorted({*ordinary_words(documents), *ordinary_words(beside, 60)}))


def forest_expression(forest: RandomForestClassificationModel, known: Column) -> Column:
    """The forest's probability of a credential, as an expression over a feature array."""

    def grown(node) -> Column:
        if node.subtreeDepth() == 0:
            stats = list(node.impurityStats().stats())
            return F.lit(stats[1] / sum(stats))
        split = node.split()
        smaller = F.get(known, F.lit(split.featureIndex())) <= split.threshold()
        return F.when(smaller, grown(node.leftChild())).otherwise(grown(node.rightChild()))

    trees = [grown(tree._call_java("rootNode")) for tree in forest.trees]
    return reduce(Column.__add__, trees) / len(trees)


def probability(judge: Judge, known: Column, value: Column) -> Column:
    """Of a candidate being a credential. Without a forest only keys with a known prefix are."""
    if judge.forest is None:
        return value.rlike(f"^{PREFIXED}").cast("double")
    return forest_expression(judge.forest, known)


def scanned(documents: DataFrame, judge: Judge, path: str = "source") -> DataFrame:
    """Add ``found``: an array of ``(value, before, probability)`` for every candidate in ``text``.

    It takes the place of a column with this name. A null text has none. ``path`` names the
    column that tells where a document is from.
    """
    known = F.transform(
        findings(F.col("text")),
        lambda x: F.struct(
            x["value"].alias("value"), x["before"].alias("before"),
            features(x["value"], x["before"], x["after"], F.col(path), judge.words).alias("features"),
        ),
    )
    judged = F.transform(
        known,
        lambda x: F.struct(
            x["value"].alias("value"), x["before"].alias("before"), probability(judge, x["features"], x["value"]).alias("probability")
        ),
    )
    return documents.withColumn("found", F.coalesce(judged, F.array().cast("array<struct<value:string,before:string,probability:double>>")))


def masked(documents: DataFrame, judge: Judge, least: float = 0.5) -> DataFrame:
    """The documents with every credential in ``text`` replaced by ``[secret]``.

    Long ones are replaced wherever they occur, those of less than 12 characters only behind
    the text that gave them away, since they can be part of other words.
    """
    short = lambda x: F.length(x["value"]) < 12
    secret = F.filter("found", lambda x: x["probability"] >= least)
    behind = lambda text, x: F.replace(text, F.concat(x["before"], x["value"]), F.concat(x["before"], F.lit(MASK)))
    text = F.aggregate(F.filter(secret, short), F.col("text"), behind)
    text = F.aggregate(F.filter(secret, lambda x: ~short(x)), text, lambda text, x: F.replace(text, x["value"], F.lit(MASK)))
    rows = scanned(documents.withColumn("given", F.struct("*")), judge)
    return rows.select(*[text.alias("text") if c == "text" else F.col("given")[c].alias(c) for c in documents.columns])


def secret_findings(spark: SparkSession, tables: str, least: float = 0.5) -> DataFrame:
    """Every candidate in all documents, with its probability of being a credential.

    Values are shown as their first four characters and a hash, so that the report itself
    gives no credential away.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    rows = scanned(docs, trained_on(spark, tables, docs)).select("doc_id", F.posexplode("found").alias("nth", "x"))
    return rows.select(
        "doc_id", "nth",
        F.left("x.value", F.lit(4)).alias("starts_with"),
        F.length("x.value").alias("n_chars"),
        F.sha2("x.value", 256).alias("value_sha256"),
        "x.probability",
        (F.col("x.probability") >= least).alias("is_secret"),
    )
