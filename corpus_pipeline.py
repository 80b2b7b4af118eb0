"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them in the same
columns; the last one returns the packed pieces. Results are written as Parquet between
stages, so a lost executor or a restart never goes back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm import jaccard, language, packing, repeats, secrets
from vecframe.storage import new_output_dir, read_table, write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with another text, and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language; name the language of those that lack it.

    Without labelled texts to learn languages from, only texts that have no letter go.
    """
    trained = language.train(docs)
    if trained is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language.predicted(docs.select(COLUMNS), trained)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = jaccard.similar_documents(docs)
    others = groups.where("doc_id != component_id").select("doc_id", "text_hash").distinct()
    rows = docs.withColumn("text_hash", F.xxhash64("text"))  # an id can occur with several texts
    return rows.join(others, ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that several documents share, with any character cut in two."""
    kept = repeats.without_repeats(docs.select(COLUMNS))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    return with_text(kept, F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; the reviewed findings in ``sf_dir`` tell what they are."""
    return with_text(secrets.masked(docs, secrets.trained_on(spark, sf_dir, docs)), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_readable),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", drop_repeats),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_output_dir(spark, "pipeline", name))
    return docs
