"""Turn a table of documents into token ids for training, stage by stage.

Every stage takes ``(spark, docs, tables)`` and returns the documents it keeps, with the columns
of ``docs``; the last one returns their token ids. :func:`run` chains them over
``documents.parquet`` in a folder of tables, with each stage's result written before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import byte_bpe, jaccard, language, mixing, repeats
from evenkeel.llm.idfilter import without
from evenkeel.operators.joins import materialize

#: Bytes of texts that go to a Python worker at a time.
BATCH = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """From now on, let the session send rows to Python workers by their size: as many texts as
    usual can be more than an executor has room for. A limit that is set already stays."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents with a clear language, by a model of the labelled ones. Texts without a
    letter and ambiguous ones go."""
    small_batches(spark)
    guess = language.predict(docs, language.train(docs), F.col("text"))
    clear = (F.col("guess.lang") != language.UNDETERMINED) & ~F.col("guess.ambiguous")
    guessed = docs.select(F.struct("*").alias("row"), guess.alias("guess"))
    return guessed.where(clear).select("row.*")


def one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of every group that shares 80% of its five-word shingles."""
    small_batches(spark)
    groups = jaccard.similar_groups(docs, words=5, percent=80)
    return without(docs, materialize(groups.where("doc_id <> component_id").select("doc_id")))


#: How the stage below writes times that it carries along: whole, to the microsecond.
_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; every document stays.
    Characters that a cut has split go as well. ``n_chars`` is counted anew where there is one."""
    small_batches(spark)
    whole = F.col("kept").cast("string")
    mended = F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    carry = F.to_json(F.struct(*others), _TIMES) if others else F.lit("{}")
    cut = repeats.remove_repeats(docs, carry=carry)
    texts = cut.select(
        "doc_id",
        F.when(F.col("n_removed") > 0, mended).otherwise(whole).alias("text"),
        F.from_json("carried", docs.select(*others).schema, _TIMES).alias("others"),
    ).select("doc_id", "text", *[F.col("others")[c].alias(c) for c in others])
    if "n_chars" in others:
        texts = texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return texts.select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take every source in proportion to its weight: documents are dropped or repeated."""
    return mixing.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document."""
    small_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = docs.withColumn("ids", byte_bpe.encode_ids(F.col("text"), path))
    return encoded.select(
        "doc_id", "source", "lang", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_similar),
    ("repeated passages", without_repeats),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
