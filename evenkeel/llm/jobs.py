"""The operators of this package over a folder of tables: ``fn(spark, tables) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import (
    byte_bpe,
    chat,
    inner_product,
    jaccard,
    language,
    lattice,
    merkle,
    mixing,
    repeats,
    token_counts,
    vector_codes,
    vp_trees,
    warc,
)
from evenkeel.operators.joins import materialize
from evenkeel.plans.workspace import run_folder


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix by source weights 1, 2, 3, repeating, takes from every document."""
    return mixing.mixed_sizes(_table(spark, tables, "documents"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations, read the turns back from the formatted text and digest them: one row
    per conversation, to compare formatted data with its source."""
    text = chat.formatted_text(F.col("segments"))
    digested = chat.format_conversations(messages).select(
        "conv_id", "valid", "first_bad_turn", text.alias("formatted"),
        chat.learned_text(F.col("segments")).alias("learned"),
    ).withColumn("turns", chat.read_back(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return digested.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )


def _fold(folds: int) -> Column:
    """The document's fold, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document; a third of them (fold 1 of 3) is held out."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = language.train(documents.where(~held_out))
    guess = language.predict(documents, model, F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score",
        "guess.ambiguous",
    )


def encode_byte_bpe(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again, as digests.

    ``tokenizers`` is the folder of vocabulary files on every machine; the environment variable
    TOKENIZER_DIR when not given."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = _table(spark, tables, "documents").select(
        "doc_id", byte_bpe.recode(F.col("text"), path).alias("coded")
    )
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(
    spark: SparkSession, tables: str, tokenizers: str | None = None, limit: int = 4096
) -> DataFrame:
    """Tokens of every document by a sentencepiece model, and whether they exceed ``limit``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = _table(spark, tables, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    embeddings = _table(spark, tables, "embeddings")
    return vp_trees.nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0)


def highest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty embeddings of highest inner product for every twentieth one, in integers."""
    embeddings = _table(spark, tables, "embeddings")
    return inner_product.top_inner_products(embeddings, F.col("vec_id") % 20 == 0)


def score_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Score every document by a model of the other folds; a seventh of them (fold 2 of 7) is
    held out of training."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = _table(spark, tables, "documents")
    return lattice.score_texts(documents, _fold(7) == 2, path)


def group_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard.similar_groups(_table(spark, tables, "documents"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that an earlier document holds."""
    return repeats.remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def compress_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """A four-byte code for every embedding, its error, and the error of all embeddings with the
    same label."""
    embeddings = _table(spark, tables, "embeddings")
    books = vector_codes.learn_codebooks(embeddings)
    coded = materialize(vector_codes.encode(embeddings, books, keep=["label"]))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).toDF("of", "label_error")
    return coded.join(labels, coded["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"),
    )


def prove_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A manifest of all documents by language, with a digest of every document's proof. For about
    one document in seven the proof is tried on a row whose ``n_chars`` is one too large."""
    documents = _table(spark, tables, "documents")
    covered = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in covered]
    claimed = F.when(_fold(7) == 0, merkle.leaf_digest(altered))
    proved = merkle.prove_rows(documents, covered, "lang", "doc_id", claimed=claimed)
    return proved.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def archive_pages(
    spark: SparkSession, tables: str, path: str | None = None, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write all pages as WARC records in a new folder, or under ``path``, and read them back."""
    path = path or run_folder(spark, "warc")
    warc.write_archive(_table(spark, tables, "pages"), path, date=date)
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
