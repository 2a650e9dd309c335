"""Ready-made runs of the operators over the tables of a folder.

Each job takes the session and the folder that holds ``documents.parquet`` or the other
tables, applies one operator to the whole table and returns a row per document, piece or
vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum.config import new_work_dir
from punctum.llm import (
    attention, boilerplate, bpe, divergence, fingerprints, neighbours, packing, repetition, shards, token_files, toxicity,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def judge_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document, and whether the quality rules keep it.

    A document fails at once with fewer than 10 words or over a fifth of them repeated; the
    rest is judged by its longest repeated substring.
    """
    measured = repetition.measure_repetition(documents(spark, folder).select("doc_id", "text"))
    m = F.col("repetition")
    failed = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
    return measured.select("doc_id", *(m[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")),
        failed.alias("base_failed"), (~failed & (m.longest_repeat <= 50)).alias("kept"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return fingerprints.near_duplicate_groups(documents(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_digests(documents(spark, folder).select("doc_id", "text"), vocabulary)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of training sequences of at most 2048 tokens."""
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_documents(documents(spark, folder), tokenizer)


def remove_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return boilerplate.remove_shared_lines(documents(spark, folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size; equal texts are neighbours."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"))
    placed = shards.shard_by_size(sized, 24, "size", "same_text")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    return neighbours.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learnt without the labels of a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_from_labels(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score(docs, model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, by a model learnt without a tenth of them."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("training"))
    return attention.score_documents(docs, vocabulary, "training").drop("training")


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary files; every document's place and checksum, read back from them."""
    docs = documents(spark, folder).select("doc_id", "text")
    target = new_work_dir(spark, "token-files")
    tokenizer = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_token_files(docs, tokenizer, target, end_id=2)
    return token_files.read_token_files(docs.select("doc_id"), target, checksums=True)


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that mark each out."""
    return divergence.source_divergence(documents(spark, folder))
