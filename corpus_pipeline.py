"""From raw documents to packed training sequences, in five stages.

Toxic documents and those that repeat themselves go, lines that many sources share are cut to one
occurrence, one document of each group of near duplicates stays, and the rest is packed.  Each
stage reads what the one before it wrote, so a run can be followed, and repeated, stage by stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum.llm import boilerplate, fingerprints, packing, repetition, toxicity
from punctum.llm.tables import free_name, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.3 with a model learnt from the folder's labels."""
    model = toxicity.train_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return toxicity.score(docs, model).where(F.col(score) < 0.3).drop(score)


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of ten words or more that don't repeat themselves."""
    return repetition.keep_unrepetitive(docs, min_length=10)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each line that many sources share left in one of them; ``n_chars`` follows the text."""
    cut = boilerplate.remove_shared_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return fingerprints.keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("line dedup", cut_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
