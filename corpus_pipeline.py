"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables. Its result is stored before the next begins,
so a restart of lost tasks never goes back beyond one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import drop_contaminated
from feedlens.llm.near_duplicates import drop_near_duplicates
from feedlens.llm.packing import join_sequences, pack_documents
from feedlens.llm.quality import keep_good
from feedlens.llm.secrets import redact_secrets
from feedlens.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds bad."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents with passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of token ids to train on, each with the ids of its documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return join_sequences(pack_documents(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
