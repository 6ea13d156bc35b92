"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go, one document of each near-duplicate group stays, passages that still repeat are
cut out, sources are mixed to their target weights, and what is left is packed into sequences of
1024 tokens. Each stage reads all that the one before it kept. Rows are told apart by a key that the
first stage stores with them, so rows without an id and repeated rows are treated like all others.
The name of that column is reserved; columns with any other name pass through unchanged. Mixing
repeats documents, so packing numbers the texts anew, in ``text_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.dart_minhash import keep_one_of_each_class
from ledgerloom.llm.repeated_passages import documents_without_repeats
from ledgerloom.llm.sequence_packing import pack_documents
from ledgerloom.llm.source_mix import mixed_documents
from ledgerloom.llm.toxic_spans import documents_not_toxic
from ledgerloom.session import stage_table

ROW_KEY = "corpus_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    kept = documents_not_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return kept.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_class(docs, ROW_KEY)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return documents_without_repeats(docs, ROW_KEY)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ROW_KEY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("text_id"))
    return pack_documents(numbered, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "text_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the place of every piece in the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
