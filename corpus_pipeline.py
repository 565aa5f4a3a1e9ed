"""Prepare a corpus for training a language model, from raw documents to token ids.

Each stage takes what the one before it kept, and writes Parquet, so a run that
stops can go on from the last stage that was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.decontaminate import drop_contaminated
from voltlake.llm.exactcopies import create_index, drop_copies
from voltlake.llm.nearcopies import drop_near_copies
from voltlake.llm.pieces import encode, load
from voltlake.llm.quality import drop_bad
from voltlake.session import new_folder, written
from voltlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop low-quality and toxic documents."""
    return drop_bad(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal text."""
    index = f"corpus_digests_{uuid.uuid4().hex}"
    create_index(spark, index, new_folder(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString())
    return drop_copies(docs, index)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs, shingle=3, max_bits=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into the ids of its pieces."""
    found = docs.select("doc_id", "source", encode(spark, F.col("text"), load(), seed=1, dropout=0.1).alias("found"))
    return found.select("doc_id", "source", "found.ids", "found.lossless")


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", keep_uncontaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
