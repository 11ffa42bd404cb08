"""From raw documents to training shards, in five stages.

Each stage works on all documents that the one before it kept. Its result is
written to the cluster's shared folder and read again, so a lost executor
costs no earlier stage, and a stage's output can be looked at by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsmith.llm.decontamination import drop_contaminated
from eventsmith.llm.mixing import mix
from eventsmith.llm.near_duplicates import drop_near_duplicates
from eventsmith.llm.quality import keep_good_documents
from eventsmith.llm.sharding import shuffle_into_shards
from eventsmith.tables import load, new_output_path

SHARDS = 8


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that rare sources, languages and topics get more weight."""
    return mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in random order into shards of equal size, adding ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixture", mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns the sharded documents."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_output_path(spark, "corpus_pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
