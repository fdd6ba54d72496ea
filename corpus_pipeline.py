"""From raw documents to shards of a training mixture, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps. :func:`run` writes every stage's result to the cluster's shared folder
and reads it back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.llm.contamination import drop_contaminated
from clientele.llm.mixing import mix_documents
from clientele.llm.near_duplicates import drop_near_duplicates
from clientele.llm.quality import drop_low_quality
from clientele.llm.sharding import shard_documents
from clientele.llm.tables import corpus_table
from clientele.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the latest quality policy."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the shard each belongs to."""
    return shard_documents(docs, scratch_path(spark, "slot-map"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
