"""Training-corpus pipeline: from raw documents to balanced, sharded training text.

Each stage takes the documents that the one before it kept and the folder of the
tables, which holds the labels and the benchmark.  Stages are written as Parquet
and read again, so a stop costs the stage it happens in, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import contamination, mixing, quality, sharding, simhash
from strata.llm.texts import read_table
from strata.session import staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality.train_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.distinct_documents(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return contamination.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard; shards have near-equal bytes."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
