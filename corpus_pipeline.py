"""From raw documents to training shards.

Each stage is a function of (spark, documents, folder of tables) that works on all
documents the stage before it kept. Every stage's result is written before the next one
starts, so a lost executor or a restart repeats one stage and not the whole chain.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablesmith.llm.contamination import drop_contaminated
from tablesmith.llm.mixing import mix_sources
from tablesmith.llm.near_duplicates import drop_near_duplicates
from tablesmith.llm.repetition import keep_quality
from tablesmith.llm.shards import assign_shards
from tablesmith.sources.tables import new_output_dir, read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, full of symbols or mostly repetition."""
    return keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight, repeating documents of small sources."""
    return mix_sources(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the sharded corpus."""
    docs, out = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = os.path.join(out, f"{k}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
