"""Prepare the ``documents`` table for training: filter, de-duplicate, decontaminate, mix, tokenise.

Each stage is a function of (spark, docs, base_dir) that works on all rows its predecessor
kept.  ``run`` writes every stage's result to the cluster's shared folder and reads it back,
so a stopped stage can be run again from there and no lineage piles up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from padrino.llm.decontamination import decontaminate
from padrino.llm.mixing import mix_documents
from padrino.llm.similar import one_of_each_group
from padrino.llm.storage import stored
from padrino.llm.token_files import token_id_files
from padrino.llm.toxicity import score_documents, toxicity_network


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below their language's threshold."""
    return score_documents(docs, toxicity_network(spark, base_dir)).where("not toxic").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a similarity of 0.8 or more."""
    return one_of_each_group(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontaminate(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its target share."""
    return mix_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token id files of the mixed corpus; returns their index."""
    return token_id_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
