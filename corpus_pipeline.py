"""From raw documents to token shards: the stages of a training corpus.

Each stage takes the documents its predecessor kept.  Its result is written as
Parquet in the shared checkpoint folder and read again, so a lost executor
costs at most the running stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm import benchmark_leaks, near_duplicates, quality_model, source_mix, token_shards
from cityflow.llm.words import free_name
from cityflow.session import checkpoint_dir
from cityflow.sources.tables import table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.3 or more; each repeated row is
    judged alike, and a null text as an empty one."""
    model = quality_model.fit_on_labels(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    name = free_name(docs.columns, "quality_score")
    return quality_model.score(docs, model, name=name).where(F.col(name) >= 0.3).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles,
    similarity 0.8.  Documents without words all stay, but of rows that share
    id and text only one does."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without text hold none."""
    return benchmark_leaks.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; a null source is one of
    its own, and documents without words are taken once."""
    return source_mix.take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards, and each document's place in them."""
    return token_shards.encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages.  An empty table gives an
    empty result."""
    docs, folder = table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
