"""From raw documents to a training mix: poor texts, copies and benchmark passages go, and sources are mixed to weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchtower.llm import decontamination, exact_dedup, mixing, quality, similarity_join
from watchtower.llm.tables import materialise


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return quality.good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return similarity_join.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixing.interleave(docs, mixing.square_root_weights(docs))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
