"""From raw documents to a training corpus in shards.

Each stage takes the documents that the one before kept and is stored before the
next one starts, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsales.llm import contamination, mixing, sharding, simhash, toxicity
from fieldsales.llm.jobs import corpus_table, held_out, source_weights
from fieldsales.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = corpus_table(spark, sf_dir, "labels").where(~held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over 3-word shingles differ by at most 3 bits."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return contamination.drop_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs, source_weights(docs)))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document; equal texts share one, and shards are near equal in bytes."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
