"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents so far and the folder of input tables.  Its result is
written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histograph.llm import mixing, packing, quality, simhash, substrings
from histograph.llm.tokens import tokenizer_spec
from histograph.session import work_dir
from histograph.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in several places from the texts."""
    return substrings.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select and repeat documents so that small sources gain weight."""
    mixed, epoch = mixing.mix_sources(docs)
    return mixed.drop(epoch)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack(docs, tokenizer_spec(), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stage results lie in the checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
