"""From raw documents to token files in five stages.

Each stage is a function (spark, docs, tables_dir) -> DataFrame; its result is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.llm import decontaminate, mixing, shingle_join, token_files, toxicity
from gustline.llm.store import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the trained scorer finds toxic."""
    model = toxicity.fitted(docs, table(spark, tables_dir, "labels"))
    return toxicity.scored(docs, model, column="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return shingle_join.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain passages of benchmark items."""
    return decontaminate.without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source as often as its target weight asks."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return place, length and checksum of each document."""
    return token_files.tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
