"""Pipeline that turns raw documents into sharded training data.

The stages filter out low-quality documents, remove near-duplicates, drop documents contaminated
with benchmark items, resample the sources to their target weights, and assign shards. ``sf_dir``
is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Every stage treats null text as empty, never truncates text, passes other columns through unchanged
and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from habitlens.llm.compression_classifier import (
    fit_compression_model,
    filter_by_quality,
)
from habitlens.llm.decontamination import decontaminate
from habitlens.llm.mixing import mix_sources
from habitlens.llm.near_duplicates import drop_near_duplicates
from habitlens.llm.queries import RECIPE, SHARD_WEIGHTS
from habitlens.llm.sharding import assign_shards
from habitlens.plans.staging import new_scratch_path, scratch_scope
from habitlens.session import build_session
from habitlens.sources.parquet import read_table, table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier fitted on the labels; keep all if there are none."""
    return filter_by_quality(
        docs, fit_compression_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains at least half of a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word share; null counts as a source."""
    return mix_sources(docs, RECIPE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``; all copies of a document go to the same shard."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmarks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``write_stages`` into a new folder below ``spark.checkpoint.dir``."""
    return write_stages(spark, sf_dir, new_scratch_path(spark, "corpus"))


def write_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the stages in order. Each writes a new table named after it, which the next one reads."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(table_path(output_dir, name))
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to sharded training data."
    )
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    folders = parser.parse_args()
    shards = write_stages(
        build_session("corpus pipeline"), folders.tables_dir, folders.output_dir
    )
    shards.groupBy("shard").count().orderBy("shard").show(len(SHARD_WEIGHTS))
