"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Vocabulary files are read from the directory set in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from habitlens.errors import InvalidInput
from habitlens.llm.columns import word_count
from habitlens.llm.compression_classifier import fit_compression_model, score_quality
from habitlens.llm.decontamination import flag_contamination
from habitlens.llm.language_model import fit_language_model, score_likelihood
from habitlens.llm.lattice import read_piece_scores
from habitlens.llm.mixing import MixConfig, plan_mix
from habitlens.llm.near_duplicates import find_near_duplicate_clusters
from habitlens.llm.personal_data import BASE_KINDS, find_personal_data
from habitlens.llm.quality_rules import apply_quality_rules, fit_quality_rules
from habitlens.llm.sharding import assign_shards, rendezvous_shard
from habitlens.llm.token_counts import count_tokens
from habitlens.llm.toxicity import fit_toxicity_model, score_toxicity
from habitlens.plans.staging import materialize
from habitlens.sources.parquet import read_table, read_tables

CONTEXT_TOKENS = 2048
RECORD_OVERHEAD_BYTES = 16
SHARD_WEIGHTS = (1.0,) * 40
RECIPE = MixConfig(weights=(3, 1, 2), volume=1.5, max_rate=2.0)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(read_table(spark, tables, "documents"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, tables, "documents")
    return count_tokens(docs, get_vocabulary_path("word_bpe_49k.json")).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def likelihood_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 90% of the documents."""
    docs = read_table(spark, tables, "documents")
    is_held_out = _in_fold(0, 10)
    piece_scores = read_piece_scores(get_vocabulary_path("piece_bpe_32k.model"))
    model = fit_language_model(docs.filter(~is_held_out), piece_scores)
    return score_likelihood(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def shard_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after adding a 41st."""
    records_df = read_table(spark, tables, "documents").select(
        "doc_id",
        (_text_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    rebalanced_shard = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(
        records_df.withColumn("law", lit("key")), SHARD_WEIGHTS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs, labels = read_tables(spark, tables, "documents", "labels")
    is_held_out = _in_fold(0, 5)
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs, labels = read_tables(spark, tables, "documents", "labels")
    is_held_out = _in_fold(1, 3)
    scored_df = score_quality(
        docs, fit_compression_model(docs, labels.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the highest item coverage."""
    docs, benchmark_df = read_tables(spark, tables, "documents", "benchmark")
    flagged_df = flag_contamination(docs, benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's text statistics, filter decision and matching rule, if any."""
    docs, labels = read_tables(spark, tables, "documents", "labels")
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = apply_quality_rules(docs, fit_quality_rules(docs, labels))
    return evaluated_df.select("doc_id", *stat_cols, "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word contribution to the mix, with its source's size and target."""
    docs = read_table(spark, tables, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = plan_mix(sizes_df, RECIPE, size=col("size"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the base kinds, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_personal_data(read_table(spark, tables, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a tokenizer file on the machine that submits the job."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise InvalidInput(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _text_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long")
