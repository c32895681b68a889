"""Exact and near-duplicate document clustering with MinHash LSH.

Two texts are linked if the weighted Jaccard similarity of their TF-IDF shingles reaches the
threshold, and a cluster is a connected component of the resulting graph. The steps:

1. Deduplicate identical texts, so copies add no downstream cost and do not bias the frequencies.
2. Compute shingle weights (``shingles``). A text with too little weight in shingles shared with
   other texts cannot reach the threshold and is pruned.
3. Split weighted MinHash signatures (``minhash``) into LSH bands.
4. Compare texts that share a band by exact similarity and merge the matches (``linking``).
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from habitlens.errors import InvalidInput
from habitlens.llm.blocks import BLOCK_BYTES
from habitlens.llm.columns import (
    SIDE_TABLE_BYTES,
    unique_column_name,
    text_digest,
    sanitize_text,
)
from habitlens.llm.linking import cluster_similar_texts
from habitlens.llm.minhash import compute_band_keys, compute_weighted_minhash
from habitlens.llm.ragged import lengths_to_offsets, unpack_sequences
from habitlens.llm.shingles import (
    VECTOR_COLUMNS,
    group_shingle_counts_by_block,
    build_block_vectors,
)
from habitlens.plans.staging import materialize_lookup, materialize

_ROUNDING_TOLERANCE = 1e-9
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_samples) ** bands: three
    in a million at the default threshold. ``block_bytes`` is the batch size for shingling and
    ``tile_shingles`` the approximate batch size for comparison; neither affects the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_samples: int = 5
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 100_000

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_samples
        if (
            not 0 < self.threshold <= 1
            or min(*sizes, self.block_bytes, self.tile_shingles) < 1
        ):
            raise InvalidInput(
                "threshold must be above 0 and at most 1, and all sizes positive"
            )


def find_near_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's key, cluster ID (``class_id``) and cluster size (``class_size``).

    The cluster ID is the smallest key in the cluster, and is null only if all its keys are null.
    Rows are clustered by text, so rows with the same key may be in different clusters. Null and
    empty texts form one cluster; other texts without words match only their exact duplicates. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    digests_df, clusters_df = _build_duplicate_clusters(docs, config, key, text)
    is_singleton = isnull("class_size")
    return digests_df.join(clusters_df, "digest", "left").select(
        col("id").alias(key),
        when(is_singleton, col("id")).otherwise(col("class_id")).alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each cluster of ``find_near_duplicate_clusters``.

    The row with the smallest key is kept, nulls last, with ties broken by text digest. Among rows
    with the same key and text, the choice is arbitrary.
    """
    return _keep_cluster_representatives(
        docs, _build_duplicate_clusters(docs, config, key, text)[1], key, text
    )


def _build_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id`` and ``digest``, and a digest-to-cluster lookup without singletons."""
    texts_df = docs.select(col(key).alias("id"), col(text).alias("text"))
    text_bytes = zeroifnull(octet_length("text")).alias("bytes")
    with _shuffle_cleanup_enabled(docs.sparkSession):
        digests_df = materialize(
            texts_df.select("id", text_digest("text").alias("digest"), text_bytes)
        )
        exact_groups_df = materialize(_group_exact_duplicates(digests_df))
        vectors_df = _build_minhash_vectors(texts_df, exact_groups_df, config)
        components_df = cluster_similar_texts(
            vectors_df, config.threshold - _ROUNDING_TOLERANCE, config.tile_shingles
        )
        return digests_df, _merge_duplicate_clusters(
            exact_groups_df,
            vectors_df.select("node", "digest").join(components_df, "node"),
        )


def _group_exact_duplicates(digests_df: DataFrame) -> DataFrame:
    """Aggregate to one row per digest, setting ``tied`` if any of its rows share a key."""
    key_counts_df = digests_df.groupBy("digest", "bytes", "id").count()
    return key_counts_df.groupBy("digest", "bytes").agg(
        F.min("id").alias("class_id"),
        F.sum("count").alias("class_size"),
        (F.max("count") > 1).alias("tied"),
    )


def _build_minhash_vectors(
    texts_df: DataFrame, exact_groups_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    text_count, total_bytes = exact_groups_df.agg(
        count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    duplicates_df = exact_groups_df.filter(col("class_size") > 1).withColumn(
        "leads", lit(True)
    )
    distinct_df = _keep_cluster_representatives(
        texts_df, materialize_lookup(duplicates_df, SIDE_TABLE_BYTES), "id", "text"
    )
    sanitized_df = distinct_df.select(
        text_digest("text").alias("digest"), sanitize_text("text").alias("text")
    )
    blocks = group_shingle_counts_by_block(
        sanitized_df, total_bytes, config.shingle_words, config.block_bytes
    )

    def compute_signatures(responses: pa.Table) -> pa.Table:
        vectors = build_block_vectors(
            responses, text_count, config.threshold - _ROUNDING_TOLERANCE
        )
        return _with_lsh_bands(vectors, config.bands, config.band_samples)

    schema = f"{VECTOR_COLUMNS}, size long, own_share double, bands array<long>"
    signatures_df = blocks.applyInArrow(compute_signatures, schema)
    return materialize(signatures_df.withColumn("node", monotonically_increasing_id()))


def _with_lsh_bands(vectors: pa.Table, bands: int, band_samples: int) -> pa.Table:
    """Append the ``size``, ``own_share`` and LSH ``bands`` columns.

    Shingles unique to a text are sampled as a single element with their combined weight. This
    preserves all similarities, and therefore the probability of a band collision.
    """
    shingles, sizes = unpack_sequences(vectors["shingles"], np.uint64)
    weights = unpack_sequences(vectors["weights"], np.float64)[0]
    offsets = lengths_to_offsets(sizes)
    totals = vectors["total"].to_numpy()
    unique_elements = unpack_sequences(vectors["digest"], np.uint64)[0][::2]
    unique_weights = np.maximum(
        totals - np.add.reduceat(weights, offsets[:-1]), _ROUNDING_TOLERANCE
    )
    band_keys = []
    for (start, end), element, weight in zip(
        pairwise(offsets), unique_elements, unique_weights
    ):
        full_vector = np.append(shingles[start:end], element), np.append(
            weights[start:end], weight
        )
        band_keys.append(
            compute_band_keys(
                compute_weighted_minhash(*full_vector, bands * band_samples), bands
            )
        )
    return (
        vectors.append_column("size", pa.array(sizes))
        .append_column("own_share", pa.array(unique_weights / totals))
        .append_column("bands", pa.array(band_keys, pa.list_(pa.int64())))
    )


def _merge_duplicate_clusters(
    exact_groups_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Merge exact-duplicate groups by connected component; ``leads`` marks each representative."""
    has_component = col("component").isNotNull()
    group_key = struct(
        "component", when(~has_component, col("digest")).alias("digest")
    ).alias("group")
    members_df = materialize(
        exact_groups_df.join(components_df, "digest", "left")
        .filter(has_component | (col("class_size") > 1))
        .select(group_key, "digest", "class_id", "class_size", "tied")
    )
    representative = F.min(
        struct(isnull("class_id").alias("unnamed"), "class_id", "digest")
    )
    groups_df = members_df.groupBy("group").agg(
        representative.alias("first"), F.sum("class_size").alias("rows")
    )
    clusters_df = members_df.join(materialize_lookup(groups_df), "group").select(
        "digest",
        col("first.class_id").alias("class_id"),
        col("rows").alias("class_size"),
        (col("first.digest") == col("digest")).alias("leads"),
        "tied",
    )
    return materialize_lookup(clusters_df, SIDE_TABLE_BYTES)


def _keep_cluster_representatives(
    docs: DataFrame, clusters_df: DataFrame, key: str, text: str
) -> DataFrame:
    """Keep one representative row per cluster, plus all rows that belong to no listed cluster.

    A single join handles both cases. Only representatives from ``tied`` groups, where the same key
    and text can repeat, need a shuffle to deduplicate.
    """
    digest_col = unique_column_name(docs, "digest")
    cluster_col = unique_column_name(docs, "group")
    cluster_struct = struct("leads", "class_id", "tied").alias(cluster_col)
    lookup_df = clusters_df.select(col("digest").alias(digest_col), cluster_struct)
    joined_df = docs.withColumn(digest_col, text_digest(text)).join(
        lookup_df, digest_col, "left"
    )
    cluster = col(cluster_col)
    is_representative = cluster["leads"] & col(key).eqNullSafe(cluster["class_id"])
    deduplicated_df = joined_df.filter(
        cluster.isNull() | (is_representative & ~cluster["tied"])
    )
    if not clusters_df.filter(col("leads") & col("tied")).isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.filter(is_representative & cluster["tied"]).dropDuplicates(
                [digest_col]
            )
        )
    return deduplicated_df.drop(digest_col, cluster_col)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files once each step is materialized instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
