"""Cluster verified near duplicates from MinHash bands without materializing candidate pairs.

Each LSH bucket picks its most representative text as leader, and buckets with the same leader are
merged into a candidate group (the ``circle`` column). Any two texts that share a bucket fall in a
common group, and a text's weights are shuffled once per group rather than once per band or pair.
Within a task, texts that are already connected are not compared.

Groups too large for one task, such as a huge set of near duplicates, are processed in two passes.
The first compares every member with the leader, in slices. The second compares only the members
still outside the leader's component with all the others, in tiles. This bounds task size without
losing any links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from habitlens.llm.components import connected_components, map_nodes_to_components
from habitlens.llm.ragged import lengths_to_offsets, concat_ranges, unpack_sequences
from habitlens.plans.staging import materialize_lookup, materialize

# Fixed size overhead of a text's row and band keys, measured in shingles.
_ROW_OVERHEAD = 32
_MEMBERS_PER_PROBE = 32
_SLACK_MARGIN = 1e-6


def cluster_similar_texts(
    vectors_df: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a band with a similar enough text.

    ``vectors_df`` must be materialized and have the columns ``node``, ``shingles``, ``size`` (the
    shingle count), ``weights``, ``total``, ``bands`` and ``own_share`` (the fraction of the weight
    that is unique to the text).

    The overlap of two texts is at most the mean of their non-unique weights. A text's ``slack``
    measures how far it can raise that bound above the threshold, so pairs whose slacks sum to less
    than zero can be safely pruned.
    """
    slack = col("total") * (1 - col("own_share") - 2 * threshold / (1 + threshold))
    groups_df = _build_candidate_groups(
        vectors_df.withColumn("slack", slack + _SLACK_MARGIN)
    )
    group_sizes_df = groups_df.groupBy("circle").agg(F.sum("size").alias("all"))
    large_groups_df = materialize_lookup(
        group_sizes_df.filter(col("all") > tile_shingles)
    )
    is_leader = col("node") == col("circle")
    first_pass_df = groups_df.join(large_groups_df, "circle", "left").withColumns(
        {"component": col("node"), "probe": is_leader | isnull("all")}
    )
    components_df = connected_components(
        _verify_candidates(first_pass_df, vectors_df, threshold, tile_shingles)
    )
    if large_groups_df.isEmpty():
        return components_df

    non_leaders_df = groups_df.join(large_groups_df, "circle", "left_semi").filter(
        ~is_leader
    )
    max_slack_df = materialize_lookup(
        non_leaders_df.groupBy("circle").agg(F.max("slack").alias("best"))
    )
    non_leaders_df = non_leaders_df.join(max_slack_df, "circle").filter(
        col("slack") + col("best") >= 0
    )
    non_leaders_df = non_leaders_df.withColumns(
        {"component": col("node"), "home": col("circle")}
    )
    non_leaders_df = map_nodes_to_components(
        map_nodes_to_components(non_leaders_df, "component", components_df),
        "home",
        components_df,
    )
    second_pass_df = materialize(
        non_leaders_df.withColumn("probe", col("component") != col("home"))
    )
    new_edges_df = _verify_candidates(
        second_pass_df, vectors_df, threshold, tile_shingles
    )
    if new_edges_df.isEmpty():
        return components_df
    merged_df = connected_components(new_edges_df)
    newly_linked_df = merged_df.join(components_df, "node", "left_anti")
    return map_nodes_to_components(components_df, "component", merged_df).unionByName(
        newly_linked_df
    )


def _build_candidate_groups(vectors_df: DataFrame) -> DataFrame:
    members_df = vectors_df.select(
        "node", "slack", "size", explode("bands").alias("bucket")
    )
    leaders_df = materialize(
        members_df.groupBy("bucket")
        .agg(
            max_by("node", "slack").alias("circle"),
            F.max("slack").alias("best"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    candidates_df = members_df.join(leaders_df, "bucket").filter(
        col("slack") + col("best") >= 0
    )
    size = (col("size") + _ROW_OVERHEAD).alias("size")
    return materialize(candidates_df.select("circle", "node", "slack", size).distinct())


def _verify_candidates(
    members_df: DataFrame, vectors_df: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Compare each group's probes with all of its members and return edges between components.

    Probes are hash-partitioned across the rows of a grid and members across its columns; each cell
    is a tile. Probes are replicated to every column, so fewer probes allow narrower columns.
    """
    total_probe_size = F.sum(when(col("probe"), col("size")))
    column_width = least(total_probe_size * _MEMBERS_PER_PROBE, lit(tile_shingles))
    is_probe = col("probe")
    n_rows = col("rows")
    n_cols = col("columns")
    grids_df = materialize_lookup(
        members_df.groupBy("circle")
        .agg(
            ceil(total_probe_size / tile_shingles).alias("rows"),
            ceil(F.sum("size") / column_width).alias("columns"),
            (F.min("component") != F.max("component")).alias("open"),
        )
        .filter(col("open") & (n_rows > 0))
    )
    row_idx = pmod(xxhash64("node"), n_rows)
    col_idx = pmod(F.hash("node"), n_cols)
    column_tiles = sequence(col_idx, (n_rows - 1) * n_cols + col_idx, n_cols)
    row_tiles = sequence(row_idx * n_cols, (row_idx + 1) * n_cols - 1)
    tile_id = explode(
        when(is_probe, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    )
    assignments_df = (
        members_df.join(grids_df, "circle")
        .withColumn("tile", tile_id)
        .select(
            "circle",
            "tile",
            "node",
            "component",
            (is_probe & (floor(col("tile") / n_cols) == row_idx)).alias("probe"),
            (col("tile") % n_cols == col_idx).alias("target"),
        )
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold)

    tile_vectors_df = assignments_df.join(
        vectors_df.select("node", "shingles", "weights", "total", "bands"), "node"
    )
    return materialize(
        tile_vectors_df.groupBy("circle", "tile").applyInArrow(
            find_edges, "node long, other long"
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return at most one edge per component, to the smallest component ID it is connected to."""
    shingles, sizes = unpack_sequences(tile["shingles"], np.uint64)
    weights = unpack_sequences(tile["weights"], np.float64)[0]
    offsets = lengths_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    totals = tile["total"].to_numpy()
    weight_sums = np.add.reduceat(weights, offsets[:-1])
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    is_target = tile["target"].to_numpy()
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    dense_weights = np.zeros(len(unique_shingles))

    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        # Overlap (sum of minima) at which the weighted Jaccard similarity reaches ``threshold``.
        min_overlap = (totals + totals[probe]) * threshold / (1 + threshold)
        can_match = np.minimum(weight_sums, weight_sums[probe]) >= min_overlap
        candidates = np.flatnonzero(is_target & can_match & (labels != labels[probe]))
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if len(candidates):
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            candidate_positions = concat_ranges(offsets[candidates], sizes[candidates])
            dense_weights[shingle_ids[probe_slice]] = weights[probe_slice]
            minima = np.minimum(
                dense_weights[shingle_ids[candidate_positions]],
                weights[candidate_positions],
            )
            dense_weights[shingle_ids[probe_slice]] = 0
            overlaps = np.add.reduceat(
                minima, lengths_to_offsets(sizes[candidates])[:-1]
            )
            labels_to_merge = labels[
                np.append(candidates[overlaps >= min_overlap[candidates]], probe)
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

    nodes, first_indices = np.unique(initial_labels, return_index=True)
    is_relabeled = labels[first_indices] != nodes
    return pa.table(
        {"node": nodes[is_relabeled], "other": labels[first_indices][is_relabeled]}
    )
