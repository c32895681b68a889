"""Size-limited stratified sampling of labelled documents for classifier training.

Both classes have the same size limit, so the minority class is well represented. Sample weights
restore the original class proportions. Sampling depends only on the IDs, not on row order or
partitioning.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from habitlens.llm.columns import deterministic_uniform, sanitize_text
from habitlens.plans.staging import materialize

CLASSES = (0, 1)


class Sample(NamedTuple):
    """Untruncated texts with their labels and inverse sampling rate weights."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_rows(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows_per_class: int,
    key: str,
    text: str,
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized sample of (``draw``, ``label``, ``text``) and the full class sizes.

    Labels other than 0 and 1, labels without a matching document and null IDs are ignored.
    Duplicate IDs are reduced to one row with the maximum label and the maximum text.
    """
    texts_df = docs.select(col(key).alias("id"), col(text).alias("text"))
    valid_labels_df = materialize(
        labels.select(col(key).alias("id"), col(label).cast("double").alias("label"))
        .filter(col("label").isin(*CLASSES))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", deterministic_uniform(lit("sample"), col("id")))
    )
    label_counts = dict(valid_labels_df.groupBy("label").count().collect())
    class_sizes = np.array(
        [label_counts.get(class_label, 0) for class_label in CLASSES]
    )

    def sample_class(class_label: int) -> DataFrame:
        prefilter_fraction = (2 * rows_per_class + 100) / max(
            label_counts.get(class_label, 0), 1
        )
        candidates_df = valid_labels_df.filter(
            (col("label") == class_label) & (col("draw") < prefilter_fraction)
        )
        return candidates_df.orderBy("draw", "id").limit(rows_per_class)

    sampled_ids_df = broadcast(sample_class(0).union(sample_class(1)))
    sample_df = (
        texts_df.join(sampled_ids_df, "id")
        .groupBy("id", "draw", "label")
        .agg(F.max("text").alias("text"))
    )
    return (
        materialize(
            sample_df.select("draw", "label", sanitize_text("text").alias("text"))
        ),
        class_sizes,
    )


def compute_class_weights(labels: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each sampled document's weight: the inverse of its class's sampling rate."""
    return class_sizes[labels] / np.bincount(labels, minlength=2)[labels]


def sample_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows_per_class: int,
    bytes_per_class: int,
    key: str,
    text: str,
) -> Sample:
    """Collect ``sample_rows`` to the driver, up to ``bytes_per_class`` of whole texts per class."""
    sample_df, class_sizes = sample_rows(docs, labels, label, rows_per_class, key, text)
    sample_df = sample_df.withColumn("bytes", octet_length("text")).filter(
        col("bytes") <= bytes_per_class
    )
    cumulative_bytes = [0, 0]
    draw_cutoffs = [0.0, 0.0]
    for draw, class_label, num_bytes in sorted(
        sample_df.select("draw", "label", "bytes").collect()
    ):
        cumulative_bytes[class_label] += num_bytes
        if cumulative_bytes[class_label] <= bytes_per_class:
            draw_cutoffs[class_label] = draw
    table = (
        sample_df.filter(col("draw") <= lit(draw_cutoffs)[col("label")])
        .toArrow()
        .sort_by("draw")
    )
    targets = table["label"].to_numpy().astype(int)
    return Sample(
        table["text"].combine_chunks(),
        targets,
        compute_class_weights(targets, class_sizes),
    )
