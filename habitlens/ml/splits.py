"""Stratified train/test splits and cross-validation folds with exact class proportions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, shiftright, when, xxhash64

from habitlens.ml import SEED
from habitlens.operators.ranking import SLICE_COLUMN, add_running_total

NUM_FOLDS = 5
TEST_FRACTION = 0.3


def stratified_split(
    examples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and, for training rows, a zero-based ``fold``.

    Each class is ordered by a seeded hash of the id. Its first rows form the test set and the rest
    are assigned to folds round-robin. Unlike ``randomSplit``, this gives exact proportions
    regardless of partitioning. The hash's high bits divide each class into evenly sized slices
    that are ranked independently.
    """
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_hash = xxhash64(lit(seed), "id")
    sliced_df = examples.withColumn(
        SLICE_COLUMN, shiftright(id_hash, 64 - (8 * num_partitions).bit_length())
    )
    train_index = col("preceding") - floor(col("total") * test_fraction + 0.5)
    return add_running_total(sliced_df, ["label"], [id_hash, "id"], lit(1)).select(
        *examples.columns,
        when(train_index < 0, "test").otherwise("train").alias("split"),
        when(train_index >= 0, train_index % num_folds).cast("int").alias("fold"),
    )


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows."""
    return split_df.filter(col("split") == "train")


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows held out for final evaluation."""
    return split_df.filter(col("split") == "test")
