"""Merge targets, input validation and dry-run merge reports for update files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from habitlens.errors import InvalidInput
from habitlens.operators import merge
from habitlens.operators.reshaping import union_all
from habitlens.plans.parallel import map_jobs
from habitlens.sources import schemas
from habitlens.sources.validation import build_validation_report

# The ``target_table`` value that marks a file as a full catalogue snapshot.
FULL_CATALOGUE = "products_full"


@dataclass(frozen=True)
class MergeTarget:
    """A target table for update files, with its columns and merge key."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    updates_name: str

    def rows_in(self, updates: DataFrame) -> DataFrame:
        """Filter ``updates`` to the rows that target this table."""
        return updates.filter(col("target_table") == self.name)

    def with_file_numbers(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and ``file_no``, which is null before the first merge."""
        file_no = col("file_no") if "file_no" in df.columns else lit(None).cast("int")
        return df.select(*self.columns, file_no.alias("file_no"))

    def screen(self, updates: DataFrame) -> DataFrame:
        """Validate update rows with ``merge.screen``, comparing only this table's columns."""
        return merge.screen(updates.select(*self.columns, "file_no"), self.key)


PRODUCTS = MergeTarget(
    "products", tuple(schemas.PRODUCTS.names), ("product_id",), "product_updates"
)
PURCHASES = MergeTarget(
    "purchases",
    tuple(schemas.PURCHASES.names),
    ("order_id", "user_id", "product_id"),
    "purchase_updates",
)
TARGETS = (PRODUCTS, PURCHASES)


def get_target(name: str) -> MergeTarget:
    """Look up a merge target by name, raising ``InvalidInput`` if it is unknown."""
    for target in TARGETS:
        if target.name == name:
            return target
    raise InvalidInput(f"unknown target table {name!r}")


def validate_inputs(
    products: DataFrame, purchases: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return a validation report for each stored table and its pending updates."""
    return union_all(
        build_validation_report(df, name, target.columns, target.key)
        for target, target_df in zip(TARGETS, (products, purchases))
        for name, df in (
            (target.name, target_df),
            (target.updates_name, target.rows_in(updates)),
        )
    )


def build_merge_report(
    products: DataFrame, purchases: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count duplicate, rejected, updated and inserted rows per table and file, without merging."""
    target_dfs = dict(zip(TARGETS, (products, purchases)))

    def build_target_report(target: MergeTarget) -> DataFrame:
        counts = merge.account(
            target_dfs[target], target.screen(target.rows_in(updates)), target.key
        )
        return counts.select(lit(target.name).alias("target_table"), "*")

    return union_all(map_jobs(updates.sparkSession, build_target_report, TARGETS))
