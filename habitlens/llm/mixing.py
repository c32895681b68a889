"""Mix sources to target weights by upsampling or downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more with probability equal to the fractional part. Documents are not shuffled as
long as the per-source table is small enough to broadcast. Only native Spark expressions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from habitlens.errors import InvalidInput
from habitlens.functions.arrays import typed_lit
from habitlens.llm.columns import (
    SIDE_TABLE_BYTES,
    unique_column_name,
    deterministic_uniform,
    word_count,
)
from habitlens.operators.ranking import rank_rows
from habitlens.plans.staging import materialize_lookup, materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping from source to weight, where ``None`` is the null source and
    unlisted sources get 0, or a sequence assigned round-robin to the sources in code point order,
    nulls last. The total budget is ``volume`` times the corpus size. Each source is capped at
    ``max_rate`` times its own size, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.volume, self.max_rate]
        if not weights or not all(0 <= value < math.inf for value in values):
            raise InvalidInput(
                "a recipe needs weights, and finite numbers that are not negative"
            )


def compute_source_targets(
    docs: DataFrame,
    config: MixConfig,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` and ``rate``.

    ``size`` is a document's token count and defaults to the word count of ``text``; nulls count as
    0. A source of size 0 has rate 0.
    """
    size = word_count("text") if size is None else size
    sizes_df = materialize(
        docs.groupBy(col(source).alias("source")).agg(
            F.sum(zeroifnull(size)).alias("source_size")
        )
    )
    sources_df = materialize(_with_weights(sizes_df, config.weights))
    max_target = col("source_size") * float(config.max_rate)
    target = least(
        max_target,
        col("weight") * _solve_tokens_per_weight(sources_df, max_target, config.volume),
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(config.max_rate))
    return sources_df.withColumns({"target": target, "rate": rate})


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Add the per-source ``source_size`` and ``target``, and each row's number of ``copies``.

    The extra copy is sampled deterministically from the key and seed, so runs are reproducible and
    rows with the same key, including null, get the same draw. Null is treated as a separate
    source. Duplicate rows are each counted, empty input returns no rows, and existing columns with
    these three names are overwritten.
    """
    planned_df, plan_name = _with_sampling_plan(docs, config, key, source, size)
    fields = ("source_size", "target", "copies")
    return planned_df.withColumns(
        {field: col(plan_name)[field] for field in fields}
    ).drop(plan_name)


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Emit each row ``copies`` times, as computed by ``plan_mix``, with its columns unchanged."""
    planned_df, plan_name = _with_sampling_plan(docs, config, key, source, size)
    copies = explode(array_repeat(lit(True), col(plan_name)["copies"].cast("int")))
    return planned_df.withColumn(plan_name, copies).drop(plan_name)


def _with_sampling_plan(
    docs: DataFrame, config: MixConfig, key: str, source: str, size: Column | None
) -> tuple[DataFrame, str]:
    plan_name = unique_column_name(docs, "plan")
    targets_df = compute_source_targets(docs, config, source, size).select(
        struct("*").alias(plan_name)
    )
    plan = col(plan_name)
    base_copies = floor(plan["rate"])
    draw = deterministic_uniform(lit("mix"), lit(config.seed), col(key).cast("string"))
    copies = base_copies + (draw < plan["rate"] - base_copies).cast("long")
    joined_df = docs.join(
        materialize_lookup(targets_df, SIDE_TABLE_BYTES),
        col(source).eqNullSafe(plan["source"]),
    )
    return joined_df.withColumn(plan_name, plan.withField("copies", copies)), plan_name


def _with_weights(
    sizes_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_by_source = {
            name: weight for name, weight in weights.items() if name is not None
        }
        mapped_weight = typed_lit(weight_by_source, "map<string, double>")[
            col("source").cast("string")
        ]
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sizes_df.withColumn("weight", zeroifnull(weight))
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    ranked_df = rank_rows(sizes_df, [], [asc_nulls_last("source")])
    return ranked_df.withColumn(
        "weight", typed_lit(list(weights), "array<double>")[weight_idx]
    ).drop("rank")


def _solve_tokens_per_weight(
    sources_df: DataFrame, max_target: Column, volume: float
) -> float:
    """Solve for the tokens per unit weight by water-filling.

    The excess from capped sources is redistributed until no additional source reaches its cap.
    """
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_target <= col("weight") * tokens_per_weight
        n_capped, total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(
            tokens_per_weight, (volume * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped
