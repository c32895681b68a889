"""Survey answers: the satisfaction score ``q1`` and the reason codes ``q2`` for a low score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, create_map, explode, lit, when

from habitlens.functions.text import join_ids, parse_code_list
from habitlens.operators.shares import add_group_total

SCORE_RANGE = (1, 10)
MIN_SATISFIED_SCORE = 9
SEGMENTS = ("satisfied", "unsatisfied")
REASON_CODES = range(1, 8)


def scored(answers: DataFrame) -> DataFrame:
    """Filter to answers with a valid score and add the ``segment`` derived from it."""
    satisfied, unsatisfied = SEGMENTS
    segment = when(col("q1") >= MIN_SATISFIED_SCORE, satisfied).otherwise(unsatisfied)
    return answers.filter(col("q1").between(*SCORE_RANGE)).withColumn(
        "segment", segment
    )


def answer_distribution(answers: DataFrame) -> DataFrame:
    """Compute the count and share of each score and reason, per segment and overall (``all``)."""
    answers_by_question = create_map(
        lit("q1"), array("q1"), lit("q2"), _parse_reason_codes()
    )
    counts_df = (
        scored(answers)
        .groupBy("segment", "q1", "q2")
        .count()
        .select(
            "segment",
            "count",
            explode(answers_by_question).alias("question", "answers"),
        )
        .withColumn("answer", explode("answers"))
        .withColumn("segment", explode(array(lit("all"), "segment")))
        .groupBy("segment", "question", "answer")
        .agg(F.sum("count").alias("answer_count"))
    )
    return _add_share(counts_df, ["segment", "question"])


def reason_combinations(answers: DataFrame) -> DataFrame:
    """Compute the count and share of each combination of reasons that customers gave."""
    counts_df = (
        scored(answers)
        .groupBy(join_ids(_parse_reason_codes(), ",").alias("reasons"))
        .agg(count("*").alias("answer_count"))
        .filter(col("reasons") != "")
    )
    return _add_share(counts_df, [])


def _parse_reason_codes() -> Column:
    return parse_code_list(col("q2"), REASON_CODES)


def _add_share(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    with_total_df = add_group_total(counts_df, keys, col("answer_count"))
    return with_total_df.withColumn("share", col("answer_count") / col("total")).drop(
        "total"
    )
