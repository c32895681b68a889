"""Incremental counts per course and month from a stream of lesson attempts."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_date
from pyspark.sql.streaming import DataStreamWriter

from habitlens.courses.facts import (
    CourseDimensions,
    rename_course_columns,
    filter_homework,
    build_lesson_facts,
)
from habitlens.courses.workload import REPORT_PERIOD, ReportPeriod, explode_open_months
from habitlens.functions.dates import month_start
from habitlens.plans.staging import materialize_lookup, materialize
from habitlens.sources import schemas
from habitlens.sources.files import join_path
from habitlens.sources.stored import StoredTable
from habitlens.streaming.folded import MergeOnReadTable
from habitlens.streaming.job import StreamingJob, foreach_batch_with_cleanup

_GROUP_KEYS = ["course_title", "month"]
_LESSON_KEYS = ["module_number", "lesson_number"]


class MonthlyCountJob(StreamingJob):
    """Base class for jobs that maintain a running count per course and month."""

    schema = schemas.PROGRESS_PHASES
    count_name: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: CourseDimensions
    ) -> None:
        super().__init__(spark, folder)
        self._school = dimensions
        self._counts = MergeOnReadTable(
            StoredTable(spark, join_path(folder, "counts")),
            f"course_title string, month date, {self.count_name} bigint",
            lambda df: df.groupBy(*_GROUP_KEYS).agg(
                F.sum(self.count_name).alias(self.count_name)
            ),
        )

    def result(self) -> DataFrame:
        """Return the current count for each course and month that has data."""
        return self._counts.read()

    @abstractmethod
    def _take_in(self, attempts: DataFrame, batch_id: int) -> None:
        """Update the counts from one micro-batch of homework attempts."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(phases: DataFrame, batch_id: int) -> None:
            self._take_in(
                filter_homework(build_lesson_facts(phases, self._school)), batch_id
            )

        return foreach_batch_with_cleanup(stream, process_batch)

    def _count(self, df: DataFrame, batch_id: int) -> None:
        self._counts.add(
            df.groupBy(*_GROUP_KEYS).agg(count("*").alias(self.count_name)), batch_id
        )


class NewStudentsJob(MonthlyCountJob):
    """Count the distinct students who start a course's first homework in each month.

    The first homework comes from the curriculum, since a stream cannot infer it from all attempts.
    """

    count_name = "new_students"

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: CourseDimensions
    ) -> None:
        super().__init__(spark, folder, dimensions)
        self._first_homework = materialize_lookup(
            dimensions.contents.filter("is_homework")
            .join(rename_course_columns(dimensions.courses), "course_id")
            .groupBy("course_title")
            .agg(F.min(struct(*_LESSON_KEYS)).alias("first"))
            .select("course_title", "first.*")
        )
        self.counted = MergeOnReadTable(
            StoredTable(
                spark, join_path(folder, "counted_students"), partition_by=("month",)
            ),
            "course_title string, month date, student_id string",
        )

    def _take_in(self, attempts: DataFrame, batch_id: int) -> None:
        batch_students = materialize(
            attempts.join(self._first_homework, ["course_title", *_LESSON_KEYS])
            .select(
                "course_title",
                month_start(col("start_date")).alias("month"),
                "student_id",
            )
            .dropna()
            .distinct()
        )
        months = [
            epoch_day
            for (epoch_day,) in batch_students.select(unix_date("month"))
            .distinct()
            .collect()
        ]
        counted_students = self.counted.read().filter(unix_date("month").isin(months))
        new_students = materialize(
            batch_students.join(counted_students, batch_students.columns, "left_anti")
        )
        # Write the counts before the deduplication state. Otherwise, a batch replayed after a
        # failure between the two writes would skip students who were never counted.
        self._count(new_students, batch_id)
        self.counted.add(new_students, batch_id)


class HomeworkLoadJob(MonthlyCountJob):
    """Count the homework attempts that are open in each month of the report period."""

    count_name = "homework_count"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: CourseDimensions,
        period: ReportPeriod = REPORT_PERIOD,
    ) -> None:
        super().__init__(spark, folder, dimensions)
        self._period = period

    def _take_in(self, attempts: DataFrame, batch_id: int) -> None:
        self._count(explode_open_months(attempts, self._period).dropna(), batch_id)
