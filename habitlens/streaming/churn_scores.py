"""Streaming churn scoring of incoming customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from habitlens.churn.scoring import ChurnModel
from habitlens.sources import schemas
from habitlens.sources.files import join_path
from habitlens.streaming.job import StreamingJob

_OUTPUT_SCHEMA = "customer_id string, scored boolean, probability double, predicted int"


class ChurnScoringJob(StreamingJob):
    """Score records with a saved model; Spark's file sink appends each batch exactly once."""

    schema = schemas.SUBSCRIBERS

    def __init__(self, spark: SparkSession, folder: str, model_dir: str) -> None:
        super().__init__(spark, folder)
        self._model = ChurnModel.load(spark, model_dir)
        self._scores = join_path(folder, "scores")

    def result(self) -> DataFrame:
        """Return one row per processed record. The job must have been started first."""
        return self.spark.read.schema(_OUTPUT_SCHEMA).parquet(self._scores)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._model.score(stream)
            .writeStream.format("parquet")
            .option("path", self._scores)
        )
