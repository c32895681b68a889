"""Train and persist a churn model, and use it to score raw customer records."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from habitlens.churn.customers import clean_customers, build_training_examples
from habitlens.errors import ModelStateError
from habitlens.ml.classifiers import LinearModel, Logistic, with_verdict
from habitlens.ml.encoding import Encoding
from habitlens.operators.reshaping import create_small_table
from habitlens.plans.staging import materialize
from habitlens.sources.stored import StoredTable


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression model and the feature encoding it was trained with."""

    encoding: Encoding
    linear: LinearModel

    @classmethod
    def fit(cls, subscribers: DataFrame, c: float = 1.0) -> "ChurnModel":
        """Fit the model on all trainable customers."""
        examples, encoding = build_training_examples(clean_customers(subscribers))
        return cls(encoding, Logistic(c).fit(materialize(examples)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ChurnModel":
        """Load the most recently saved model from ``model_dir``."""
        version = StoredTable(spark, model_dir).version()
        if version is None:
            raise ModelStateError(f"no churn model is stored in {model_dir}")
        properties = version.properties
        return cls(
            Encoding(**properties["encoding"]), LinearModel(**properties["linear"])
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, overwriting any existing one, and write its weights as a queryable table."""
        weight_rows = [
            {"feature": feature, "weight": weight}
            for feature, weight in zip(self.encoding.names, self.linear.weights)
        ]
        weights_df = create_small_table(
            spark, weight_rows, "feature string, weight double"
        )
        StoredTable(spark, model_dir).replace(weights_df, **asdict(self))

    def score(self, subscribers: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame; ``scored`` is false for rows with missing or unseen values."""
        encoded_df = subscribers.select(
            "customer_id",
            self.encoding.covers().alias("scored"),
            self.encoding.features().alias("features"),
        )
        probability = when(col("scored"), self.linear.probability(col("features")))
        return with_verdict(encoded_df, probability).drop("features")
