"""Column definitions, cleaning and training data preparation for the customer dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from habitlens.functions.nulls import any_null, is_true
from habitlens.functions.numbers import finite_or_null, nan_to_null
from habitlens.ml.encoding import Encoding
from habitlens.operators.cleaning import parse_number_with_fallback
from habitlens.plans.staging import materialize
from habitlens.sources import schemas
from habitlens.sources.csv import read_csv
from habitlens.sources.parquet import write_tables

NO_INTERNET = "No internet service"
INTERNET_SERVICES = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# The model excludes total_charges and phone_service because they are derivable from other columns.
NUMERIC_FEATURES = ("tenure", "monthly_charges")
BINARY_FEATURES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "paperless_billing",
)
ONE_HOT_FEATURES = tuple(
    sorted(
        (
            "contract",
            "internet_service",
            "multiple_lines",
            "payment_method",
            *INTERNET_SERVICES,
        )
    )
)

NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "total_charges")
CATEGORICAL_COLUMNS = (*BINARY_FEATURES, "phone_service", *ONE_HOT_FEATURES)


def clean_customers(subscribers: DataFrame) -> DataFrame:
    """Parse ``total_charges`` as a number and flag customers with a zero total as ``is_new``.

    Unparseable totals are imputed as ``tenure * monthly_charges`` and flagged as ``repaired``.
    The original string is preserved in ``raw_total``.
    """
    estimated_total = nan_to_null(col("tenure") * col("monthly_charges"))
    parsed_df = parse_number_with_fallback(
        subscribers, "total_charges", estimated_total, "raw_total"
    )
    return parsed_df.withColumn("is_new", is_true(col("total_charges") == 0))


def read_cleaned_customers(spark: SparkSession, customers_csv: str) -> DataFrame:
    """Read and clean a customer CSV, materializing the result so the file is parsed only once."""
    return materialize(
        clean_customers(read_csv(spark, customers_csv, schemas.SUBSCRIBERS))
    )


def write_cleaned_customers(customers: DataFrame, output_dir: str) -> DataFrame:
    """Write the cleaned customers and an audit table of imputed totals; return the customers table."""
    builders = {
        "customers": lambda: customers.drop("saved_index"),
        "repairs": lambda: customers.filter("repaired").select(
            "customer_id", "raw_total", "total_charges"
        ),
    }
    return write_tables(customers.sparkSession, output_dir, builders)["customers"]


def label_customers(customers: DataFrame) -> DataFrame:
    """Filter to customers with a known outcome and add ``label`` (1 = churned, 0 = retained)."""
    known_outcome_df = customers.filter(col("churn").isin("Yes", "No"))
    return known_outcome_df.withColumn("label", (col("churn") == "Yes").cast("int"))


def filter_trainable_customers(customers: DataFrame) -> DataFrame:
    """Return labeled customers keyed by ``id``, excluding new customers and incomplete records."""
    numeric_cols = [finite_or_null(col(name)) for name in NUMERIC_FEATURES]
    has_missing_features = any_null(
        [*numeric_cols, *BINARY_FEATURES, *ONE_HOT_FEATURES]
    )
    trainable_df = label_customers(customers).filter(
        ~col("is_new") & ~has_missing_features
    )
    return trainable_df.withColumnRenamed("customer_id", "id")


def build_training_examples(customers: DataFrame) -> tuple[DataFrame, Encoding]:
    """Encode the trainable customers and return the training examples and the fitted encoding."""
    trainable_df = filter_trainable_customers(customers)
    encoding = Encoding.fit(
        trainable_df,
        NUMERIC_FEATURES,
        BINARY_FEATURES,
        ONE_HOT_FEATURES,
        row_order=["saved_index", "id"],
        unplaced=[NO_INTERNET],
    )
    return (
        trainable_df.select("id", "label", encoding.features().alias("features")),
        encoding,
    )
