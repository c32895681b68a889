"""CLI commands that take plain arguments, run a job and return its main result.

``habitlens.cli`` registers each function in ``COMMANDS`` as a command, using its parameters as
the command's arguments and its docstring as the help text.
"""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from habitlens.basket import DEFAULT_TOP_K, jobs
from habitlens.basket.embeddings import MAX_CLUSTERS
from habitlens.basket.lists import collect_recommendation_lists
from habitlens.basket.model import TrainingMode
from habitlens.churn import comparison, customers, tuning
from habitlens.churn.scoring import ChurnModel
from habitlens.churn.tuned_comparison import write_tuned_comparison
from habitlens.courses import report as courses
from habitlens.courses.audience import AGE_REFERENCE_YEAR
from habitlens.courses.facts import DIMENSION_TABLES, CourseDimensions
from habitlens.courses.workload import REPORT_PERIOD, ReportPeriod
from habitlens.engagement import report as engagement
from habitlens.satisfaction.study import write_study
from habitlens.sources import schemas
from habitlens.sources.csv import read_csv
from habitlens.sources.parquet import read_table, read_tables, write_table
from habitlens.sources.stored import StoredTable
from habitlens.store.tables import Store
from habitlens.store.updates import build_merge_report
from habitlens.streaming.basket_lists import BasketListsJob
from habitlens.streaming.churn_scores import ChurnScoringJob
from habitlens.streaming.course_counts import HomeworkLoadJob, NewStudentsJob
from habitlens.streaming.job import StreamingJob
from habitlens.streaming.latest_posts import LatestPostsJob
from habitlens.streaming.store_updates import StoreUpdatesJob
from habitlens.streaming.top_products import TopProductsJob
from habitlens.workforce import report as workforce
from habitlens.workforce.hypotheses import run_hypothesis_tests
from habitlens.workforce.pay_review import write_pay_review


def submit(
    spark: SparkSession,
    work_dir: str,
    k: int = DEFAULT_TOP_K,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Train the recommender on all orders and write every customer's recommendations as CSV."""
    return jobs.submit(spark, work_dir, k, max_clusters)


def evaluate(
    spark: SparkSession,
    work_dir: str,
    k: int = DEFAULT_TOP_K,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Train the recommender with the last orders held out and measure its precision on them."""
    workspace = jobs.Workspace(spark, work_dir)
    return jobs.evaluate(workspace, *workspace.read_inputs(), k, max_clusters)


def backtest(
    spark: SparkSession, work_dir: str, folds: int = 3, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Retrain and score the recommender on each of the customers' last few orders."""
    workspace = jobs.Workspace(spark, work_dir)
    return jobs.backtest(workspace, *workspace.read_inputs(), folds, k)


def cold_products(
    spark: SparkSession,
    work_dir: str,
    k: int = DEFAULT_TOP_K,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Train the recommender including cold-start products, those seen only in first orders."""
    workspace = jobs.Workspace(spark, work_dir)
    return jobs.train_with_cold_start(
        workspace, *workspace.read_inputs(), k, max_clusters
    )


def recommend(
    spark: SparkSession, work_dir: str, users: list[int], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return recommendations for the given customers from the saved model."""
    return collect_recommendation_lists(
        jobs.Workspace(spark, work_dir)
        .model(TrainingMode.ALL_ORDERS)
        .recommend(users, k)
    )


def refresh(
    spark: SparkSession,
    work_dir: str,
    store_dir: str,
    tables_dir: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Merge the pending updates, retrain the recommender and publish new recommendations."""
    store = Store(spark, store_dir, tables_dir)
    updates = read_table(spark, tables_dir, "store_updates")
    return jobs.refresh(jobs.Workspace(spark, work_dir), store, updates, k)


def merge(spark: SparkSession, store_dir: str, tables_dir: str) -> DataFrame:
    """Merge the pending updates into the store and return a merge report."""
    store = Store(spark, store_dir, tables_dir)
    updates = read_table(spark, tables_dir, "store_updates")
    pre_merge_tables = [store.table(name).read() for name in ("products", "purchases")]
    store.merge_all(updates)
    return build_merge_report(*pre_merge_tables, updates)


def sync_catalogue(spark: SparkSession, store_dir: str, tables_dir: str) -> DataFrame:
    """Sync the store's catalogue to the latest full snapshot."""
    store = Store(spark, store_dir, tables_dir)
    changes = store.sync_catalogue(read_table(spark, tables_dir, "store_updates"))
    return changes.products.groupBy("action").count()


def receive_catalogue(
    spark: SparkSession, store_dir: str, tables_dir: str
) -> DataFrame:
    """Ingest incremental and full product files into the store in arrival order."""
    store = Store(spark, store_dir, tables_dir)
    return store.receive_catalogue_files(read_table(spark, tables_dir, "store_updates"))


def course_report(
    spark: SparkSession,
    exports_dir: str,
    report_dir: str,
    first_day: date = REPORT_PERIOD.first,
    last_day: date = REPORT_PERIOD.last,
    age_year: int = AGE_REFERENCE_YEAR,
) -> DataFrame:
    """Write the course report from the school's five CSV exports."""
    period = ReportPeriod(first_day, last_day)
    return courses.write_report(spark, exports_dir, report_dir, period, age_year)


def staff_report(spark: SparkSession, tables_dir: str, report_dir: str) -> DataFrame:
    """Write the workforce report from the employees table."""
    return workforce.write_report(
        read_table(spark, tables_dir, "employees"), report_dir
    )


def pay_review(
    spark: SparkSession, tables_dir: str, grid_csv: str, report_dir: str
) -> DataFrame:
    """Compare each position's pay with the midpoints of a pay grid file."""
    return write_pay_review(
        read_table(spark, tables_dir, "employees"), grid_csv, report_dir
    )


def staff_hypotheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether ratings depend on the manager, and tenure on marital status or age."""
    return run_hypothesis_tests(read_table(spark, tables_dir, "employees"))


def post_report(
    spark: SparkSession, pages_dir: str, report_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Write the engagement report from the saved feed pages."""
    return engagement.write_report(spark, pages_dir, report_dir, time_zone)


def satisfaction_study(
    spark: SparkSession, answers_csv: str, report_dir: str
) -> DataFrame:
    """Write the satisfaction study from the customer survey responses."""
    return write_study(spark, answers_csv, report_dir)


def churn_compare(
    spark: SparkSession, customers_csv: str, report_dir: str
) -> DataFrame:
    """Profile the customer file and compare six churn classifiers."""
    return comparison.write_comparison(spark, customers_csv, report_dir)


def churn_tune(
    spark: SparkSession,
    customers_csv: str,
    report_dir: str,
    search: Literal["quick", "full", "neighbors", "logistic"] = "quick",
) -> DataFrame:
    """Tune the churn classifiers' hyperparameters with five-fold cross-validation."""
    split = comparison.write_split(
        customers.read_cleaned_customers(spark, customers_csv), report_dir
    )
    searches = {
        "quick": lambda: tuning.tune(split, report_dir),
        "full": lambda: tuning.tune(split, report_dir, tuning.FULL_GRIDS),
        "neighbors": lambda: tuning.search_neighbor_count(split, report_dir),
        "logistic": lambda: tuning.search_strength(split, report_dir),
    }
    return write_table(searches[search](), report_dir, f"{search}_search").filter(
        "chosen"
    )


def churn_tuning_gain(
    spark: SparkSession,
    customers_csv: str,
    report_dir: str,
    search: Literal["quick", "full"] = "quick",
) -> DataFrame:
    """Compare all six churn classifiers before and after tuning."""
    grids = tuning.FULL_GRIDS if search == "full" else tuning.QUICK_GRIDS
    return write_tuned_comparison(
        customers.read_cleaned_customers(spark, customers_csv), report_dir, grids
    )


def churn_train(spark: SparkSession, customers_csv: str, model_dir: str) -> DataFrame:
    """Fit and save the logistic regression churn model used to score incoming customers."""
    ChurnModel.fit(read_csv(spark, customers_csv, schemas.SUBSCRIBERS)).save(
        spark, model_dir
    )
    return StoredTable(spark, model_dir).read()


def follow_customers(
    spark: SparkSession, inbox: str, job_dir: str, model_dir: str
) -> DataFrame:
    """Score the customer records that have arrived since the last run."""
    return _process_pending_files(ChurnScoringJob(spark, job_dir, model_dir), inbox)


def follow_updates(
    spark: SparkSession, inbox: str, job_dir: str, tables_dir: str
) -> DataFrame:
    """Apply the update files that have arrived since the last run."""
    return _process_pending_files(StoreUpdatesJob(spark, job_dir, tables_dir), inbox)


def follow_lists(
    spark: SparkSession, inbox: str, job_dir: str, tables_dir: str, model_dir: str
) -> DataFrame:
    """Update recommendations for the customers in newly arrived order files."""
    return _process_pending_files(
        BasketListsJob(spark, job_dir, tables_dir, model_dir), inbox
    )


def follow_orders(
    spark: SparkSession, inbox: str, job_dir: str, tables_dir: str
) -> DataFrame:
    """Update each customer's top products with newly arrived order lines."""
    return _process_pending_files(
        TopProductsJob(spark, job_dir, read_table(spark, tables_dir, "products")), inbox
    )


def follow_attempts(
    spark: SparkSession,
    inbox: str,
    job_dir: str,
    tables_dir: str,
    count: Literal["new_students", "homework_load"],
) -> DataFrame:
    """Update a monthly count per course with newly arrived lesson attempts."""
    job_class = NewStudentsJob if count == "new_students" else HomeworkLoadJob
    dimensions = CourseDimensions(*read_tables(spark, tables_dir, *DIMENSION_TABLES))
    return _process_pending_files(job_class(spark, job_dir, dimensions), inbox)


def follow_pages(spark: SparkSession, inbox: str, job_dir: str) -> DataFrame:
    """Update the latest version of each post from newly arrived feed pages."""
    return _process_pending_files(LatestPostsJob(spark, job_dir), inbox)


def _process_pending_files(job: StreamingJob, inbox: str) -> DataFrame:
    job.catch_up(inbox)
    return job.result()


COMMANDS = (
    submit,
    evaluate,
    backtest,
    cold_products,
    recommend,
    refresh,
    merge,
    sync_catalogue,
    receive_catalogue,
    course_report,
    staff_report,
    pay_review,
    staff_hypotheses,
    post_report,
    satisfaction_study,
    churn_compare,
    churn_tune,
    churn_tuning_gain,
    churn_train,
    follow_customers,
    follow_updates,
    follow_lists,
    follow_orders,
    follow_attempts,
    follow_pages,
)
