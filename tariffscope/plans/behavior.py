"""Jobs over the behaviour snapshot: churn, cleaning, splits and scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.operators import behavior as bh
from tariffscope.operators import churn, splits
from tariffscope.session import report_path
from tariffscope.sources.files import write_parquet, write_report
from tariffscope.sources.tables import read_table

PREPARED_COLUMNS = ["calls", "minutes", "messages", "mb_used", "usage_total", "is_ultra", "split"]


def load_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour snapshot with standard column names and types."""
    return bh.conform_behavior(read_table(spark, data_dir, "users_behavior"))


# --- churn -----------------------------------------------------------------

def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active (1) or inactive (0) flag per subscriber and label."""
    return churn.user_activity(load_behavior(spark, data_dir))


def churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and retention share per plan label."""
    return churn.churn_by_plan(churn.user_activity(load_behavior(spark, data_dir)))


def churn_retention_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Churn and retention share per plan label, written as ``rates`` to ``out`` (a fresh
    folder by default) with the verdict on which plan retains better."""
    folder = out or report_path(spark, "churn_retention")
    rates = write_report({"rates": churn_rates(spark, data_dir)}, folder)["rates"]
    write_report({"verdict": churn.retention_comparison(rates)}, folder)
    return rates


def retention_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both labels' churn and retention and the plan that retains better."""
    return churn.retention_comparison(churn_rates(spark, data_dir))


def churn_by_usage_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn share per tenth of subscribers by usage."""
    return churn.churn_by_usage_decile(load_behavior(spark, data_dir))


# --- cleaning --------------------------------------------------------------

def deduplicate_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct value combinations, each with the smallest row id."""
    return bh.deduplicate(load_behavior(spark, data_dir))


def block_cohort_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage per block of 100 row ids."""
    return bh.block_cohort_usage(load_behavior(spark, data_dir))


def usage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five snapshot rows in column order, NULLs first."""
    return bh.preview(load_behavior(spark, data_dir), 5)


# --- splits ----------------------------------------------------------------

def clean_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Clean rows (complete in all five values) with a 60/20/20 split by class."""
    clean = bh.clean_for_models(load_behavior(spark, data_dir))
    return splits.assign_splits(clean, splits.SIXTY_TWENTY_TWENTY, seed=seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 60/20/20 split that keeps class shares."""
    return clean_split(spark, data_dir).select(*bh.BEHAVIOR_COLUMNS, "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable unstratified 80/10/10 split."""
    clean = bh.clean_for_models(load_behavior(spark, data_dir))
    return splits.assign_splits(clean, splits.EIGHTY_TEN_TEN, label=None).select(
        *bh.BEHAVIOR_COLUMNS, "split")


def prepared_ml_data(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """De-duplicated rows complete in minutes, messages, MB and label, with
    ``usage_total`` and a 60/20/20 split by class (``calls`` may be NULL)."""
    clean = bh.clean_for_models(load_behavior(spark, data_dir),
                                required=["minutes", "messages", "mb_used", "is_ultra"],
                                keep_key=False)
    with_total = bh.with_usage_total(clean)
    return splits.assign_splits(with_total, splits.SIXTY_TWENTY_TWENTY, seed=seed).select(
        *PREPARED_COLUMNS)


@dataclass
class PreparedData:
    data: DataFrame
    class_balance: DataFrame
    split_sizes: DataFrame


def prepare_and_export(spark: SparkSession, data_dir: str, out: str) -> PreparedData:
    """Write each split (features and label together, partitioned by split) and the
    whole clean table, then class shares and split sizes computed from the files."""
    data = prepared_ml_data(spark, data_dir)
    write_parquet(data, f"{out}/ml_splits", partition_by=["split"])
    stored = spark.read.schema(data.schema).parquet(f"{out}/ml_splits").select(*PREPARED_COLUMNS)
    write_parquet(stored.drop("split"), f"{out}/ml_clean")
    return PreparedData(stored, **write_report({"class_balance": splits.class_balance(stored),
                                                "split_sizes": splits.split_sizes(stored)}, out))


def prepare_ml_data(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean behaviour rows with usage total and split label, written to ``out`` (a fresh
    folder by default) for training jobs."""
    return prepare_and_export(spark, data_dir, out or report_path(spark, "ml_data")).data


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label shares within each split of the prepared data."""
    return splits.class_balance(prepared_ml_data(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and features per split of the prepared data."""
    return splits.split_sizes(prepared_ml_data(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the four features using training-split statistics."""
    split = clean_split(spark, data_dir)
    z = splits.standardize(split, split.where(F.col("split") == "train"))
    return z.select("split", "is_ultra", *[f"z_{c}" for c in bh.FEATURES])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights balancing the label over the training split."""
    split = clean_split(spark, data_dir)
    return splits.balanced_weights(split.where(F.col("split") == "train"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified cross-validation folds over the training rows."""
    train = clean_split(spark, data_dir).where(F.col("split") == "train")
    return splits.assign_folds(train, 5).select(*bh.BEHAVIOR_COLUMNS, "fold")
