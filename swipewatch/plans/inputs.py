"""Shared readers for the validated and labelled splits in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators.features import labelled_features
from swipewatch.operators.validation import valid_transactions
from swipewatch.sources.tables import SPLITS, read_table
from swipewatch.threads import run_concurrently


def read_valid_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the valid, typed rows of the training or test table."""
    return valid_transactions(read_table(spark, data_dir, f"{split}_transactions"))


def labelled_split(
    spark: SparkSession, data_dir: str, split: str, *also: str
) -> DataFrame:
    """Return features, label and the ``also`` columns for a split's labelled rows. Card history spans the split."""
    return labelled_features(read_valid_split(spark, data_dir, split), *also)


def labelled_splits(
    spark: SparkSession, data_dir: str, *also: str
) -> dict[str, DataFrame]:
    """Run ``labelled_split`` on both splits concurrently and return the results keyed by split name."""
    tasks = (partial(labelled_split, spark, data_dir, split, *also) for split in SPLITS)
    return dict(zip(SPLITS, run_concurrently(spark, *tasks)))
