"""Feature engineering, preprocessing and fold assignment for the training and test tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.numbers import floor_div
from swipewatch.functions.scores import is_labelled
from swipewatch.model.layout import fit_layout, one_hot_positions, standardize
from swipewatch.operators.features import with_row_features
from swipewatch.operators.frames import union_splits
from swipewatch.operators.history import CARD_STATE, TABLE_ORDER, CardHistory
from swipewatch.operators.validation import validate_transactions, get_rejected_rows
from swipewatch.plans.inputs import labelled_split, labelled_splits, read_valid_split
from swipewatch.schemas import (
    CATEGORICAL_FEATURES,
    HISTORY_FEATURES,
    NUMERIC_FEATURES,
    ROW_FEATURES,
)
from swipewatch.sinks.append_table import AppendTable
from swipewatch.sinks.results import write_result
from swipewatch.sinks.versioned_table import VersionedTable
from swipewatch.sources.tables import read_splits
from swipewatch.sources.topic import INTAKE_LIMIT
from swipewatch.threads import run_concurrently
from swipewatch.training.selection import with_folds
from swipewatch.training.settings import BoostingSettings
from swipewatch.workspace import materialize, make_run_path


class IncrementalCardHistory:
    """Card history loaded incrementally by period. Each load reads only the new rows and each card's saved state."""

    def __init__(self, spark: SparkSession, path: str):
        self.states = VersionedTable(
            spark, f"{path}/card_states", CARD_STATE, ["cc_num"]
        )
        self.features = AppendTable(
            spark, f"{path}/features", {"idx": "bigint"} | HISTORY_FEATURES
        )

    def load(
        self, payments_df: DataFrame, period: int, keep_features: bool = True
    ) -> None:
        """Load the next period (zero-based) into the history. Reloading a period is a no-op."""
        next_period = self.states.next_version()
        if period > next_period:
            raise ValueError(
                f"Period {next_period} must be loaded before period {period}."
            )
        if period == next_period:
            payments_df = materialize(
                payments_df.select(*TABLE_ORDER.columns, "cc_num", "amt")
            )
            history = CardHistory(
                payments_df, earlier=self.states.read_keys(payments_df, before=period)
            )
            if keep_features:
                self.features.append(history.features(), f"period-{period}")
            self.states.upsert(history.states(), period)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age, calendar, distance and log-transformed features for each valid training row."""
    return with_row_features(read_valid_split(spark, data_dir, "train")).select(
        "idx", *ROW_FEATURES
    )


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's running transaction count and ten-row rolling mean amount over the valid training rows."""
    return (
        CardHistory(read_valid_split(spark, data_dir, "train"))
        .features()
        .select("idx", *HISTORY_FEATURES)
    )


def batch_scoped_card_history(
    spark: SparkSession, data_dir: str, batch_rows: int = INTAKE_LIMIT
) -> DataFrame:
    """Compute card history features for the training rows, resetting the history every batch as the scorer does."""
    batched_df = read_valid_split(spark, data_dir, "train").withColumn(
        "batch_id", floor_div("idx", batch_rows)
    )
    history = CardHistory(batched_df, scope=["batch_id"])
    return history.features().select(
        "idx", "batch_id", "tx_count_user", "amt_mean_user"
    )


def extend_card_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each card's state after the training period, then compute the test period's features incrementally."""
    history = IncrementalCardHistory(
        spark, output or make_run_path(spark, "card-history")
    )
    history.load(
        read_valid_split(spark, data_dir, "train"), period=0, keep_features=False
    )
    history.load(read_valid_split(spark, data_dir, "test"), period=1)
    return history.features.read().select("idx", "tx_count_user", "amt_mean_user")


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 14 features and the label, partitioned by split, excluding names, addresses and card numbers.

    The idx and rejection reason of each invalid or unlabelled row are written to ``set_aside``.
    """
    output = output or make_run_path(spark, "feature-matrix")
    validated_df = validate_transactions(union_splits(read_splits(spark, data_dir)))
    rejected_df = get_rejected_rows(
        validated_df.withColumn(
            "reason", F.coalesce("reason", F.when(~is_labelled(), "bad_label"))
        )
    )
    matrix_df, _ = run_concurrently(
        spark,
        lambda: write_result(
            union_splits(labelled_splits(spark, data_dir)),
            f"{output}/matrix",
            "data_split",
        ),
        lambda: write_result(
            rejected_df.select("data_split", "idx", "reason"), f"{output}/set_aside"
        ),
    )
    return matrix_df


def fit_preprocessing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the model input layout: means, standard deviations and categories of the training rows."""
    output = output or make_run_path(spark, "preprocessing")
    return write_result(
        fit_layout(labelled_split(spark, data_dir, "train")), f"{output}/layout"
    )


def standardize_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of both splits using only the training mean and standard deviation."""
    splits = {
        split: df.select("idx", *NUMERIC_FEATURES)
        for split, df in labelled_splits(spark, data_dir).items()
    }
    splits["train"] = materialize(splits["train"])
    return standardize(union_splits(splits), splits["train"])


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the test rows' categories to indices in the one-hot encoding fitted on the training rows."""
    train_df = read_valid_split(spark, data_dir, "train").filter(is_labelled())
    encoded_df = one_hot_positions(
        read_valid_split(spark, data_dir, "test").select("idx", *CATEGORICAL_FEATURES),
        train_df,
    )
    return encoded_df.select(
        "idx", "width", *(f"{name}_pos" for name in CATEGORICAL_FEATURES)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Assign each labelled training row a class weight and one of three folds, stratified by label."""
    labelled_df = materialize(
        read_valid_split(spark, data_dir, "train")
        .filter(is_labelled())
        .select("idx", "is_fraud")
    )
    weight = F.when(F.col("is_fraud") == 1, settings.fraud_weight).otherwise(1)
    return with_folds(labelled_df, settings.seed).select(
        "idx", "is_fraud", weight.alias("class_weight"), "fold"
    )
