"""Batch scoring with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.numbers import finite_sum
from swipewatch.functions.scores import is_flagged, prediction
from swipewatch.model.saved import CANDIDATE_MODEL, LIVE_MODEL
from swipewatch.model.scoring import Scorer, load_scorer
from swipewatch.operators.features import with_features
from swipewatch.operators.validation import (
    get_valid_rows,
    validate_transactions,
    get_rejected_rows,
)
from swipewatch.plans.inputs import labelled_split, read_valid_split
from swipewatch.schemas import SCORE
from swipewatch.sinks.results import write_result
from swipewatch.sinks.scored_table import ScoredTable
from swipewatch.sources.tables import read_table
from swipewatch.threads import run_concurrently
from swipewatch.workspace import make_run_path


def score_table(transactions: DataFrame, scorer: Scorer, output: str) -> DataFrame:
    """Validate raw rows, writing valid ones with features and scores to ``scored`` and the rest to ``quarantine``."""
    spark = transactions.sparkSession
    validated_df = validate_transactions(transactions)
    table = ScoredTable(spark, f"{output}/scored")
    run_concurrently(
        spark,
        lambda: table.append(
            scorer.score(with_features(get_valid_rows(validated_df))), "batch"
        ),
        lambda: write_result(get_rejected_rows(validated_df), f"{output}/quarantine"),
    )
    return table.read()


def batch_score_transactions(
    spark: SparkSession,
    data_dir: str,
    model: str = LIVE_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score the whole test table with a saved model and flag rows at or above the threshold."""
    scorer = load_scorer(spark, data_dir, model)
    transactions = read_table(spark, data_dir, "test_transactions")
    return score_table(
        transactions, scorer, output or make_run_path(spark, "scores")
    ).select("idx", "trans_num", *SCORE)


def explain_alerts(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Compute each feature's contribution to the score of every flagged test row."""
    scorer = load_scorer(spark, data_dir, model)
    flagged_df = scorer.score(
        with_features(read_valid_split(spark, data_dir, "test"))
    ).filter(is_flagged())
    return scorer.explain(flagged_df).select(
        "idx", "feature", "fraud_probability", "contribution"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Compute each feature's mean absolute margin contribution on the test rows, and its signed mean per class."""
    contributions_df = load_scorer(spark, data_dir, model).explain(
        with_features(read_valid_split(spark, data_dir, "test"))
    )
    return contributions_df.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_size"),
        F.avg(F.when(F.col("is_fraud") == 1, F.col("contribution"))).alias(
            "mean_on_frauds"
        ),
        F.avg(F.when(F.col("is_fraud") == 0, F.col("contribution"))).alias(
            "mean_on_others"
        ),
    )


def compare_saved_models(
    spark: SparkSession,
    data_dir: str,
    live: str = LIVE_MODEL,
    candidate: str = CANDIDATE_MODEL,
) -> DataFrame:
    """Compare live and candidate predictions on labelled test rows, with the amounts affected, before promotion."""
    models = {"live": live, "candidate": candidate}
    probabilities = {
        role: load_scorer(spark, data_dir, name).probability
        for role, name in models.items()
    }
    return (
        labelled_split(spark, data_dir, "test", "amt")
        .withColumns(probabilities)
        .groupBy(
            "is_fraud",
            *(prediction(role).alias(f"{role}_prediction") for role in models),
        )
        .agg(
            F.count("*").alias("transactions"),
            finite_sum("amt").alias("amount_sum"),
            *(F.avg(role).alias(f"{role}_mean") for role in models),
        )
    )
