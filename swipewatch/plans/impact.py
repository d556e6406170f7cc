"""Financial impact of a saved model, which recall and precision do not capture."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.model.saved import LIVE_MODEL
from swipewatch.model.scoring import load_scorer
from swipewatch.operators import losses
from swipewatch.operators.frames import union_splits
from swipewatch.plans.inputs import labelled_split

REVIEW_COSTS = (1, 5, 25, 100)
LONGEST_PAUSE_IN_BURST = timedelta(days=2)


def cheapest_threshold(
    spark: SparkSession,
    data_dir: str,
    model: str = LIVE_MODEL,
    review_costs: Sequence[float] = REVIEW_COSTS,
) -> DataFrame:
    """Find the threshold that minimizes total cost on the test rows for each per-alert review cost."""
    scored_df = load_scorer(spark, data_dir, model).score(
        labelled_split(spark, data_dir, "test", "amt")
    )
    return losses.find_min_cost_thresholds(
        union_splits({"test": scored_df}), review_costs
    ).drop("data_split")


def fraud_burst_detection(
    spark: SparkSession,
    data_dir: str,
    model: str = LIVE_MODEL,
    longest_pause: timedelta = LONGEST_PAUSE_IN_BURST,
) -> DataFrame:
    """Measure how soon each fraud burst in the test rows raises its first alert, since one alert blocks the card."""
    test_df = labelled_split(
        spark, data_dir, "test", "cc_num", "trans_date_trans_time", "amt"
    )
    scored_df = load_scorer(spark, data_dir, model).score(
        test_df.filter(F.col("is_fraud") == 1)
    )
    return losses.fraud_bursts(scored_df, longest_pause)
