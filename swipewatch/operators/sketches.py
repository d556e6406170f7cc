"""Approximate aggregations using mergeable sketches, which avoid sorting or shuffling rows at a small, documented error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.columns import count_below
from swipewatch.functions.scores import is_flagged, is_labelled
from swipewatch.functions.times import utc_date
from swipewatch.operators.frames import union_by_name
from swipewatch.workspace import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
SKETCH_BITS = 15
# Limit the size of an approximate curve, since its thresholds are sent to every task.
MAX_CURVE_POINTS = 10_000


def approx_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    label: str,
    quantiles: Mapping[int, float],
) -> DataFrame:
    """Estimate ``value`` per non-empty group and quantile, with the quantile's key as ``label`` and the group's ``transactions``."""
    estimates = F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    groups = rows.groupBy(*by).agg(
        F.count("*").alias("transactions"), estimates.alias("found")
    )
    exploded = groups.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(list(quantiles)), "found")).alias(
            label, value
        ),
    )
    return exploded.select(*by, label, "transactions", value)


def active_cards(payments: DataFrame) -> DataFrame:
    """Estimate distinct cards, flagged cards and transactions per day, per month and overall from daily HLL sketches."""
    distinct_columns = {
        "cards": F.col("cc_num"),
        "flagged_cards": F.when(is_flagged(), F.col("cc_num")),
        "distinct_transactions": F.col("trans_num"),
    }
    # Hash the values first because HLL sketches ignore empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        ).alias(name)
        for name, value in distinct_columns.items()
    )
    daily_sketches = payments.groupBy(
        utc_date("trans_date_trans_time").alias("day")
    ).agg(F.count("*").alias("size"), *sketches)
    day = F.col("day").cast("string")
    periods = daily_sketches.withColumn(
        "period_label",
        F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all"))),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_columns
    )
    return periods.groupBy("period_label").agg(
        F.sum("size").alias("transactions"), *estimates
    )


def approx_pr_curve(scores: DataFrame, recall_percents: Sequence[int]) -> DataFrame:
    """Estimate a ``threshold`` per split and target recall, and compute the exact precision and recall at it.

    The first scan sketches the scores of fraud rows. The second counts rows by the highest threshold they meet.
    """
    labelled = scores.filter(is_labelled()).withColumnRenamed(
        "fraud_probability", "threshold"
    )
    quantiles = {percent: 1 - percent / 100 for percent in recall_percents}
    frauds = labelled.filter(F.col("is_fraud") == 1)
    points = materialize(
        approx_quantiles(
            frauds, ["data_split"], "threshold", "recall_percent", quantiles
        )
    )

    collected_points = points.limit(MAX_CURVE_POINTS + 1).collect()
    if len(collected_points) > MAX_CURVE_POINTS:
        raise ValueError(
            f"The splits need more than {MAX_CURVE_POINTS} points; use the exact curve instead."
        )
    negated_thresholds = F.lit(
        sorted({-point.threshold for point in collected_points})
    ).cast("array<double>")
    highest_threshold_met = -F.get(
        negated_thresholds,
        count_below(negated_thresholds, len(collected_points), -F.col("threshold")),
    )
    threshold_counts = labelled.groupBy(
        "data_split", highest_threshold_met.alias("threshold")
    ).agg(F.count("*").alias("size"), F.sum("is_fraud").alias("frauds"))

    split_window = Window.partitionBy("data_split")
    cumulative_window = split_window.orderBy(F.desc_nulls_last("threshold"))
    true_positives = F.sum("frauds").over(cumulative_window)
    curve = union_by_name(points, threshold_counts).select(
        "data_split",
        "recall_percent",
        "threshold",
        F.try_divide(true_positives, F.sum("size").over(cumulative_window)).alias(
            "precision_score"
        ),
        F.try_divide(true_positives, F.sum("frauds").over(split_window)).alias(
            "recall_score"
        ),
    )
    return curve.filter(F.isnotnull("recall_percent"))
