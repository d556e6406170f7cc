"""Column functions for fraud predictions, labels and log loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, as_column

# Well below 0.5 because a false negative (missed fraud) costs more than a false positive.
ALERT_THRESHOLD = 0.3
# Clip the likelihood so that log loss stays finite for confidently wrong predictions.
MIN_LIKELIHOOD = 1e-15


def prediction(
    probability: ColumnOrName = "fraud_probability", threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return 1 if the probability is at least the threshold, otherwise 0."""
    return (as_column(probability) >= threshold).cast("int")


def is_flagged() -> Column:
    """Return whether a payment's stored prediction flags it as fraud."""
    return F.col("fraud_prediction") == 1


def is_labelled() -> Column:
    """Return whether ``is_fraud`` is 0 or 1. The result is never null, so it is safe to negate."""
    label = F.col("is_fraud")
    return label.isNotNull() & label.isin(0, 1)


def log_loss(likelihood: ColumnOrName) -> Column:
    """Return the per-row log loss, given the predicted probability of the true class."""
    return -F.log(F.greatest(likelihood, F.lit(MIN_LIKELIHOOD)))
