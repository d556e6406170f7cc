"""Calibrate the scores of a class-weighted model to observed fraud rates with isotonic regression."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem


def fit_correction(labelled_scores: DataFrame, path: str) -> None:
    """Fit a non-decreasing calibration of ``fraud_probability`` to ``is_fraud`` and save it to a new directory."""
    regression = IsotonicRegression(
        featuresCol="fraud_probability",
        labelCol="is_fraud",
        predictionCol="corrected_probability",
    )
    with FileSystem(labelled_scores.sparkSession, path).atomic(path) as staging_path:
        regression.fit(labelled_scores).save(staging_path)


def with_corrected(scores: DataFrame, path: str) -> DataFrame:
    """Add ``corrected_probability`` using the saved calibrator, or null if it was fitted on an empty dataset."""
    calibrator = IsotonicRegressionModel.load(path)
    if not len(calibrator.boundaries):
        return scores.withColumn("corrected_probability", F.lit(None).cast("double"))
    return calibrator.transform(scores)
