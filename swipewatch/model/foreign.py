"""Score with an external model file, treated as a black box that returns class probabilities.

``.onnx`` files require onnxruntime on the executors and one input per feature, named after the feature.
Any other file is loaded as a pickled estimator whose ``predict_proba`` takes a pandas DataFrame of features.
Unpickling can execute arbitrary code, so only load trusted files.
"""

import io
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem
from swipewatch.functions.scores import ALERT_THRESHOLD
from swipewatch.model.saved import ModelError
from swipewatch.model.scoring import Scorer
from swipewatch.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

MAX_FILE_BYTES = 256 << 20

_TENSOR_TYPES = {
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
    "tensor(int64)": np.int64,
}

PredictProba = Callable[[pd.DataFrame], np.ndarray]


def load_external_scorer(
    spark: SparkSession, path: str, threshold: float = ALERT_THRESHOLD
) -> Scorer:
    """Load a scorer from a model file, validating it on the driver to fail fast. Each task deserializes it once."""
    content = _read_model_file(spark, path)
    deserialize_model = _open_onnx if path.endswith(".onnx") else _open_pickle
    try:
        deserialize_model(content)
    except Exception as error:
        raise ModelError(f"{path} is not a usable model: {error}") from error
    broadcast_model = spark.sparkContext.broadcast(content)

    def fraud_probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        predict_proba = deserialize_model(broadcast_model.value)
        for batch in batches:
            scores = pd.Series(
                np.asarray(predict_proba(batch), float).reshape(len(batch), -1)[:, -1]
            )
            if not scores.between(0, 1).all():
                raise ValueError(
                    "The model returned something other than probabilities."
                )
            yield scores

    # Marked nondeterministic only to prevent a downstream filter from re-evaluating the UDF.
    score_udf = F.pandas_udf(fraud_probability, "double").asNondeterministic()
    numeric_columns = (
        F.col(name).cast("double").alias(name) for name in NUMERIC_FEATURES
    )
    return Scorer(
        score_udf(F.struct(*numeric_columns, *CATEGORICAL_FEATURES)), threshold
    )


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise ModelError(f"There is no model file {path}.")
    if fs.size(path) > MAX_FILE_BYTES:
        raise ModelError(f"{path} is too large to send to every executor.")
    return fs.read_bytes(path)


def _open_pickle(content: bytes) -> PredictProba:
    try:
        import joblib
    except ImportError:
        return pickle.loads(content).predict_proba
    return joblib.load(io.BytesIO(content)).predict_proba


def _open_onnx(content: bytes) -> PredictProba:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    input_types = {tensor.name: tensor.type for tensor in session.get_inputs()}
    if unknown_inputs := input_types.keys() - set(FEATURES):
        raise ValueError(
            f"it asks for inputs that are no features: {sorted(unknown_inputs)}"
        )

    def to_tensor(column: pd.Series) -> np.ndarray:
        if input_types[column.name] == "tensor(string)":
            return column.fillna("").to_numpy(object)[:, None]
        return column.astype(_TENSOR_TYPES[input_types[column.name]]).to_numpy()[
            :, None
        ]

    def predict_proba(features: pd.DataFrame) -> np.ndarray:
        # Classifiers output the label first and the probabilities last, as a matrix or as one map per row.
        scores = session.run(
            None, {name: to_tensor(features[name]) for name in input_types}
        )[-1]
        return pd.DataFrame(scores).sort_index(axis=1).to_numpy()

    return predict_proba
