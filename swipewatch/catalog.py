"""Catalog of jobs that require only a Spark session and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from swipewatch.plans import (
    dashboard,
    estimates,
    evaluation,
    features,
    impact,
    ingest,
    investigation,
    monitoring,
    retraining,
    scoring,
    storage,
    training,
)
from swipewatch.streaming import (
    application,
    cards,
    deadline,
    intake,
    live_panels,
    recovery,
    scorer,
)

_MODEL_MODULES = (features, training, retraining, scoring, evaluation, impact)
_DATA_MODULES = (ingest, storage, dashboard, estimates, monitoring, investigation)
_STREAMING_MODULES = (
    scorer,
    recovery,
    intake,
    cards,
    live_panels,
    deadline,
    application,
)


def data_folder_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODEL_MODULES + _DATA_MODULES + _STREAMING_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
