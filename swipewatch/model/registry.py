"""File-based model registry that stores every version and tracks which one is deployed."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from swipewatch.filesystem import FileSystem
from swipewatch.model.saved import DEPLOYMENTS, Model, save_model
from swipewatch.sinks.versioned_table import VersionStore


class ModelRegistry:
    """An append-only model registry. Loading ``LIVE_MODEL`` from its directory returns the deployed version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder
        self._versions, self._deployments = (
            VersionStore(spark, f"{folder}/{subdir}")
            for subdir in ("versions", DEPLOYMENTS)
        )

    @property
    def has_deployment(self) -> bool:
        return bool(self._deployments.numbers())

    def add(self, model: Model, name: str, notes: Mapping[str, object]) -> str:
        """Save a new model version and return its directory."""
        version_dir = self._versions.folder(
            max(self._versions.numbers(), default=0) + 1
        )
        save_model(self._spark, model, version_dir, name, notes)
        return version_dir

    def deploy(self, version_dir: str, name: str) -> None:
        """Deploy a version by writing a pointer file atomically, so a crash leaves the old or the new model live."""
        pointer = f"{version_dir.removeprefix(f'{self.folder}/')}\n{name}"
        with self._deployments.commit(
            max(self._deployments.numbers(), default=0) + 1
        ) as staging_path:
            FileSystem(self._spark, staging_path).write_bytes(
                staging_path, pointer.encode()
            )
