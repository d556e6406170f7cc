"""Shared working storage that is accessible to all executors and survives executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from swipewatch.filesystem import FileSystem

log = logging.getLogger(__name__)

# Thread-local Spark property, inherited by the worker threads of ``run_concurrently``.
_SCRATCH_PROPERTY = "swipewatch.scratch"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="swipewatch-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_run_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    run_path = f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    log.info("Writing to %s.", run_path)
    return run_path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it can be reused without recomputation."""
    spark = df.sparkSession
    if scratch_dir := spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY):
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    get_checkpoint_dir(spark)
    return df.checkpoint()


@contextmanager
def temporary_results(spark: SparkSession, folder: str) -> Iterator[None]:
    """Redirect ``materialize`` to a scratch directory under the shared ``folder``, and delete that directory on exit."""
    sc = spark.sparkContext
    previous_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with FileSystem(spark, folder).scratch(folder) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)
