"""Helpers for running vectorised code in Spark tasks and broadcasting the data it needs."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from swipewatch.llm.texts import SLICE_BYTES, slice_texts

MAX_VOCABULARY_FILE_BYTES = 256 << 20

# Spark's default batch size limit is eight times this. The JVM and the Python worker each retain several times
# the memory of their largest batch, outside the executor heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


class WorkerCachedBroadcast[Content, Built]:
    """Broadcast ``content`` and build an object from it once per Python worker. The caller must bound its size."""

    def __init__(
        self, spark: SparkSession, content: Content, factory: Callable[[Content], Built]
    ):
        self._shared = spark.sparkContext.broadcast({"content": content})
        self._build = factory

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of whole texts, returning one value per text.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def apply(values: pa.Array) -> pa.Array:
        results = [
            pa.array(func(values[chunk]), return_type)
            for chunk in slice_texts(values, slice_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, return_type).combine_chunks()

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for every reference.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        text_col
    )


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read a local tokenizer file from ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_VOCABULARY_FILE_BYTES:
        raise ValueError(f"{file} is too large to broadcast.")
    return file.read_bytes()
