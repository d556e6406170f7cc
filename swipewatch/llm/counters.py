"""Count hashed words or n-grams across a corpus in a fixed-size counter table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from swipewatch.llm.texts import slice_texts

NUM_COUNTERS = 1 << 22

_NUM_SHARDS = 256
_SHARD_SCHEMA = "stripe bigint, counts binary"


def get_counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_COUNTERS - 1)).view(np.int64)


def count_hashes(
    docs: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``hash_fn`` to the ``text`` column and return the number of hashes that map to each counter.

    Each task builds a table of partial counts. The tables are split into shards, which are summed in parallel.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                np.add.at(
                    counts, get_counter_indices(hash_fn(batch["text"][row_slice])), 1
                )
        if counts.any():
            yield pa.record_batch(
                {
                    "stripe": range(_NUM_SHARDS),
                    "counts": list(map(_pack, np.split(counts, _NUM_SHARDS))),
                }
            )

    def sum_shard(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _unpack(packed.as_py()) for batch in batches for packed in batch["counts"]
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "counts": [_pack(total)]})

    shards = (
        docs.select("text")
        .mapInArrow(count_partition, _SHARD_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(sum_shard, _SHARD_SCHEMA)
    )
    totals = np.zeros((_NUM_SHARDS, NUM_COUNTERS // _NUM_SHARDS), np.int64)
    for shard_id, packed in shards.collect():
        totals[shard_id] = _unpack(packed)
    return totals.ravel()


def _pack(counts: np.ndarray) -> bytes:
    return zstandard.compress(
        counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    raw_bytes = zstandard.decompress(packed)
    return np.frombuffer(
        raw_bytes, f"u{len(raw_bytes) * _NUM_SHARDS // NUM_COUNTERS}"
    ).astype(np.int64)
