"""Split large ordered groups into contiguous chunks so that no window partition holds an entire hot key.

Boundaries are sampled, as in range partitioning. They only affect how work is distributed:
every row is still processed, and any set of boundaries gives the same results.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from swipewatch.functions.columns import count_below

PIECE_ROWS_SETTING = "spark.swipewatch.pieceRows"
DEFAULT_PIECE_ROWS = 20_000
# Taking several samples per chunk balances chunk sizes and avoids splitting a small group by chance.
SAMPLES_PER_PIECE = 4

# Limit the data collected to the driver and sent to tasks, regardless of input size or key length.
# Once a limit is reached, chunks get larger instead.
MAX_SAMPLED_ROWS = 200_000
SAMPLING_TASKS = 4
MAX_BOUNDARIES = 32_000
MAX_BOUNDARY_TEXT_BYTES = 200


@dataclass(frozen=True)
class RangeChunks:
    """Chunk assignment columns. ``number`` is non-decreasing in a group's sort order, and 0 for unsplit groups.

    ``is_split`` marks the rows of split groups; it is None if no group is split.
    """

    number: Column
    is_split: Column | None = None


def compute_range_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_id: Sequence[str]
) -> RangeChunks:
    """Compute range chunks for large ``keys`` groups, sorted ascending by the non-null columns in ``order``.

    Rows are sampled by a hash of ``row_id``. Spark pushes that filter down to the scan, so only
    the sampled rows are parsed.
    """
    dtypes = dict(rows.dtypes)
    group_hash = F.xxhash64(*keys)
    sort_columns = [
        F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
        for name in order
    ]
    position = F.struct(group_hash.alias("group_hash"), *sort_columns)
    for name in order:
        if dtypes[name] == "string":
            rows = rows.filter(F.octet_length(name) <= MAX_BOUNDARY_TEXT_BYTES)

    rows_per_chunk = int(
        rows.sparkSession.conf.get(PIECE_ROWS_SETTING, str(DEFAULT_PIECE_ROWS))
    )
    samples_per_chunk = min(SAMPLES_PER_PIECE, rows_per_chunk)
    sample = _sample_positions(
        rows, position, row_id, one_in=rows_per_chunk // samples_per_chunk
    )
    boundaries = _choose_boundaries(
        [row.position for row in sample.collect()], samples_per_chunk
    )
    if not boundaries:
        return RangeChunks(F.lit(0))
    # Spark constant-folds this into one array; building it from literals would take a JVM call per value.
    sorted_boundaries = F.from_json(
        F.lit(json.dumps([boundary.asDict() for boundary in boundaries])),
        f"array<{sample.schema['position'].dataType.simpleString()}>",
    )
    is_split = group_hash.isin(sorted({boundary.group_hash for boundary in boundaries}))
    return RangeChunks(
        F.when(
            is_split, count_below(sorted_boundaries, len(boundaries), position)
        ).otherwise(0),
        is_split,
    )


def _sample_positions(
    rows: DataFrame, position: Column, row_id: Sequence[str], one_in: int
) -> DataFrame:
    """Sample ``position`` at a rate of ``1 / one_in``, downsampling uniformly to at most ``MAX_SAMPLED_ROWS``."""
    sample_hash = F.xxhash64(*row_id, F.lit("pieces"))
    sample = rows.filter(F.pmod(sample_hash, one_in) == 0).select(
        sample_hash.alias("draw"), position.alias("position")
    )
    # Each task returns its own lowest hashes for the limit, so repartition into a few tasks first.
    return (
        sample.repartition(SAMPLING_TASKS, "draw")
        .orderBy("draw")
        .limit(MAX_SAMPLED_ROWS)
    )


def _choose_boundaries(positions: list[Row], samples_per_chunk: int) -> list[Row]:
    """Return the last sampled position of each chunk in ascending order, excluding each group's final chunk."""
    groups = (
        list(samples)
        for _, samples in groupby(
            sorted(positions), key=lambda position: position.group_hash
        )
    )
    candidates = [
        boundary
        for samples in groups
        for boundary in samples[samples_per_chunk - 1 : -1 : samples_per_chunk]
    ]
    return candidates[:: max(1, math.ceil(len(candidates) / MAX_BOUNDARIES))]
