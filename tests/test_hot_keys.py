"""Tests for the operators that mitigate data skew by spreading a hot key across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from swipewatch.operators import lookup, pieces
from swipewatch.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    look_up,
    look_up_sparse,
    salted_join,
)
from swipewatch.operators.pieces import PIECE_ROWS_SETTING, compute_range_chunks
from swipewatch.operators.running import (
    RunningAggregate,
    with_row_index,
    with_running_aggregates,
)
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df


@pytest.fixture
def copies_of_one_payment(spark):
    """A skewed DataFrame of 90,000 rows with the same timestamp, a third of which share the null key."""
    is_hot_key = F.col("id") % 3 == 0
    key = F.when(~is_hot_key, (F.col("id") % 20_000).cast("string"))
    return spark.range(90_000).select(
        "id", key.alias("key"), F.timestamp_seconds(F.lit(0)).alias("time")
    )


def summarize_hot_key_chunks(df):
    """Return the row count, min id and max id of each chunk of the hot key, in chunk order."""
    chunks = compute_range_chunks(df, ["key"], ["time", "id"], ["id"])
    by_chunk = df.filter(F.isnull("key")).groupBy(chunks.number.alias("piece"))
    return collect_rows(
        by_chunk.agg(F.count("*"), F.min("id"), F.max("id"))
        .orderBy("piece")
        .drop("piece")
    )


def test_hot_key_is_split_into_small_contiguous_chunks(
    configure, copies_of_one_payment
):
    configure(PIECE_ROWS_SETTING, 300)
    sizes, min_ids, max_ids = zip(*summarize_hot_key_chunks(copies_of_one_payment))
    assert sum(sizes) == 30_000
    assert max(sizes) < 3_000
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_sample_and_boundary_limits_cap_chunk_count_without_dropping_rows(
    configure, monkeypatch, copies_of_one_payment
):
    configure(PIECE_ROWS_SETTING, 1)
    monkeypatch.setattr(pieces, "MAX_SAMPLED_ROWS", 300)
    monkeypatch.setattr(pieces, "MAX_BOUNDARIES", 20)
    sizes = [size for size, _, _ in summarize_hot_key_chunks(copies_of_one_payment)]
    assert sum(sizes) == 30_000
    assert 10 < len(sizes) <= 21


@pytest.mark.parametrize("piece_size", [1, 7, 1000])
def test_chunked_running_aggregates_match_unchunked_results(spark, piece_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", None, "b"]), step, rng.choice([None, 1, 5, -9, 30]))
        for step in range(60)
    ]
    schema = {"key": "string", "step": "int", "value": "bigint"}
    window_args = ["key"], ["step"], F.floor(F.col("step") / piece_size)
    result = with_running_aggregates(
        with_row_index(
            make_df(spark, schema, [dict(zip(schema, row)) for row in rows]),
            *window_args,
            "position",
        ),
        *window_args,
        through=RunningAggregate(F.sum, "value"),
        before=RunningAggregate(F.max, "value", "before"),
        least=RunningAggregate(F.min, "value", "all"),
    )

    def aggregate_before(agg_fn, key, end_step):
        values = [
            value
            for row_key, step, value in rows
            if row_key == key and step < end_step and value is not None
        ]
        return agg_fn(values) if values else None

    expected = [
        (key, step, value, [row[0] for row in rows[:step]].count(key))
        + (
            aggregate_before(sum, key, step + 1),
            aggregate_before(max, key, step),
            aggregate_before(min, key, len(rows)),
        )
        for key, step, value in rows
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("join", [look_up, look_up_sparse])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_broadcast_lookups_match_each_row_once(
    spark, configure, join, broadcast_bytes, how
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    keys = ["hot"] * 200 + [None, None, "rare", "absent"]
    lookup_table = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    result = join(
        make_df(
            spark,
            {"id": "int", "key": "string"},
            [{"id": row_id, "key": key} for row_id, key in enumerate(keys)],
        ),
        make_df(
            spark,
            {"key": "string", "found": "int"},
            [{"key": key, "found": value} for key, value in lookup_table.items()],
        ),
        ["key"],
        ["id"],
        how,
    )
    expected = [
        (row_id, key, lookup_table.get(key))
        for row_id, key in enumerate(keys)
        if how == "left" or key in lookup_table
    ]
    assert_same_rows(result, expected)


def test_sparse_lookup_skips_shuffle_for_unmatched_rows_and_preserves_columns(
    spark, configure, monkeypatch
):
    shuffled_counts = []

    def salted_join_spy(df, *args):
        shuffled_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(lookup, "salted_join", salted_join_spy)
    configure(BROADCAST_BYTES_SETTING, 4000)
    df = spark.range(10_000).withColumns(
        dict.fromkeys(["_salt", "_word", "_bits", "_table_id"], F.lit("own"))
    )
    lookup_df = spark.range(0, 10_000, 20).withColumn("listed", F.lit(True))
    result = look_up_sparse(df, lookup_df, ["id"], ["id"], "left")
    assert_same_rows(
        result,
        [(row_id, *["own"] * 4, row_id % 20 == 0 or None) for row_id in range(10_000)],
    )
    assert 500 <= shuffled_counts[0] < 700


def test_broadcast_limit_measures_strings_in_bytes(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1000)
    assert fits_broadcast(
        make_df(spark, {"key": "string"}, [{"key": "short"}, {"key": None}])
    )
    assert not fits_broadcast(make_df(spark, {"key": "string"}, [{"key": "é" * 500}]))
