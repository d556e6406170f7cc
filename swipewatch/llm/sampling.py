"""Bounded, deterministic samples for model training. Inference always runs on all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.columns import text_or_empty

_HASH_RANGE = 2**48


def sample_rows(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest key hashes, regardless of partitioning.

    Rows are pre-filtered by hash, since otherwise every partition would send its own top ``max_rows``.
    """
    fraction = _get_oversample_size(max_rows) / max(df.count(), 1)
    return (
        df.filter(_hash_sample_keys(keys) < fraction * _HASH_RANGE)
        .orderBy(_hash_sample_keys(keys))
        .limit(max_rows)
    )


def sample_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    group_size: Column,
    max_rows: int,
) -> DataFrame:
    """Sample each group like ``sample_rows``, pre-filtering by ``group_size`` to avoid shuffling entire groups."""
    candidates = df.filter(
        _hash_sample_keys(keys)
        < _get_oversample_size(max_rows)
        / F.greatest(group_size, F.lit(1))
        * _HASH_RANGE
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(_hash_sample_keys(keys))
    )
    return (
        candidates.withColumn("_place", row_number)
        .filter(F.col("_place") <= max_rows)
        .drop("_place")
    )


def sample_texts(
    df: DataFrame, keys: Sequence[str], text_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample like ``sample_rows``, capping the total text size at ``max_bytes`` so the result is safe to collect.

    Texts larger than a quarter of ``max_bytes`` are skipped so that they do not dominate the sample.
    """
    size = F.zeroifnull(F.octet_length(text_col))
    window = (
        Window.partitionBy(F.spark_partition_id())
        .orderBy(_hash_sample_keys(keys))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = sample_rows(df, keys, max_rows).coalesce(1).filter(size <= max_bytes // 4)
    return (
        sample.withColumn("_bytes", F.sum(size).over(window))
        .filter(F.col("_bytes") <= max_bytes)
        .drop("_bytes")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` non-empty documents labelled 0 or 1.

    Conflicting labels resolve to 1. If an id has several texts, the first in code point order is kept.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sampled_labels = sample_rows(valid_labels, ["doc_id"], max_rows)
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.col("text") != "")
    )
    return texts.groupBy("doc_id", "label").agg(
        text_or_empty(F.min("text")).alias("text")
    )


def _get_oversample_size(max_rows: int) -> int:
    """Return the pre-filter's target row count, chosen so that at least ``max_rows`` rows almost certainly pass."""
    return 2 * max_rows + 64


def _hash_sample_keys(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE))
