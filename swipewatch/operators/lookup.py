"""Skew-tolerant joins against lookup tables of any size that have few rows per join key."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.frames import union_by_name, unique_column_name
from swipewatch.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.swipewatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Keys that account for at least this fraction of the rows are each salted across SALTS tasks.
HOT_SHARE = 0.001
SALTS = 256

# Limits on the number and byte length of the string literals inlined in an IN filter.
MAX_LISTED_VALUES, MAX_LISTED_BYTES = 4000, 100

_FIELD_BYTES = 16
# Number of Bloom filter bits set per key, all within one 64-bit word.
_BITS_PER_KEY = 3

JoinType = Literal["inner", "left"]


def fits_broadcast(table: DataFrame) -> bool:
    """Estimate whether a table of numeric, datetime, string and binary columns fits within the broadcast limit."""
    varlen_cols = [
        name for name, sql_type in table.dtypes if sql_type in ("string", "binary")
    ]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in varlen_cols),
        F.lit(_FIELD_BYTES * len(table.columns)),
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_limit(table)


def _broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def build_pushdown_filter(table: DataFrame, name: str) -> Column:
    """Build a predicate matching every value of a string column, so Parquet can skip pages of sorted data.

    Falls back to a literal true if the values are too numerous or too long to inline.
    """
    prefixes = table.select(
        F.hex(
            F.substring(F.col(name).cast("string").cast("binary"), 1, MAX_LISTED_BYTES)
        )
    )
    values = [
        value
        for (value,) in prefixes.distinct()
        .dropna()
        .limit(MAX_LISTED_VALUES + 1)
        .collect()
    ]
    has_long_value = any(len(value) == 2 * MAX_LISTED_BYTES for value in values)
    if (
        has_long_value
        or len(values) > MAX_LISTED_VALUES
        or dict(table.dtypes)[name] != "string"
    ):
        return F.lit(True)
    literals = ", ".join(f"CAST(X'{value}' AS STRING)" for value in values)
    return F.expr(f"`{name}` IS NULL OR `{name}` IN ({literals or 'NULL'})")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: JoinType,
) -> DataFrame:
    """Run a null-safe join, broadcasting ``table`` if its measured size allows and using ``salted_join`` otherwise."""
    table = materialize(table)
    if fits_broadcast(table):
        return null_safe_join(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, row_id, how)


def look_up_sparse(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: JoinType,
) -> DataFrame:
    """Join like ``look_up``, optimized for wide rows that rarely match, such as documents against a duplicates list.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast and only the rows that pass it are
    shuffled. False positives increase as the filter saturates but do not affect the result. ``rows`` is evaluated up
    to three times and must be deterministic, and the join keys must have the same types on both sides.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return null_safe_join(rows, F.broadcast(table), keys, how)

    word_index, mask = _bloom_position(
        keys, words=max(1, _broadcast_limit(table) // (2 * _FIELD_BYTES))
    )
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    bloom_df = F.broadcast(
        materialize(
            table.groupBy(word_index.alias(word_col)).agg(
                F.bit_or(mask).alias(bits_col)
            )
        )
    )
    might_match = (word_index == F.col(word_col)) & (
        mask.bitwiseAND(F.col(bits_col)) == mask
    )
    joined_df = salted_join(
        rows.join(bloom_df, might_match, "left_semi"), table, keys, row_id, how
    )
    return (
        joined_df
        if how == "inner"
        else union_by_name(joined_df, rows.join(bloom_df, might_match, "left_anti"))
    )


def _bloom_position(keys: Sequence[str], words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask in a Bloom filter of ``words`` words, using six hash bits per mask bit."""
    *bit_hashes, word_hash = (
        F.shiftright(F.xxhash64(*keys), 6 * i) for i in range(_BITS_PER_KEY + 1)
    )
    masks = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(63).cast("int")
        )
        for h in bit_hashes
    )
    return F.pmod(word_hash, words), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: JoinType,
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys by ``row_id`` and replicates the lookup rows of those keys only.

    Detecting hot keys takes an extra pass over ``rows``, unless ``hot_key_hashes`` supplies their ``xxhash64`` values.
    """
    key_hash = F.xxhash64(*keys)
    if hot_key_hashes is None:
        hot_key_hashes = (
            rows.select(key_hash.alias("key_hash"))
            .freqItems(["key_hash"], HOT_SHARE)
            .first()[0]
        )
    salt_col = unique_column_name(rows, "_salt")
    num_salts = F.when(key_hash.isin(hot_key_hashes), SALTS).otherwise(1)
    salted_df = rows.withColumn(salt_col, F.pmod(F.hash(*row_id), num_salts))
    replicated_df = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, salt_col], how).drop(
        salt_col
    )


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Join on ``keys``, treating null keys as equal."""
    key_aliases = {key: unique_column_name(rows, f"_table_{key}") for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
