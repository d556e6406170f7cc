"""Synthetic texts and small DataFrame builders for the tests."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        "ba de fi go ku la me ni po ru sa te ö ñá".split(), repeat=3
    )
]

# Inputs that every operator must handle: null, blank, non-Latin scripts, control characters and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "?!",
    "İstanbul ẞ 漢字 🙂 é \x00\x1f",
    "x" * 300_000,
    " ".join(VOCABULARY * 30),
]


def prose(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=num_words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with unique, out-of-vocabulary placeholders."""
    positions = set(positions)
    return " ".join(
        f"edit{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def table(
    spark: SparkSession, schema: dict[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    return make_df(spark, schema, [dict(zip(schema, row)) for row in rows])


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, {"doc_id": "bigint", "text": "string"}, rows)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add constant columns whose names may collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("extra")))
