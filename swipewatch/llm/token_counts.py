"""Count the tokens in a corpus without materialising its token ids.

Pre-tokens are tokenised independently and repeat heavily, so each distinct pre-token is tokenised only once.
A document's total is the sum of frequency times token count over its pre-tokens.

Pre-token frequencies are highly skewed, so the join has two tiers. The most frequent pre-tokens, up to a byte
limit, are broadcast and aggregated map-side. Only the long tail is shuffled, and it has no hot keys.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipewatch.llm.columns import text_or_empty
from swipewatch.llm.pre_tokens import split_pre_tokens
from swipewatch.llm.tasks import WorkerCachedBroadcast, map_texts, read_vocabulary_file
from swipewatch.llm.texts import Texts, slice_texts
from swipewatch.llm.words import hash_spans
from swipewatch.workspace import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 4 << 20
_FREQUENCIES = "pre_token string, frequency bigint, known_tokens bigint, n_bytes bigint"


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizers library's byte-level BPE.

    No special tokens are added, but one that appears in a text counts as one token. Null and empty texts have zero
    bytes and tokens. Each input row yields one output row, including duplicate rows and rows with null or duplicate
    ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_vocabulary_file(tokenizer_path, DEFAULT_TOKENIZER)
    special = _get_special_tokens(json.loads(definition))
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
    )

    tokenizer = WorkerCachedBroadcast(spark, definition, _load_tokenizer)
    token_count = map_texts(
        "pre_token", partial(_count_bpe_tokens, tokenizer), pa.int32()
    )
    vocabulary = materialize(
        _count_pre_tokens(texts, special).withColumn("pieces", token_count)
    )
    is_frequent = _build_frequency_filter(vocabulary, broadcast_bytes)
    frequent = WorkerCachedBroadcast(
        spark,
        vocabulary.where(is_frequent).select("pre_token", "pieces").toArrow(),
        _TokenCountLookup,
    )

    schema = f"{texts.drop('text').schema.toDDL()}, {_FREQUENCIES}"
    frequencies = texts.mapInArrow(
        partial(_count_document_pre_tokens, frequent, special), schema
    )
    keyed_df = frequencies.withColumn(
        "pre_token", F.coalesce("pre_token", _make_document_row_key())
    )
    return _sum_per_row(
        keyed_df.join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
    )


def _make_document_row_key() -> Column:
    """Build a join key for summary rows, which have no pre-token. It matches no pre-token and avoids null-key skew."""
    return F.concat(F.lit("text "), F.hash("doc_id", "text_hash"))


def _get_special_tokens(definition: dict) -> list[bytes]:
    """Validate that the tokenizer splits text like ``split_pre_tokens``, and return its added tokens."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or definition.get("normalizer")
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
    ):
        raise ValueError(
            "Only plain byte-level tokenizers can be counted by pre-token."
        )
    return [token["content"].encode() for token in added_tokens]


def _load_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _count_bpe_tokens(
    tokenizer: WorkerCachedBroadcast, pre_tokens: pa.Array
) -> np.ndarray:
    encode = tokenizer.get().encode
    return np.array(
        [
            len(encode(pre_token, add_special_tokens=False))
            for pre_token in pre_tokens.to_pylist()
        ],
        np.int32,
    )


def _count_pre_tokens(texts: DataFrame, special: Sequence[bytes]) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``pre_token`` in the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                pre_tokens, _ = split_pre_tokens(
                    Texts.of(batch["text"][chunk]), special
                )
                values, counts = pre_tokens.value_counts().flatten()
                yield pa.record_batch(
                    {"pre_token": values.cast(pa.string()), "occurrences": counts}
                )

    counts = texts.select("text").mapInArrow(
        count_partition, "pre_token string, occurrences bigint"
    )
    return counts.groupBy("pre_token").agg(F.sum("occurrences").alias("occurrences"))


def _build_frequency_filter(vocabulary: DataFrame, max_bytes: int) -> Column:
    """Build a predicate that selects the most frequent pre-tokens that fit within ``max_bytes``."""
    level = F.floor(2 * F.log2("occurrences")).alias("level")
    sizes = (
        vocabulary.groupBy(level).agg(F.sum(F.octet_length("pre_token") + 8)).collect()
    )
    for cutoff_level, size in sorted(sizes, reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return level > cutoff_level
    return F.lit(True)


class _TokenCountLookup:
    """Hash table mapping frequent pre-tokens to their BPE token counts."""

    def __init__(self, table: pa.Table):
        pre_tokens = table["pre_token"].combine_chunks().cast(pa.large_binary())
        hashes, indices = np.unique(self._hash(pre_tokens), return_index=True)
        self._index = pd.Index(hashes)
        self._pre_tokens = pre_tokens.take(indices)
        self._pieces = table["pieces"].combine_chunks().take(indices)

    def pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        indices = self._index.get_indexer(self._hash(pre_tokens))
        indices = pa.array(indices, mask=indices < 0)
        is_match = pc.equal(self._pre_tokens.take(indices), pre_tokens)
        return (
            pc.if_else(is_match, self._pieces.take(indices), 0).fill_null(0).to_numpy()
        )

    @staticmethod
    def _hash(pre_tokens: pa.Array) -> np.ndarray:
        texts = Texts.of(pre_tokens)
        return hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:])


def _count_document_pre_tokens(
    frequent: WorkerCachedBroadcast,
    special: Sequence[bytes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each document, emit one summary row for its frequent pre-tokens and one row per distinct rare pre-token."""
    for batch in batches:
        for chunk in slice_texts(batch["text"], _SLICE_BYTES):
            keys = batch.drop_columns("text")[chunk]
            texts = Texts.of(batch["text"][chunk])
            pre_tokens, offsets = split_pre_tokens(texts, special)
            encoded = pre_tokens.dictionary_encode()
            doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            pairs, frequencies = np.unique(
                doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            doc_indices = pairs >> 32
            codes = pairs & 0xFFFFFFFF
            token_counts = frequent.get().pieces(encoded.dictionary)[codes]

            null_pre_tokens = pa.nulls(len(keys), pa.string())
            known_tokens = np.bincount(
                doc_indices, frequencies * token_counts, len(texts)
            ).astype(np.int64)
            yield _build_frequency_batch(
                keys,
                null_pre_tokens,
                known_tokens=known_tokens,
                n_bytes=np.diff(texts.offsets),
            )
            rare = np.flatnonzero(token_counts == 0)
            rare_pre_tokens = encoded.dictionary.take(codes[rare]).cast(pa.string())
            yield _build_frequency_batch(
                keys.take(doc_indices[rare]),
                rare_pre_tokens,
                frequency=frequencies[rare],
            )


def _build_frequency_batch(
    keys: pa.RecordBatch, pre_tokens: pa.Array, **columns: np.ndarray
) -> pa.RecordBatch:
    batch = keys.append_column("pre_token", pre_tokens)
    for name in ("frequency", "known_tokens", "n_bytes"):
        batch = batch.append_column(
            name,
            (
                pa.array(columns[name])
                if name in columns
                else pa.nulls(len(keys), pa.int64())
            ),
        )
    return batch


def _sum_per_row(joined_df: DataFrame) -> DataFrame:
    """Sum token counts by id and text hash, then divide each total evenly among the duplicate input rows."""
    total_tokens = F.sum(
        F.coalesce("known_tokens", F.col("frequency") * F.col("pieces"))
    )
    totals = joined_df.groupBy("doc_id", "text_hash").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.count("n_bytes").alias("copies"),
        total_tokens.alias("tokens"),
    )
    exploded_df = totals.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded_df.select(
        "doc_id", "n_bytes", F.expr("tokens DIV copies").alias("n_tokens")
    )
