"""Byte-level BPE encoding and decoding as column functions. Neither needs a shuffle."""

from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.pre_tokens import split_pre_tokens
from swipewatch.llm.tasks import WorkerCachedBroadcast, map_texts, read_vocabulary_file
from swipewatch.llm.texts import Texts, slice_by_size
from swipewatch.llm.transducer import MergeTransducer, IncrementalUtf8Decoder
from swipewatch.operators.frames import unique_column_name

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
STEP_TOKENS = 1024

ReportFn = Callable[[pa.Array, pa.Array, pa.Array], list[pa.Array]]

_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 19
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairCodec:
    """BPE encoder and decoder backed by a rank file with one base64-encoded token and its id per line."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        ranks = parse_ranks(read_vocabulary_file(ranks_path, DEFAULT_RANKS))
        self._transducer = WorkerCachedBroadcast(spark, ranks, MergeTransducer)
        self._tokens = WorkerCachedBroadcast(spark, ranks, _build_decode_table)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, matching tiktoken without special tokens. Null or empty text gives no ids."""
        return map_texts(
            text, partial(_encode, self._transducer), pa.list_(pa.int32()), _SLICE_BYTES
        )

    def decode(self, ids: Column | str, step_tokens: int = STEP_TOKENS) -> Column:
        """Decode token ids to text incrementally, in chunks of ``step_tokens``.

        A null list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
        """
        decode_table = self._tokens

        def decode(id_lists: pa.Array) -> pa.Array:
            return _decode(decode_table, step_tokens, id_lists)

        return F.arrow_udf(decode, "string")(ids)

    def round_trip(
        self, text: Column | str, report_fn: ReportFn, fields: Mapping[str, pa.DataType]
    ) -> Column:
        """Encode and decode the text, and return ``report_fn(texts, ids, decoded)`` as a struct of ``fields``.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        transducer = self._transducer
        decode_table = self._tokens

        def encode_and_decode(values: pa.Array) -> pa.Array:
            ids = _encode(transducer, values)
            return pa.StructArray.from_arrays(
                report_fn(values, ids, _decode(decode_table, STEP_TOKENS, ids)),
                list(fields),
            )

        return map_texts(text, encode_and_decode, pa.struct(fields), _SLICE_BYTES)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add the columns ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the original text).

    Existing columns with these names are overwritten. Null text is treated as empty.
    """

    def check_round_trip(
        texts: pa.Array, ids: pa.Array, decoded: pa.Array
    ) -> list[pa.Array]:
        return [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(texts.fill_null(""), decoded),
        ]

    fields = {
        "token_ids": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "round_trips": pa.bool_(),
    }
    tmp_col = unique_column_name(docs, "coded")
    encoded_df = docs.withColumn(
        tmp_col,
        BytePairCodec(docs.sparkSession, ranks_path).round_trip(
            "text", check_round_trip, fields
        ),
    )
    return encoded_df.withColumns({name: F.col(tmp_col)[name] for name in fields}).drop(
        tmp_col
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, content.splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing entry for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank, _UNKNOWN_TOKEN) for rank in range(max(id_to_token) + 2)],
        pa.large_binary(),
    )


def _encode(transducer: WorkerCachedBroadcast, values: pa.Array) -> pa.Array:
    """Encode a slice of texts, running the transducer only once per distinct pre-token."""
    pre_tokens, offsets = split_pre_tokens(Texts.of(values))
    dict_array = pre_tokens.dictionary_encode()
    encoded = map(
        transducer.get().encode, dict_array.dictionary.to_numpy(zero_copy_only=False)
    )
    ids_by_pre_token = pa.array(encoded, pa.list_(pa.int32())).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        ids_by_pre_token.offsets.take(offsets), ids_by_pre_token.values
    )


def _decode(
    decode_table: WorkerCachedBroadcast, step_tokens: int, id_lists: pa.Array
) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    chunks = [
        _decode_slice(decode_table.get(), id_lists[batch], step_tokens)
        for batch in slice_by_size(lengths, _SLICE_TOKENS)
    ]
    return pa.chunked_array(chunks, pa.string()).combine_chunks()


def _decode_slice(
    decode_table: pa.Array, id_lists: pa.Array, step_tokens: int
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    tokens = Texts.of(
        decode_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    decoder, texts = IncrementalUtf8Decoder(), []
    for row_start, row_end in pairwise(
        [0, *np.cumsum(id_lists.value_lengths().fill_null(0)).tolist()]
    ):
        offsets = tokens.offsets[
            [*range(row_start, row_end, step_tokens), row_end]
        ].tolist()
        texts.append(
            "".join(
                decoder.feed(tokens.data[start:end]) for start, end in pairwise(offsets)
            )
            + decoder.finish()
        )
    return pa.array(texts, pa.string())
