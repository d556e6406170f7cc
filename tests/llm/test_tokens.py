"""Test pre-tokenization, token counts and byte-pair encoding against the reference tokenizer libraries."""

import codecs
import hashlib
import os
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipewatch.llm import token_counts
from swipewatch.llm.byte_pairs import (
    DEFAULT_RANKS,
    BytePairCodec,
    encode_documents,
    parse_ranks,
)
from swipewatch.llm.pre_tokens import SPLIT_PATTERN, split_pre_tokens
from swipewatch.llm.queries import document_token_counts, token_round_trip
from swipewatch.llm.tables import read_table
from swipewatch.llm.tasks import read_vocabulary_file
from swipewatch.llm.texts import Texts
from swipewatch.llm.token_counts import DEFAULT_TOKENIZER, count_tokens
from swipewatch.llm.transducer import MergeTransducer, IncrementalUtf8Decoder
from tests.compare import assert_same_rows, collect_rows, collect_column
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_extra_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'''   \n\tstrevmldS7²é漢🙂!  \u0085\x1ć",
    "'ll",
    "'re",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14
).map("".join)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's we'll 'tis I'M ''s  two\n\n three  x 12,5 ",
    "one <|endoftext|>'s two<|endoftext|><|endoftext|> <|endoftext",
    "a\U000323b0b \U00010d50c",
    *(prose(seed, 40) for seed in range(20)),
]


def make_tiktoken_encoding(filename=DEFAULT_RANKS):
    ranks = parse_ranks(read_vocabulary_file(None, filename))
    return ranks, tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    return make_tiktoken_encoding()[1]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_buffer(read_vocabulary_file(None, DEFAULT_TOKENIZER))
    return lambda text: (
        len((text or "").encode()),
        len(tokenizer.encode(text or "", add_special_tokens=False)),
    )


@pytest.fixture(scope="module", params=[DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def machines(request):
    ranks, _ = make_tiktoken_encoding(request.param)
    unsplit_encoding = tiktoken.Encoding(
        "whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )
    return MergeTransducer(ranks, max_transitions=500), unsplit_encoding


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_pre_tokens_match_split_regex(texts):
    pre_tokens, offsets = split_pre_tokens(Texts.of(pa.array(texts, pa.string())))
    actual = [
        pre_tokens[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.text("aeinrst -=é漢0", min_size=1, max_size=60))
def test_transducer_matches_tiktoken(machines, text):
    transducer, unsplit_encoding = machines
    assert transducer.encode(text.encode()) == unsplit_encoding.encode_ordinary(text)


@pytest.mark.parametrize(
    "text",
    ["a" * 1500, "-" * 1500, prose(1, 300).replace(" ", "")],
    ids=["a", "dash", "prose"],
)
def test_lookahead_stays_bounded_on_long_input(machines, text):
    (transducer, unsplit_encoding), state, tokens = machines, b"", []
    for byte in text.encode():
        emitted, state = transducer.feed(state, bytes([byte]))
        tokens += emitted
        assert len(state) <= 256
    assert [*tokens, *transducer.finish(state)] == unsplit_encoding.encode_ordinary(
        text
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(list("aé漢🙂".encode() + b"\xed\xa0\xe0\xf4\x90\xff"))
        ).map(bytes)
    )
)
def test_incremental_decoding_does_not_depend_on_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_decoder_emits_complete_characters_immediately():
    decoder = IncrementalUtf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "a🙂".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 24])
def test_token_counts_match_reference_for_any_broadcast_limit(
    spark, library_count, broadcast_bytes
):
    rows = [
        *enumerate(TEXTS),
        (8, TEXTS[8]),
        (8, TEXTS[9]),
        (None, TEXTS[7]),
        (None, TEXTS[7]),
        (None, None),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "pre_token pieces salt text_hash n_tokens"
    )
    counts_df = count_tokens(docs_df, broadcast_bytes=broadcast_bytes)
    assert_same_rows(
        counts_df, [(doc_id, *library_count(text)) for doc_id, text in rows]
    )


def test_duplicate_texts_do_not_skew_join_keys(spark, monkeypatch):
    monkeypatch.setattr(
        token_counts,
        "_sum_per_row",
        lambda joined_df: joined_df.groupBy("pre_token").count(),
    )
    key_counts_df = count_tokens(documents(spark, enumerate(["the same text"] * 300)))
    assert key_counts_df.agg(F.max("count")).first()[0] == 1


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_encoded_documents_match_tiktoken_and_round_trip(spark, encoding):
    rows = [*enumerate(TEXTS), (7, TEXTS[7]), (None, TEXTS[7])]
    encoded_df = encode_documents(
        with_extra_columns(documents(spark, rows), "token_ids n_tokens ids")
    )
    expected = [
        (
            doc_id,
            token_ids := encoding.encode_ordinary(text or ""),
            len(token_ids),
            "extra",
            True,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.drop("text"), expected)


def test_decodes_token_by_token_and_replaces_invalid_ids(spark, encoding):
    multibyte_ids = encoding.encode_ordinary("🙂漢")
    ids_df = table(
        spark,
        {"ids": "array<int>"},
        [[multibyte_ids], [multibyte_ids[:1]], [[64, -1, 10**6, None]], [[]], [None]],
    )
    decoded_df = ids_df.select(
        BytePairCodec(spark).decode("ids", step_tokens=1).alias("text")
    )
    assert collect_column(decoded_df, "text") == ["🙂漢", "�", "a���", "", ""]


def test_handles_invalid_utf8_and_empty_tables(spark):
    # The text is intentionally invalid UTF-8.
    corrupt_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff\xc3 b").cast("string").alias("text")
    )
    assert collect_rows(count_tokens(corrupt_df).select("n_bytes")) == [(10,)]
    assert collect_rows(encode_documents(corrupt_df).select("round_trips")) == [
        (False,)
    ]
    assert count_tokens(documents(spark, [])).isEmpty()
    assert encode_documents(documents(spark, [])).isEmpty()


def test_jobs_match_reference_tokenizers(spark, small_data, encoding, library_count):
    docs = collect_rows(
        read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    expected_counts = [
        (doc_id, *library_count(text), library_count(text)[1] > 512)
        for doc_id, text in docs
    ]
    assert_same_rows(document_token_counts(spark, small_data), expected_counts)

    def get_count_and_digests(text):
        token_ids = encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    assert_same_rows(
        token_round_trip(spark, small_data),
        [(doc_id, *get_count_and_digests(text)) for doc_id, text in docs],
    )
