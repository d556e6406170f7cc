"""Tests for message parsing, validation and encoding. The malformed lines are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.operators.messages import message_number, messages_from_lines
from swipewatch.operators.parsing import parse_payloads, with_payload
from swipewatch.operators.validation import (
    get_valid_rows,
    validate_messages,
    get_rejected_rows,
)
from swipewatch.plans.ingest import encode_transaction_messages
from swipewatch.schemas import FILE_LINE, MESSAGE, RAW_TRANSACTION
from swipewatch.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, collect_column
from tests.made_up import CSV_HEADER, make_df, line, make_raw_message, make_transaction


def parse(spark, *lines):
    parsed_df = parse_payloads(
        make_df(spark, {"payload": "string"}, [{"payload": text} for text in lines])
    )
    return [row.asDict() for row in parsed_df.drop("payload").collect()]


def as_parsed(value):
    """Return the value expected after a CSV round trip: empty strings and non-finite floats become None."""
    return (
        None
        if value == "" or (isinstance(value, float) and not math.isfinite(value))
        else value
    )


def test_string_fields_preserve_commas_whitespace_and_leading_zeros(spark):
    fields = {"merchant": "Sample, Sample and Sons", "city": " Café ", "zip": "00042"}
    assert parse(spark, line(1, **fields)) == [make_transaction(1, **fields)]


def test_invalid_number_nulls_only_its_own_field(spark):
    invalid_fields = {
        "amt": "n/a",
        "lat": "NaN",
        "lon": "1e999",
        "city_pop": "12.5",
        "unix_time": 2**63,
        "is_fraud": 2**31,
    }
    assert parse(spark, line(1, **invalid_fields)) == [
        make_transaction(1, **dict.fromkeys(invalid_fields))
    ]


def test_missing_fields_are_null_and_extra_fields_are_ignored(spark):
    null_row = dict.fromkeys(RAW_TRANSACTION)
    assert parse(spark, None, "", "5,,77", line(1) + ",extra") == [
        null_row,
        null_row,
        null_row | {"idx": 5, "cc_num": "77"},
        make_transaction(1),
    ]


def test_line_exceeding_parser_column_limit_is_still_parsed(spark):
    fields = {"merchant": 'The "Best", really', "street": "long, " * 9000}
    assert parse(spark, line(1, **fields) + ",x" * 30_000) == [
        make_transaction(1, **fields)
    ]


STRATEGIES_BY_TYPE = {
    "string": st.text(
        st.characters(exclude_categories=["Cc", "Cs"]) | st.sampled_from(', "\\#'),
        max_size=6,
    ),
    "double": st.floats(),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "int": st.integers(-(2**31), 2**31 - 1),
}
TRANSACTION_STRATEGY = st.fixed_dictionaries(
    {
        name: st.none() | STRATEGIES_BY_TYPE[sql_type]
        for name, sql_type in RAW_TRANSACTION.items()
    }
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(TRANSACTION_STRATEGY, min_size=8, max_size=12))
def test_arbitrary_rows_round_trip_through_csv(spark, rows):
    lines = collect_column(
        with_payload(make_df(spark, RAW_TRANSACTION, rows)), "payload"
    )
    assert parse(spark, *lines) == [
        {name: as_parsed(value) for name, value in row.items()} for row in rows
    ]


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_encoded_messages_parse_back_to_source_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    messages_df = encode_transaction_messages(spark, data_dir).toDF(
        "number", "msg_key", "payload"
    )
    rows = collect_rows(read_table(spark, data_dir, "test_transactions"))
    expected = [(row[0], f"key-{row[0]}", *map(as_parsed, row)) for row in rows]
    assert sorted(collect_rows(parse_payloads(messages_df).drop("payload"))) == sorted(
        expected
    )


def test_rejection_reason_is_first_failed_check(spark):
    expected_reasons = {
        None: "no_payload",
        "": "no_payload",
        CSV_HEADER: "bad_idx",
        line(1.5): "bad_idx",
        line(2, trans_date_trans_time="soon", dob=None): "bad_time",
        line(3, dob="1990-02-30"): "bad_dob",
    }
    payloads = [
        *expected_reasons,
        line(4, amt="n/a", cc_num=None, trans_num=None, dob="2030-01-01"),
    ]
    messages_df = make_df(
        spark,
        MESSAGE,
        [make_raw_message(offset, 0, text) for offset, text in enumerate(payloads)],
    )

    assert_same_rows(
        get_rejected_rows(validate_messages(messages_df)).select("payload", "reason"),
        expected_reasons.items(),
    )
    assert collect_column(get_valid_rows(validate_messages(messages_df)), "idx") == [4]
    strict_rejected_df = get_rejected_rows(
        validate_messages(messages_df, also_needed="trans_num")
    )
    assert_same_rows(
        strict_rejected_df.select("payload", "reason"),
        (expected_reasons | {payloads[-1]: "no_trans_num"}).items(),
    )


@pytest.mark.parametrize(
    "line_numbers", [(1, 2, 3, 4), (2, 3, 4, 5), (7, 49_999, 50_000, 10**12)]
)
def test_messages_are_numbered_from_zero_after_each_file_header(spark, line_numbers):
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in zip(line_numbers, ["header", "x", "", "header"])
    ]
    lines_df = make_df(
        spark,
        FILE_LINE,
        [dict(zip(FILE_LINE, row)) for row in [("b.csv", 1, "header"), *lines[::-1]]],
    )
    expected = [
        ("a.csv", 0, "key-0", "x"),
        ("a.csv", 1, "key-1", ""),
        ("a.csv", 2, "key-2", "header"),
    ]
    assert_same_rows(messages_from_lines(lines_df), expected)


def test_message_number_is_null_for_key_without_numeric_suffix(spark):
    keys_df = make_df(
        spark,
        {"msg_key": "binary"},
        [{"msg_key": key} for key in (b"key-12", b"key-x", b"", None)],
    )
    assert collect_column(
        keys_df.select(message_number().alias("number")), "number"
    ) == [12, None, None, None]
