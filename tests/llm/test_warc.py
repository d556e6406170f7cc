"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupted records."""

import io
import random

import pytest
import zstandard
from pyspark.errors import PySparkException

from swipewatch.llm.queries import archive_round_trip
from swipewatch.llm.queries_sql import ARCHIVE_ROUND_TRIP
from swipewatch.llm.tables import TABLES
from swipewatch.llm.warc import read_archives, write_archives
from swipewatch.llm.warc_format import (
    DICTIONARY_MAGIC,
    format_record,
    read_records,
    make_skippable_frame,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, prose, table, with_extra_columns

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-01-02T03:04:05Z",
}
RECORD = format_record(HEADERS, b"payload\r\n\r\nWARC/1.1")
VALID_ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def read(*frames, max_bytes=1 << 20):
    return list(read_records(io.BytesIO(b"".join(frames)), max_bytes))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_frame(pack):
    dictionary = zstandard.train_dictionary(
        2048, [RECORD + prose(seed, 30).encode() for seed in range(200)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dictionary_frame = make_skippable_frame(
        pack(dictionary.as_bytes()), DICTIONARY_MAGIC
    )
    records = read(
        dictionary_frame, frame, make_skippable_frame(b"an extension"), frame
    )
    assert [record["payload"] for record in records] == [b"payload\r\n\r\nWARC/1.1"] * 2
    assert records[0]["offset"] == len(dictionary_frame)
    assert "error" in read(frame)[0]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9.9", 1), "version"),
        (RECORD.replace(b"WARC-Date", b"Other-Date"), "warc-date"),
        (RECORD.replace(b"WARC-Type: ", b"WARC-Type "), "no name"),
        (RECORD.replace(b"Length: 19", b"Length: -19"), "content-length"),
        (
            RECORD.replace(b"Length: 19", b"Length: 19\r\ncontent-length: 7"),
            "content-length",
        ),
        (RECORD.replace(b"Length: 19", b"Length: 7"), "Content-Length is 7"),
        (RECORD.replace(b"Length: 19", b"Length: 99"), "Content-Length is 99"),
        (RECORD + RECORD, "Content-Length is 19"),
        (format_record(HEADERS | {"WARC-Payload-Digest": "sha1:AAAA"}, b"x"), "digest"),
        (format_record(HEADERS, bytes(1 << 21)), "more than"),
        (b"WARC/1.1", "do not end"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_does_not_affect_next_record(content, complaint):
    invalid, valid = read(zstandard.compress(content), VALID_ZSTD_FRAME)
    assert complaint in invalid["error"]
    assert valid["headers"]["warc-type"] == "resource"


def test_detects_checksum_mismatch():
    invalid, valid = read(
        VALID_ZSTD_FRAME[:-1] + bytes([VALID_ZSTD_FRAME[-1] ^ 1]), VALID_ZSTD_FRAME
    )
    assert ("checksum" in invalid["error"], "error" in valid) == (True, False)


def test_preserves_records_before_truncation_or_trailing_garbage():
    for tail in [
        b"junk",
        *(VALID_ZSTD_FRAME[:end] for end in range(1, len(VALID_ZSTD_FRAME))),
    ]:
        valid, invalid = read(VALID_ZSTD_FRAME, tail)
        assert ("error" in valid, "unreadable" in invalid["error"]) == (False, True)


def test_reads_folded_headers_and_multi_block_frames():
    payload = bytes(300_000) + random.Random(1).randbytes(300_000)
    (record,) = read(
        zstandard.compress(format_record(HEADERS | {"Note": "one\r\n\ttwo"}, payload))
    )
    assert (record["headers"]["note"], record["payload"]) == ("one two", payload)


@pytest.mark.parametrize("streamed_from_bytes", [0, 1 << 26])
def test_pages_round_trip_through_multiple_archives_with_dictionaries(
    spark, tmp_path, streamed_from_bytes
):
    html_docs = [
        *EDGE_CASE_TEXTS[1:],
        "a\r\n\r\nb",
        *(f"<p>{prose(seed, 200)}" for seed in range(150)),
    ]
    pages_df = table(
        spark,
        TABLES["pages"],
        [
            (page_id, f"http://x.test/{page_id}", html)
            for page_id, html in enumerate(html_docs)
        ],
    )
    archive_dir = tmp_path / "new archives"
    write_archives(
        with_extra_columns(pages_df, "payload sha1 original_id"),
        str(archive_dir),
        archive_bytes=10_000,
    )

    files = list(archive_dir.glob("*.warc.zst"))
    assert len(files) > 4
    assert {int.from_bytes(file.read_bytes()[:4], "little") for file in files} == {
        DICTIONARY_MAGIC
    }
    records_df = read_archives(
        spark, str(archive_dir), strict=True, streamed_from_bytes=streamed_from_bytes
    )
    assert_same_rows(
        records_df.selectExpr("url", "string(payload)"), pages_df.select("url", "html")
    )


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (1, None, "tiny"),
        (2, "a\r\nWARC-Type: x", "tiny"),
        (3, "c", "larger"),
        (4, "d", "larger"),
    ]
    write_archives(
        table(spark, TABLES["pages"], rows), f"{tmp_path}/new", least_revisit_bytes=5
    )
    expected = [
        ("about:blank", "response"),
        ("a%0D%0AWARC-Type:%20x", "response"),
        ("c", "revisit"),
        ("d", "response"),
    ]
    assert_same_rows(
        read_archives(spark, f"{tmp_path}/new").select("url", "record_type"), expected
    )


def test_corrupt_record_returns_error_row_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(VALID_ZSTD_FRAME + VALID_ZSTD_FRAME[:9])
    actual_df = read_archives(spark, str(tmp_path)).selectExpr(
        "offset", "error IS NULL"
    )
    assert collect_rows(actual_df) == [(0, True), (len(VALID_ZSTD_FRAME), False)]
    with pytest.raises(
        PySparkException, match=f"cut.warc.zst at byte {len(VALID_ZSTD_FRAME)}"
    ):
        read_archives(spark, str(tmp_path), strict=True).count()


def test_archive_round_trip_matches_reference_sql(spark, tiny_data):
    assert_matches_sql(
        archive_round_trip(spark, tiny_data), tiny_data, ARCHIVE_ROUND_TRIP
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, "same"),
            (9, "same"),
            (9, "same"),
            (None, "same"),
            (1, "same"),
            (2, None),
            (3, ""),
            (None, "é"),
        ],
    ],
)
def test_duplicates_become_revisits_of_page_with_largest_id(spark, tmp_path, rows):
    pages_df = table(
        spark, TABLES["pages"], [(page_id, None, html) for page_id, html in rows]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        archive_round_trip(spark, str(tmp_path)), str(tmp_path), ARCHIVE_ROUND_TRIP
    )
