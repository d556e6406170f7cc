"""Read and write web pages as Zstandard-compressed WARC archives on any file system that Spark supports."""

import io
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swipewatch.filesystem import FileSystem
from swipewatch.llm.sampling import sample_rows
from swipewatch.llm.texts import SLICE_BYTES, slice_texts
from swipewatch.llm.warc_format import (
    DICTIONARY_MAGIC,
    ArchiveError,
    format_record,
    read_records,
    make_skippable_frame,
)
from swipewatch.operators.lookup import look_up_sparse

SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "WARC-Page-ID"

# The compression dictionary is trained on the first bytes of sampled pages, which contain their common markup.
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 512
DICTIONARY_PAGE_BYTES = 8 << 10

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    least_revisit_bytes: int = 0,
    archive_bytes: int = 8 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Atomically write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest ID is written as
    a response record and the others as revisit records that refer to it. Duplicates of that row each produce a
    response, and null IDs sort lowest.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Other columns are ignored.
    Output rolls over to a new archive once the current one reaches ``archive_bytes``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    groups = hashed_pages.where(
        F.octet_length("payload") >= least_revisit_bytes
    ).groupBy("sha1")
    originals = groups.agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined_pages = look_up_sparse(
        hashed_pages, originals.drop("copies"), ["sha1"], ["page_id"], "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pack = partial(
        _pack_archives, _train_dictionary(hashed_pages, date), date, archive_bytes
    )
    _save_files(joined_pages.mapInArrow(pack, "archive binary"), output_dir)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_record_bytes: int = 256 << 20,
    streamed_from_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives under ``path`` into a DataFrame with one row per record.

    The columns are ``file``, ``offset``, ``headers`` (keyed by lowercase name), ``payload`` and ``payload_digest``
    (both null for revisit records), ``error``, ``record_type``, ``record_id`` and ``url``.

    A record with an invalid frame, headers, length or digest, or that decompresses to more than ``max_record_bytes``,
    has only ``file``, ``offset`` and ``error`` set. With ``strict``, it fails the job instead. Empty files and
    directories produce no rows.

    Spark loads small archives fully into memory. Archives of at least ``streamed_from_bytes`` are streamed frame by
    frame within the task, which requires a file system that PyArrow supports.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    is_small = F.col("length") < streamed_from_bytes
    archives = (
        files.where(is_small)
        .select("path", "content")
        .union(files.where(~is_small).select("path", F.lit(None)))
    )
    records = archives.mapInArrow(
        partial(_unpack_archives, strict, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    header_by_column = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return records.withColumns(
        {
            column: F.col("headers")[header]
            for column, header in header_by_column.items()
        }
    )


def _make_record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{sha1}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page.get("original_id") not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD.format(len(page["payload"])).encode()
    if not is_revisit:
        return format_record(headers, http_head + page["payload"])
    headers["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    headers["WARC-Refers-To"] = _make_record_id(page["original_id"], page["sha1"])
    return format_record(headers, http_head)


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a Zstandard dictionary on a sample of pages. Return empty bytes if there are too few pages."""
    truncated_pages = pages.withColumn(
        "payload", F.substring("payload", 1, DICTIONARY_PAGE_BYTES)
    )
    sample = (
        sample_rows(truncated_pages, ["page_id", "url"], DICTIONARY_PAGES)
        .toArrow()
        .to_pylist()
    )
    try:
        records = [_format_page_record(page, date) for page in sample]
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _pack_archives(
    dictionary: bytes, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dictionary_frame = (
        make_skippable_frame(zstandard.compress(dictionary), DICTIONARY_MAGIC)
        if dictionary
        else b""
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = bytearray()
    for batch in batches:
        for page in (
            page
            for chunk in slice_texts(batch["payload"])
            for page in batch[chunk].to_pylist()
        ):
            frames += compressor.compress(_format_page_record(page, date))
            if len(frames) >= archive_bytes:
                yield pa.record_batch({"archive": [dictionary_frame + frames]})
                frames.clear()
    if frames:
        yield pa.record_batch({"archive": [dictionary_frame + frames]})


def _save_files(archives: DataFrame, output_dir: str) -> None:
    """Write one file per row with Spark's text writer, whose commit protocol discards failed and duplicate attempts.

    The writer passes bytes through unchanged but requires a line separator, so an empty skippable frame is used.
    """
    file_system = FileSystem(archives.sparkSession, output_dir)
    with file_system.atomic(output_dir) as staging_dir:
        writer = archives.select(F.col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(
            staging_dir, compression="none", lineSep=make_skippable_frame(b"").decode()
        )
        for name in file_system.names(staging_dir):
            file_system.rename(
                f"{staging_dir}/{name}",
                f"{staging_dir}/{name.removesuffix('.txt')}{SUFFIX}",
            )


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    file_system, fs_path = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return file_system.open_input_stream(fs_path, compression=None, buffer_size=1 << 20)


def _unpack_archives(
    strict: bool, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(path, content) as stream:
                    for record in read_records(stream, max_bytes):
                        if strict and "error" in record:
                            raise ArchiveError(
                                f"{path} at byte {record['offset']}: {record['error']}"
                            )
                        yield record | {"file": path}

    return _batch_records(iter_records())


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group records into batches of bounded size, estimating 1 KiB for each record's headers."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += 1024 + len(record.get("payload", b""))
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
