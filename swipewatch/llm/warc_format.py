"""Serialize and parse the ``.warc.zst`` format: one WARC 1.1 record (ISO 28500) per Zstandard frame (RFC 8878).

A file may start with a skippable frame containing the dictionary for all other frames, optionally compressed.
"""

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for compressed frames, skippable frames and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = {
    "warc-type": r"\S+",
    "warc-record-id": r"<\S+>",
    "warc-date": r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?",
    "content-length": r"[0-9]{1,18}",
}

_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


class ArchiveError(ValueError):
    """Raised when part of an archive is malformed."""


def make_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield each record's frame ``offset`` with either the fields from ``parse_record`` or an ``error``.

    A corrupt record does not affect other records. Corrupt framing or a corrupt dictionary stops the read, since later
    frames cannot be located or decoded.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            frame = magic_bytes + _read_rest_of_frame(stream, magic, max_bytes)
            if magic == FRAME_MAGIC:
                yield {"offset": offset} | _decode_record(
                    frame, decompressor, max_bytes
                )
            elif magic == DICTIONARY_MAGIC:
                decompressor = _load_dictionary(frame[8:], max_bytes)
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {
            "offset": offset,
            "error": f"the rest of the file is unreadable: {error}",
        }


def parse_record(content: bytes) -> dict:
    """Parse a record into ``headers`` (keyed by lowercase name), ``payload`` and ``payload_digest`` (SHA-1, base32)."""
    header_bytes, separator, body = content.partition(_BLANK_LINE)
    if not separator:
        raise ArchiveError("the headers do not end")
    headers = _parse_headers(header_bytes)
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"Content-Length is {length}, but the frame does not end with a blank line there"
        )

    block = payload = body[:length]
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _check_digest(headers, "warc-block-digest", block)
    # A revisit record declares the original payload's digest but omits the payload, so it cannot be verified here.
    if headers["warc-type"] == "revisit":
        return {"headers": headers}
    _check_digest(headers, "warc-payload-digest", payload)
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    return {"headers": headers, "payload": payload, "payload_digest": digest}


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise ArchiveError("the first line names no known WARC version")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not name or not colon:
            raise ArchiveError("a header line has no name")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in REQUIRED_HEADERS.items():
        if not re.fullmatch(pattern, headers.get(name, "")):
            raise ArchiveError(f"{name} is missing, repeated or malformed")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(name, "").upper().partition(":")
    if algorithm in ("MD5", "SHA1", "SHA256", "SHA512"):
        digest = hashlib.new(algorithm.lower(), content).digest()
        if expected_digest.rstrip("=") not in (
            b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ArchiveError(f"{name} does not match")


def _decode_record(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> dict:
    try:
        return parse_record(_decompress(frame, decompressor, max_bytes))
    except (ArchiveError, zstandard.ZstdError) as error:
        return {"error": str(error)}


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress in chunks to enforce ``max_bytes``, since a frame's declared size may be missing or incorrect."""
    content = bytearray()
    with decompressor.stream_reader(frame) as reader:
        while chunk := reader.read(1 << 16):
            content += chunk
            _check_size(len(content), max_bytes)
    return bytes(content)


def _read_rest_of_frame(stream: BinaryIO, magic: int, max_bytes: int) -> bytes:
    """Read the frame bytes after the magic number, using block sizes to find the end without decompressing."""
    if magic in SKIPPABLE_MAGICS:
        size = _read_exactly(stream, 4)
        return size + _read_exactly(
            stream, _check_size(int.from_bytes(size, "little"), max_bytes)
        )
    if magic != FRAME_MAGIC:
        raise ArchiveError("no Zstandard frame starts here")

    frame = bytearray(magic.to_bytes(4, "little") + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        frame += _read_exactly(stream, 1 if block_type == _RUN_LENGTH_BLOCK else size)
        _check_size(len(frame), max_bytes)
    return bytes(frame[4:]) + _read_exactly(stream, 4 * has_checksum)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise ArchiveError("the file ends inside a frame")
    return content


def _check_size(size: int, max_bytes: int) -> int:
    if size > max_bytes:
        raise ArchiveError(f"a frame holds more than {max_bytes} bytes")
    return size
