"""Read and write WARC/1.1 records in Zstandard archives: an optional dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers, in on-disk byte order, for a data frame and for the skippable frame that holds the dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
# Header fields required on every record, and the record types that also require a target URI.
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.^-`|~A-Za-z0-9-]+):[ \t]*(.*?)[ \t]*")
_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z")
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 11


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass
class Record:
    """A record parsed from one frame, with lowercase header names. If corrupt, only ``offset`` and ``error`` are set."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length to its headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate the headers, length and digests of exactly one record, and return its headers and payload."""
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    _require(version in ("WARC/1.0", "WARC/1.1"), "not a WARC record")
    field_matches = list(map(_FIELD_PATTERN.fullmatch, lines))
    _require(all(field_matches), "malformed header line")
    headers = {match[1].lower(): match[2] for match in field_matches}
    required = MANDATORY_FIELDS + (
        ("warc-target-uri",) if headers.get("warc-type") in TYPES_WITH_TARGET else ()
    )
    missing = [name for name in required if not headers.get(name)]
    _require(not missing, f"missing {', '.join(missing)}")
    _require(_DATE_PATTERN.fullmatch(headers["warc-date"]), "malformed warc-date")
    _require(
        re.fullmatch(r"[0-9]{1,18}", headers["content-length"]),
        "malformed content-length",
    )

    length = int(headers["content-length"])
    _require(body[length:] == _BLANK_LINE, "content-length does not match the frame")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream an archive's records, holding one in memory at a time. After corruption, resume at the next frame."""
    source = _BufferedSource(stream)
    decompressor = zstandard.ZstdDecompressor()
    while magic := source.peek(4):
        offset, content = source.offset, None
        try:
            if magic[0] >> 4 == 5 and magic[1:] == DICTIONARY_FRAME_MAGIC[1:]:
                content = _read_skippable_frame(source, max_record_bytes)
                if magic == DICTIONARY_FRAME_MAGIC and offset == 0:
                    decompressor = _create_decompressor(content, max_record_bytes)
            else:
                content = _read_zstd_frame(source, decompressor, max_record_bytes)
                yield Record(offset, *parse_record(content))
        except (CorruptRecordError, zstandard.ZstdError) as exc:
            yield Record(offset, error=str(exc))
            if content is None:
                source.find(FRAME_MAGIC, offset + 1)


def _require(condition: object, message: str) -> None:
    if not condition:
        raise CorruptRecordError(message)


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a base32- or hex-encoded SHA-1 digest. Other algorithms are not checked."""
    algorithm, _, expected = headers.get(name, "").upper().partition(":")
    if algorithm == "SHA1":
        digest = hashlib.sha1(content).digest()
        _require(
            expected in (base64.b32encode(digest).decode(), digest.hex().upper()),
            f"{name} does not match",
        )


def _read_skippable_frame(source: _BufferedSource, max_bytes: int) -> bytes:
    header = source.take(8)
    length = int.from_bytes(header[4:], "little")
    _require(length <= max_bytes, "skippable frame is too large")
    content = source.take(length)
    _require(len(header) + len(content) == 8 + length, "archive ends inside a frame")
    return content


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = (
            zstandard.ZstdDecompressor().stream_reader(dictionary).read(max_bytes)
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_zstd_frame(
    source: _BufferedSource, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    frame_decoder = decompressor.decompressobj()
    content = bytearray()
    while not frame_decoder.eof:
        compressed = source.take(_FEED_BYTES)
        _require(compressed, "archive ends inside a frame")
        content += frame_decoder.decompress(compressed)
        _require(len(content) <= max_bytes, "record is too large")
    source.offset -= len(frame_decoder.unused_data)
    return bytes(content)


class _BufferedSource:
    """A buffered cursor over a seekable stream."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._buffer = b""
        self._buffer_offset = 0

    def peek(self, size: int) -> bytes:
        start = self.offset - self._buffer_offset
        if start < 0 or (
            start + size > len(self._buffer) and not 0 < len(self._buffer) < _READ_BYTES
        ):
            self._stream.seek(self.offset)
            self._buffer, self._buffer_offset, start = (
                self._stream.read(max(size, _READ_BYTES)),
                self.offset,
                0,
            )
        return self._buffer[start : start + size]

    def take(self, size: int) -> bytes:
        chunk = self.peek(size)
        self.offset += len(chunk)
        return chunk

    def find(self, marker: bytes, start_offset: int) -> None:
        """Seek to the first ``marker`` at or after ``start_offset``, or to the end of the stream if there is none."""
        self.offset = start_offset
        while (index := (chunk := self.peek(_FEED_BYTES)).find(marker)) < 0 and len(
            chunk
        ) == _FEED_BYTES:
            self.offset += _FEED_BYTES - len(marker) + 1
        self.offset += len(chunk) if index < 0 else index
