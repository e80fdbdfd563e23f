"""Test WARC reading and writing with synthetic pages and deliberately corrupted archives."""

import hashlib
import io
import random
from pathlib import Path

import pytest
import zstandard
from pyarrow.fs import LocalFileSystem

from swipewatch.llm.warc import (
    build_page_inventory,
    commit_archive,
    read_archives,
    write_archives,
)
from swipewatch.llm.warc_records import (
    DICTIONARY_FRAME_MAGIC,
    build_dictionary_frame,
    format_record,
    read_records,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import collect_by_key, collect_rows

SCHEMA = "page_id bigint, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
    "WARC-Target-URI": "a:b",
}
RECORD = format_record(FIELDS, b"hello")


def compress_frames(*contents, dictionary=None):
    dictionary = dictionary and zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join(map(compressor.compress, contents))


def read_payloads_or_errors(archive, limit=1 << 24):
    return [
        record.error or record.payload
        for record in read_records(io.BytesIO(archive), limit)
    ]


def test_pages_round_trip_through_archives(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "odd [name] 100%")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 500_000),
        RECORD.decode(),
        *(generate_text(rng, 50) for _ in range(200)),
    ]
    urls = [
        None,
        "https://example.com/a b\r\nWARC-Type: x",
        *["https://example.com/"] * (len(texts) - 2),
    ]
    archives = collect_rows(
        write_archives(
            table(spark, SCHEMA, zip(range(len(texts)), urls, texts)), output_dir
        )
    )
    assert sum(archive["records"] for archive in archives) == len(texts)
    assert all(
        Path(archive["path"]).read_bytes().startswith(DICTIONARY_FRAME_MAGIC)
        for archive in archives
    )
    records = {
        int(dict(row["headers"])["page-id"]): row
        for row in collect_rows(read_archives(spark, output_dir))
    }
    assert [records[page_id]["payload"].decode() for page_id in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert records[0]["target_uri"] == "about:blank"
    assert records[1]["target_uri"] == "https://example.com/a%20b%0D%0AWARC-Type:%20x"
    with pytest.raises(FileExistsError):
        write_archives(table(spark, SCHEMA, []), output_dir)


class RenameFailingFileSystem(LocalFileSystem):
    def move(self, source, target):
        raise OSError("rename refused")


def test_commit_ignores_rename_failure_only_if_archive_exists(tmp_path):
    staging_path = tmp_path / "_draft"
    archive_path = tmp_path / "part.warc.zst"
    staging_path.write_bytes(b"second attempt")
    with pytest.raises(OSError):
        commit_archive(RenameFailingFileSystem(), str(staging_path), str(archive_path))
    archive_path.write_bytes(b"first attempt")
    commit_archive(RenameFailingFileSystem(), str(staging_path), str(archive_path))
    assert archive_path.read_bytes() == b"first attempt"


def test_deduplicates_large_payloads(spark, output):
    large, small = "é" * 500, "x" * 999
    rows = [
        (5, "", large),
        (9, "", large),
        (7, "", large),
        (1, "", small),
        (2, "", small),
    ]
    write_archives(table(spark, SCHEMA, rows), output)
    records_df = read_archives(spark, output)
    assert (
        sum(len(row["payload"]) for row in collect_rows(records_df)) == 1000 + 2 * 999
    )
    pages = collect_by_key(build_page_inventory(records_df), "page_id")
    assert {page_id: row["refers_to"] for page_id, row in pages.items()} == {
        5: 9,
        7: 9,
        9: None,
        1: None,
        2: None,
    }
    assert list(pages[5].values()) == [
        5,
        1000,
        hashlib.sha1(large.encode()).hexdigest(),
        "revisit",
        9,
    ]


@pytest.mark.parametrize("stored", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_frame(stored):
    other_skippable_frame = b"\x50\x2a\x4d\x18\x02\0\0\0hi"
    records = compress_frames(RECORD, RECORD, dictionary=RECORD)
    assert (
        read_payloads_or_errors(
            build_dictionary_frame(stored(RECORD)) + other_skippable_frame + records
        )
        == [b"hello"] * 2
    )
    assert b"hello" not in read_payloads_or_errors(records)


@pytest.mark.parametrize(
    "content, problem",
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (RECORD.replace(b"WARC-Type:", b"WARC Type"), "malformed header line"),
        (RECORD.replace(b"WARC-Target-URI", b"Other"), "missing warc-target-uri"),
        (RECORD.replace(b"2024-01-01T", b"yesterday "), "malformed warc-date"),
        (RECORD.replace(b"Length: 5", b"Length: -5"), "malformed content-length"),
        (
            RECORD.replace(b"Length: 5", b"Length: 6"),
            "content-length does not match the frame",
        ),
        (RECORD * 2, "content-length does not match the frame"),
        (RECORD.replace(b"hello", b"jello"), "warc-block-digest does not match"),
        (format_record(FIELDS, bytes(5000)), "record is too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_reads_adjacent_records(content, problem):
    assert read_payloads_or_errors(
        compress_frames(RECORD, content, RECORD), limit=4000
    ) == [b"hello", problem, b"hello"]


def test_reader_recovers_from_corruption_at_any_offset():
    frame = compress_frames(RECORD)
    for offset in range(len(frame)):
        corrupted_frame = (
            frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        )
        first, error, last = read_payloads_or_errors(frame + corrupted_frame + frame)
        assert first == last == b"hello" and isinstance(error, str)
        assert len(read_payloads_or_errors(frame + frame[: offset + 1])) == 2


def test_page_inventory_rejects_truncated_archives(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(compress_frames(RECORD)[:-3])
    with pytest.raises(Exception, match="archive ends inside a frame"):
        build_page_inventory(read_archives(spark, str(tmp_path)))
