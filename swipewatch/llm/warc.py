"""Write pages to Zstandard WARC archives (``.warc.zst``), and read such archives into a DataFrame.

Every task streams its own files through Arrow's file systems, so the folder can be a shared mount, HDFS or an object
store, and an archive can be of any size. Pages follow the subpackage's document conventions, with ``page_id`` as the
key. A null ``html`` is written as an empty payload, and a null or empty ``url`` as ``about:blank``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    length,
    raise_error,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.llm.arrays import split_batches
from swipewatch.llm.corpus import deduplicate_by_key, empty_if_null
from swipewatch.llm.findings import SparseLookup
from swipewatch.llm.warc_records import (
    build_dictionary_frame,
    format_record,
    compute_labelled_digest,
    read_records,
)
from swipewatch.operators.bounded import prepare_join_side
from swipewatch.session import materialize, spread
from swipewatch.sources.files import FileSystemClient, escape_glob

MIN_REVISIT_BYTES = 1000
MAX_RECORD_BYTES = 1 << 30
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_SAMPLE_PAGES = 500
DICTIONARY_SAMPLE_BYTES = 8 * 1024

RECORD_SCHEMA = """
    path string, offset bigint, record_type string, record_id string, target_uri string, refers_to string,
    headers map<string, string>, payload binary, error string"""
PAGE_ID_FIELD = "Page-ID"
# Standard WARC profile for revisit records that omit a payload stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page into a new ``folder``, and return each archive's ``path``, ``records`` and ``bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the response
    and the others are revisits of it. The compression dictionary is trained on prefixes of a few hundred pages. An
    archive is renamed to its final path only when complete, so readers never see partial output from a failed task.
    """
    if FileSystemClient(pages.sparkSession).exists(folder):
        raise FileExistsError(f"Archives are only written to a new folder: {folder}")
    normalized = deduplicate_by_key(pages, "page_id").select(
        col("page_id").cast("long"),
        empty_if_null("url").alias("url"),
        empty_if_null("html").cast("binary").alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(folder.rstrip("/"), date)
    writer.train(
        normalized.withColumn(
            "payload", substring("payload", 1, DICTIONARY_SAMPLE_BYTES)
        )
    )
    fs, path = _locate(folder)
    fs.create_dir(path)
    records = SparseLookup(
        _find_revisits(normalized, min_revisit_bytes), "page_id"
    ).join(spread(normalized), "left")
    return materialize(
        records.mapInArrow(writer.write, "path string, records bigint, bytes bigint")
    )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one ``RECORD_SCHEMA`` row per frame.

    For HTTP records, ``payload`` is the message body. Nothing is skipped silently: a frame that is corrupt, malformed
    or larger than ``max_record_bytes`` produces a row with only its ``path``, ``offset`` and ``error``.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(escape_glob(path))
    )
    paths = files.select("_metadata.file_path")
    return paths.mapInArrow(
        lambda batches: _read(batches, arrow_schema, max_record_bytes), schema
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Summarize ``read_archives`` output per page: payload size and SHA-1, ``record_type`` and the page it ``refers_to``.

    A revisit takes its size and digest from the response it refers to. A corrupt record fails the job.
    """
    error_message = format_string(
        "Damaged record in %s at byte %d: %s", "path", "offset", "error"
    )
    page_id = when(isnull("error"), col("headers")[PAGE_ID_FIELD.lower()]).otherwise(
        raise_error(error_message)
    )
    size = length("payload").cast("long")
    payload_stats = struct(
        size.alias("payload_bytes"), sha1("payload").alias("payload_digest")
    ).alias("own")
    pages = records.select(
        page_id.cast("long").alias("page_id"),
        "record_type",
        "record_id",
        "refers_to",
        payload_stats,
    )
    pages = materialize(pages)
    responses = pages.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("response"),
        col("own").alias("stored"),
    )
    referenced_responses = prepare_join_side(
        responses.join(
            pages.select("refers_to").dropna().distinct(), "refers_to", "left_semi"
        )
    )
    is_revisit = col("record_type") == "revisit"
    resolved_revisits = (
        pages.where(is_revisit)
        .join(referenced_responses, "refers_to", "left")
        .withColumn("own", col("stored"))
    )
    all_pages = pages.where(~is_revisit).unionByName(
        resolved_revisits, allowMissingColumns=True
    )
    return all_pages.select(
        "page_id", "own.*", "record_type", col("response").alias("refers_to")
    )


def commit_archive(fs: FileSystem, temp_path: str, path: str) -> None:
    """Rename a complete archive to its final path, unless an earlier attempt of the same task already committed it.

    That happens if an executor is lost just before it reports success, and HDFS refuses to rename onto an existing
    file. Both attempts contain the same records, and readers ignore the leftover temporary file.
    """
    try:
        fs.move(temp_path, path)
    except OSError:
        if not fs.get_file_info(path).is_file:
            raise


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate's ``page_id`` and ``response``, the largest page id with the same payload.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    large_pages = spread(pages).where(length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count("*").alias("pages")
    )
    duplicates = digests.join(prepare_join_side(groups.where("pages > 1")), "digest")
    return duplicates.where("page_id != response").select("page_id", "response")


def _locate(path: str) -> tuple[FileSystem, str]:
    if not urlsplit(path).scheme:
        return LocalFileSystem(), path
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class _ArchiveWriter:
    """Writes each partition's pages to a single archive."""

    def __init__(self, folder: str, date: str):
        self._folder = folder
        self._date = date
        self._dictionary = b""

    def train(self, pages: DataFrame) -> None:
        sample = [
            self._record(*page, None) for page in pages.take(DICTIONARY_SAMPLE_PAGES)
        ]
        try:
            self._dictionary = zstandard.train_dictionary(
                DICTIONARY_BYTES, sample, k=256, d=8
            ).as_bytes()
        except zstandard.ZstdError:
            # Too few pages to train on, so fall back to a raw-content dictionary.
            self._dictionary = self._record(0, "", b"", None)

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in split_batches(batches, "payload")
            for page in zip(*batch.to_pydict().values())
        )
        if (first_page := next(pages, None)) is None:
            return
        task = TaskContext.get()
        filename = f"part-{task.partitionId():06d}.warc.zst"
        fs, folder = _locate(self._folder)
        temp_path = f"{folder}/_{filename}.{task.taskAttemptId()}"
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self._dictionary),
            write_checksum=True,
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            archive.write(build_dictionary_frame(zstandard.compress(self._dictionary)))
            for count, page in enumerate(chain([first_page], pages), 1):
                archive.write(compressor.compress(self._record(*page)))
            size = archive.tell()
        commit_archive(fs, temp_path, f"{folder}/{filename}")
        yield pa.record_batch(
            {
                "path": [f"{self._folder}/{filename}"],
                "records": [count],
                "bytes": [size],
            }
        )

    def _record(
        self, page_id: int, url: str, payload: bytes, response_page_id: int | None
    ) -> bytes:
        http_headers = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload)
        )
        headers = {
            "WARC-Type": "response" if response_page_id is None else "revisit",
            "WARC-Record-ID": self._record_id(page_id),
            "WARC-Date": self._date,
            "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
            "WARC-Payload-Digest": compute_labelled_digest(payload),
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_FIELD: page_id,
        }
        if response_page_id is None:
            return format_record(headers, http_headers + payload)
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._record_id(response_page_id),
        }
        return format_record(headers, http_headers)

    def _record_id(self, page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self._folder}#{page_id}').urn}>"


def _read(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch[0].to_pylist()):
        fs, fs_path = _locate(path)
        rows, buffered_bytes = [], 0
        with fs.open_input_file(fs_path) as stream:
            for record in read_records(stream, max_record_bytes):
                fields = {
                    column: record.headers.get(name)
                    for column, name in _FIELD_COLUMNS.items()
                }
                rows.append({"path": path, **vars(record), **fields})
                buffered_bytes += len(record.payload or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
