"""File-based tables and state stores with idempotent writes.

Each table write goes to a new numbered subdirectory and is committed once Spark adds its ``_SUCCESS`` marker.
Partial writes are invisible to readers, and existing data is never modified or deleted. A write can carry a
batch or delivery ID, and is skipped if that ID is already committed. Each store supports only one writer at
a time.
"""

from __future__ import annotations

import itertools
import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    substring_index,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from swipewatch.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS
from swipewatch.operators.ordering import with_row_number
from swipewatch.session import run_concurrently, prepare_session
from swipewatch.sources.files import FileSystemClient, escape_glob, file_name
from swipewatch.sources.tables import as_schema, from_records

logger = logging.getLogger(__name__)

WriteId = int | str
DataFrameFilter = Callable[[DataFrame], DataFrame]

COMPACTION_FAN_IN = 8
KEY_BUCKETS = 4096
MAX_IDS_PER_ENTRY = 1024
# Fields may contain line breaks, so CSV files are not splittable and each is read by a single task.
CSV_FILE_ROWS = 100_000

# RFC 4180 quoting. Nulls are empty fields, empty strings are quoted, and surrounding whitespace is preserved.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
# Spark's nullValue defaults to the empty string. This sentinel contains a noncharacter, so it never matches real data.
_NULL_SENTINEL = "\0\uffff\0"
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_CSV_OPTIONS,
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": str(CSV_FILE_ROWS),
    },
}
READ_OPTIONS = {
    # Each write directory is the base path of its own day partitions.
    "parquet": {"ignoreInvalidPartitionPaths": "true"},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": _NULL_SENTINEL,
    },
}


def parse_write_id(folder: str) -> str:
    return folder.rpartition("@")[2]


def _parse_sequence_number(path: str) -> int:
    return int(posixpath.basename(path).partition("-")[0])


def _parse_write_mode(path: str) -> str:
    return posixpath.basename(path).partition("@")[0].partition("-")[2]


def _next_sequence_number(fs: FileSystemClient, folder: str) -> str:
    return f"{max(map(_parse_sequence_number, fs.matching(folder, '[0-9]*@*')), default=-1) + 1:012d}"


class JsonStateStore:
    """A versioned store for small JSON state, such as counters or detector state, with one numbered file per commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystemClient(spark)

    def has(self, commit_id: WriteId) -> bool:
        return self._find(commit_id) is not None

    def read(self, commit_id: WriteId | None = None) -> dict:
        """Return the state at ``commit_id`` (the latest by default), or an empty dict if there is no such commit."""
        state_file = self._find(commit_id)
        return json.loads(self._files.read_text(state_file)) if state_file else {}

    def versions(self) -> list[dict]:
        """Return every committed version of the state, oldest first."""
        return [
            json.loads(self._files.read_text(file))
            for file in self._files.matching(self.path, "[0-9]*@*")[::-1]
        ]

    def commit(self, state: dict, commit_id: WriteId) -> None:
        if not self.has(commit_id):
            name = f"{_next_sequence_number(self._files, self.path)}-change@{file_name(commit_id)}.json"
            self._files.write_text(f"{self.path}/{name}", json.dumps(state))

    def _find(self, commit_id: WriteId | None) -> str | None:
        id_pattern = "*" if commit_id is None else file_name(commit_id)
        return max(
            self._files.matching(self.path, f"[0-9]*@{id_pattern}.json"), default=None
        )


class Table:
    """A Parquet, JSON Lines or CSV table that supports appends and full overwrites.

    Columns in ``schema`` that are missing from the input are written as null. Without a ``schema``, the table uses
    the schema of the DataFrame being written, or infers it from its Parquet files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = None if schema is None else as_schema(schema)
        self.file_format = file_format
        self._files = FileSystemClient(spark)

    def exists(self) -> bool:
        return any(self._finished())

    def has(self, write_id: WriteId) -> bool:
        return any(self._finished(file_name(write_id)))

    def folders(self) -> list[str]:
        """List the current snapshot's subdirectories, newest first. External tools can read them as plain files."""
        active_folders, compacted_from = [], float("inf")
        for folder in self._files.matching(self.path, "[0-9]*@*"):
            if _parse_sequence_number(folder) < compacted_from and self._files.exists(
                f"{folder}/_SUCCESS"
            ):
                active_folders.append(folder)
                if _parse_write_mode(folder) == "replace":
                    break
                if _parse_write_mode(folder) != "append":
                    compacted_from = int(parse_write_id(folder).removeprefix("from."))
        return active_folders

    def appended(self) -> list[str]:
        """List the original subdirectories of all committed appends, including those since compacted."""
        markers = self._files.matching(
            self._files.absolute(self.path), "[0-9]*-append@*/_SUCCESS"
        )
        return list(map(posixpath.dirname, markers))

    def unused_folders(self) -> list[str]:
        """List overwritten, compacted and abandoned subdirectories, whose data can expire once no reader needs it.

        A retention job should keep the ``_SUCCESS`` markers for as long as the input could be redelivered.
        """
        active = set(self.folders())
        older = (
            folder
            for folder in self._files.matching(self.path, "[0-9]*@*")
            if folder < max(active, default="")
        )
        return [folder for folder in older if folder not in active]

    def read(self) -> DataFrame:
        """Read the current snapshot. With a declared schema, a table that does not exist yet reads as empty."""
        return self._load(self.folders())

    def stream(self) -> DataFrame:
        """Read the current snapshot as a file stream. Later appends are picked up when the query is restarted."""
        folder_names = ",".join(map(posixpath.basename, self.folders()))
        reader = self.spark.readStream.schema(self.schema).options(
            **READ_OPTIONS[self.file_format]
        )
        return reader.load(
            f"{escape_glob(self.path)}/{{{folder_names}}}", self.file_format
        )

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> DataFrame:
        """Append ``df`` and return the written rows, read back from storage."""
        return self._write(df, "append", write_id)

    def lacking(
        self, df: DataFrame, key: Sequence[str], among: Column | str = "true"
    ) -> DataFrame:
        """Anti-join ``df`` on ``key`` against the stored rows matching ``among``, for incremental reruns."""
        if not self.exists():
            return df
        join_condition = [
            col(f"given.{name}").eqNullSafe(col(f"stored.{name}")) for name in key
        ]
        existing_keys_df = self.read().filter(among).select(*key).distinct()
        return df.alias("given").join(
            existing_keys_df.alias("stored"), join_condition, "left_anti"
        )

    def replace(self, df: DataFrame, write_id: WriteId | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write(df, "replace", write_id)

    def written(self, *write_ids: WriteId) -> DataFrame:
        """Read the rows committed under the given write IDs."""
        return self._load(
            [
                folder
                for write_id in write_ids
                for folder in self._finished(file_name(write_id))
            ]
        )

    def _write(self, df: DataFrame, mode: str, write_id: WriteId | None) -> DataFrame:
        write_id = uuid.uuid4().hex if write_id is None else write_id
        self.schema = self.schema or df.schema
        if self.has(write_id):
            logger.info("%s already holds %s", self.path, write_id)
            return self.written(write_id)
        missing_columns = set(self.schema.names).difference(df.columns)
        df = df.withColumns(
            {
                name: lit(None).cast(self.schema[name].dataType)
                for name in missing_columns
            }
        )
        folder = self._new_folder(mode, file_name(write_id))
        self._save(df.select(*self.schema.names), folder)
        logger.info("Wrote %s", folder)
        return self._load([folder])

    def _new_folder(self, mode: str, name: str) -> str:
        return (
            f"{self.path}/{_next_sequence_number(self._files, self.path)}-{mode}@{name}"
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        self._writer(df).save(folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

    def _finished(self, id_pattern: str = "*") -> Iterator[str]:
        """Iterate over the directories of committed writes, newest first."""
        folders = self._files.matching(self.path, f"[0-9]*@{id_pattern}")
        return (
            folder for folder in folders if self._files.exists(f"{folder}/_SUCCESS")
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            paths = [escape_glob(folder) for folder in folders]
            return self.spark.read.load(
                paths, self.file_format, self.schema, **READ_OPTIONS[self.file_format]
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return from_records(self.spark, [], self.schema)


class CompactingTable(Table):
    """A Parquet table with tiered compaction, for frequent small appends.

    Whenever a tier reaches ``merged_at_once`` subdirectories, they are compacted into one in the next tier. Readers
    therefore open few subdirectories, and write amplification is logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merged_at_once: int = COMPACTION_FAN_IN,
    ):
        super().__init__(spark, path, schema)
        self._merged_at_once = merged_at_once

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> DataFrame:
        written_df = super().append(df, write_id)
        self.merge()
        return written_df

    def merge(self) -> None:
        """Run any pending compactions. Relies on write mode names sorting by tier, with ``replace`` last."""
        mode = "append"
        for tier in itertools.count(1):
            active_folders = self.folders()
            tier_folders = list(
                itertools.takewhile(
                    lambda folder: _parse_write_mode(folder) <= mode, active_folders
                )
            )
            if len(tier_folders) < self._merged_at_once:
                return
            compacted_from = (
                max(
                    map(_parse_sequence_number, active_folders[len(tier_folders) :]),
                    default=-1,
                )
                + 1
            )
            mode = f"merge{tier:02d}"
            self._save(
                self._merged(tier_folders),
                self._new_folder(mode, f"from.{compacted_from}"),
            )

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        return self._load(folders)


class LogTable(CompactingTable):
    """An append-only table that is partitioned by the ``day`` of its timestamp column and allocates its own row IDs.

    ``order`` names the timestamp and ID columns. ``start`` returns the initial ID if none has been allocated yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        start: Callable[[], int],
    ):
        super().__init__(spark, path, f"{schema}, day date")
        self._time, self._id = order
        self._start, self._reserved = start, JsonStateStore(spark, f"{self.path}/_ids")

    def with_ids(
        self, df: DataFrame, order_by: Sequence[str], write_id: WriteId
    ) -> DataFrame:
        """Assign unused IDs in ``order_by`` order for an upcoming write. Retries of that write get the same IDs.

        If ``order_by`` is a single column of unique, sufficiently dense IDs, they are just offset to avoid a shuffle.
        """
        id_col, *other_cols = order_by
        aggs = (
            [F.count("*")]
            if other_cols
            else [F.count("*"), count_distinct(id_col), F.min(id_col), F.max(id_col)]
        )
        (count, *id_stats), next_id = run_concurrently(
            self.spark, df.agg(*aggs).first, self.next_id
        )

        def reserve_ids(num_ids: int) -> int:
            self._reserved.commit(
                {"first": next_id, "next": next_id + num_ids}, write_id
            )
            return self.first_id(write_id)

        if count and id_stats:
            distinct_count, min_id, max_id = id_stats
            if distinct_count == count and max_id - min_id < MAX_IDS_PER_ENTRY * count:
                return df.withColumn(
                    self._id, col(id_col) - min_id + reserve_ids(max_id - min_id + 1)
                )
        return with_row_number(df, order_by, self._id, count).withColumn(
            self._id, col(self._id) - 1 + reserve_ids(count)
        )

    def first_id(self, write_id: WriteId) -> int:
        return self._reserved.read(write_id)["first"]

    def next_id(self) -> int:
        return self._reserved.read().get("next") or self._start()

    def of_job(self, job: str) -> DataFrame:
        return self.read().filter(col("job") == job)

    def stream(self) -> DataFrame:
        """Read the log as a file stream, including rows appended while the query is running."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{escape_glob(self.path)}/[0-9]*-append@*")

    def _save(self, df: DataFrame, folder: str) -> None:
        # Publish the directory atomically, or a running stream would read files before the _SUCCESS marker exists.
        with self._files.drafting(folder) as staging_path:
            self._writer(df.withColumn("day", to_date(self._time))).save(
                staging_path, partitionBy="day"
            )


class KeyedTable(CompactingTable):
    """A merge-on-read table that supports upserts and exposes one row per key.

    An upsert appends only the changed rows, and reads keep the latest version of each key. Files are sorted by a
    hash bucket of the first key column, so lookups can skip the Parquet pages of all other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merged_at_once: int = COMPACTION_FAN_IN,
    ):
        super().__init__(spark, path, schema, merged_at_once)
        self.key = list(key)
        self._stored_schema = f"{schema}, _bucket int"

    def read(self, key_filter: DataFrameFilter = lambda df: df) -> DataFrame:
        """Read the latest row per key. ``key_filter`` runs before deduplication, so excluded keys are not shuffled."""
        return self._merged(self.folders(), key_filter)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the current rows that match ``df`` on the first key column."""
        keys_df = df.select(self.key[0]).distinct()
        bucket_filter = self.buckets_of(df)
        return self.read(
            lambda stored_df: stored_df.filter(bucket_filter).join(
                keys_df, self.key[0], "left_semi"
            )
        )

    def buckets_of(self, df: DataFrame) -> Column:
        """Build a pushdown predicate for ``key_filter`` that prunes the scan to the buckets of the keys in ``df``."""
        buckets = (
            df.select(self._bucket()).distinct().collect() if self.exists() else []
        )
        if len(buckets) > KEY_BUCKETS // 2:
            return lit(True)
        return expr(
            f"_bucket IN ({', '.join(str(bucket) for (bucket,) in buckets) or 'NULL'})"
        )

    def upsert(self, updates_df: DataFrame, write_id: WriteId) -> None:
        """Insert or update rows by key. Keys must be unique within ``updates_df``."""
        self.append(updates_df, write_id)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key[0]), lit(KEY_BUCKETS)).cast("int")

    def _save(self, df: DataFrame, folder: str) -> None:
        super()._save(
            df.withColumn("_bucket", self._bucket()).sortWithinPartitions("_bucket"),
            folder,
        )

    def _merged(
        self, folders: Sequence[str], key_filter: DataFrameFilter = lambda df: df
    ) -> DataFrame:
        if not folders:
            return key_filter(from_records(self.spark, [], self._stored_schema)).drop(
                "_bucket"
            )
        df = self.spark.read.schema(self._stored_schema).parquet(
            *map(escape_glob, folders)
        )
        if len(folders) == 1:
            return key_filter(df).drop("_bucket")
        relative_path = substring_index("_metadata.file_path", "/", -2)
        df = df.withColumn(
            "_write_no", substring_index(relative_path, "-", 1).cast("bigint")
        )
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_write_no"))
        )
        return (
            key_filter(df)
            .withColumn("_age", row_num)
            .filter(col("_age") == 1)
            .drop("_bucket", "_write_no", "_age")
        )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet file or directory, or the current snapshot of a ``Table``, using the stored schema."""
    prepare_session(spark)
    FileSystemClient(spark).require(path)
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
