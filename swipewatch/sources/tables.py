"""Read the Parquet tables in a data directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.schemas import TABLE_SCHEMAS
from swipewatch.session import prepare_session
from swipewatch.sources.files import FileSystemClient, escape_glob


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return FileSystemClient(spark).exists(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``<name>.parquet``, which may be a single file or a directory."""
    prepare_session(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, int]:
    """Return the table's file sizes by path, without reading file contents."""
    return dict(
        spark.read.format("binaryFile")
        .load(table_path(data_dir, name))
        .select("path", "length")
        .collect()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read the table as a file stream, including files added later, with up to ``max_files`` per micro-batch."""
    prepare_session(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **({"maxFilesPerTrigger": max_files} if max_files else {})
    )
    # The file source requires a literal path to be a directory, whereas a glob can also match a single file.
    return reader.parquet(table_path(escape_glob(data_dir), f"{{{name}}}"))


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame from Python records via Arrow, so reading it needs no Python worker."""
    schema = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
