"""Read the labelled transaction history from Parquet or CSV, raw or enriched, with source or canonical column names."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from swipewatch.schemas import (
    SOURCE_COLUMN_NAMES,
    LABEL,
    TABLE_SCHEMAS,
    require_columns,
)
from swipewatch.session import prepare_session, materialize_to_parquet
from swipewatch.sources import card_files
from swipewatch.sources.files import FileSystemClient, escape_glob
from swipewatch.sources.stores import READ_OPTIONS, Table, read_parquet
from swipewatch.sources.tables import as_schema

_CANONICAL_NAMES = {
    source: canonical for canonical, source in SOURCE_COLUMN_NAMES.items()
}
_REQUIRED_COLUMNS = ("time_s", "amount", LABEL)
# Later schemas take precedence. Undeclared columns are read as strings.
_KNOWN_SCHEMAS = (
    TABLE_SCHEMAS["prediction_requests"],
    TABLE_SCHEMAS["card_transactions"],
    "transaction_timestamp timestamp, previous_txn_count bigint, merchant_txn_count bigint",
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or ``Table``, renaming ``Time``, ``Amount``, ``Class`` and the ``V`` columns.

    Each CSV file is parsed once using its own header and materialized in the shared directory. For CSV input, a
    missing ``row_id`` column is generated, and if ``account_id`` is missing, IDs and categories are derived as for
    ingested card files. Malformed lines raise an error.
    """
    files_by_header = group_csv_files_by_header(spark, path)
    if not files_by_header:
        return _normalize_column_names(read_parquet(spark, path))
    dfs = [
        _normalize_column_names(_read_csv(spark, columns, files))
        for columns, files in files_by_header.items()
    ]
    history_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    if "account_id" not in history_df.columns:
        history_df = card_files.parse_transactions_strict(
            card_files.read_lines(spark, path)
        )
    elif "row_id" not in history_df.columns:
        history_df = history_df.select(
            monotonically_increasing_id().alias("row_id"), "*"
        )
    return materialize_to_parquet(history_df)


def group_csv_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the CSV files at ``path``, which may be a ``Table`` directory, by their header columns."""
    prepare_session(spark)
    FileSystemClient(spark).require(path)
    folders = list(map(escape_glob, Table(spark, path).folders() or [path]))
    lines_df = spark.read.text(folders, pathGlobFilter=card_files.CSV_GLOB)
    if not lines_df.inputFiles():
        return {}
    headers_df = (
        lines_df.filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
        .groupBy("file_path")
        .agg(min_by("value", "place"))
    )
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for uri, header in sorted(headers_df.collect()):
        files_by_header.setdefault(tuple(next(csv.reader([header]))), []).append(
            unquote(uri)
        )
    return files_by_header


def _read_csv(
    spark: SparkSession, columns: Sequence[str], files: Sequence[str]
) -> DataFrame:
    types = {
        field.name: field.dataType
        for schema in _KNOWN_SCHEMAS
        for field in as_schema(schema)
    }
    schema = StructType(
        [
            StructField(name, types.get(_CANONICAL_NAMES.get(name, name), StringType()))
            for name in columns
        ]
    )
    return spark.read.load(
        list(map(escape_glob, files)), "csv", schema, **READ_OPTIONS["csv"]
    )


def _normalize_column_names(df: DataFrame) -> DataFrame:
    columns = [
        (
            name
            if _CANONICAL_NAMES.get(name, name) in df.columns
            else _CANONICAL_NAMES[name]
        )
        for name in df.columns
    ]
    require_columns(columns, _REQUIRED_COLUMNS)
    return df if columns == df.columns else df.toDF(*columns)
