"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import shutil
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.schemas import TABLE_SCHEMAS

NAN = float("nan")
MODEL_TABLES = ("model_registry", "model_terms", "model_baselines")


def timestamp_at(seconds: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


class DataFolder:
    """A data directory with one Parquet directory per table, so rows can be appended between job runs."""

    def __init__(self, path: Path):
        path.mkdir(parents=True)
        self.path = str(path)

    def add(self, name: str, records: list[dict]) -> DataFolder:
        schema = to_arrow_schema(
            StructType.fromDDL(TABLE_SCHEMAS[name]), timestamp_utc=False
        )
        pq.write_table(pa.Table.from_pylist(records, schema), self._new_file(name))
        return self

    def copy(self, data_dir: str, *names: str) -> DataFolder:
        for name in names:
            shutil.copyfile(f"{data_dir}/{name}.parquet", self._new_file(name))
        return self

    def _new_file(self, name: str) -> Path:
        table_dir = Path(self.path, f"{name}.parquet")
        table_dir.mkdir(exist_ok=True)
        return table_dir / f"{uuid.uuid4().hex}.parquet"


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC regardless of the system time zone."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got.keys() == wanted.keys()
        mismatches = {
            name: (got[name], wanted[name])
            for name in got
            if not _values_equal(got[name], wanted[name])
        }
        assert not mismatches, f"{mismatches} in {got}"


def reference_ranking_metrics(scores: list[tuple[float, int]]) -> tuple[float, float]:
    """Compute ROC AUC and average precision of ``(probability, label)`` pairs directly from their definitions."""
    positives, negatives = (
        [p for p, label in scores if label == target] for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    precisions = [
        sum(p >= cutoff for p in positives) / sum(p >= cutoff for p, _ in scores)
        for cutoff in positives
    ]
    return concordant_pairs / (len(positives) * len(negatives)), sum(precisions) / len(
        positives
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value)
        for value in values
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
