"""Strict JSON parsing, lossless JSON serialization, and literals of nested types."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    instr,
    length,
    lit,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from swipewatch.functions.numeric import null_if_missing_sql, quoted

# Spark writes timestamps with millisecond precision by default, which would truncate microseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never returns null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel. The sentinel is the second element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return try_variant_get(parsed_array, "$[1]", "bigint").eqNullSafe(
        sentinel
    ) & text.rlike(r"\A\s*\{")


def parse_fields(text: Column, schema: str) -> Column:
    """Parse the top-level JSON fields declared in ``schema``. A type mismatch nulls only the affected field."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def with_json_fields(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse ``column`` into a ``_fields`` struct and add an ``is_object`` flag. The fields are valid only if it is true.

    Text that parses without errors and whose only closing brace is its last character skips the second parse.
    """
    text = col(column)
    parsed = from_json(
        text,
        f"{schema}, _fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_fault"},
    )
    is_flat_object = (
        col("_fields._fault").isNull()
        & text.startswith("{")
        & (instr(text, "}") == length(text))
    )
    is_object = when(is_flat_object, True).otherwise(is_json_object(text))
    return computed_once(computed_once(df, "_fields", parsed), "is_object", is_object)


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via ``explode`` so the optimizer cannot inline it into downstream expressions."""
    return df.withColumn(name, explode(array(value)))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including nulls."""
    return to_json(
        struct(*fields), {**MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    )


def columns_with_nan_as_null(df: DataFrame) -> list[Column | str]:
    """Return the columns of ``df`` with NaN doubles replaced by null, since JSON does not support NaN."""
    return [
        (
            expr(f"{null_if_missing_sql(name)} AS {quoted(name)}")
            if dtype == "double"
            else name
        )
        for name, dtype in df.dtypes
    ]


def constant(value: Any, data_type: DataType | str) -> Column:
    """Encode a list or dict as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type, MICROSECOND_TIMESTAMP_OPTIONS)
