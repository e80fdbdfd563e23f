"""Corpus table loading, deduplication by key, and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    transform,
)

from swipewatch.functions.numeric import as_column
from swipewatch.session import default_settings, materialize
from swipewatch.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, including any extra columns: ``documents`` (doc_id, text, source), ``benchmark``
    (item_id, text), ``labels`` (doc_id, toxic) or ``pages`` (page_id, url, html).
    """
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and deduplicate by key, keeping the row whose JSON representation sorts last.

    Only the key column is shuffled unless duplicates exist.
    """
    non_null_df = df.filter(col(key).isNotNull())
    max_rows_per_key = (
        non_null_df.groupBy(col(key).alias("key"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    if (max_rows_per_key or 1) == 1:
        return non_null_df
    struct_df = non_null_df.select(col(key).alias("key"), struct("*").alias("row"))
    return materialize(
        struct_df.groupBy("key")
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit the Arrow batch size within the context, since a Python worker retains the memory of its largest batch."""
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})
