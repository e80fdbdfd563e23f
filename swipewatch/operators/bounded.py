"""Size-checked helpers for collecting small tables to the driver or using them in lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from swipewatch.functions.numeric import quoted
from swipewatch.session import materialize

BROADCAST_BYTES_SETTING = "spark.swipewatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_FRACTION = 0.001
_SALT_COLUMN = "_salt"


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a small table, raising ``ValueError`` instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Found more than {limit:,} {description}, which is more than this job supports."
        )
    return rows


def key_hash_in(columns: Sequence[str], hashes: Sequence[int]) -> Column:
    """Check whether the ``xxhash64`` of the columns is in ``hashes``. Supports keys of any type, including nulls."""
    if not hashes:
        return lit(False)
    columns_sql = ", ".join(map(quoted, columns))
    return expr(
        f"xxhash64({columns_sql}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table fits the broadcast limit, estimating its size from the actual rows."""
    size_bytes = df.agg(
        F.sum(lit(_estimate_size_bytes(struct("*"), df.schema)))
    ).first()[0]
    return (size_bytes or 0) <= get_broadcast_limit(df.sparkSession)


def prepare_join_side(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and hint a broadcast join if it is small enough, or a sort-merge join otherwise."""
    materialized_df = materialize(table)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


class SizedLookup:
    """A materialized lookup table with one or a few rows per key, whose size determines the join strategy.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, hot keys are salted to
    spread them across tasks, and their lookup rows are replicated for each salt value.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table = materialize(table)
        self.on = list(on)
        self.is_small = fits_broadcast(self.table)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup's non-key columns onto ``df``. Unmatched rows get nulls."""
        if self.is_small:
            return _null_safe_left_join(df, broadcast(self.table), self.on)
        hot_key_hashes = (
            df.select(xxhash64(*self.on).alias("key"))
            .freqItems(["key"], HOT_KEY_FRACTION)
            .first()[0]
        )
        num_salts = when(
            key_hash_in(self.on, hot_key_hashes),
            df.sparkSession.sparkContext.defaultParallelism,
        ).otherwise(1)
        salted_df = df.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
        replicated_df = self.table.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
        )
        return _null_safe_left_join(
            salted_df, replicated_df.hint("merge"), [*self.on, _SALT_COLUMN]
        ).drop(_SALT_COLUMN)


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join using null-safe key equality, preserving the column order of ``df``."""
    aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-row size in bytes. Return an int for fixed-width types and a Column otherwise."""
    if isinstance(data_type, StructType):
        return 8 + sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value), lit(0)).cast("long")
    if isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return 24 + coalesce(data_bytes, lit(0))
    return 8
