"""Range-partition an ordered table into contiguous slices of roughly equal size.

Order-dependent operations (row numbers, running totals, drift sums) would otherwise put a whole table or hot
account in one task. Slices are ranges of the full sort key, including the unique ID, so neither a hot key nor many
identical timestamps can cause skew. Split points are sampled once and embedded in the plan as constants, so a
row's slice depends only on that row and the assignment is deterministic across task retries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, struct, when, xxhash64
from pyspark.sql.types import ArrayType

from swipewatch.functions.json_text import constant, to_json_object
from swipewatch.operators.bounded import key_hash_in

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.swipewatch.sliceRows"
DEFAULT_SLICE_ROWS = 2_000_000
MIN_SLICE_ROWS = 2_000
MAX_SLICES = 100_000
SAMPLED_KEYS_PER_SLICE = 100
MAX_SAMPLED_KEYS = 2_000_000


def choose_slice_count(spark: SparkSession, row_count: int) -> int:
    """Choose a slice count that keeps slices within the configured size and, given enough rows, uses every core."""
    max_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_SLICE_ROWS
    )
    return min(MAX_SLICES, max(1, parallelism, math.ceil(row_count / max_slice_rows)))


def with_bucket_index(
    df: DataFrame, columns: Sequence[str], split_points: Sequence[dict], output_col: str
) -> DataFrame:
    """Add each row's bucket index: the number of ascending ``split_points`` less than or equal to its ``columns``.

    This is a binary search with one projection per level, so it needs no join and stays in whole-stage codegen.
    """
    key = struct(*columns)
    pivots_type = ArrayType(df.select(*columns).schema)
    bucketed = df.withColumn(output_col, lit(0))
    for depth in reversed(range(len(split_points).bit_length())):
        step = 1 << depth
        pivots = constant(split_points[step - 1 :: 2 * step], pivots_type)
        next_bit = when(get(pivots, col(output_col)) <= key, 1).otherwise(0)
        bucketed = bucketed.withColumn(output_col, col(output_col) * 2 + next_bit)
    return bucketed


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points on the composite key of ``partition_by`` followed by ``order_by``."""

    partition_by: tuple[str, ...]
    order_by: tuple[str, ...]
    points: tuple[dict, ...] = ()
    split_groups: tuple[int, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        count: int | None = None,
        row_count: int | None = None,
    ) -> SliceBoundaries:
        """Choose split points from a bounded sample. Sampling affects only slice balance, never the results."""
        total_rows = df.count() if row_count is None else row_count
        count = min(
            count or choose_slice_count(df.sparkSession, total_rows), total_rows
        )
        if count <= 1:
            return cls(tuple(partition_by), tuple(order_by))
        columns = [*partition_by, *order_by]
        sample_size = min(count * SAMPLED_KEYS_PER_SLICE, MAX_SAMPLED_KEYS)
        sample = (
            df.select(*columns)
            .sample(min(1.0, sample_size / total_rows), seed=0)
            .orderBy(*columns)
            .limit(2 * sample_size)
            .select(
                to_json_object(*columns),
                xxhash64(*partition_by) if partition_by else lit(0),
            )
            .collect()
        )
        boundary_rows = [
            sample[index]
            for index in sorted({len(sample) * n // count for n in range(count)} - {0})
        ]
        return cls(
            tuple(partition_by),
            tuple(order_by),
            points=tuple(json.loads(point_json) for point_json, _ in boundary_rows),
            split_groups=tuple(sorted({group_hash for _, group_hash in boundary_rows})),
        )

    @property
    def count(self) -> int:
        return len(self.points) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number."""
        return with_bucket_index(
            df, self.partition_by + self.order_by, self.points, SLICE_COLUMN
        )

    def distribute(self, sliced: DataFrame) -> DataFrame:
        """Shuffle slice ``n`` into partition ``n``."""
        return sliced.repartitionById(self.count, SLICE_COLUMN)

    def may_span(self) -> Column:
        """Return whether a row's group may span multiple slices. Only groups that contain a split point can."""
        return (
            key_hash_in(self.partition_by, self.split_groups)
            if self.partition_by
            else lit(True)
        )
