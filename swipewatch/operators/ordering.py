"""Running aggregates over ordered rows, without putting a whole table or hot key in one window partition.

Each slice (see ``slicing``) is windowed independently. Contributions from earlier slices are pre-aggregated to
one row per group and slice, accumulated over those few rows, and unioned in as a *carry* row that initializes the
group in its slice. The wide rows are shuffled once, with no joins or broadcasts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from swipewatch.functions.numeric import as_column
from swipewatch.operators.slicing import SLICE_COLUMN, SliceBoundaries

# True for input rows and null for carry rows, so carry rows sort first.
_OWN_ROW = "_own_row"


class RunningAggregate(ABC):
    """An aggregate over the rows strictly preceding the current row. Nulls are ignored.

    ``per`` overrides the grouping keys: a superset of ``partition_by`` for a finer grouping, or empty for a global one.
    """

    def __init__(self, value: Column | str, per: Sequence[str] | None = None):
        self.value = as_column(value)
        self.per = None if per is None else tuple(per)

    @abstractmethod
    def of_slice(self, column: str, sort_key: Column) -> Column:
        """Return the partial aggregate that summarizes one slice."""

    @abstractmethod
    def over(self, column: str, preceding_window: WindowSpec) -> Column:
        """Return the aggregate over the window frame of preceding rows."""


class RunningSum(RunningAggregate):
    """The sum over preceding rows, or 0 if there are none."""

    def of_slice(self, column: str, sort_key: Column) -> Column:
        return F.sum(column)

    def over(self, column: str, preceding_window: WindowSpec) -> Column:
        return coalesce(F.sum(column).over(preceding_window), lit(0))


class RunningCount(RunningSum):
    """The number of preceding rows."""

    def __init__(self, per: Sequence[str] | None = None):
        super().__init__(lit(1), per)


class RunningMax(RunningAggregate):
    """The maximum over preceding rows, or null if there are none."""

    def of_slice(self, column: str, sort_key: Column) -> Column:
        return F.max(column)

    def over(self, column: str, preceding_window: WindowSpec) -> Column:
        return F.max(column).over(preceding_window)


class Lag(RunningAggregate):
    """The previous row's value, or null for the first row. The column must not contain nulls."""

    def of_slice(self, column: str, sort_key: Column) -> Column:
        return max_by(column, sort_key)

    def over(self, column: str, preceding_window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(preceding_window)


_Groupings = dict[tuple[str, ...], dict[str, RunningAggregate]]


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    basis: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per running aggregate. ``order_by`` must be unique within each group.

    The result is sorted by ``partition_by`` and ``order_by``, within and across partitions. The input is also scanned
    for split points and slice totals, so materialize it first if it is expensive, or pass as ``basis`` a cheaper
    DataFrame with the same rows and the columns needed for sorting and aggregation. Passing ``row_count``
    saves a scan.
    """
    basis = df if basis is None else basis
    slices = SliceBoundaries.of(basis, order_by, partition_by, row_count=row_count)
    groupings: _Groupings = {}
    for name, agg in aggregates.items():
        groupings.setdefault(slices.partition_by if agg.per is None else agg.per, {})[
            name
        ] = agg

    sliced = slices.assign(df).withColumns(
        {**_input_exprs(aggregates), _OWN_ROW: lit(True)}
    )
    if slices.count > 1:
        sliced = sliced.unionByName(
            _build_carry_rows(basis, slices, groupings), allowMissingColumns=True
        )
    sliced = slices.distribute(sliced)
    # Apply the ``partition_by`` grouping last so its window leaves the rows in their final order. Pad all windows
    # to the same number of keys, because the optimizer would otherwise evaluate the one with the fewest first.
    key_count = max(map(len, [partition_by, *groupings])) + 1
    keys = {
        group: [*group, *[SLICE_COLUMN] * (key_count - len(group))]
        for group in [slices.partition_by, *groupings]
    }
    for group in sorted(groupings, key=lambda group: group == slices.partition_by):
        window = Window.partitionBy(*keys[group]).orderBy(
            _OWN_ROW, *_sort_columns_within_group(slices, group)
        )
        sliced = sliced.withColumns(_window_exprs(groupings[group], window))
    ordered = sliced.filter(_OWN_ROW).sortWithinPartitions(
        *keys[slices.partition_by], _OWN_ROW, *order_by
    )
    return ordered.drop(SLICE_COLUMN, _OWN_ROW)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a global, 1-based row number."""
    return with_running_aggregates(
        df, {output_col: RunningCount()}, order_by, row_count=row_count
    ).withColumn(output_col, col(output_col) + 1)


def get_first_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows with 1-based row numbers. Each task keeps only its local top ``limit``."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def get_latest_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the last ``limit`` rows by ``order_by``, in descending order."""
    return df.orderBy(*map(desc, order_by)).limit(limit)


def _input_exprs(aggregates: Mapping[str, RunningAggregate]) -> dict[str, Column]:
    return {name: agg.value for name, agg in aggregates.items()}


def _window_exprs(
    aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {name: agg.over(name, preceding_window) for name, agg in aggregates.items()}


def _sort_columns_within_group(
    slices: SliceBoundaries, group: Sequence[str]
) -> list[str]:
    return [name for name in slices.partition_by + slices.order_by if name not in group]


def _build_carry_rows(
    basis: DataFrame, slices: SliceBoundaries, groupings: _Groupings
) -> DataFrame:
    """For each group that spans slices, build one row per slice with its aggregates over all preceding slices.

    All groupings share one scan: each row is expanded once per grouping, with other groupings' keys and values null.
    """
    keys = {name: col(name) for group in groupings for name in group}
    aggregates = {
        name: agg
        for group_aggs in groupings.values()
        for name, agg in group_aggs.items()
    }
    columns = keys | _input_exprs(aggregates)
    projections = []
    for grouping_id, (group, group_aggs) in enumerate(groupings.items()):
        fields = [
            when(lit(name in (*group, *group_aggs)), value).alias(name)
            for name, value in columns.items()
        ]
        projection = struct(lit(grouping_id).alias("_grouping"), *fields)
        projections.append(when(slices.may_span(), projection) if group else projection)
    sort_key = struct(*slices.partition_by, *slices.order_by).alias("_order")
    return (
        slices.assign(basis.filter(slices.may_span()) if all(groupings) else basis)
        .select(SLICE_COLUMN, sort_key, inline(array(*projections)))
        .filter(col("_grouping").isNotNull())
        .groupBy("_grouping", *keys, SLICE_COLUMN)
        .agg(
            *[
                agg.of_slice(name, col("_order")).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        .withColumns(
            _window_exprs(
                aggregates, Window.partitionBy("_grouping", *keys).orderBy(SLICE_COLUMN)
            )
        )
        .drop("_grouping")
    )
