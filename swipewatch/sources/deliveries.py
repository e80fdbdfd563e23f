"""Incrementally read the rows added to a table since the last run, in consecutive batches.

Progress is tracked per input file, as in Spark's file source, so new rows are read regardless of their key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.functions.json_text import constant
from swipewatch.operators.slicing import SliceBoundaries
from swipewatch.sources.files import escape_glob
from swipewatch.sources.stores import READ_OPTIONS, JsonStateStore
from swipewatch.sources.tables import as_schema


@dataclass(frozen=True)
class InputSnapshot:
    """A snapshot of a table's Parquet files or directories, with their sizes for change detection."""

    spark: SparkSession
    sizes: Mapping[str, int]
    schema: str

    def deliveries(
        self, order_by: Sequence[str], num_batches: int, state_dir: str
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(batch_id, df)`` for each pending batch.

        Inputs not yet recorded in ``state_dir`` are split into ``num_batches`` ranges of ``order_by``, or fewer if
        there are not enough rows. A batch is committed when the next one is requested, so after an interruption
        the last batch is replayed with the same id and rows.
        """
        plan_store = JsonStateStore(self.spark, f"{state_dir}/planned")
        commit_store = JsonStateStore(self.spark, f"{state_dir}/made")
        plans = plan_store.versions()
        if new_inputs := self._unseen(plans):
            boundaries = (
                SliceBoundaries.of(
                    self._read(new_inputs), order_by, count=num_batches
                ).points
                if num_batches > 1
                else ()
            )
            plans.append({"inputs": new_inputs, "cuts": boundaries})
            plan_store.commit(plans[-1], len(plans))
        ranges = (
            (plan["inputs"], *bounds)
            for plan in plans
            for bounds in pairwise([None, *plan["cuts"], None])
        )
        for batch_id, (inputs, start, stop) in islice(
            enumerate(ranges), commit_store.read().get("deliveries", 0), None
        ):
            df = self._read(inputs)
            df = df.filter(_is_at_or_after(df, order_by, start)) if start else df
            yield batch_id, (
                df.filter(~_is_at_or_after(df, order_by, stop)) if stop else df
            )
            commit_store.commit({"deliveries": batch_id + 1}, batch_id)

    def _unseen(self, plans: Sequence[dict]) -> dict[str, int]:
        seen = {path: size for plan in plans for path, size in plan["inputs"].items()}
        changed = [
            path for path, size in self.sizes.items() if seen.get(path, size) != size
        ]
        if changed:
            raise ValueError(
                f"{changed[0]} has changed since it was read. Add new rows as new files."
            )
        return {path: size for path, size in self.sizes.items() if path not in seen}

    def _read(self, paths: Iterable[str]) -> DataFrame:
        df = self.spark.read.load(
            list(map(escape_glob, paths)),
            "parquet",
            self.schema,
            **READ_OPTIONS["parquet"],
        )
        return df.select(*as_schema(self.schema).names)


def _is_at_or_after(df: DataFrame, order_by: Sequence[str], boundary: dict) -> Column:
    """Return a predicate for rows that sort at or after ``boundary``.

    The comparison is expanded column by column, because struct comparisons do not support predicate pushdown.
    """
    key = constant(boundary, df.select(*order_by).schema)
    *leading_columns, last_column = order_by
    predicate = col(last_column) >= key[last_column]
    for name in reversed(leading_columns):
        predicate = (col(name) > key[name]) | ((col(name) == key[name]) & predicate)
    return predicate
