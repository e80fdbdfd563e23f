"""Per-transaction account history features: prior counts, mean amount, time delta and velocity.

Prior transactions do not need to be available as rows. Mergeable aggregates, one per account and merchant
category, hold everything the features need; the incremental and streaming jobs store them as state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from swipewatch.functions.features import velocity_score
from swipewatch.functions.numeric import in_cents, mean_of_cents
from swipewatch.functions.times import MICROS_PER_SECOND
from swipewatch.operators.ordering import (
    RunningMax,
    Lag,
    RunningSum,
    with_running_aggregates,
)
from swipewatch.schemas import HISTORY_ORDER, MESSAGE_ORDER

ACCOUNT = ("account_id",)
ACCOUNT_AND_MERCHANT = ("account_id", "merchant_category")
HISTORY_FEATURES = (
    "previous_txn_count",
    "earlier_mean_amount",
    "merchant_txn_count",
    "time_delta_seconds",
    "txn_velocity_score",
)


@dataclass(frozen=True)
class Timeline:
    """The sort order of an account's transactions and the numeric clock column used for time deltas."""

    order_by: tuple[str, ...]
    order_types: tuple[str, ...]
    clock: str
    ticks_per_second: int

    @property
    def tally_schema(self) -> str:
        order_fields = ", ".join(
            f"{name}: {dtype}" for name, dtype in zip(self.order_by, self.order_types)
        )
        return (
            "account_id string, merchant_category string, txn_count bigint, cents double, "
            f"last_txn struct<{order_fields}, clock: double>"
        )


BY_TRANSACTION_TIME = Timeline(HISTORY_ORDER, ("double", "bigint"), "time_s", 1)
BY_ARRIVAL = Timeline(
    MESSAGE_ORDER, ("timestamp", "bigint"), "event_micros", MICROS_PER_SECOND
)
# Stored transactions have a null arrival time, so they sort before all incoming ones.
HISTORY_THEN_ARRIVAL = Timeline(
    (*MESSAGE_ORDER, *HISTORY_ORDER),
    ("timestamp", "bigint", "double", "bigint"),
    "event_micros",
    MICROS_PER_SECOND,
)


def with_account_history(
    transactions: DataFrame,
    timeline: Timeline = BY_TRANSACTION_TIME,
    opening: DataFrame | None = None,
    basis: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``HISTORY_FEATURES`` to transactions. The amount and clock columns must have no missing values.

    ``opening`` is the initial state: the aggregates of transactions that precede all of ``transactions``. Both
    inputs are scanned several times; see ``with_running_aggregates`` for details and for ``basis`` and ``row_count``.
    """
    # When rows are sorted by the clock column, the lag equals the running max, which is cheaper to aggregate.
    lag_cls = RunningMax if timeline.clock == timeline.order_by[0] else Lag
    aggregates = {
        "previous_txn_count": RunningSum("_rows"),
        "merchant_txn_count": RunningSum("_rows", per=ACCOUNT_AND_MERCHANT),
        "_earlier_cents": RunningSum("_cents"),
        "_previous_clock": lag_cls("_clock"),
    }
    time_delta = greatest(
        (col("_clock") - col("_previous_clock")) / timeline.ticks_per_second, lit(0.0)
    )
    features = {
        "earlier_mean_amount": mean_of_cents("_earlier_cents", "previous_txn_count"),
        "time_delta_seconds": time_delta,
        "txn_velocity_score": velocity_score(time_delta),
    }
    order_by = timeline.order_by if opening is None else ("_new", *timeline.order_by)
    increments = _steps(transactions, timeline, opening)
    basis = increments if basis is None else _steps(basis, timeline, opening)
    enriched = (
        with_running_aggregates(
            increments, aggregates, order_by, ACCOUNT, basis, row_count
        )
        .filter("_new")
        .withColumns(features)
    )
    return enriched.select(*transactions.columns, *HISTORY_FEATURES)


def aggregate_transactions(
    transactions: DataFrame, timeline: Timeline, prior_state: DataFrame | None = None
) -> DataFrame:
    """Aggregate transactions by account and merchant category, merging in ``prior_state`` if given."""
    increments = transactions.select(
        *ACCOUNT_AND_MERCHANT,
        lit(1).alias("txn_count"),
        in_cents("amount").alias("cents"),
        struct(
            *timeline.order_by, col(timeline.clock).cast("double").alias("clock")
        ).alias("last_txn"),
    )
    combined = (
        increments if prior_state is None else increments.unionByName(prior_state)
    )
    return combined.groupBy(*ACCOUNT_AND_MERCHANT).agg(*_merged())


def roll_up_by_account(state: DataFrame) -> DataFrame:
    """Roll up the aggregates to one row per account, including its merchant category count."""
    return state.groupBy(*ACCOUNT).agg(
        *_merged(), count("*").alias("merchant_categories")
    )


def _merged() -> list[Column]:
    return [
        F.sum("txn_count").alias("txn_count"),
        F.sum("cents").alias("cents"),
        F.max("last_txn").alias("last_txn"),
    ]


def _steps(
    transactions: DataFrame, timeline: Timeline, opening: DataFrame | None
) -> DataFrame:
    """Return each transaction's increment to its account history. Each ``opening`` row is a pre-aggregated one."""
    increments = transactions.withColumns(
        {
            "_new": lit(True),
            "_rows": lit(1),
            "_cents": in_cents("amount"),
            "_clock": col(timeline.clock),
        }
    )
    if opening is None:
        return increments
    state = opening.select(
        *ACCOUNT_AND_MERCHANT,
        "last_txn.*",
        "txn_count",
        "cents",
        lit(False).alias("_new"),
    )
    renames = {"txn_count": "_rows", "cents": "_cents", "clock": "_clock"}
    return increments.unionByName(
        state.withColumnsRenamed(renames), allowMissingColumns=True
    )
