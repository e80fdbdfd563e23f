"""Ten-minute sliding window aggregations of account activity, and late message detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
)

from swipewatch.functions.numeric import clip, in_cents, mean_of_cents, null_if_missing
from swipewatch.functions.times import to_epoch_minutes, seconds_between
from swipewatch.operators.ordering import RunningMax, with_running_aggregates
from swipewatch.operators.slicing import choose_slice_count
from swipewatch.schemas import LABEL, MESSAGE_ORDER

# Windows slide by one minute and start on minute boundaries.
WINDOW_MINUTES = 10
WATERMARK_MINUTES = 2
BLOCK_MINUTES = 240
WINDOW_SCHEMA = "account_id string, window_start timestamp, window_end timestamp, window_txn_count bigint, window_avg_amount double"


def aggregate_account_windows(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and mean amount per account and ``event_time`` window in batch mode.

    ``F.window`` would replicate every row ten times before the shuffle. Here rows are exploded after it, per block.
    """
    block_start = col("block") * BLOCK_MINUTES
    first_start = greatest(col("minute") - (WINDOW_MINUTES - 1), block_start)
    last_start = least("minute", block_start + BLOCK_MINUTES - 1)
    return (
        _aggregate_minutes_by_block(transactions)
        .withColumn("start", explode(sequence(first_start, last_start)))
        .groupBy("account_id", "block", "start")
        .agg(
            F.sum("rows").alias("window_txn_count"),
            mean_of_cents(F.sum("cents"), F.sum("amounts")).alias("window_avg_amount"),
        )
        .transform(_format_windows)
    )


def aggregate_streaming_account_windows(transactions: DataFrame) -> DataFrame:
    """Aggregate account windows over a stream. Each is emitted once, when event time is two minutes past its end.

    Spark's watermark starts at the Unix epoch, so pre-1970 events would always be late. The watermark is therefore
    set on the window end, clamped to after the epoch. For the newest transaction, that end is ten minutes ahead.
    """
    minute = to_epoch_minutes("event_time")
    window_starts = explode(sequence(minute - (WINDOW_MINUTES - 1), minute))
    return (
        transactions.select(
            "account_id",
            window_starts.alias("start"),
            in_cents("amount").alias("cents"),
        )
        .withColumn(
            "closes_at", _minute_start(greatest(col("start") + WINDOW_MINUTES, lit(1)))
        )
        .withWatermark("closes_at", f"{WINDOW_MINUTES + WATERMARK_MINUTES} minutes")
        .groupBy("account_id", "start", "closes_at")
        .agg(
            count("*").alias("window_txn_count"),
            mean_of_cents(F.sum("cents"), count("cents")).alias("window_avg_amount"),
        )
        .transform(_format_windows)
    )


def find_peak_windows(transactions: DataFrame) -> DataFrame:
    """Return each account's window with the most transactions, breaking ties by earliest start.

    The peak window always has a transaction in its last minute, so only such windows are evaluated.
    """
    trailing_window = (
        Window.partitionBy("account_id", "block")
        .orderBy("minute")
        .rangeBetween(1 - WINDOW_MINUTES, 0)
    )
    txn_count, cents, amount_count, fraud_count = (
        F.sum(name).over(trailing_window)
        for name in ("rows", "cents", "amounts", "frauds")
    )
    start_minute = col("minute") - (WINDOW_MINUTES - 1)
    window_columns = {
        "window_start": _minute_start(start_minute),
        "window_txn_count": txn_count,
        "window_avg_amount": mean_of_cents(cents, amount_count),
        "window_frauds": fraud_count,
    }
    return (
        _aggregate_minutes_by_block(transactions)
        .withColumns(window_columns)
        .filter(floor(start_minute / BLOCK_MINUTES) == col("block"))
        .groupBy("account_id")
        .agg(
            min_by(
                struct(*window_columns),
                struct(-col("window_txn_count"), "window_start"),
            ).alias("peak"),
            F.sum("rows").alias("account_txn_count"),
        )
        .select("account_id", "peak.*", "account_txn_count")
    )


def find_late_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that lag the running maximum event time by more than the watermark delay.

    ``closed_windows`` is the number of a message's windows that had already closed when it arrived.
    """
    with_max_time = with_running_aggregates(
        messages, {"high_mark": RunningMax("event_time")}, MESSAGE_ORDER
    )
    closed_windows = (
        to_epoch_minutes("high_mark")
        - WATERMARK_MINUTES
        - to_epoch_minutes("event_time")
    )
    return with_max_time.withColumns(
        {
            "lateness_seconds": seconds_between("event_time", "high_mark"),
            "closed_windows": clip(closed_windows, 0, WINDOW_MINUTES).cast("int"),
        }
    ).filter(col("lateness_seconds") > WATERMARK_MINUTES * 60)


def _aggregate_minutes_by_block(transactions: DataFrame) -> DataFrame:
    """Aggregate per account and minute, then assign each row to the one or two time blocks where its windows start.

    This limits skew by splitting a hot account into blocks of at most 249 rows. The partition count is based on the
    maximum number of output windows, because Spark would size partitions by the shuffled aggregates, a tenth of that.
    """
    amount = null_if_missing("amount")
    minute_totals = transactions.groupBy(
        "account_id", to_epoch_minutes("event_time").alias("minute")
    ).agg(
        count("*").alias("rows"),
        count(amount).alias("amounts"),
        F.sum(in_cents(amount)).alias("cents"),
        count_if(col(LABEL) == 1).alias("frauds"),
    )
    first_block, last_block = (
        floor((col("minute") - offset) / BLOCK_MINUTES)
        for offset in (WINDOW_MINUTES - 1, 0)
    )
    num_partitions = choose_slice_count(
        transactions.sparkSession, transactions.count() * WINDOW_MINUTES
    )
    return minute_totals.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).repartition(num_partitions, "account_id", "block")


def _minute_start(epoch_minute: Column) -> Column:
    return timestamp_seconds(epoch_minute * 60)


def _format_windows(sums: DataFrame) -> DataFrame:
    return sums.select(
        "account_id",
        _minute_start(col("start")).alias("window_start"),
        _minute_start(col("start") + WINDOW_MINUTES).alias("window_end"),
        "window_txn_count",
        "window_avg_amount",
    )
