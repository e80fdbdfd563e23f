"""Streaming jobs that validate raw messages and compute their features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from swipewatch.operators import validation
from swipewatch.operators.enrichment import HistoryFeatures
from swipewatch.operators.history import (
    ACCOUNT_AND_MERCHANT,
    BY_ARRIVAL,
    with_account_history,
    aggregate_transactions,
)
from swipewatch.operators.messages import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    filter_account_activity,
    decode_messages,
)
from swipewatch.schemas import MESSAGE_ORDER, TABLE_SCHEMAS
from swipewatch.session import run_concurrently, holding, spread
from swipewatch.sources.stores import KeyedTable, Table
from swipewatch.streaming.feeds import Feed, foreach_batch_writer
from swipewatch.workspace import Workspace

QUARANTINE_SCHEMA = (
    f"{TABLE_SCHEMAS['transaction_messages']}, failed_fields array<string>"
)
_LIVE_FEATURES_SCHEMA = """
    message_id bigint, account_id string, previous_txn_count bigint, avg_spend_rolling double,
    merchant_txn_count bigint, time_delta_seconds double, txn_velocity_score double"""
_HISTORY_FEATURES_SCHEMA = """
    message_id bigint, account_id string, previous_txn_count bigint, avg_spend_rolling double,
    amount_to_avg_ratio double, region_risk_score double, amount_zscore double"""


def validate_and_route_messages(
    messages_df: DataFrame,
    batch_id: str,
    quarantine_table: Table,
    on_valid: Callable[[DataFrame, str], object],
) -> None:
    """Decode a batch once, pass valid records to ``on_valid``, and quarantine invalid ones with their payload."""
    validated_df = validation.validate(
        decode_messages(spread(messages_df)), validation.message_rules()
    )
    with holding() as cache:
        validated_df = cache(
            validated_df.withColumn("payload", when(~col("valid"), col("payload")))
        )
        valid_df, invalid_df = validation.split_valid(validated_df)
        run_concurrently(
            messages_df.sparkSession,
            lambda: on_valid(
                valid_df.select("message_id", "received_at", *RECORD_COLUMNS), batch_id
            ),
            lambda: quarantine_table.append(invalid_df, batch_id),
        )


def stream_validate_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Write valid raw messages as typed records, and quarantine invalid ones with the fields that failed."""
    workspace = Workspace(spark, data_dir, output_dir)
    job = "message_checks"
    records_table = workspace.live_records(
        f"{job}/records", f"message_id bigint, received_at timestamp, {RECORD_SCHEMA}"
    )
    quarantine_table = workspace.live_records(f"{job}/quarantine", QUARANTINE_SCHEMA)

    def process_batch(messages_df: DataFrame, batch_id: str) -> None:
        validate_and_route_messages(
            messages_df, batch_id, quarantine_table, records_table.append
        )

    feed.run(
        workspace, job, "transaction_messages", foreach_batch_writer(job, process_batch)
    )
    return validation.combine_validation_results(
        records_table.read(), quarantine_table.read(), "message_id"
    )


def stream_account_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Compute account history and velocity features for each message from the account's earlier messages.

    Spark's stateful operators send all rows for a key to one task. State is kept in a table of running aggregates
    instead, so a skewed account in a micro-batch can be split across tasks just as in batch processing.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job = "account_history"
    features_table = workspace.live_records(f"{job}/features", _LIVE_FEATURES_SCHEMA)
    state_table = KeyedTable(
        spark,
        workspace.live_path(f"{job}/tallies"),
        BY_ARRIVAL.tally_schema,
        ACCOUNT_AND_MERCHANT,
    )

    def process_batch(messages_df: DataFrame, batch_id: str) -> None:
        if state_table.has(batch_id):
            return
        decoded_df = filter_account_activity(spread(messages_df)).fillna(0, "amount")
        event_time_micros = unix_micros("event_time").alias(BY_ARRIVAL.clock)
        with holding() as cache:
            activity_df = cache(
                decoded_df.select(
                    *MESSAGE_ORDER, *ACCOUNT_AND_MERCHANT, event_time_micros, "amount"
                )
            )
            prior_state_df = (
                cache(state_table.read_matching(activity_df))
                if state_table.exists()
                else None
            )
            features_df = with_account_history(activity_df, BY_ARRIVAL, prior_state_df)
            features_table.append(
                features_df.withColumnRenamed(
                    "earlier_mean_amount", "avg_spend_rolling"
                ),
                batch_id,
            )
            state_table.upsert(
                aggregate_transactions(activity_df, BY_ARRIVAL, prior_state_df),
                batch_id,
            )

    feed.run(
        workspace, job, "transaction_messages", foreach_batch_writer(job, process_batch)
    )
    return features_table.read()


def stream_features_from_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Enrich messages that have an account ID and amount with account and region features from the stored history.

    The history is aggregated once at startup rather than for every micro-batch.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job = "history_features"
    features_table = workspace.live_records(f"{job}/features", _HISTORY_FEATURES_SCHEMA)
    history_features = HistoryFeatures(workspace.history())

    def process_batch(messages_df: DataFrame, batch_id: str) -> None:
        transactions_df = decode_messages(spread(messages_df)).dropna(
            subset=["account_id", "amount"]
        )
        features_table.append(history_features.attach(transactions_df), batch_id)

    feed.run(
        workspace, job, "transaction_messages", foreach_batch_writer(job, process_batch)
    )
    return features_table.read()
