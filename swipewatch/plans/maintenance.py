"""Jobs that maintain incrementally loaded tables.

These jobs load a table in several batches (``deliveries``), by ascending id. They can be stopped and resumed at any
point. Later runs load newly added files, regardless of their ids, and the events that jobs have logged in the output
directory. To apply custom batches, use the table classes in ``operators.upserts`` directly.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date

from swipewatch.functions.json_text import columns_with_nan_as_null
from swipewatch.operators.history import HISTORY_FEATURES
from swipewatch.operators.upserts import (
    AccountHistoryTable,
    AccountProfileTable,
    LatestScoreTable,
)
from swipewatch.schemas import TABLE_SCHEMAS
from swipewatch.workspace import Workspace

# Default ``stored_at`` for archived events that have none. It is fixed so that reloads are deterministic.
ARCHIVE_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def merge_account_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update account history features, recomputing stored rows that follow a late-arriving transaction."""
    workspace = Workspace(spark, data_dir, output_dir)
    history = _load(
        workspace,
        "card_transactions",
        "row_id",
        deliveries,
        AccountHistoryTable,
        workspace.path("account_history"),
    )
    return history.select("row_id", "account_id", *HISTORY_FEATURES)


def upsert_account_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert one profile per account, holding the state needed to compute features for its next transaction."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _load(
        workspace,
        "card_transactions",
        "row_id",
        deliveries,
        AccountProfileTable,
        workspace.path("account_profiles"),
    )


def upsert_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert the latest score for each transaction from the append-only log of scored events."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _load(
        workspace,
        "scored_events",
        "log_id",
        deliveries,
        LatestScoreTable,
        workspace.live_path("latest_scores"),
    )


def append_event_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
    run_time: datetime = ARCHIVE_TIME,
) -> DataFrame:
    """Archive scored events as JSON Lines, filling null ``stored_at`` with ``run_time``, and return the stored events."""
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.table("event_store", TABLE_SCHEMAS["scored_events"], "json")
    stored_at = coalesce("stored_at", lit(run_time))
    for batch_id, events in workspace.inputs("scored_events").deliveries(
        ["log_id"], deliveries, store.path
    ):
        store.append(
            events.select(*columns_with_nan_as_null(events)).withColumn(
                "stored_at", stored_at
            ),
            batch_id,
        )
    return store.read().select(
        "log_id",
        to_date("event_timestamp").alias("event_date"),
        "event_timestamp",
        "stored_at",
        "transaction_id",
        "model_version",
        "fraud_probability",
        "risk_level",
        "raw_transaction",
        "actual_label",
    )


def _load(
    workspace: Workspace,
    source: str,
    id_column: str,
    deliveries: int,
    table_cls: type,
    folder: str,
) -> DataFrame:
    table = table_cls(workspace.spark, folder)
    for batch_id, batch in workspace.inputs(source).deliveries(
        [id_column], deliveries, folder
    ):
        table.apply(batch, batch_id)
    return table.read()
