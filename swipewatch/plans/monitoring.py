"""Views of the event and alert logs for dashboards and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from swipewatch.models.registry import ModelRegistry
from swipewatch.operators import monitoring
from swipewatch.operators.messages import filter_account_activity
from swipewatch.operators.windows import find_late_messages
from swipewatch.schemas import (
    ALERT_ORDER,
    EVENT_ORDER,
    MESSAGE_ORDER,
    QUALITY_METRICS,
    UNTRAINED,
)
from swipewatch.session import materialize, spread
from swipewatch.sources.tables import read_table
from swipewatch.workspace import Workspace


def live_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's JSON snapshot: the current metrics, the latest 20 events and the latest 20 alerts.

    Overwrites the ``snapshot`` table. Counters are computed from the logs, and a missing log is treated as empty.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    events = workspace.read("scored_events")
    alerts = workspace.read("drift_alert_log")
    retraining_runs = workspace.read("training_runs").filter(
        col("started_by") == "retrain"
    )
    active_model = ModelRegistry(workspace).active()
    metrics = events.agg(*monitoring.event_counter_aggs()).withColumns(
        {
            "drift_alerts": alerts.select(count("*")).scalar(),
            "latest_model_version": lit(
                active_model.version if active_model else UNTRAINED
            ),
            **{
                name: lit(active_model and active_model.figures[name]).cast("double")
                for name in QUALITY_METRICS
            },
            "last_retrained_at": retraining_runs.select(F.max("logged_at")).scalar(),
        }
    )
    snapshot = workspace.table("snapshot", file_format="json").replace(
        monitoring.build_snapshot(metrics, events, alerts)
    )
    return snapshot.select(
        "metrics.*",
        col("events.log_id").alias("recent_log_ids"),
        col("alerts.alert_id").alias("recent_alert_ids"),
    )


def recent_event_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = monitoring.FEED_LENGTH,
) -> DataFrame:
    """Return the latest scored events as dashboard cards with probability, risk level, amount, merchant and region."""
    return monitoring.build_event_cards(
        Workspace(spark, data_dir, output_dir).read("scored_events"), limit
    )


def recent_alert_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = monitoring.FEED_LENGTH,
) -> DataFrame:
    """Return the latest drift alerts as dashboard cards with direction, message, score and threshold."""
    return monitoring.build_alert_cards(
        Workspace(spark, data_dir, output_dir).read("drift_alert_log"), limit
    )


def recent_scored_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = monitoring.FEED_LENGTH,
) -> DataFrame:
    """Return the tail of the event log as stored, oldest first, for clients that need the full records."""
    events = Workspace(spark, data_dir, output_dir).read("scored_events")
    return monitoring.get_log_tail(events, EVENT_ORDER, limit, "tail_no")


def recent_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = monitoring.FEED_LENGTH,
) -> DataFrame:
    """Return the tail of the alert log as stored, oldest first, for clients that need the full records."""
    alerts = Workspace(spark, data_dir, output_dir).read("drift_alert_log")
    return monitoring.get_log_tail(alerts, ALERT_ORDER, limit, "tail_no")


def hourly_monitoring_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the dashboard's event, high-risk event and drift alert counts per hour, with running totals."""
    workspace = Workspace(spark, data_dir, output_dir)
    return monitoring.compute_hourly_counters(
        workspace.read("scored_events"), workspace.read("drift_alert_log")
    )


def drift_alerts_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the alert log by day, feature and direction for the drift monitor."""
    return monitoring.count_daily_alerts(
        Workspace(spark, data_dir, output_dir).read("drift_alert_log")
    )


def high_risk_review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, per_day: int = 10
) -> DataFrame:
    """Return each day's top high-risk transactions by fraud probability, for analysts to review."""
    return monitoring.build_review_queue(
        Workspace(spark, data_dir, output_dir).read("scored_events"), per_day
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail scoring latency of each model version per day."""
    return monitoring.approximate_latency_percentiles(
        Workspace(spark, data_dir, output_dir).read("scored_events")
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived behind the two-minute watermark, with the number of closed windows each missed."""
    activity = filter_account_activity(
        spread(read_table(spark, data_dir, "transaction_messages"))
    )
    late_messages = find_late_messages(
        materialize(activity.select(*MESSAGE_ORDER, "account_id", "event_time"))
    )
    return late_messages.select(
        "message_id", "account_id", "event_time", "lateness_seconds", "closed_windows"
    )
