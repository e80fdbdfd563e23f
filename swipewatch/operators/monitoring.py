"""Dashboard and analyst views over the scored event and drift alert logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_trunc,
    desc,
    lit,
    lower,
    max_by,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
)

from swipewatch.functions.json_text import columns_with_nan_as_null
from swipewatch.functions.numeric import null_if_missing
from swipewatch.functions.risk import is_high_risk, is_probability
from swipewatch.operators.messages import with_transaction_details
from swipewatch.operators.ordering import get_first_rows, get_latest_rows
from swipewatch.operators.profiling import QUANTILE_ACCURACY
from swipewatch.schemas import ALERT_ORDER, EVENT_ORDER

FEED_LENGTH = 50
LIVE_VIEW_LENGTH = 20
UNKNOWN = "-"


def event_counter_aggs() -> list[Column]:
    """Return the ``processed_events`` and ``high_risk_events`` aggregate expressions."""
    return [
        count("*").alias("processed_events"),
        count_if(is_high_risk()).alias("high_risk_events"),
    ]


def build_event_cards(events: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Build feed cards for the latest scored events, newest first. JSON is parsed only for these rows."""
    latest_events = get_first_rows(
        events, [desc(name) for name in EVENT_ORDER], limit, "feed_no"
    )
    return with_transaction_details(latest_events).select(
        "feed_no",
        "log_id",
        "transaction_id",
        null_if_missing("fraud_probability").alias("fraud_probability"),
        when(col("risk_level") != "", lower("risk_level"))
        .otherwise("low")
        .alias("level_class"),
        "amount",
        *[
            coalesce(name, lit(UNKNOWN)).alias(name)
            for name in ("merchant_category", "region")
        ],
    )


def build_alert_cards(alerts: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Build feed cards for the latest drift alerts, newest first."""
    return get_first_rows(
        alerts, [desc(name) for name in ALERT_ORDER], limit, "feed_no"
    ).select(
        "feed_no",
        "alert_id",
        "raised_at",
        "feature_name",
        concat("direction", lit(" drift")).alias("headline"),
        "message",
        *[null_if_missing(name).alias(name) for name in ("drift_score", "threshold")],
    )


def get_log_tail(
    log_df: DataFrame, order_by: Sequence[str], limit: int, output_col: str
) -> DataFrame:
    """Return the last ``limit`` rows of a log, numbered from oldest to newest."""
    return get_first_rows(
        get_latest_rows(log_df, order_by, limit), order_by, limit, output_col
    )


def build_snapshot(
    metrics: DataFrame,
    events: DataFrame,
    alerts: DataFrame,
    limit: int = LIVE_VIEW_LENGTH,
) -> DataFrame:
    """Build one row with a ``metrics`` struct and arrays of the latest ``events`` and ``alerts``, oldest first."""

    def collect_latest_entries(log_df: DataFrame, order_by: Sequence[str]) -> Column:
        entries = collect_list(
            struct(*order_by, struct(*columns_with_nan_as_null(log_df)).alias("entry"))
        )
        return (
            get_latest_rows(log_df, order_by, limit)
            .select(sort_array(entries)["entry"])
            .scalar()
        )

    return metrics.select(
        struct("*").alias("metrics"),
        collect_latest_entries(events, EVENT_ORDER).alias("events"),
        collect_latest_entries(alerts, ALERT_ORDER).alias("alerts"),
    )


def compute_hourly_counters(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count processed events, high-risk events and drift alerts per hour, with running totals.

    The unpartitioned window only processes one row per hour.
    """

    def truncate_to_hour(name: str) -> Column:
        return date_trunc("hour", name).alias("hour_start")

    event_counts = events.groupBy(truncate_to_hour("event_timestamp")).agg(
        *event_counter_aggs()
    )
    alert_counts = alerts.groupBy(truncate_to_hour("raised_at")).agg(
        count("*").alias("drift_alerts")
    )
    running_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        "processed_total": F.sum("processed_events").over(running_window),
        "high_risk_total": F.sum("high_risk_events").over(running_window),
        "drift_alerts_total": F.sum("drift_alerts").over(running_window),
    }
    return (
        event_counts.join(alert_counts, "hour_start", "full")
        .fillna(0)
        .withColumns(totals)
    )


def count_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts per day, feature and direction, with a running total per feature and direction."""
    daily_counts = alerts.groupBy(
        to_date("raised_at").alias("alert_day"), "feature_name", "direction"
    ).agg(
        count("*").alias("alerts"),
        F.max(null_if_missing("drift_score")).alias("max_drift_score"),
        max_by("alert_id", struct(*ALERT_ORDER)).alias("last_alert_id"),
    )
    running_window = Window.partitionBy("feature_name", "direction").orderBy(
        "alert_day"
    )
    return daily_counts.withColumn(
        "alerts_so_far", F.sum("alerts").over(running_window)
    )


def build_review_queue(events: DataFrame, daily_limit: int = 10) -> DataFrame:
    """Return each day's top high-risk transactions, using only the latest score for each transaction."""
    needs_review = is_high_risk() & is_probability("fraud_probability")
    # Shuffle the JSON only for events that need review; the others are kept just to supersede earlier scores.
    review_case = when(
        needs_review, struct("fraud_probability", "raw_transaction")
    ).alias("case")
    rank_window = Window.partitionBy("event_day").orderBy(
        desc("fraud_probability"), *EVENT_ORDER
    )
    queue = (
        events.groupBy("transaction_id")
        .agg(F.max(struct(*EVENT_ORDER, review_case)).alias("latest"))
        .filter(col("latest.case").isNotNull())
        .select(
            "transaction_id", "latest.event_timestamp", "latest.log_id", "latest.case.*"
        )
        .withColumn("event_day", to_date("event_timestamp"))
        .withColumn("queue_no", row_number().over(rank_window))
        .filter(col("queue_no") <= daily_limit)
    )
    return with_transaction_details(queue).select(
        "event_day",
        "queue_no",
        "log_id",
        "transaction_id",
        "fraud_probability",
        "amount",
    )


def approximate_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per model version and day. A latency of 0 means not measured."""
    latency_stats = (
        events.filter(null_if_missing("latency_ms") > 0)
        .groupBy("model_version", to_date("event_timestamp").alias("event_day"))
        .agg(
            count("*").alias("measured_events"),
            F.max("latency_ms").alias("max_ms"),
            percentile_approx("latency_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "percentiles"
            ),
        )
    )
    percentiles = {
        name: col("percentiles")[index]
        for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
    }
    return latency_stats.withColumns(percentiles).drop("percentiles")
