"""Materialized views updated incrementally from the event and alert logs in the data and output directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
)

from swipewatch.functions.numeric import null_if_missing
from swipewatch.functions.risk import is_high_risk
from swipewatch.models.scoring import EventWriter
from swipewatch.operators import drift
from swipewatch.operators.monitoring import (
    LIVE_VIEW_LENGTH,
    event_counter_aggs,
    get_log_tail,
)
from swipewatch.plans.maintenance import upsert_latest_scores
from swipewatch.schemas import ALERT_ORDER, EVENT_ORDER, REQUEST_ORDER, TABLE_SCHEMAS
from swipewatch.session import run_concurrently
from swipewatch.sources.stores import JsonStateStore
from swipewatch.streaming.feeds import Feed, foreach_batch_writer
from swipewatch.streaming.watcher import Watcher
from swipewatch.workspace import Workspace

_COUNTERS_SCHEMA = "model_version string, processed_events bigint, high_risk_events bigint, last_event_at timestamp"


def stream_running_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(batches=2),
) -> DataFrame:
    """Maintain running counts of processed and high-risk events per model version."""
    workspace = Workspace(spark, data_dir, output_dir)
    job = "running_counters"
    counters = workspace.live_table(f"{job}/counters", _COUNTERS_SCHEMA)

    def process_batch(events: DataFrame, batch_id: str) -> None:
        batch_counts = events.groupBy("model_version").agg(
            *event_counter_aggs(), F.max("event_timestamp").alias("last_event_at")
        )
        totals = (
            batch_counts.unionByName(counters.read())
            .groupBy("model_version")
            .agg(
                F.sum("processed_events"),
                F.sum("high_risk_events"),
                F.max("last_event_at"),
            )
        )
        counters.replace(totals.toDF(*batch_counts.columns), batch_id)

    feed.run(
        workspace,
        job,
        "scored_events",
        foreach_batch_writer(job, process_batch),
        [*EVENT_ORDER, "model_version", "risk_level"],
    )
    return counters.read()


def stream_recent_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(batches=2),
    limit: int = LIVE_VIEW_LENGTH,
) -> DataFrame:
    """Maintain the live view of the latest scored events. A late-arriving event never evicts a newer one."""
    workspace = Workspace(spark, data_dir, output_dir)
    job = "recent_events"
    view = workspace.live_table(
        f"{job}/view", f"view_no int, {TABLE_SCHEMAS['scored_events']}"
    )

    def process_batch(events: DataFrame, batch_id: str) -> None:
        view.replace(
            get_log_tail(
                events.unionByName(view.read().drop("view_no")),
                EVENT_ORDER,
                limit,
                "view_no",
            ),
            batch_id,
        )

    feed.run(workspace, job, "scored_events", foreach_batch_writer(job, process_batch))
    probability = null_if_missing("fraud_probability").alias("fraud_probability")
    return view.read().select(
        "view_no",
        "log_id",
        "event_timestamp",
        "transaction_id",
        probability,
        "risk_level",
    )


def stream_retrain_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(batches=2),
) -> DataFrame:
    """Consume the drift alert stream and write a retrain request for every third alert."""
    workspace = Workspace(spark, data_dir, output_dir)
    job = "alert_watch"
    requests = workspace.live_records(
        f"{job}/retrain_requests", drift.RETRAIN_REQUEST_SCHEMA
    )
    progress = JsonStateStore(spark, workspace.live_path(f"{job}/progress"))

    def process_batch(alerts: DataFrame, batch_id: str) -> None:
        if progress.has(batch_id):
            return
        previous_count = progress.read().get("alerts", 0)
        batch_count, _ = run_concurrently(
            spark,
            alerts.count,
            lambda: requests.append(
                drift.build_retrain_requests(
                    drift.number_alerts(alerts, previous_count)
                ),
                batch_id,
            ),
        )
        progress.commit({"alerts": previous_count + batch_count}, batch_id)

    feed.run(
        workspace,
        job,
        "drift_alert_log",
        foreach_batch_writer(job, process_batch),
        [*ALERT_ORDER, "feature_name"],
    )
    return requests.read()


def score_and_refresh_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Score new requests, check them for drift, append to the existing logs and refresh all views after each batch.

    The views are the counters per model version, the recent events, each transaction's latest score and the retrain
    requests. New log entries are timestamped with the request's arrival time. Returns one row of totals covering
    both existing and new entries.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job = "request_intake"
    watcher = Watcher(
        workspace,
        EventWriter(workspace.log("scored_events"), job, at_arrival=True),
        requests_retraining=False,
    )
    job_args = (spark, data_dir, workspace.output_dir)
    single_batch_runner = Feed(batches=1)

    def refresh_views() -> list[DataFrame]:
        return run_concurrently(
            spark,
            lambda: stream_running_counters(*job_args, single_batch_runner),
            lambda: stream_recent_events(*job_args, single_batch_runner),
            lambda: upsert_latest_scores(*job_args, deliveries=1),
            lambda: stream_retrain_requests(*job_args, single_batch_runner),
        )

    views = refresh_views()
    request_snapshot = workspace.inputs("prediction_requests")
    for batch_no, requests in request_snapshot.deliveries(
        REQUEST_ORDER, deliveries, workspace.live_path(job)
    ):
        watcher.process(requests, f"{job}-{batch_no}")
        views = refresh_views()

    counters, recent_events, latest_scores, retrain_requests = views
    events = workspace.read("scored_events")
    alerts = workspace.read("drift_alert_log")
    sorted_events = sort_array(collect_list(struct("view_no", "transaction_id")))
    totals = {
        "processed_events": counters.select(
            coalesce(F.sum("processed_events"), lit(0))
        ),
        "high_risk_events": counters.select(
            coalesce(F.sum("high_risk_events"), lit(0))
        ),
        "drift_alerts": alerts.select(count("*")),
        "retrain_requests": retrain_requests.select(count("*")),
        "distinct_log_ids": events.select(count_distinct("log_id")),
        "distinct_alert_ids": alerts.select(count_distinct("alert_id")),
        "scored_transactions": latest_scores.select(count("*")),
        "high_risk_transactions": latest_scores.select(count_if(is_high_risk())),
        "recent_transaction_ids": recent_events.select(sorted_events["transaction_id"]),
    }
    return spark.range(1).select(
        *(total.scalar().alias(name) for name, total in totals.items())
    )
