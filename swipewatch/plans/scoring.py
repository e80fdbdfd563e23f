"""Batch jobs that score stored transactions with the active model."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, when

from swipewatch.functions.numeric import fill_missing, in_cents
from swipewatch.functions.risk import is_high_risk, risk_level
from swipewatch.models.registry import ModelRegistry
from swipewatch.models.scoring import EventWriter, identified, prediction
from swipewatch.operators.drift import SHIFT_START_EVENT, mark_shift, shifted_features
from swipewatch.operators.enrichment import enrich_if_raw
from swipewatch.operators.monitoring import event_counter_aggs
from swipewatch.schemas import LABEL, REQUEST_ORDER, TRACKED_FEATURES
from swipewatch.session import run_concurrently
from swipewatch.sources.files import file_name
from swipewatch.sources.stores import JsonStateStore
from swipewatch.workspace import Workspace


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Score the requests with the active model, log a scored event for each, and increment the running counters.

    Requests without a transaction id are quarantined. Always returns the active model's scores for all other requests,
    but a rerun logs and counts only new requests. Pass a ``batch_id`` to log the requests again under that batch.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job_name = f"batch-{batch_id}" if batch_id else "batch"
    requests = workspace.read("prediction_requests")
    model = ModelRegistry(workspace).load()
    writer = EventWriter(workspace.log("scored_events"), job_name)
    quarantine = workspace.table("unidentified_requests")
    state_store = JsonStateStore(spark, workspace.live_path("batch_runs"))
    run_id = uuid.uuid4().hex

    def update_counters(write_id: str | None) -> None:
        if (
            write_id
            and writer.log.has(write_id)
            and not workspace.metrics.has(write_id)
        ):
            counts = writer.log.written(write_id).agg(*event_counter_aggs()).first()
            workspace.metrics.add(counts.asDict(), model.headline, write_id)

    # The previous run may have stopped after logging its events but before updating the counters.
    update_counters(state_store.read().get("run_id"))
    state_store.commit({"run_id": run_id}, run_id)
    new_requests = writer.log.lacking(
        identified(requests), REQUEST_ORDER, among=col("job") == job_name
    )
    run_concurrently(
        spark,
        lambda: writer.write(model, new_requests, run_id),
        lambda: quarantine.append(
            quarantine.lacking(requests.filter(isnull("transaction_id")), REQUEST_ORDER)
        ),
    )
    update_counters(run_id)
    scored = model.score(identified(requests)).withColumns(
        {**prediction(model), "actual_label": col(LABEL)}
    )
    return scored.select(
        "request_id", "transaction_id", *prediction(model), "actual_label"
    )


def risk_overview_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all requests with the active model and aggregate risk metrics by region, in one scan."""
    workspace = Workspace(spark, data_dir, output_dir)
    scored = (
        ModelRegistry(workspace).load().score(workspace.read("prediction_requests"))
    )
    high_risk_cents = when(is_high_risk(), in_cents(fill_missing("amount"))).otherwise(
        0.0
    )
    return (
        scored.withColumn("risk_level", risk_level("probability"))
        .groupBy("region")
        .agg(
            count("*").alias("requests"),
            avg("probability").alias("mean_probability"),
            count_if(is_high_risk()).alias("high_risk"),
            count_if(col("risk_level") == "MEDIUM").alias("medium_risk"),
            (F.sum(high_risk_cents) / 100).alias("high_risk_amount"),
        )
    )


def score_enriched_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill scores for the full history. A rerun overwrites only the active model version's scores."""
    workspace = Workspace(spark, data_dir, output_dir)
    model, enriched = run_concurrently(
        spark, ModelRegistry(workspace).load, lambda: enrich_if_raw(workspace.history())
    )
    scores = (
        model.score(enriched)
        .withColumns({**prediction(model), "actual_label": col(LABEL)})
        .select(
            "row_id",
            "transaction_id",
            "fraud_probability",
            "risk_level",
            "model_version",
            "actual_label",
        )
    )
    return workspace.table(f"history_scores/{file_name(model.version)}").replace(scores)


def shift_scenario_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_event: int = SHIFT_START_EVENT,
) -> DataFrame:
    """Compare the active model's scores before and after inflating the tracked features from ``from_event`` onward."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests = workspace.read("prediction_requests")
    model, flagged = run_concurrently(
        spark,
        ModelRegistry(workspace).load,
        lambda: mark_shift(requests, REQUEST_ORDER, from_event),
    )
    shifted = model.score(flagged, "probability_before").withColumns(shifted_features())
    return model.score(shifted, "probability_after").select(
        "request_id",
        "event_no",
        "shifted",
        *TRACKED_FEATURES,
        "probability_before",
        "probability_after",
        risk_level("probability_after").alias("risk_level_after"),
    )
