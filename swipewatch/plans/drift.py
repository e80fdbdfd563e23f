"""Drift detection and detector tuning jobs over stored requests.

The detectors compare the tracked features with the active model's baselines. Where a job accepts ``baselines``,
pass the path of a table written by ``fit_drift_baselines`` to override them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from swipewatch.models.registry import ModelRegistry
from swipewatch.operators import cusum, drift
from swipewatch.operators.enrichment import enrich_if_raw
from swipewatch.operators.upserts import AccountDriftStates
from swipewatch.schemas import REQUEST_ORDER
from swipewatch.session import materialize
from swipewatch.sources.stores import read_parquet
from swipewatch.workspace import Workspace


def fit_drift_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each tracked feature's historical mean and standard deviation to the ``baselines`` table."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.table("baselines").replace(
        drift.fit_baselines(enrich_if_raw(workspace.history()))
    )


def detect_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baselines: str | None = None,
) -> DataFrame:
    """Run one CUSUM detector per feature over all requests. Return every alert and log those not yet logged."""
    workspace = Workspace(spark, data_dir, output_dir)
    version, detectors = _detectors(workspace, baselines)
    alert_log = workspace.log("drift_alert_log")
    steps = cusum.run_detectors(
        workspace.read("prediction_requests"), detectors, REQUEST_ORDER
    )
    alerts = materialize(drift.build_alert_records(steps, version))
    new_alerts = alert_log.lacking(
        alerts,
        ["request_id", "raised_at", "feature_name", "account_id", "model_version"],
    )
    drift.log_alerts(alert_log, new_alerts, "drift_backfill", uuid.uuid4().hex)
    return alerts.select(
        "request_id",
        "feature_name",
        "direction",
        "raised_at",
        *drift.ALERT_METRICS,
        "message",
    )


def detect_account_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baselines: str | None = None,
) -> DataFrame:
    """Return CUSUM alerts per account and feature, to identify accounts that deviate from the baseline."""
    workspace = Workspace(spark, data_dir, output_dir)
    _, detectors = _detectors(workspace, baselines)
    alerts = cusum.extract_alerts(
        cusum.run_detectors(
            workspace.read("prediction_requests"),
            detectors,
            REQUEST_ORDER,
            "account_id",
        )
    )
    return alerts.select(
        "request_id",
        "feature_name",
        "account_id",
        "direction",
        *drift.ALERT_METRICS,
        "cusum_value",
    )


def account_drift_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's final detector state, so ``stream_account_drift`` can resume from it on newer requests."""
    workspace = Workspace(spark, data_dir, output_dir)
    version, detectors = _detectors(workspace)
    states = AccountDriftStates(spark, workspace.drift_state_folder(version), detectors)
    return states.rebuild(workspace.read("prediction_requests"))


def detect_hourly_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baselines: str | None = None,
) -> DataFrame:
    """Run the detectors over each feature's hourly means, which shows lasting shifts and ignores single outliers."""
    workspace = Workspace(spark, data_dir, output_dir)
    _, detectors = _detectors(workspace, baselines)
    return drift.compute_hourly_drift(workspace.read("prediction_requests"), detectors)


def drift_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baselines: str | None = None,
    thresholds: Sequence[float] = (3.0, 5.0, 8.0),
    slacks: Sequence[float] = (0.2, 0.5, 1.0),
) -> DataFrame:
    """Count alerts for each combination of threshold and slack (both in standard deviations) to tune the detector."""
    workspace = Workspace(spark, data_dir, output_dir)
    _, detectors = _detectors(workspace, baselines)
    return drift.sweep_settings(
        workspace.read("prediction_requests"), detectors, thresholds, slacks
    )


def shift_detection_delay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baselines: str | None = None,
    from_event: int = drift.SHIFT_START_EVENT,
) -> DataFrame:
    """Measure detection delay and alert counts for a simulated upward feature shift starting at ``from_event``."""
    workspace = Workspace(spark, data_dir, output_dir)
    _, detectors = _detectors(workspace, baselines)
    return drift.measure_shift_response(
        workspace.read("prediction_requests"), detectors, from_event
    )


def baseline_deviations_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each day's requests with every stored model's baselines, to show which baselines still fit the data."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests = workspace.read("prediction_requests").withColumn(
        "received_day", to_date("received_at")
    )
    return drift.compute_baseline_deviations(
        requests, workspace.read("model_baselines"), "received_day"
    )


def retrain_triggers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the logged alerts that trigger retraining (every third one), with the time since the previous trigger."""
    alerts = Workspace(spark, data_dir, output_dir).read("drift_alert_log")
    return drift.with_request_gaps(
        drift.build_retrain_requests(drift.number_alerts(alerts))
    ).select(
        "alert_id",
        "alert_no",
        "request_no",
        col("requested_at").alias("raised_at"),
        "feature_name",
        "seconds_since_previous",
    )


def _detectors(
    workspace: Workspace, baselines: str | None = None
) -> tuple[str | None, list[cusum.Detector]]:
    """Return the active model version and its detectors, or ``None`` and detectors built from ``baselines`` if given."""
    if baselines:
        return None, cusum.build_detectors(
            drift.collect_baselines(read_parquet(workspace.spark, baselines))
        )
    registry = ModelRegistry(workspace)
    version = registry.require_active().version
    return version, registry.detectors(version)
