"""CUSUM drift analysis: baselines, simulated shifts, parameter tuning, and retrain requests."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    create_map,
    date_trunc,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
)

from swipewatch.functions.numeric import fill_missing, null_if_missing, rounded
from swipewatch.functions.times import seconds_between
from swipewatch.operators import cusum
from swipewatch.operators.bounded import SizedLookup, collect_at_most
from swipewatch.operators.cusum import Detector
from swipewatch.operators.ordering import Lag, with_row_number, with_running_aggregates
from swipewatch.schemas import ALERT_ORDER, REQUEST_ORDER, TRACKED_FEATURES
from swipewatch.session import materialize
from swipewatch.sources.stores import LogTable, WriteId
from swipewatch.sources.tables import from_records

ALERT_METRICS = ("drift_score", "threshold", "observed_value")
ALERTS_PER_RETRAIN = 3
OUTLIER_DEVIATIONS = 5.0
SHIFT_START_EVENT = 70
# Multiplier applied to each tracked feature in the standard simulated shift.
SHIFT_FACTORS = {
    "amount": 3.5,
    "amount_to_avg_ratio": 2.0,
    "txn_velocity_score": 1.75,
    "risk_aggregation_score": 2.4,
}
RETRAIN_REQUEST_SCHEMA = "request_no bigint, alert_no bigint, alert_id bigint, feature_name string, requested_at timestamp"


def unpivot_tracked_features(
    df: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and tracked feature, dropping missing values."""
    features_df = df.select(
        *id_columns, *[null_if_missing(name).alias(name) for name in TRACKED_FEATURES]
    )
    return features_df.unpivot(
        list(id_columns), list(TRACKED_FEATURES), "feature_name", "observed_value"
    ).filter(col("observed_value").isNotNull())


def fit_baselines(enriched_df: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each tracked feature, rounded to six decimals."""
    baseline_structs = [
        struct(
            lit(name).alias("feature_name"),
            rounded(avg(null_if_missing(name)), 6).alias("mean_value"),
            rounded(
                greatest(stddev_pop(null_if_missing(name)), lit(cusum.MIN_STD)), 6
            ).alias("std_value"),
        )
        for name in TRACKED_FEATURES
    ]
    return enriched_df.agg(array(*baseline_structs).alias("baselines")).select(
        inline("baselines")
    )


def collect_baselines(baselines: DataFrame) -> cusum.Baselines:
    """Collect one model's baselines as a mapping from tracked feature to ``(mean, std)``."""
    tracked_baselines = baselines.filter(
        col("feature_name").isin(*TRACKED_FEATURES) & col("mean_value").isNotNull()
    )
    rows = collect_at_most(
        tracked_baselines,
        len(TRACKED_FEATURES),
        "baselines of tracked features for one model",
    )
    return {row.feature_name: (row.mean_value, row.std_value) for row in rows}


def compute_baseline_deviations(
    df: DataFrame, baselines: DataFrame, period_column: str
) -> DataFrame:
    """Summarize z-scores against each model version's baseline, by version, tracked feature and period."""
    std = greatest(fill_missing("std_value", 1.0), lit(cusum.MIN_STD))
    baseline_stats = baselines.select(
        "feature_name", "model_version", "mean_value", std.alias("spread")
    )
    z_score = (col("observed_value") - col("mean_value")) / col("spread")
    return (
        SizedLookup(baseline_stats, ["feature_name"])
        .attach(unpivot_tracked_features(df, [period_column]))
        .filter(col("model_version").isNotNull())
        .groupBy("model_version", "feature_name", period_column)
        .agg(
            count("*").alias("observations"),
            avg(z_score).alias("mean_z"),
            F.max(F.abs(z_score)).alias("max_abs_z"),
            count_if(F.abs(z_score) > OUTLIER_DEVIATIONS).alias("beyond_threshold"),
        )
    )


def compute_hourly_drift(
    requests: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Every step of detectors that watch hourly means, which answer to lasting shifts and not to single outliers."""
    count_entries = [
        (lit(name), count(null_if_missing(name))) for name in TRACKED_FEATURES
    ]
    hourly_stats = requests.groupBy(
        date_trunc("hour", "received_at").alias("hour_start")
    ).agg(
        create_map(*itertools.chain(*count_entries)).alias("counts"),
        *[avg(null_if_missing(name)).alias(name) for name in TRACKED_FEATURES],
    )
    return cusum.run_detectors(
        materialize(hourly_stats),
        detectors,
        ["hour_start"],
        keep=["counts"],
        every_value=True,
    ).select(
        "feature_name",
        "hour_start",
        col("counts")[col("feature_name")].alias("observations"),
        col("observed_value").alias("hourly_mean"),
        "direction",
        "positive_sum",
        "negative_sum",
    )


def sweep_settings(
    requests: DataFrame,
    detectors: Sequence[Detector],
    thresholds: Sequence[float],
    slacks: Sequence[float],
) -> DataFrame:
    """Count alerts for every threshold and slack combination. All combinations share one shuffle of the requests."""
    grid_detectors = [
        replace(
            detector,
            threshold_multiplier=float(threshold),
            slack_multiplier=float(slack),
        )
        for detector, threshold, slack in itertools.product(
            detectors, thresholds, slacks
        )
    ]
    param_grid = from_records(
        requests.sparkSession,
        [vars(detector) for detector in grid_detectors],
        "feature_name string, threshold_multiplier double, slack_multiplier double",
    )
    alert_stats = (
        cusum.extract_alerts(
            cusum.run_detectors(requests, grid_detectors, REQUEST_ORDER)
        )
        .groupBy(*param_grid.columns)
        .agg(
            count_if(col("direction") == "positive").alias("positive_alerts"),
            count_if(col("direction") == "negative").alias("negative_alerts"),
            min_by("request_id", struct(*REQUEST_ORDER)).alias(
                "first_alert_request_id"
            ),
        )
    )
    return param_grid.join(alert_stats, param_grid.columns, "left").fillna(
        0, ["positive_alerts", "negative_alerts"]
    )


def mark_shift(
    df: DataFrame, order_by: Sequence[str], from_event: int = SHIFT_START_EVENT
) -> DataFrame:
    """Add ``event_no`` and a ``shifted`` flag that is true starting at ``from_event``. Pass 0 to disable the shift."""
    is_shifted = col("event_no") >= from_event if from_event else lit(False)
    return with_row_number(df, order_by, "event_no").withColumn("shifted", is_shifted)


def shifted_features() -> dict[str, Column]:
    """Return expressions that scale the tracked features on rows flagged as ``shifted`` by ``mark_shift``."""
    return {
        name: null_if_missing(name) * when(col("shifted"), factor).otherwise(1.0)
        for name, factor in SHIFT_FACTORS.items()
    }


def measure_shift_response(
    requests: DataFrame,
    detectors: Sequence[Detector],
    from_event: int = SHIFT_START_EVENT,
) -> DataFrame:
    """Return each feature's alert counts with and without the shift, and its detection delay in events."""
    shifted_columns = {
        f"shifted_{name}": value for name, value in shifted_features().items()
    }
    marked_requests = mark_shift(
        requests.select(*REQUEST_ORDER, *TRACKED_FEATURES), REQUEST_ORDER, from_event
    )
    shifted_detectors = [
        replace(detector, column=f"shifted_{detector.column}") for detector in detectors
    ]
    steps = cusum.run_detectors(
        materialize(marked_requests).withColumns(shifted_columns),
        [*detectors, *shifted_detectors],
        ["event_no"],
        keep=["shifted"],
    )
    is_shifted_column = col("column").isin(*shifted_columns)
    shift_detected = (
        is_shifted_column & col("shifted") & (col("direction") == "positive")
    )
    alert_stats = (
        cusum.extract_alerts(steps)
        .groupBy("feature_name")
        .agg(
            count_if(~is_shifted_column).alias("alerts_plain"),
            count_if(is_shifted_column).alias("alerts_shifted"),
            (F.min(when(shift_detected, col("event_no"))) - from_event).alias(
                "delay_events"
            ),
        )
    )
    features = from_records(
        requests.sparkSession,
        [vars(detector) for detector in detectors],
        "feature_name string",
    )
    return features.join(alert_stats, "feature_name", "left").fillna(
        0, ["alerts_plain", "alerts_shifted"]
    )


def build_alert_records(steps: DataFrame, model_version: str | None) -> DataFrame:
    """Extract alerts from detector steps over requests and add the alert log columns, except for the ids."""
    return cusum.extract_alerts(steps).withColumns(
        {
            "raised_at": col("received_at"),
            "account_id": (
                col("account_id")
                if "account_id" in steps.columns
                else lit(None).cast("string")
            ),
            "model_version": lit(model_version).cast("string"),
        }
    )


def log_alerts(
    log: LogTable, records: DataFrame, job: str, write_id: WriteId
) -> DataFrame:
    """Append the output of ``build_alert_records`` to the log and return the stored rows.

    Alerts are assigned consecutive unused ids in detection order.
    """
    feature_no = array_position(lit(list(TRACKED_FEATURES)), col("feature_name"))
    alerts = records.withColumns({"feature_no": feature_no, "job": lit(job)})
    return log.append(
        log.with_ids(alerts, [*REQUEST_ORDER, "feature_no"], write_id), write_id
    )


def number_alerts(alerts: DataFrame, prior_alert_count: int = 0) -> DataFrame:
    """Add a sequential ``alert_no``, offset by ``prior_alert_count``."""
    return with_row_number(alerts, ALERT_ORDER, "alert_no").withColumn(
        "alert_no", col("alert_no") + prior_alert_count
    )


def build_retrain_requests(
    numbered_alerts: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a retrain request for every third alert."""
    return numbered_alerts.filter(col("alert_no") % ALERTS_PER_RETRAIN == 0).select(
        expr(f"alert_no div {ALERTS_PER_RETRAIN}").alias("request_no"),
        "alert_no",
        "alert_id",
        "feature_name",
        col("raised_at").alias("requested_at"),
        *extra_columns,
    )


def with_request_gaps(requests: DataFrame) -> DataFrame:
    """Add the seconds since the previous retrain request, null for the first."""
    lagged_requests = with_running_aggregates(
        materialize(requests), {"previous": Lag("requested_at")}, ["request_no"]
    )
    return lagged_requests.withColumn(
        "seconds_since_previous", seconds_between("previous", "requested_at")
    ).drop("previous")
