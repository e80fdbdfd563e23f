"""Tests comparing the parallel CUSUM detector with a sequential reference implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.operators import cusum, cusum_batches
from swipewatch.operators.cusum import Detector
from swipewatch.operators.slicing import SLICE_ROWS_SETTING
from swipewatch.plans import drift
from swipewatch.session import default_settings
from swipewatch.sources.tables import from_records
from swipewatch.workspace import Workspace
from tests.support import NAN, collect_rows

SCHEMA = "key string, id int, x double"
UNIT_DETECTOR = Detector("x", "x", mean=0.0, std=1.0)
SERIES_GENERATORS = {
    "noise": lambda rng: rng.gauss(0, 2),
    "lasting shift": lambda rng: rng.gauss(-1.2, 0.3),
    "constant excess": lambda rng: 1.2,
    "hovering at the slack": lambda rng: 0.5 + rng.random() / 20,
    "gaps": lambda rng: rng.choice([None, NAN, None, 3.0]),
}


def reference_cusum(records, detector):
    """Run CUSUM sequentially per key and return the alert direction and cumulative sums by row ID."""
    sums, steps = {}, {}
    for row in records:
        if row["key"] is None or row["x"] is None or row["x"] != row["x"]:
            continue
        upper, lower = sums.get(row["key"], (0.0, 0.0))
        deviation = row["x"] - detector.mean
        upper = max(0.0, upper + deviation - detector.slack)
        lower = min(0.0, lower + deviation + detector.slack)
        direction = (
            "positive"
            if upper > detector.threshold
            else "negative" if lower < -detector.threshold else None
        )
        sums[row["key"]] = 0.0 if direction == "positive" else upper, (
            0.0 if direction == "negative" else lower
        )
        steps[row["id"]] = (direction, *sums[row["key"]])
    return steps


def collect_steps(df):
    return {
        row["id"]: (row["direction"], row["positive_sum"], row["negative_sum"])
        for row in collect_rows(df)
    }


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)
    keys = [rng.choice([*SERIES_GENERATORS, None]) for _ in range(900)]
    return [
        {"key": key, "id": row_id, "x": SERIES_GENERATORS[key or "noise"](rng)}
        for row_id, key in enumerate(keys)
    ]


def test_drift_score_is_latest_deviation_not_cumulative_sum(spark):
    df = from_records(
        spark, [{"id": n, "x": x} for n, x in enumerate([104, 108, 135, 140])], SCHEMA
    )
    alerts_df = cusum.extract_alerts(
        cusum.run_detectors(
            df, [Detector("amount", "x", 100.0, 10.0, 3.0, 0.2)], ["id"]
        )
    )
    message = "CUSUM drift detected for amount with positive movement."
    actual = alerts_df.select(
        "observed_value", "drift_score", "cusum_value", "threshold", "message"
    ).collect()
    assert actual == [(135, 35, 41, 30, message), (140, 40, 38, 30, message)]


def test_no_alert_when_sum_equals_threshold(spark):
    df = from_records(
        spark, [{"id": n, "x": x} for n, x in enumerate([5.5, 0.5, -5.5])], SCHEMA
    )
    assert cusum.extract_alerts(
        cusum.run_detectors(df, [UNIT_DETECTOR], ["id"])
    ).isEmpty()


def test_results_are_exact_across_slices_and_arrow_batches(spark, tiny_slices, records):
    steps_df = cusum.run_detectors(
        from_records(spark, records, SCHEMA),
        [UNIT_DETECTOR],
        ["id"],
        "key",
        every_value=True,
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_steps(steps_df) == reference_cusum(records, UNIT_DETECTOR)


def test_detectors_resume_from_previous_state(spark, tiny_slices, records):
    first_run_df = cusum.run_detectors(
        from_records(spark, records[:600], SCHEMA), [UNIT_DETECTOR], ["id"], "key"
    )
    states_df = cusum.compute_final_states(first_run_df, ["id"], "key")
    resumed_df = cusum.run_detectors(
        from_records(spark, records[600:], SCHEMA),
        [UNIT_DETECTOR],
        ["id"],
        "key",
        states_df,
        every_value=True,
    )
    assert collect_steps(resumed_df) == {
        row_id: step
        for row_id, step in reference_cusum(records, UNIT_DETECTOR).items()
        if row_id >= 600
    }


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.floats(-4, 4), max_size=80), st.floats(0, 5))
def test_digest_reproduces_exit_level_for_any_entry_level(deviations, level):
    digest = cusum_batches.digest(np.array(deviations), 0.5, 5.0)
    expected = cusum_batches.advance(level, deviations, 0.5, 5.0)
    assert (
        cusum_batches.compute_exit_level(level, **digest, slack=0.5, threshold=5.0)
        == expected
    )


def test_near_constant_features_match_sequential_reference(spark):
    rng = random.Random(1)
    series_by_key = {
        str(level): [level] * 9_000 for level in (0.5, 0.5003, 0.505, 0.52, -0.5)
    }
    series_by_key["trembling, then alive"] = [
        rng.gauss(0.5, 0.001 if i < 6_000 else 1) for i in range(9_000)
    ]
    values = [
        (key, x)
        for key, series in series_by_key.items()
        for x in (series[0] * 4.7, *series)
    ]
    records = [
        {"key": key, "id": row_id, "x": x} for row_id, (key, x) in enumerate(values)
    ]
    with default_settings(spark, {SLICE_ROWS_SETTING: "2800"}):
        steps_df = cusum.run_detectors(
            from_records(spark, records, SCHEMA),
            [UNIT_DETECTOR],
            ["id"],
            "key",
            every_value=True,
        )
    assert collect_steps(steps_df) == reference_cusum(records, UNIT_DETECTOR)


@pytest.mark.parametrize("level", [0.5, 0.50001, 0.505, 0.52])
def test_digest_size_is_independent_of_slice_size(level):
    short_digest, long_digest = (
        cusum_batches.digest(np.full(size, level), 0.5, 5.0) for size in (5_000, 50_000)
    )
    assert list(map(len, short_digest.values())) == list(map(len, long_digest.values()))


def test_missing_or_zero_std_falls_back_to_default():
    baselines = {
        "amount": (1.0, NAN),
        "txn_velocity_score": (1.0, 0.0),
        "amount_to_avg_ratio": (1.0, None),
        "v1": (0, 1),
    }
    std_by_feature = {
        detector.feature_name: detector.std
        for detector in cusum.build_detectors(baselines)
    }
    assert std_by_feature == {
        "amount": 1.0,
        "amount_to_avg_ratio": 1.0,
        "txn_velocity_score": 1e-6,
    }


@pytest.mark.parametrize(
    "job",
    [drift.detect_drift, drift.drift_parameter_sweep, drift.shift_detection_delay],
)
def test_drift_jobs_return_no_rows_without_baselines(
    spark, folder, small_data, tiny_slices, job
):
    folder.copy(small_data, "prediction_requests", "model_registry").add(
        "model_baselines", []
    )
    assert job(spark, folder.path).collect() == []


def test_rerun_does_not_log_duplicate_alerts(spark, small_data, output):
    counts = [drift.detect_drift(spark, small_data, output).count() for _ in range(2)]
    assert (
        counts[0]
        == counts[1]
        == Workspace(spark, small_data, output).log("drift_alert_log").read().count()
        > 0
    )


def test_fitted_baselines_override_active_model_baselines(spark, small_data, output):
    std_by_feature = {
        row.feature_name: row.std_value
        for row in drift.fit_drift_baselines(spark, small_data, output).collect()
    }
    alerts = drift.detect_drift(
        spark, small_data, output, baselines=f"{output}/baselines"
    ).collect()
    assert alerts
    assert all(
        alert.threshold
        == pytest.approx(5 * std_by_feature[alert.feature_name], abs=1e-4)
        for alert in alerts
    )
