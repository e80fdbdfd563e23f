"""Tests that run jobs on small inputs and check them against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from swipewatch.plans import evaluation, features, governance, monitoring
from swipewatch.sources.stores import read_parquet
from tests.support import NAN, timestamp_at, collect_rows

DAY = 86_400


def add(folder, table_name, columns, *rows):
    return folder.add(
        table_name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    ).path


def values(df, columns):
    return sorted(
        tuple(row.values()) for row in collect_rows(df.select(*columns.split()))
    )


@pytest.fixture
def deployments(folder):
    """Create a registry and scored events: version a is active from 10s, c from 20s (superseding b), and a from 30s."""
    registrations = [
        (1, timestamp_at(10), "a"),
        (2, timestamp_at(20), "b"),
        (3, timestamp_at(20), "c"),
        (4, timestamp_at(30), "a"),
    ]
    add(
        folder,
        "model_registry",
        "registration_id registered_at model_version",
        *registrations,
    )
    events = [
        (5, "a"),
        (10, "a"),
        (15, "c"),
        (20, "b"),
        (25, "c"),
        (29, "a"),
        (30, "x"),
    ]
    rows = [
        (log_id, timestamp_at(second), version)
        for log_id, (second, version) in enumerate(events)
    ]
    return add(folder, "scored_events", "log_id event_timestamp model_version", *rows)


def test_challenger_gate_compares_shared_transactions_and_accepts_ties(spark, folder):
    rows = [
        ("1", "incumbent", 0.9, 0),
        ("2", "incumbent", 0.8, 1),
        ("3", "incumbent", 0.95, 1),
    ]
    rows += [
        ("1", "tied", 0.6, 0),
        ("2", "tied", 0.5, 1),
        ("2", "tied", 0.5, 1),
        ("9", "tied", 0.99, 1),
    ]
    rows += [
        ("1", "worse", 0.6, 0),
        ("3", "worse", 0.5, 1),
        ("2", "worse", NAN, 1),
        ("9", "apart", 0.5, 1),
    ]
    data_dir = add(
        folder, "holdout_scores", "transaction_id candidate probability is_fraud", *rows
    )
    columns = (
        "candidate compared_transactions challenger_metric incumbent_metric accepted"
    )
    expected = [
        ("apart", 0, 0, 0, True),
        ("tied", 2, 0.5, 0.5, True),
        ("worse", 2, 0.5, 1, False),
    ]
    assert values(evaluation.challenger_gate(spark, data_dir), columns) == expected


def test_manual_training_lowers_promotion_baseline_for_later_challengers(spark, folder):
    runs = [
        ("train", 0.7),
        ("retrain", 0.6),
        ("retrain", 0.7),
        ("train", 0.4),
        ("retrain", 0.5),
    ]
    rows = [
        (n, n, timestamp_at(n), started_by, {"pr_auc": pr_auc, "f1": 0, "recall": 0})
        for n, (started_by, pr_auc) in enumerate(runs)
    ]
    data_dir = add(
        folder, "training_runs", "run_id suite_id logged_at started_by metrics", *rows
    )
    replay_df = governance.replay_promotion_gate(spark, data_dir)
    expected = [
        (0, 0, True, 0),
        (1, 0.7, False, 0),
        (2, 0.7, True, 2),
        (3, 0.7, True, 3),
        (4, 0.4, True, 4),
    ]
    assert (
        values(replay_df, "suite_id incumbent_metric accepted active_suite_id")
        == expected
    )


def test_stale_scores_are_classified_by_reason(spark, deployments):
    assert values(
        governance.stale_model_scores(spark, deployments),
        "log_id active_version reason",
    ) == [
        (0, None, "early"),
        (2, "a", "early"),
        (3, "c", "superseded"),
        (5, "c", "superseded"),
        (6, "a", "unregistered"),
    ]


def test_active_periods_are_start_inclusive_and_flag_rollbacks(spark, deployments):
    columns = "registration_id active_until is_active is_rollback events events_by_this_version"
    assert values(governance.active_model_history(spark, deployments), columns) == [
        (1, timestamp_at(20), False, False, 2, 1),
        (2, timestamp_at(20), False, False, 0, 0),
        (3, timestamp_at(30), False, False, 3, 1),
        (4, None, True, True, 1, 0),
    ]


def test_audit_reports_messages_over_two_minutes_late_and_missed_windows(spark, folder):
    timestamps = [
        timestamp_at(second).isoformat() for second in (1200, 1080, 1079.5, 930)
    ] + ["2024-01-01T19:00:00+19:00"]
    rows = [
        (n, timestamp_at(n), json.dumps({"account_id": "a", "timestamp": ts}))
        for n, ts in enumerate(timestamps)
    ]
    data_dir = add(
        folder, "transaction_messages", "message_id received_at payload", *rows
    )
    late_df = monitoring.late_message_audit(spark, data_dir)
    assert values(late_df, "message_id lateness_seconds closed_windows") == [
        (2, 120.5, 1),
        (3, 270, 3),
        (4, 1200, 10),
    ]


def test_peak_window_breaks_ties_by_earliest_start(spark, folder):
    rows = [
        (0, 1.0, 0),
        (700, 10.0, 1),
        (1200, NAN, None),
        (1259, 20.0, 0),
        (5000, 1.0, 1),
        (None, 1.0, 1),
    ]
    data_dir = add(
        folder,
        "card_transactions",
        "account_id time_s amount is_fraud",
        *(("a", *row) for row in rows),
    )
    columns = "window_start window_txn_count window_avg_amount window_frauds account_txn_count"
    assert values(features.account_peak_windows(spark, data_dir), columns) == [
        (timestamp_at(660), 3, 15, 1, 5)
    ]


def test_region_risk_uses_only_prior_days(spark, folder):
    rows = [
        (0, "a", 1),
        (1, "a", 0),
        (2, "b", 0),
        (DAY, "a", 1),
        (DAY, "new", 1),
        (DAY, None, 1),
        (2 * DAY, "a", 0),
    ]
    data_dir = add(
        folder,
        "card_transactions",
        "row_id time_s region is_fraud",
        *((n, *r) for n, r in enumerate(rows)),
    )
    risks = values(
        features.region_risk_from_earlier_days(spark, data_dir),
        "row_id history_rows region_risk_score",
    )
    assert [row[1:] for row in risks] == [
        *[(0, None)] * 3,
        (2, 0.5),
        (0, 0.3333),
        (0, 0.3333),
        (3, 0.6667),
    ]


def test_threshold_is_inclusive_and_f1_ties_select_lowest_threshold(spark, folder):
    rows = [("1", "c", 0.7, 1), ("2", "c", 0.4, 1), ("3", "c", 0.29, 0)]
    data_dir = add(
        folder, "holdout_scores", "transaction_id candidate probability is_fraud", *rows
    )
    confusion_df = evaluation.confusion_by_threshold(spark, data_dir).filter(
        "best OR threshold_percent IN (29, 40, 41, 71)"
    )
    assert values(
        confusion_df, "threshold_percent true_positives false_positives f1 best"
    ) == [
        (29, 2, 1, 0.8, False),
        (30, 2, 0, 1, True),
        (40, 2, 0, 1, False),
        (41, 1, 0, 2 / 3, False),
        (71, 0, 0, 0, False),
    ]


def test_review_queue_uses_latest_score_per_transaction(spark, folder):
    events = [
        ("cleared", 0.99, "HIGH"),
        ("cleared", 0.1, "LOW"),
        ("first", 0.9, "HIGH"),
        ("second", 0.9, "HIGH"),
    ]
    events += [
        ("top", 0.95, "HIGH"),
        ("impossible", 1.5, "HIGH"),
        ("misspelled", 0.99, "high"),
    ]
    rows = [
        (n, timestamp_at(n), *event, json.dumps({"Amount": "text", "amount": n}))
        for n, event in enumerate(events)
    ]
    columns = "log_id event_timestamp transaction_id fraud_probability risk_level raw_transaction"
    queue_df = monitoring.high_risk_review_queue(
        spark, add(folder, "scored_events", columns, *rows), per_day=2
    )
    day = date(2024, 1, 1)
    assert values(queue_df, "event_day queue_no transaction_id amount") == [
        (day, 1, "top", 4),
        (day, 2, "first", 2),
    ]


def test_shadow_scoring_reports_risk_level_transitions(spark, folder):
    add(
        folder,
        "model_registry",
        "registration_id registered_at model_version",
        (1, timestamp_at(0), "old"),
        (2, timestamp_at(0), "new"),
    )
    terms = [
        ("new", "intercept", "", 0, 0, 1, 0),
        ("old", "numeric", "amount", 0, 0, 1, math.log(9)),
    ]
    add(
        folder,
        "model_terms",
        "model_version kind feature_name fill_value center spread weight",
        *terms,
    )
    transitions_df = evaluation.shadow_score_models(
        spark, add(folder, "prediction_requests", "amount", [1], [1], [-1], [NAN])
    )
    assert values(
        transitions_df,
        "model_version active_level shadow_level requests mean_abs_change",
    ) == [
        ("old", "MEDIUM", "HIGH", 2, pytest.approx(0.4)),
        ("old", "MEDIUM", "LOW", 1, pytest.approx(0.4)),
        ("old", "MEDIUM", "MEDIUM", 1, 0),
    ]
