"""Tests that sketch-based approximations stay within their stated error bounds."""

from collections import defaultdict

import pytest

from swipewatch.operators import evaluation as scores
from swipewatch.plans import evaluation, evaluation_sql, features, monitoring
from swipewatch.schemas import CATEGORIES, IDENTIFIERS, STORED_NUMERIC_COLUMNS
from swipewatch.sources.tables import from_records
from tests.support import (
    timestamp_at,
    collect_by_key,
    run_duckdb_query,
    reference_ranking_metrics,
    collect_rows,
    read_stored_rows,
)


@pytest.fixture(params=["data", "odd_data", "empty_data"])
def tables(request):
    return request.getfixturevalue(request.param)


def present(values):
    return [value for value in values if value is not None and value == value]


def assert_quantiles(row, levels, values):
    for name, level in levels.items():
        assert (row[name] in values) if values else (row[name] is None)
        assert (
            sum(value < row[name] for value in values)
            <= (level + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= row[name] for value in values)
            >= (level - 0.001) * len(values) - 1
        )


def make_scores(spark, pairs):
    records = [
        {"candidate": "a", "probability": p, "is_fraud": label} for p, label in pairs
    ]
    return from_records(
        spark, records, "candidate string, probability double, is_fraud int"
    )


def test_feature_quartiles(spark, tables):
    transactions = read_stored_rows(tables, "card_transactions")
    estimates = collect_by_key(
        features.approx_feature_quartiles(spark, tables), "feature_name"
    )
    assert set(estimates) == set(STORED_NUMERIC_COLUMNS)
    for name, row in estimates.items():
        values = present(transaction[name] for transaction in transactions)
        assert row["value_count"] == len(values)
        assert_quantiles(
            row,
            {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75},
            values,
        )


def test_latency_percentiles(spark, tables):
    groups = defaultdict(list)
    for event in read_stored_rows(tables, "scored_events"):
        if (event["latency_ms"] or 0) > 0:
            groups[event["model_version"], event["event_timestamp"].date()].append(
                event["latency_ms"]
            )
    rows = collect_rows(monitoring.approx_latency_percentiles(spark, tables))
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row["model_version"], row["event_day"]]
        assert (row["measured_events"], row["max_ms"]) == (len(values), max(values))
        assert_quantiles(row, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, values)


def test_category_cardinalities(spark, tables):
    groups = defaultdict(list, {(name, "all"): [] for name in IDENTIFIERS + CATEGORIES})
    for row in read_stored_rows(tables, "card_transactions"):
        for name in IDENTIFIERS + CATEGORIES:
            for span in (
                "all",
                str(timestamp_at(sum(present([row["time_s"]]))).date()),
            ):
                groups[name, span] += present([row[name]])
    rows = collect_rows(features.approx_category_cardinalities(spark, tables))
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row["column_name"], row["span"]]
        assert row["value_count"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.03)


def test_ranking_metrics(spark, tables):
    exact_rows = run_duckdb_query(tables, evaluation_sql.CANDIDATE_QUALITY).to_pylist()
    estimates = collect_by_key(
        evaluation.approx_ranking_metrics(spark, tables), "candidate"
    )
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["candidate"]]
        assert (estimate["scored_rows"], estimate["frauds"]) == (
            row["scored_rows"],
            row["frauds"],
        )
        assert estimate["roc_auc"] == pytest.approx(row["roc_auc"], abs=0.002)
        assert estimate["pr_auc"] == pytest.approx(row["pr_auc"], abs=0.01)


def test_approximate_auc_is_exact_when_scores_share_one_bin(spark):
    pairs = [(0.3 + n * 1e-9, int(n > 150 or n % 9 == 0)) for n in range(200)]
    row = scores.approximate_auc(make_scores(spark, pairs), ["candidate"]).first()
    assert (row.roc_auc, row.pr_auc) == pytest.approx(reference_ranking_metrics(pairs))


def test_exact_metrics_give_ties_half_credit_and_do_not_interpolate(spark):
    pairs = zip([0.9, 0.8, 0.7, 0.6, 0.5, 0.5], [1, 0, 1, 0, 1, 0])
    row = scores.compute_rounded_metrics(
        make_scores(spark, pairs), ["candidate"]
    ).first()
    assert (row.precision, row.recall, row.f1, row.roc_auc, row.pr_auc) == (
        0.5,
        1.0,
        0.6667,
        0.6111,
        0.7222,
    )
