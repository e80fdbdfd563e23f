"""Tests for data splitting and model training, persistence, registration and scoring."""

import json
from dataclasses import replace

import numpy as np
import pytest

from swipewatch.models.candidates import BOOSTING, FOREST, LOGISTIC
from swipewatch.models.linear import LogisticScorer
from swipewatch.models.registry import NoActiveModelError, ModelRegistry
from swipewatch.plans import evaluation, scoring
from swipewatch.sources.stores import read_parquet
from swipewatch.sources.tables import read_table
from swipewatch.workspace import Workspace
from tests.support import assert_same_rows, timestamp_at, collect_rows, read_stored_rows

# Lightweight estimators for testing the steps around fitting. The ``slow`` tests cover the full hyperparameters.
SMALL_CANDIDATES = (
    LOGISTIC,
    FOREST.with_settings(numTrees=10, maxDepth=4),
    BOOSTING.with_settings(maxIter=3, maxDepth=3),
)


def make_registration(pr_auc, registered_at=timestamp_at(0)):
    metadata = {
        "model_name": "m",
        "model_version": "incumbent",
        "selected_estimator": "logistic_regression",
    }
    return {
        "registration_id": 5,
        "registered_at": registered_at,
        "pr_auc": pr_auc,
        **metadata,
    }


def test_unsaved_model_cannot_be_registered(spark, small_data):
    with pytest.raises(FileNotFoundError, match="must be saved"):
        ModelRegistry(Workspace(spark, small_data)).register("unsaved")


def test_batch_predict_raises_without_active_model(spark, small_data, folder):
    with pytest.raises(NoActiveModelError):
        scoring.batch_predict(
            spark, folder.copy(small_data, "prediction_requests").path
        )


def test_batch_predict_is_idempotent(spark, odd_data, output):
    workspace = Workspace(spark, odd_data, output)
    predictions = [
        collect_rows(scoring.batch_predict(spark, odd_data, output)) for _ in range(2)
    ][-1]
    events = collect_rows(workspace.log("scored_events").read())
    high_risk_count = sum(row["risk_level"] == "HIGH" for row in predictions)
    assert (
        workspace.metrics.read().items()
        >= {
            "processed_events": len(predictions),
            "high_risk_events": high_risk_count,
        }.items()
    )
    assert len(events) == len(predictions)
    assert (
        len(events) + workspace.table("unidentified_requests").read().count()
        == workspace.read("prediction_requests").count()
    )
    for event in events:
        assert (event["schema_version"], event["latency_ms"]) == ("1.0", 0) and event[
            "stored_at"
        ]
        assert json.loads(event["raw_transaction"]) == {
            **json.loads(event["features"]),
            "is_fraud": event["actual_label"],
        }


def test_backfill_overwrites_scores_only_for_active_version(
    spark, small_data, folder, output
):
    folder.copy(small_data, "card_transactions", "model_terms")
    old_model, new_model = read_stored_rows(small_data, "model_registry")[:2]
    for i, active_model in enumerate([old_model, new_model, old_model]):
        folder.add(
            "model_registry",
            [{**active_model, "registration_id": i, "registered_at": timestamp_at(0)}],
        )
        row_count = scoring.score_enriched_history(spark, folder.path, output).count()
    for version in (old_model["model_version"], new_model["model_version"]):
        assert (
            read_parquet(spark, f"{output}/history_scores/{version}").count()
            == row_count
        )


def test_category_terms_above_inline_limit_fall_back_to_join(spark, odd_data):
    terms_df, requests_df = (
        read_table(spark, odd_data, name)
        for name in ("model_terms", "prediction_requests")
    )
    versions = ModelRegistry(Workspace(spark, odd_data)).versions()[-2:]
    inlined, joined = (
        LogisticScorer.read(terms_df, versions, limit) for limit in (1_000, 1)
    )
    assert joined.lookups and not inlined.lookups
    assert_same_rows(
        *[
            collect_rows(scorer.score(requests_df, "p", "version"))
            for scorer in (joined, inlined)
        ]
    )


def test_backtest_supports_many_model_versions(spark, folder):
    weights = {f"v{i}": 1.0 if i % 3 else -1.0 for i in range(1_001)}
    term = {
        "kind": "numeric",
        "feature_name": "amount",
        "fill_value": 0,
        "center": 0,
        "spread": 1,
    }
    folder.add(
        "model_terms",
        [
            {**term, "model_version": version, "weight": w}
            for version, w in weights.items()
        ],
    )
    folder.add("model_registry", [{"model_version": version} for version in weights])
    folder.add(
        "prediction_requests",
        [{"amount": 1, "is_fraud": 1}, {"amount": -1, "is_fraud": 0}],
    )
    auc_df = evaluation.backtest_registered_models(spark, folder.path).select(
        "model_version", "roc_auc"
    )
    assert dict(auc_df.collect()) == {
        version: float(weight > 0) for version, weight in weights.items()
    }
