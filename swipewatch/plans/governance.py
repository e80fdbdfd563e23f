"""Audit jobs for the training run log and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import governance
from swipewatch.workspace import Workspace


def best_run_per_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the run with the highest selection score in each training suite."""
    best_runs = governance.select_best_runs(
        Workspace(spark, data_dir, output_dir).read("training_runs")
    )
    return best_runs.select(
        "suite_id",
        "run_id",
        "run_name",
        "pr_auc",
        "selection_score",
        "usable_runs",
        "feature_count",
    )


def replay_promotion_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the champion-challenger gate over the run log, to audit which models should have been promoted."""
    runs = Workspace(spark, data_dir, output_dir).read("training_runs")
    return governance.replay_gate(governance.select_best_runs(runs))


def run_log_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each quality metric per estimator across all logged runs."""
    return governance.summarize_runs(
        Workspace(spark, data_dir, output_dir).read("training_runs")
    )


def active_model_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's active periods with their scored event counts, flagging the currently active model."""
    workspace = Workspace(spark, data_dir, output_dir)
    return governance.ActivePeriods(workspace.read("model_registry")).with_event_counts(
        workspace.read("scored_events")
    )


def stale_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find events scored by a model version that was not active at the time, with the reason for each mismatch."""
    workspace = Workspace(spark, data_dir, output_dir)
    stale = governance.ActivePeriods(workspace.read("model_registry")).stale_events(
        workspace.read("scored_events")
    )
    return stale.select(
        "log_id", "transaction_id", "model_version", "active_version", "reason"
    )
