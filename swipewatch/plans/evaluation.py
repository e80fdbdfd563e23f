"""Model evaluation jobs: holdout metrics, live traffic metrics and model comparisons."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp, max_by, struct

from swipewatch.functions.numeric import null_if_missing
from swipewatch.functions.risk import is_probability, risk_level
from swipewatch.models.registry import ModelRegistry
from swipewatch.operators import evaluation
from swipewatch.operators.messages import with_transaction_details
from swipewatch.operators.monitoring import UNKNOWN
from swipewatch.schemas import CATEGORIES, LABEL, REGISTRATION_ORDER
from swipewatch.session import run_concurrently, spread
from swipewatch.sources.tables import read_table
from swipewatch.workspace import Workspace

_CANDIDATE_KEY = ["candidate"]


def evaluate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five quality metrics for each candidate on its holdout scores, and select the best challenger."""
    return evaluation.select_candidate(_read_holdout_scores(spark, data_dir))


def ranking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full precision-recall and ROC curves, with a point at every distinct score."""
    return evaluation.compute_ranking_curves(
        _read_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC and average precision from a histogram, without ranking all its scores."""
    return evaluation.approximate_auc(
        _read_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    )


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix and F1 at thresholds in 1% steps, and flag the best threshold."""
    return evaluation.compute_confusion_by_threshold(
        _read_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    )


def risk_level_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each candidate's scores into risk levels and compute each level's share of fraud cases."""
    return evaluation.summarize_risk_levels(
        _read_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    )


def challenger_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each challenger with the incumbent on the transactions both scored, and log the promotion decision."""
    decisions = evaluation.gate_challengers(_read_holdout_scores(spark, data_dir))
    decision_log = Workspace(spark, data_dir, output_dir).decisions
    return decision_log.append(
        decisions.withColumn("decided_at", current_timestamp())
    ).select(*decisions.columns)


def live_model_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each deployed version's metrics on the labelled events it scored, alongside its registered PR AUC."""
    workspace = Workspace(spark, data_dir, output_dir)
    latest_pr_auc = max_by(null_if_missing("pr_auc"), struct(*REGISTRATION_ORDER))
    registered = (
        workspace.read("model_registry")
        .groupBy("model_version")
        .agg(latest_pr_auc.alias("registered_pr_auc"))
    )
    return (
        evaluation.compute_rounded_metrics(
            _read_labelled_events(workspace), ["model_version"]
        )
        .withColumnRenamed("scored_rows", "labelled_events")
        .join(registered, "model_version", "left")
    )


def quality_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the deployed models' confusion matrix by merchant category, transaction type and region."""
    events = with_transaction_details(
        spread(_read_labelled_events(Workspace(spark, data_dir, output_dir)))
    )
    segments = events.unpivot(
        ["probability", LABEL], list(CATEGORIES), "dimension", "segment"
    )
    return evaluation.compute_confusion_matrix(
        segments.fillna(UNKNOWN, "segment"), ["dimension", "segment"]
    )


def backtest_registered_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the labelled requests with every version ever registered, to compare them on the same recent traffic."""
    workspace = Workspace(spark, data_dir, output_dir)
    registry = ModelRegistry(workspace)
    labelled = workspace.read("prediction_requests").filter(col(LABEL).isNotNull())
    metrics = registry.compare(
        registry.versions(),
        spread(labelled),
        partial(evaluation.quality, by=["model_version"]),
    )
    metrics = metrics.withColumnRenamed("scored_rows", "labelled_requests")
    versions = workspace.read("model_registry").select("model_version").distinct()
    return versions.join(metrics.drop("f1"), "model_version", "left").fillna(
        0, ["labelled_requests", "frauds", "precision", "recall", "pr_auc"]
    )


def shadow_score_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how the requests' risk levels would change if another registered version replaced the active one."""
    workspace = Workspace(spark, data_dir, output_dir)
    registry = ModelRegistry(workspace)
    active_model, versions = run_concurrently(spark, registry.load, registry.versions)
    requests = active_model.score(
        spread(workspace.read("prediction_requests")), "active"
    )
    levels = risk_level("active").alias("active_level"), risk_level(
        "probability"
    ).alias("shadow_level")
    abs_change = F.abs(col("probability") - col("active"))
    metrics = count("*").alias("requests"), avg(abs_change).alias("mean_abs_change")
    shadow_versions = [
        version for version in versions if version != active_model.version
    ]
    return registry.compare(
        shadow_versions,
        requests,
        lambda scores: scores.groupBy("model_version", *levels).agg(*metrics),
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.clean_scores(read_table(spark, data_dir, "holdout_scores"))


def _read_labelled_events(workspace: Workspace) -> DataFrame:
    events = workspace.read("scored_events").withColumnsRenamed(
        {"fraud_probability": "probability", "actual_label": LABEL}
    )
    return events.filter(col(LABEL).isNotNull() & is_probability("probability"))
