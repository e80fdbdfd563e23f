"""Decision rules for risk levels, the fraud threshold, model selection and model promotion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from swipewatch.functions.numeric import as_column, rounded

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
MEDIUM_RISK_THRESHOLD = 0.45
HIGH_RISK_THRESHOLD = 0.8
FRAUD_THRESHOLD = 0.5

# Reasons written to the retraining log for each promotion decision.
ACCEPTED_REASON = "Challenger accepted because PR-AUC matched or exceeded incumbent."
REJECTED_REASON = "Challenger retained for analysis but incumbent still stronger."


def risk_level(probability: Column | str) -> Column:
    """Map a probability to a risk level. Pass it unrounded: 0.79996 is MEDIUM even though it is stored as 0.8."""
    probability = as_column(probability)
    return (
        when(probability >= HIGH_RISK_THRESHOLD, "HIGH")
        .when(probability >= MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .otherwise("LOW")
    )


def is_high_risk() -> Column:
    """Check whether a scored event's stored risk level is HIGH."""
    return col("risk_level") == "HIGH"


def is_probability(value: Column | str) -> Column:
    """Check whether the value is in [0, 1]. Returns false for NaN."""
    return as_column(value).between(0.0, 1.0)


def predicts_fraud(probability: Column | str) -> Column:
    return as_column(probability) >= FRAUD_THRESHOLD


def selection_score(pr_auc: Column, f1: Column, recall: Column) -> Column:
    """Compute the score used to rank candidate models. Five decimals represent it exactly, so equal scores tie."""
    return rounded(0.5 * pr_auc + 0.3 * f1 + 0.2 * recall, 5)


def promotion_decision_columns() -> dict[str, Column]:
    """Build the ``accepted`` and ``reason`` columns by comparing the challenger and incumbent metrics."""
    accepted = col("challenger_metric") >= col("incumbent_metric")
    return {
        "accepted": accepted,
        "reason": when(accepted, ACCEPTED_REASON).otherwise(REJECTED_REASON),
    }
