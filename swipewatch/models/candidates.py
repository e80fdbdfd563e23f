"""Candidate estimators and their hyperparameters for model selection."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import classification

from swipewatch.models.split import SEED


@dataclass(frozen=True)
class CandidateModel:
    """A Spark ML estimator with its hyperparameters and class weight column (see ``compute_class_weights``).

    ``inverse_penalty`` is the inverse L2 regularization strength, ``C``. ``task_rows`` is the minimum row count that
    justifies a separate task. Random forest trees are independent, so ``groves`` equally sized sub-forests are trained
    in parallel and their predictions averaged. This keeps cores busy without small partitions, each of which would
    send statistics for every tree node. For the same reason, the partition count exceeds ``most_tasks`` only when a
    task would otherwise hold too many rows.
    """

    name: str
    estimator_type: type
    model_type: type
    weight: str
    settings: Mapping[str, Any]
    inverse_penalty: float | None = None
    task_rows: int = 20_000
    groves: int = 1
    most_tasks: int | None = None

    def with_settings(self, **overrides: Any) -> CandidateModel:
        return replace(self, settings={**self.settings, **overrides})

    def settings_for(self, total_weight: float) -> dict[str, Any]:
        """Return the estimator params, dividing the penalty by ``total_weight``.

        ``C`` is defined against the summed loss, whereas Spark ML minimizes the weighted mean loss.
        """
        regularization = (
            {"regParam": 1 / (self.inverse_penalty * total_weight)}
            if self.inverse_penalty
            else {}
        )
        return {**self.settings, **regularization, "weightCol": self.weight}

    def estimators(
        self, params: Mapping[str, Any]
    ) -> list[classification.ProbabilisticClassifier]:
        if self.groves == 1:
            return [self.estimator_type(**params)]
        num_forests = math.gcd(self.groves, params["numTrees"])
        # Spark adds the partition index to the seed, so space the sub-forest seeds far apart.
        seeds = [params["seed"] + (i << 32) for i in range(num_forests)]
        return [
            self.estimator_type(**params)
            .setNumTrees(params["numTrees"] // num_forests)
            .setSeed(s)
            for s in seeds
        ]


LOGISTIC = CandidateModel(
    "logistic_regression",
    classification.LogisticRegression,
    classification.LogisticRegressionModel,
    "balanced_weight",
    {"maxIter": 1000, "tol": 1e-4, "standardization": False},
    inverse_penalty=1.0,
)
FOREST = CandidateModel(
    "random_forest",
    classification.RandomForestClassifier,
    classification.RandomForestClassificationModel,
    "balanced_weight",
    {
        "numTrees": 250,
        "maxDepth": 14,
        "minInstancesPerNode": 2,
        "featureSubsetStrategy": "sqrt",
        "cacheNodeIds": True,
        "seed": SEED,
    },
    task_rows=25_000,
    groves=5,
    most_tasks=2,
)
BOOSTING = CandidateModel(
    "tree_boosting",
    classification.GBTClassifier,
    classification.GBTClassificationModel,
    "boosting_weight",
    {
        "maxIter": 200,
        "maxDepth": 6,
        # Spark's GBT does not regularize leaf values, so tiny leaves would overfit individual fraud cases.
        "minInstancesPerNode": 20,
        "stepSize": 0.05,
        "subsamplingRate": 0.9,
        "featureSubsetStrategy": "0.9",
        "seed": SEED,
    },
    task_rows=7_500,
    most_tasks=8,
)
# Listed in order of preference, which breaks ties between equal scores.
CANDIDATES = (LOGISTIC, FOREST, BOOSTING)


def candidate_named(name: str) -> CandidateModel:
    for candidate in CANDIDATES:
        if candidate.name == name:
            return candidate
    raise ValueError(
        f"Unknown estimator {name!r}; choose from {', '.join(c.name for c in CANDIDATES)}."
    )
