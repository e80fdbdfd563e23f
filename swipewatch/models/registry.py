"""Model registry backed by an append-only log. The latest registration determines the active model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    when,
)

from swipewatch.functions.numeric import null_if_missing
from swipewatch.models.base import Model, ModelCard
from swipewatch.models.linear import LogisticScorer, StoredModel, Term
from swipewatch.models.trained import TrainedModel, read_model_metadata
from swipewatch.operators.cusum import Detector, build_detectors
from swipewatch.operators.drift import collect_baselines
from swipewatch.operators.ordering import get_latest_rows
from swipewatch.schemas import QUALITY_METRICS, REGISTRATION_ORDER, TABLE_SCHEMAS
from swipewatch.session import materialize
from swipewatch.sources.stores import WriteId
from swipewatch.sources.tables import from_records
from swipewatch.workspace import Workspace

logger = logging.getLogger(__name__)

# Maps each quality metric to its registry column.
METRIC_COLUMNS = dict(
    zip(
        QUALITY_METRICS,
        ("precision_score", "recall_score", "f1_score", "roc_auc", "pr_auc"),
    )
)
# Number of versions scored in one pass over the data. A tree model counts as TREE_MODEL_SIZE versions.
VERSIONS_PER_PASS = 128
TREE_MODEL_SIZE = 16


class NoActiveModelError(LookupError):
    """Raised when a job requires an active model but none is registered."""


class ModelRegistry:
    """Manages the registrations in a workspace's data folder, followed by those in its output folder.

    If ``own`` is set, the registry uses only that table in the output folder and never reads or writes the
    shared registrations.
    """

    def __init__(self, workspace: Workspace, own: str | None = None):
        self._work = workspace
        self._log = (
            workspace.table(own, TABLE_SCHEMAS["model_registry"])
            if own
            else workspace.log("model_registry")
        )
        self._registrations = (
            self._log.read if own else lambda: workspace.read("model_registry")
        )

    def active(self) -> ModelCard | None:
        metrics = struct(
            *[
                null_if_missing(column).alias(name)
                for name, column in METRIC_COLUMNS.items()
            ]
        )
        latest_df = get_latest_rows(self._registrations(), REGISTRATION_ORDER, 1)
        row = latest_df.select(
            "model_name", "model_version", metrics.alias("figures")
        ).first()
        return row and ModelCard(
            row.model_name, row.model_version, row.figures.asDict()
        )

    def require_active(self) -> ModelCard:
        active = self.active()
        if active is None:
            raise NoActiveModelError(
                "No model is registered. Run train_and_register_model first."
            )
        return active

    def load(self, card: ModelCard | None = None) -> Model:
        """Load a model (the active one by default) from its saved files, falling back to ``model_terms``."""
        card = card or self.require_active()
        if self._description(card.version):
            return TrainedModel.load(
                self._work.spark, self._work.model_folder(card.version)
            )
        return StoredModel(**vars(card), terms=self._terms([card.version]))

    def detectors(self, version: str) -> list[Detector]:
        """Build a drift detector for each tracked feature that has a baseline in this version."""
        metadata = self._description(version)
        if metadata:
            return build_detectors(metadata["baselines"])
        baselines_df = self._work.read("model_baselines").filter(
            col("model_version") == version
        )
        return build_detectors(collect_baselines(baselines_df))

    def versions(self) -> list[str]:
        """Return all distinct registered versions, sorted."""
        versions_df = self._registrations().select("model_version").distinct()
        return sorted(version for (version,) in versions_df.collect())

    def compare(
        self,
        versions: Sequence[str],
        df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return per-version summaries, loading and scoring in groups to support any number of versions.

        ``summarize`` receives each row once per version in a group, with ``model_version`` and ``probability`` added.
        """
        summaries = [
            materialize(summarize(self._score(group, df)))
            for group in self._groups(versions)
        ]
        return reduce(DataFrame.unionByName, summaries)

    def save(self, model: TrainedModel) -> str:
        """Save the model without making it active, and return its directory."""
        model_dir = self._work.model_folder(model.version)
        model.save(self._work.spark, model_dir)
        if model.baselines:
            log = self._work.log("model_baselines")
            records = [
                dict(zip(log.schema.names, (model.version, name, *stats)))
                for name, stats in model.baselines.items()
            ]
            log.append(
                from_records(log.spark, records, log.schema).coalesce(1), model.version
            )
        return model_dir

    def register(self, version: str, write_id: WriteId = "trained") -> None:
        """Activate a saved model, even if the clock is behind the last registration. Idempotent per ``write_id``."""
        metadata = self._description(version)
        if metadata is None:
            raise FileNotFoundError(
                f"Model version {version!r} must be saved before it is registered."
            )
        registration_df = self._registrations().agg(
            coalesce(F.max("registration_id") + 1, lit(1)).alias("registration_id"),
            greatest(F.max("registered_at"), current_timestamp()).alias(
                "registered_at"
            ),
        )
        fields = {
            "model_name": lit(metadata["name"]),
            "model_version": lit(version),
            "selected_estimator": lit(metadata["estimator"]),
            **{
                column: lit(metadata["figures"][name]).cast("double")
                for name, column in METRIC_COLUMNS.items()
            },
        }
        self._log.append(registration_df.withColumns(fields), f"{version}-{write_id}")
        logger.info("Registered model version %s", version)

    def _groups(self, versions: Sequence[str]) -> Iterator[dict[str, dict | None]]:
        """Yield ``{version: metadata}`` groups sized for one scoring pass. Always yields at least one group."""
        group, size = {}, 0
        for version in versions:
            if size >= VERSIONS_PER_PASS:
                yield group
                group, size = {}, 0
            group[version] = self._description(version)
            size += (
                TREE_MODEL_SIZE
                if group[version] and not group[version].get("terms")
                else 1
            )
        yield group

    def _score(self, group: Mapping[str, dict | None], df: DataFrame) -> DataFrame:
        """Score a group of versions. Logistic models share one expression; each tree model uses a temporary column."""
        if not group:
            return df.limit(0).withColumns(
                {"model_version": lit(""), "probability": lit(0.0)}
            )
        saved_terms = {
            version: metadata.get("terms")
            for version, metadata in group.items()
            if metadata
        }
        table_versions = [version for version in group if version not in saved_terms]
        scorer = (
            self._terms(table_versions) if table_versions else LogisticScorer([], [])
        )
        terms = [
            *scorer.terms,
            *(
                Term(**term)
                for records in saved_terms.values()
                for term in records or []
            ),
        ]
        tree_cols = {
            version: f"_trees_{i}"
            for i, version in enumerate(saved_terms)
            if not saved_terms[version]
        }
        for version, column in tree_cols.items():
            df = TrainedModel.load(
                self._work.spark, self._work.model_folder(version)
            ).score(df, column)
        tree_scores = (
            when(col("model_version") == version, col(column))
            for version, column in tree_cols.items()
        )
        scored_df = replace(scorer, versions=list(group), terms=terms).score(
            df, "probability", "model_version"
        )
        return scored_df.withColumn(
            "probability", coalesce(*tree_scores, "probability")
        ).drop(*tree_cols.values())

    def _terms(self, versions: Sequence[str]) -> LogisticScorer:
        return LogisticScorer.read(self._work.read("model_terms"), versions)

    def _description(self, version: str) -> dict | None:
        return read_model_metadata(self._work.spark, self._work.model_folder(version))
