"""Score Spark ML tree ensembles using a flat array representation.

A classifier's ``transform`` serializes its trees into every task as several objects per node, and a deep forest has
millions of nodes. The arrays are broadcast once instead, and produce the same probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, get, lit, try_divide

from swipewatch.models import tree_batches
from swipewatch.models.tree_batches import sum_leaf_values
from swipewatch.session import run_concurrently, temporary_work_dir
from swipewatch.sources.files import escape_glob

cloudpickle.register_pickle_by_value(tree_batches)

Ensemble = GBTClassificationModel | RandomForestClassificationModel


@dataclass(frozen=True)
class FlattenedEnsemble:
    """Node arrays for one GBT model or a random forest's sub-forests, laid out for ``tree_batches.sum_leaf_values``."""

    nodes: Broadcast[dict[str, np.ndarray]]
    boosted: bool

    @classmethod
    def of(
        cls, spark: SparkSession, ensembles: Sequence[Ensemble]
    ) -> FlattenedEnsemble:
        """Build from fitted classifiers via a temporary save, which is the only way to access their nodes."""
        with temporary_work_dir(spark) as tmp_dir:
            paths = [f"{tmp_dir}/{i}" for i in range(len(ensembles))]
            run_concurrently(
                spark,
                *[
                    partial(model.write().session(spark).save, path)
                    for model, path in zip(ensembles, paths)
                ],
            )
            return cls.read(spark, ensembles, paths)

    @classmethod
    def read(
        cls, spark: SparkSession, ensembles: Sequence[Ensemble], paths: Sequence[str]
    ) -> FlattenedEnsemble:
        """Build from classifiers that are already saved at ``paths``."""
        read_tasks = [
            partial(_extract_nodes, spark, model, path)
            for model, path in zip(ensembles, paths)
        ]
        nodes = _flatten_nodes(pa.concat_tables(run_concurrently(spark, *read_tasks)))
        return cls(
            spark.sparkContext.broadcast(nodes),
            isinstance(ensembles[0], GBTClassificationModel),
        )

    def probability(self, features: Column) -> Column:
        """Compute the fraud probability from a feature array column."""
        nodes = self.nodes

        @arrow_udf("double")
        def sum_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(sum_leaf_values(vectors, nodes.value))

        return (
            1 / (1 + exp(-2 * sum_leaves(features)))
            if self.boosted
            else sum_leaves(features) / len(nodes.value["root"])
        )


def _extract_nodes(spark: SparkSession, ensemble: Ensemble, folder: str) -> pa.Table:
    """Read nodes sorted by tree and ID. ``value`` is the weighted margin (GBT) or fraud probability (forest)."""
    saved_df = spark.read.parquet(escape_glob(f"{folder}/data")).select(
        "treeID", "nodeData.*"
    )
    # A forest trained without any fraud examples has no second class.
    legit_count, fraud_count = (
        coalesce(get("impurityStats", label), lit(0.0)) for label in (0, 1)
    )
    is_boosted = isinstance(ensemble, GBTClassificationModel)
    nodes = saved_df.select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        (
            col("prediction")
            if is_boosted
            else try_divide(fraud_count, legit_count + fraud_count)
        ).alias("outcome"),
    )
    nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    if is_boosted:
        weights = np.array(ensemble.treeWeights)[nodes["treeID"].to_numpy()]
    else:
        # A tree with an empty training sample has no prediction, so spread its weight over the rest of its sub-forest.
        valid_tree_ids = nodes["treeID"].filter(nodes["outcome"].is_valid()).unique()
        weights = ensemble.getNumTrees / max(len(valid_tree_ids), 1)
    return nodes.append_column(
        "value", [nodes["outcome"].fill_null(0.0).to_numpy() * weights]
    )


def _flatten_nodes(nodes: pa.Table) -> dict[str, np.ndarray]:
    """Flatten nodes into arrays with the roots first, then each right child immediately before its left sibling."""
    indices = np.arange(len(nodes))
    ids = nodes["id"].to_numpy()
    roots = indices[ids == 0]
    is_internal = nodes["leftChild"].to_numpy() >= 0
    left, right = (
        np.where(is_internal, indices - ids + nodes[side].to_numpy(), indices)
        for side in ("leftChild", "rightChild")
    )
    order = np.r_[
        roots, np.column_stack([right[is_internal], left[is_internal]]).ravel()
    ]
    new_indices = np.empty_like(order)
    depths = np.zeros_like(order)
    level_nodes = roots
    new_indices[order] = indices
    while len(level_nodes := level_nodes[is_internal[level_nodes]]):
        depths[left[level_nodes]] = depths[right[level_nodes]] = depths[level_nodes] + 1
        level_nodes = np.r_[left[level_nodes], right[level_nodes]]
    feature = np.where(is_internal, nodes["featureIndex"].to_numpy(), 0).astype(
        np.intp
    )[order]
    threshold = np.where(is_internal, nodes["threshold"].to_numpy(), np.nan)[order]
    return {
        "root": new_indices[roots],
        "depth": np.maximum.reduceat(depths, roots),
        "feature": feature,
        "threshold": threshold,
        "right": new_indices[right[order]],
        "value": nodes["value"].to_numpy()[order],
        **_index_distinct_splits(feature, threshold),
    }


def _index_distinct_splits(
    feature: np.ndarray, threshold: np.ndarray
) -> dict[str, np.ndarray]:
    """Deduplicate splits, assigning each an ID and a representative node.

    Thresholds come from a small set of bin edges, so trees share most of their splits.
    """
    thresholds, threshold_ids = np.unique(threshold, return_inverse=True)
    _, split_nodes, split_ids = np.unique(
        feature * len(thresholds) + threshold_ids,
        return_index=True,
        return_inverse=True,
    )
    return {"split": split_ids.astype(np.int32), "split_example": split_nodes}
