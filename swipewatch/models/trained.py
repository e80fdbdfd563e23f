"""Trained Spark ML classifiers, bundled with the preprocessing and baselines needed for scoring and monitoring."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml.classification import (
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, get, lit

from swipewatch.models.base import Model, with_features
from swipewatch.models.candidates import candidate_named
from swipewatch.models.linear import LogisticScorer, Term
from swipewatch.models.preprocessing import Preprocessor
from swipewatch.models.trees import Ensemble, FlattenedEnsemble
from swipewatch.operators.cusum import Baselines
from swipewatch.session import run_concurrently
from swipewatch.sources.files import FileSystemClient

VECTOR_COLUMN = "_vector"
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class TrainedModel(Model):
    estimator: str
    settings: Mapping[str, Any]
    baselines: Baselines
    preprocessing: Preprocessor
    classifiers: Sequence[ProbabilisticClassificationModel]
    trees: FlattenedEnsemble | None = None

    @property
    def is_logistic(self) -> bool:
        return isinstance(self.classifiers[0], LogisticRegressionModel)

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        if self.is_logistic:
            return LogisticScorer([self.version], self.logistic_terms()).score(
                df, output_col
            )
        if self.trees:
            probability = self.trees.probability(self.preprocessing.features()).alias(
                output_col
            )
            return with_features(df, self.preprocessing.feature_names).select(
                *df.columns, probability
            )
        return self.score_with_classifiers(df, output_col)

    def logistic_terms(self) -> list[Term]:
        """Convert a logistic model to stored-model terms, which are much faster to score with than ML vectors."""
        (classifier,) = self.classifiers
        weights = iter(classifier.coefficients.toArray().tolist())
        make_term = partial(Term, self.version)
        terms = [make_term("intercept", classifier.intercept)]
        for spec in self.preprocessing.numeric:
            terms.append(
                make_term(
                    "numeric",
                    next(weights),
                    spec.feature_name,
                    spec.fill_value,
                    spec.center,
                    spec.spread,
                )
            )
        for spec in self.preprocessing.categorical:
            for value in spec.categories:
                is_default = value == spec.fill_category
                terms.append(
                    make_term(
                        "category",
                        next(weights),
                        spec.feature_name,
                        category=value,
                        is_default=is_default,
                    )
                )
        return terms

    def score_with_classifiers(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = with_features(df, self.preprocessing.feature_names).withColumn(
            VECTOR_COLUMN, self.preprocessing.vector()
        )
        vote_cols = [f"_vote_{i}" for i in range(len(self.classifiers))]
        # A forest trained without any fraud examples has no second class.
        fraud_probability = coalesce(get(vector_to_array("_classes"), 1), lit(0.0))
        for vote_col, classifier in zip(vote_cols, self.classifiers):
            classifier.setProbabilityCol("_classes").setRawPredictionCol(
                ""
            ).setPredictionCol("")
            scored_df = (
                classifier.transform(scored_df)
                .withColumn(vote_col, fraud_probability)
                .drop("_classes")
            )
        return scored_df.select(
            *df.columns,
            expr(f"({' + '.join(vote_cols)}) / {len(vote_cols)}").alias(output_col),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``. The metadata file is written last, so its presence marks a complete save."""
        subdirs = [f"classifier-{i}" for i in range(len(self.classifiers))]
        writers = [classifier.write().session(spark) for classifier in self.classifiers]
        run_concurrently(
            spark,
            *[
                partial(writer.save, f"{path}/{subdir}")
                for writer, subdir in zip(writers, subdirs)
            ],
        )
        metadata = {
            **vars(self),
            "preprocessing": self.preprocessing.to_records(),
            "classifiers": subdirs,
        }
        del metadata["trees"]
        metadata["terms"] = (
            list(map(vars, self.logistic_terms())) if self.is_logistic else None
        )
        FileSystemClient(spark).write_text(
            f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        metadata = read_model_metadata(spark, path)
        if metadata is None:
            raise FileNotFoundError(f"No saved model at {path}")
        reader = candidate_named(metadata["estimator"]).model_type.read().session(spark)
        folders = [f"{path}/{subdir}" for subdir in metadata.pop("classifiers")]
        classifiers = run_concurrently(
            spark, *[partial(reader.load, folder) for folder in folders]
        )
        trees = (
            FlattenedEnsemble.read(spark, classifiers, folders)
            if isinstance(classifiers[0], Ensemble)
            else None
        )
        preprocessing = Preprocessor.from_records(metadata.pop("preprocessing"))
        metadata.pop("terms", None)
        return cls(
            **metadata,
            preprocessing=preprocessing,
            classifiers=classifiers,
            trees=trees,
        )


def read_model_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a model's metadata without loading its classifiers. Return None if no model is saved at ``path``."""
    fs = FileSystemClient(spark)
    metadata_path = f"{path}/{_METADATA_FILE}"
    return json.loads(fs.read_text(metadata_path)) if fs.exists(metadata_path) else None
