"""Common interface for fraud models, whether trained by this package or stored as logistic regression terms."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class ModelCard:
    """A model's name, version and evaluation metrics from training."""

    name: str
    version: str
    figures: Mapping[str, float | None]

    @property
    def headline(self) -> dict:
        """The model version and evaluation metrics to include in the current metrics summary."""
        return {"latest_model_version": self.version, **self.figures}


class Model(ModelCard, ABC):
    @abstractmethod
    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the unrounded fraud probability. Features are matched by name; absent columns are treated as null."""


def with_features(df: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    """Add a null column for each feature missing from ``df``."""
    missing_cols = sorted(set(feature_names).difference(df.columns))
    return (
        df.withColumns({name: lit(None) for name in missing_cols})
        if missing_cols
        else df
    )
