"""Convert transactions to feature vectors, using statistics fitted on the training set only.

Spark ML's ``Imputer`` uses an approximate median and does not support strings, and its ``StandardScaler`` divides by
the sample standard deviation. The statistics are therefore computed here and applied as plain column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    transform,
    var_pop,
)

from swipewatch.functions.json_text import constant
from swipewatch.functions.numeric import (
    double_sql,
    to_double_array,
    null_if_missing_sql,
)
from swipewatch.operators.bounded import collect_at_most
from swipewatch.operators.profiling import unpivot_numeric_features
from swipewatch.operators.quantiles import compute_exact_quantiles
from swipewatch.schemas import CATEGORIES
from swipewatch.session import run_concurrently

MAX_INDICATORS = 100_000
FEATURE_STATS_SCHEMA = """
    feature_name string, feature_kind string, missing_count bigint, fill_value double, center double,
    spread double, fill_category string, categories array<string>, feature_no int"""


@dataclass(frozen=True)
class NumericFeature:
    """A median-imputed feature. ``center`` and ``spread`` are its mean and standard deviation after imputation."""

    feature_name: str
    missing_count: int = 0
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0

    @classmethod
    def of(cls, name: str, moments: Row | None, median: float | None) -> NumericFeature:
        """Derive the statistics from the moments of the non-missing values, avoiding a scan of the imputed column."""
        if moments is None or median is None:
            return cls(name, moments.missing if moments else 0)
        if moments.constant:
            return cls(name, moments.missing, median, median)
        missing_rate = moments.missing / (moments.missing + moments.present)
        delta = median - moments.mean
        variance = (1 - missing_rate) * (
            moments.variance + missing_rate * delta * delta
        )
        return cls(
            name,
            moments.missing,
            median,
            moments.mean + missing_rate * delta,
            math.sqrt(variance) or 1.0,
        )

    def scaled_sql(self) -> str:
        imputed_sql = f"coalesce({null_if_missing_sql(self.feature_name)}, {double_sql(self.fill_value)})"
        return (
            f"({imputed_sql} - {double_sql(self.center)}) / {double_sql(self.spread)}"
        )


@dataclass(frozen=True)
class CategoricalFeature:
    """A one-hot encoded feature. Nulls are imputed with the mode, and unseen categories encode as all zeros."""

    feature_name: str
    missing_count: int
    fill_category: str | None
    categories: list[str]

    @classmethod
    def of(cls, name: str, counts: Mapping[str | None, int]) -> CategoricalFeature:
        categories = sorted(value for value in counts if value is not None)
        return cls(
            name,
            counts.get(None, 0),
            max(categories, key=counts.get, default=None),
            categories,
        )

    def indicators(self) -> Column:
        value = coalesce(self.feature_name, lit(self.fill_category))
        return transform(
            constant(self.categories, "array<string>"),
            lambda category: (category == value).cast("int"),
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted statistics for all features. Vectors hold the scaled numeric features, then the one-hot indicators."""

    numeric: list[NumericFeature]
    categorical: list[CategoricalFeature]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = CATEGORIES,
        row_count: int | None = None,
    ) -> Preprocessor:
        medians, moments, counts = run_concurrently(
            df.sparkSession,
            lambda: compute_exact_quantiles(
                df,
                to_double_array(numeric_cols),
                len(numeric_cols),
                row_count=row_count,
            ),
            lambda: _compute_moments(df, numeric_cols),
            lambda: _count_values(df, categorical_cols),
        )
        return cls(
            [
                NumericFeature.of(name, moments.get(i), medians[i])
                for i, name in enumerate(numeric_cols)
            ],
            [CategoricalFeature.of(name, counts[name]) for name in categorical_cols],
        )

    @classmethod
    def from_records(cls, records: Iterable[Mapping | Row]) -> Preprocessor:
        records = sorted(records, key=lambda record: record["feature_no"])

        def build_features(kind: str, feature_type: type) -> list:
            names = [field.name for field in fields(feature_type)]
            return [
                feature_type(*(row[name] for name in names))
                for row in records
                if row["feature_kind"] == kind
            ]

        return cls(
            build_features("numeric", NumericFeature),
            build_features("categorical", CategoricalFeature),
        )

    def to_records(self) -> list[dict]:
        """Return the fitted statistics as records matching ``FEATURE_STATS_SCHEMA``."""
        features = [("numeric", feat) for feat in self.numeric] + [
            ("categorical", feat) for feat in self.categorical
        ]
        return [
            {**asdict(feat), "feature_kind": kind, "feature_no": i}
            for i, (kind, feat) in enumerate(features)
        ]

    @property
    def feature_names(self) -> list[str]:
        return [feature.feature_name for feature in (*self.numeric, *self.categorical)]

    def numbers(self) -> Column:
        return expr(
            f"array({', '.join(feature.scaled_sql() for feature in self.numeric)})"
        )

    def indicators(self) -> Column:
        return concat(
            constant([], "array<int>"),
            *[feature.indicators() for feature in self.categorical],
        )

    def features(self) -> Column:
        return concat(self.numbers(), self.indicators().cast("array<double>"))

    def vector(self) -> Column:
        return array_to_vector(self.features())


def _compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[int, Row]:
    moments_df = (
        unpivot_numeric_features(df, columns)
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("present"),
            count_if(col("value").isNull()).alias("missing"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            (F.min("value") == F.max("value")).alias("constant"),
        )
    )
    return {row.feature_no: row for row in moments_df.collect()}


def _count_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    counts: dict[str, dict[str | None, int]] = {name: {} for name in columns}
    if columns:
        counts_df = (
            df.unpivot([], list(columns), "feature_name", "value")
            .groupBy("feature_name", "value")
            .count()
        )
        for name, value, count in collect_at_most(
            counts_df, MAX_INDICATORS, "different category values"
        ):
            counts[name][value] = count
    return counts
