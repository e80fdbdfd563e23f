"""Logistic regression scoring using column expressions, without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from swipewatch.functions.json_text import constant
from swipewatch.functions.numeric import double_sql, null_if_missing_sql
from swipewatch.models.base import Model, with_features
from swipewatch.operators.bounded import SizedLookup, collect_at_most

INLINE_TERMS = 2_000
MAX_NUMERIC_TERMS = 100_000


@dataclass(frozen=True)
class Term:
    """A row of ``model_terms``: the ``intercept``, a ``numeric`` feature, or one ``category`` of a feature."""

    model_version: str
    kind: str
    weight: float = 0.0
    feature_name: str = ""
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    category: str = ""
    is_default: bool = False


@dataclass(frozen=True)
class LogisticScorer:
    """Score rows using the logistic regression terms of one or more model versions.

    All versions share one expression, with their coefficients inlined as literals in the query plan, so the generated
    code does not grow with the number of versions. Categorical terms are also inlined if there are few of them. For
    high-cardinality models, such as one with a weight per account, they are joined from ``lookups`` instead.
    """

    versions: Sequence[str]
    terms: Sequence[Term]
    lookups: Mapping[str, SizedLookup] = field(default_factory=dict)

    @classmethod
    def read(
        cls,
        terms_df: DataFrame,
        versions: Sequence[str],
        max_inline_terms: int = INLINE_TERMS,
    ) -> LogisticScorer:
        terms_df = terms_df.filter(col("model_version").isin(*versions))
        rows, lookups = terms_df.limit(max_inline_terms + 1).collect(), {}
        if len(rows) > max_inline_terms:
            is_category = col("kind") == "category"
            rows = collect_at_most(
                terms_df.filter(~is_category), MAX_NUMERIC_TERMS, "numeric model terms"
            )
            lookups = _build_category_lookups(terms_df.filter(is_category))
        missing_versions = set(versions).difference(row.model_version for row in rows)
        if missing_versions:
            raise LookupError(
                f"No terms are stored for model version {min(missing_versions)!r}."
            )
        return cls(versions, [Term(**row.asDict()) for row in rows], lookups)

    def score(
        self, df: DataFrame, output_col: str, version_col: str | None = None
    ) -> DataFrame:
        """Return one row per input row and model version, with that version's predicted probability."""
        feature_names = [
            term.feature_name for term in self.terms if term.kind != "intercept"
        ]
        scored_df = with_features(df, [*feature_names, *self.lookups])
        for lookup in self.lookups.values():
            scored_df = lookup.attach(scored_df)
        if len(self.versions) == 1:
            scored_df = scored_df.withColumns(
                {"_place": lit(0), "_version": lit(self.versions[0])}
            )
        else:
            versions = constant(list(self.versions), "array<string>")
            scored_df = scored_df.select(
                "*", posexplode(versions).alias("_place", "_version")
            )
        extra_cols = [col("_version").alias(version_col)] if version_col else []
        return scored_df.select(
            *df.columns,
            *extra_cols,
            (1 / (1 + exp(-self._log_odds()))).alias(output_col),
        )

    def _log_odds(self) -> Column:
        exprs = [
            self._own([terms[0].weight for terms in by_version])
            for by_version in self._by_feature("intercept").values()
        ]
        for name, by_version in self._by_feature("numeric").items():
            params = [
                (term.fill_value, term.center, term.weight / term.spread)
                for (term,) in by_version
            ]
            fill, center, slope = map(self._own, zip(*params))
            exprs.append(
                f"(coalesce({null_if_missing_sql(name)}, {fill}) - {center}) * {slope}"
            )
        log_odds = expr(" + ".join(exprs) or "0")
        for name, by_version in self._by_feature("category").items():
            default = self._own(
                [
                    sum(term.weight for term in terms if term.is_default)
                    for terms in by_version
                ]
            )
            weight_maps = [
                {term.category: term.weight for term in terms} for terms in by_version
            ]
            weight = try_element_at(
                get(constant(weight_maps, "array<map<string, double>>"), "_place"), name
            )
            log_odds += when(col(name).isNull(), expr(default)).otherwise(
                coalesce(weight, lit(0.0))
            )
        for name in self.lookups:
            log_odds += coalesce(
                try_element_at(_weights_column_name(name), "_version"), lit(0.0)
            )
        return log_odds

    def _by_feature(self, kind: str) -> dict[str, list[list[Term]]]:
        """Group terms of this kind by feature, then by version. Versions without the feature get a zero-weight term."""
        grouped_terms = defaultdict(list)
        for term in self.terms:
            if term.kind == kind:
                grouped_terms[term.feature_name, term.model_version].append(term)
        return {
            name: [
                grouped_terms.get((name, version), [Term(version, kind)])
                for version in self.versions
            ]
            for name in sorted({name for name, _ in grouped_terms})
        }

    @staticmethod
    def _own(values: Sequence[float]) -> str:
        """Return a SQL expression that selects the value for the row's model version."""
        literals = ", ".join(map(double_sql, values))
        return literals if len(values) == 1 else f"get(array({literals}), _place)"


@dataclass(frozen=True)
class StoredModel(Model):
    terms: LogisticScorer

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        return self.terms.score(df, output_col)


def _weights_column_name(feature_name: str) -> str:
    return f"_weights_of_{feature_name}"


def _build_category_lookups(terms_df: DataFrame) -> dict[str, SizedLookup]:
    """Build a lookup per feature from category to weights by version. The null key gets the default's weights."""
    join_keys = when(col("is_default"), array("category", lit(None))).otherwise(
        array("category")
    )
    weights_df = (
        terms_df.withColumn("value", explode(join_keys))
        .groupBy("feature_name", "value", "model_version")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("feature_name", "value")
        .agg(map_from_entries(collect_list(struct("model_version", "weight"))))
    )

    def build_lookup(name: str) -> SizedLookup:
        feature_weights_df = weights_df.filter(col("feature_name") == name).drop(
            "feature_name"
        )
        return SizedLookup(
            feature_weights_df.toDF(name, _weights_column_name(name)), [name]
        )

    names = collect_at_most(
        terms_df.select("feature_name").distinct(),
        MAX_NUMERIC_TERMS,
        "categorical features",
    )
    return {name: build_lookup(name) for (name,) in sorted(names)}
