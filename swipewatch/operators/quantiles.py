"""Exact quantiles for arbitrarily large columns, based on the Floyd-Rivest selection algorithm.

Spark's ``percentile`` collects every distinct value in one task, but values outside a bracket that contains the
quantile only need to be counted. Sampling narrows that bracket by up to 100x per scan, until the values inside
fit comfortably in one task. Sampling never affects the result: the final scan counts every value, and in the rare
case that the quantile falls outside the bracket, the search restarts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    get,
    lit,
    percentile,
    percentile_approx,
    posexplode,
)

from swipewatch.functions.json_text import constant

BRACKET_VALUES = 200_000
# Above this many values across all series, one sampling pass is worthwhile even if each series would fit in a task.
MAX_DIRECT_VALUES = 1_000_000
SAMPLED_VALUES = 1_000_000
MARGIN_DEVIATIONS = 5.0
GRID_STEPS = 1_000
SKETCH_ACCURACY = 1_000


@dataclass(frozen=True)
class _Bracket:
    """Bounds expected to contain the quantile, and the estimated number of values strictly between them."""

    inside: float
    low: float = -math.inf
    high: float = math.inf

    @property
    def sampled_share(self) -> float:
        """The sampling fraction, balancing sample size against the number of values left in the narrowed bracket."""
        return min((MARGIN_DEVIATIONS * self.inside) ** (2 / 3), SAMPLED_VALUES) / max(
            self.inside, 1
        )

    def narrowed(self, probe: Row | None, probability: float) -> _Bracket:
        if probe is None or not probe.sampled:
            return _Bracket(probe.inside if probe else 0, self.low, self.high)
        relative_rank = ((probe.total - 1) * probability - probe.below) / probe.inside
        std_error = 0.5 * math.sqrt(1 / probe.sampled - 1 / probe.inside)
        margin = MARGIN_DEVIATIONS * std_error + 1 / SKETCH_ACCURACY + 2 / probe.inside
        low_index = math.floor((relative_rank - margin) * GRID_STEPS)
        high_index = math.ceil((relative_rank + margin) * GRID_STEPS)
        return _Bracket(
            inside=probe.inside * (high_index - low_index) / GRID_STEPS,
            low=probe.grid[min(low_index, GRID_STEPS)] if low_index >= 0 else self.low,
            high=(
                probe.grid[max(high_index, 0)]
                if high_index <= GRID_STEPS
                else self.high
            ),
        )


def compute_exact_quantiles(
    df: DataFrame,
    series: Column,
    count: int,
    probability: float = 0.5,
    row_count: int | None = None,
) -> list[float | None]:
    """Compute the interpolated quantile at ``probability`` for each index of ``series``, an array of ``count`` doubles.

    Non-finite values are ignored; an index with no finite values yields None. Passing ``row_count`` saves a scan.
    """
    values = _explode_finite_values(df, series)
    unbounded = _Bracket(df.count() if row_count is None else row_count)
    brackets = [unbounded] * count
    for iteration in itertools.count():
        sizes = [bracket.inside for bracket in brackets]
        if max(sizes) > BRACKET_VALUES or (
            iteration == 0 and sum(sizes) > MAX_DIRECT_VALUES
        ):
            probes = (
                _probe_brackets(_with_bounds(values, brackets), seed=iteration)
                if iteration
                else _probe_unbounded(df, series, unbounded)
            )
            brackets = [
                bracket.narrowed(probes.get(index), probability)
                for index, bracket in enumerate(brackets)
            ]
            continue
        quantiles = _select_quantiles(_with_bounds(values, brackets), probability)
        retry_indices = {
            index
            for index, quantile in quantiles.items()
            if not math.isfinite(quantile)
        }
        if not retry_indices:
            return [quantiles.get(index) for index in range(count)]
        brackets = [
            unbounded if index in retry_indices else bracket
            for index, bracket in enumerate(brackets)
        ]


def _explode_finite_values(df: DataFrame, series: Column) -> DataFrame:
    return df.select(posexplode(series).alias("series", "value")).filter(
        F.abs("value") < math.inf
    )


def _with_bounds(values: DataFrame, brackets: Sequence[_Bracket]) -> DataFrame:
    def get_bracket_attr(name: str) -> Column:
        return get(
            constant([getattr(bracket, name) for bracket in brackets], "array<double>"),
            "series",
        )

    return values.withColumns(
        {name: get_bracket_attr(name) for name in ("low", "high", "sampled_share")}
    )


def _quantile_grid(sampled_values: Column) -> Column:
    probabilities = constant(
        [step / GRID_STEPS for step in range(GRID_STEPS + 1)], "array<double>"
    )
    return percentile_approx(sampled_values, probabilities, SKETCH_ACCURACY).alias(
        "grid"
    )


def _probe_unbounded(
    df: DataFrame, series: Column, unbounded: _Bracket
) -> dict[int, Row]:
    """Estimate the statistics of ``_probe_brackets`` for unbounded brackets.

    There are no out-of-bounds values to count, so only the sampled rows are exploded.
    """
    fraction = min(unbounded.sampled_share, 1.0)
    sample = _explode_finite_values(df.sample(fraction=fraction, seed=0), series)
    probes = sample.groupBy("series").agg(
        F.count("*").alias("sampled"), _quantile_grid(col("value"))
    )
    estimated_count = ceil(col("sampled") / fraction)
    probes = probes.withColumns(
        {"total": estimated_count, "below": lit(0), "inside": estimated_count}
    )
    return {row.series: row for row in probes.collect()}


def _probe_brackets(values: DataFrame, seed: int) -> dict[int, Row]:
    """For each series, count the values below and inside its bracket, and compute sample quantiles of those inside."""
    # Grouping by the random draw keeps sampled values distinct; the rest collapse into three counts before the shuffle.
    probes = (
        values.selectExpr(
            "*",
            "IF(value <= low, -1, IF(value >= high, 1, 0)) AS side",
            f"rand({seed}) AS draw",
        )
        .selectExpr("*", "side = 0 AND draw < sampled_share AS picked")
        .groupBy(
            "series",
            "side",
            "picked",
            expr("IF(picked, value, 0) AS value"),
            expr("IF(picked, draw, 0)"),
        )
        .count()
        .groupBy("series")
        .agg(
            expr("sum(count) AS total"),
            expr("sum(IF(side < 0, count, 0)) AS below"),
            expr("sum(IF(side = 0, count, 0)) AS inside"),
            expr("count_if(picked) AS sampled"),
            _quantile_grid(expr("IF(picked, value, NULL)")),
        )
    )
    return {row.series: row for row in probes.collect()}


def _select_quantiles(values: DataFrame, probability: float) -> dict[int, float]:
    """Compute the quantile per series, treating values outside the bracket as infinite. Any finite result is exact."""
    masked = expr(
        "CASE WHEN value < low THEN DOUBLE('-inf') WHEN value > high THEN DOUBLE('inf') ELSE value END"
    )
    counts = values.groupBy("series", masked.alias("value")).count()
    return dict(
        counts.groupBy("series")
        .agg(percentile("value", probability, col("count")))
        .collect()
    )
