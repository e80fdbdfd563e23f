"""Exact, parallel two-sided CUSUM drift detection with reset.

CUSUM is sequential: each sum depends on the previous one and resets on an alert, so it cannot be expressed as a
window function. However, once a sum resets to zero it no longer depends on its initial value. The rows are
therefore partitioned into ordered slices and processed in three stages:

1. For keys that span multiple slices, reduce each slice to a compact summary, in parallel.
2. Propagate state through the summaries in order to get the exact initial sums (seeds) of every slice.
3. Scan all slices in parallel, starting from those seeds.

Every sum goes through the same floating-point operations as in a single sequential pass, so the results are
bit-identical regardless of slicing or batching. If values stay close to the slack for thousands of rows, the sums
remain dependent on their initial value. Such slices leave their values out of the summary and report only an
initial and a final sum. Stages 1 and 2 are repeated for them with estimated seeds until each seed matches the
previous slice's final sum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    max_by,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.functions.json_text import constant
from swipewatch.functions.numeric import null_if_missing, rounded
from swipewatch.operators import cusum_batches
from swipewatch.operators.slicing import SLICE_COLUMN, SliceBoundaries
from swipewatch.schemas import TRACKED_FEATURES
from swipewatch.session import materialize

cloudpickle.register_pickle_by_value(cusum_batches)

MIN_STD = 1e-6
ALERT_MESSAGE = "CUSUM drift detected for %s with %s movement."

STATE_SCHEMA = """
    feature_name string, observations bigint, positive_alerts bigint, negative_alerts bigint,
    positive_sum double, negative_sum double"""

Baselines = Mapping[str, tuple[float, float | None]]

_DETECTOR_TYPE = (
    "struct<feature_name: string, column: string, mean: double, threshold: double, "
    "threshold_multiplier: double, slack_multiplier: double>"
)
# Seeds are flat columns, because Arrow is very slow to write long runs of null arrays.
_SEED_SCHEMA = "_key string, _slice int, _seeded int, _upper double, _lower double, _untried boolean"
_SLICE_SUMMARY_SCHEMA = (
    "_key string, _slice int, detector int, seeded array<double>, "
    "sides array<struct<head: array<double>, exits: array<double>, trial: array<double>>>"
)
_STEP_SCHEMA = "detector int, observations bigint, observed_value double, upper double, lower double"


@dataclass(frozen=True)
class Detector:
    """Settings for monitoring ``column`` against a feature's baseline. Both multipliers are in standard deviations."""

    feature_name: str
    column: str
    mean: float
    std: float
    threshold_multiplier: float = 5.0
    slack_multiplier: float = 0.5

    def __post_init__(self) -> None:
        if self.threshold <= 0 or self.slack < 0:
            raise ValueError(
                "A detector needs a positive threshold and a slack that is not negative."
            )

    @property
    def threshold(self) -> float:
        return self.threshold_multiplier * self.std

    @property
    def slack(self) -> float:
        return self.slack_multiplier * self.std


def build_detectors(baselines: Baselines) -> list[Detector]:
    """Build a default detector for each tracked feature that has a ``(mean, std)`` baseline."""
    return [
        Detector(
            name,
            name,
            mean,
            1.0 if std is None or math.isnan(std) else max(std, MIN_STD),
        )
        for name, (mean, std) in sorted(baselines.items())
        if name in TRACKED_FEATURES
    ]


def run_detectors(
    df: DataFrame,
    detectors: Sequence[Detector],
    order_by: Sequence[str],
    key: str | None = None,
    initial_states: DataFrame | None = None,
    keep: Sequence[str] = (),
    every_value: bool = False,
    hold: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Run the detectors over all rows in order, or separately per non-null string ``key``. Missing values are skipped.

    The result has a *step* row for each alert, for each detector's last value, and for some intermediate values (all
    of them with ``every_value``). A step contains the key, order and ``keep`` columns, the detector's settings,
    ``observed_value``, ``direction`` and ``cusum_value`` (null unless it is an alert), ``positive_sum`` and
    ``negative_sum`` after any reset, and ``observations``, the number of values processed since the previous step.

    Pass the ``compute_final_states`` output of an earlier scan with the same detectors as ``initial_states`` to
    resume from it. ``hold`` persists the slice summaries until the steps are computed; micro-batches pass the
    function provided by ``session.holding``.
    """
    aliases = {
        name: f"_value_{i}"
        for i, name in enumerate(sorted({detector.column for detector in detectors}))
    }
    settings = [
        (aliases[detector.column], detector.mean, detector.slack, detector.threshold)
        for detector in detectors
    ]
    key_column = (col(key) if key else lit("")).alias("_key")

    input_df = df.select(
        key_column,
        *order_by,
        *keep,
        *[null_if_missing(name).alias(alias) for name, alias in aliases.items()],
        *map(
            expr,
            (
                "INT(NULL) AS _seeded",
                "DOUBLE(NULL) AS _upper",
                "DOUBLE(NULL) AS _lower",
            ),
        ),
    ).where(col("_key").isNotNull())
    slices = SliceBoundaries.of(input_df, order_by, ["_key"] if key else [])
    if initial_states is not None:
        # These seed rows have null order columns, so they sort before all other rows with the same key.
        input_df = input_df.unionByName(
            _states_to_seeds(initial_states.withColumn("_key", key_column), detectors),
            allowMissingColumns=True,
        )
    input_df = slices.assign(input_df)
    if slices.count > 1:
        input_df = input_df.unionByName(
            _compute_slice_seeds(input_df, slices, settings, hold),
            allowMissingColumns=True,
        )

    passthrough_cols = ["_key", *order_by, *keep]
    steps_df = (
        slices.distribute(input_df)
        .sortWithinPartitions(*slices.partition_by, *order_by)
        .mapInArrow(
            lambda batches: cusum_batches.scan_slice(
                batches, settings, passthrough_cols, every_value
            ),
            StructType(
                input_df.select(*passthrough_cols).schema.fields
                + StructType.fromDDL(_STEP_SCHEMA).fields
            ),
        )
    )
    return _decode_steps(
        steps_df.withColumnRenamed("_key", key) if key else steps_df.drop("_key"),
        detectors,
    )


def extract_alerts(steps_df: DataFrame) -> DataFrame:
    """Return the steps that raised an alert.

    ``drift_score`` is the triggering value's absolute deviation from the mean, and ``cusum_value`` is the sum that
    crossed the threshold.
    """
    return steps_df.where(col("direction").isNotNull()).withColumns(
        {
            "drift_score": rounded(F.abs(col("observed_value") - col("mean"))),
            "threshold": rounded("threshold"),
            "observed_value": rounded("observed_value"),
            "message": format_string(ALERT_MESSAGE, "feature_name", "direction"),
        }
    )


def compute_final_states(
    steps_df: DataFrame,
    order_by: Sequence[str],
    key: str | None = None,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Compute the observation count, alert counts and final sums for each key and feature.

    The counts include those from ``initial_states``.
    """
    alert_flags = {
        f"{side}_alerts": col("direction").eqNullSafe(side).cast("int")
        for side in ("positive", "negative")
    }
    steps_df = steps_df.withColumns(alert_flags)
    if initial_states is not None:
        steps_df = steps_df.unionByName(initial_states, allowMissingColumns=True)
    return (
        steps_df.groupBy(*([key] if key else []), "feature_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("observations", *alert_flags)],
            max_by(struct("positive_sum", "negative_sum"), struct(*order_by)).alias(
                "sums"
            ),
        )
        .select("*", "sums.*")
        .drop("sums")
    )


def _states_to_seeds(states_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    indices_by_feature: dict[str, list[int]] = {}
    for i, detector in enumerate(detectors):
        indices_by_feature.setdefault(detector.feature_name, []).append(i)
    detector_indices = try_element_at(
        constant(indices_by_feature, "map<string, array<int>>"), col("feature_name")
    )
    sum_cols = col("positive_sum").alias("_upper"), F.abs("negative_sum").alias(
        "_lower"
    )
    return states_df.select(
        "_key", explode(detector_indices).alias("_seeded"), *sum_cols
    )


def _compute_slice_seeds(
    df: DataFrame,
    slices: SliceBoundaries,
    settings: Sequence[cusum_batches.DetectorSettings],
    hold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each detector's initial sums per slice, for keys that span multiple slices."""
    summary_schema, seed_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_SLICE_SUMMARY_SCHEMA, _SEED_SCHEMA)
    )
    order_by = slices.order_by

    def summarize_slices(input_df: DataFrame) -> DataFrame:
        return (
            slices.distribute(input_df)
            .groupBy(SLICE_COLUMN, "_key")
            .applyInArrow(
                lambda table: cusum_batches.summarize_slice(
                    table, settings, order_by, summary_schema
                ),
                _SLICE_SUMMARY_SCHEMA,
            )
        )

    def derive_seeds(summaries_df: DataFrame) -> DataFrame:
        sorted_df = summaries_df.repartition("_key", "detector").sortWithinPartitions(
            "_key", "detector", SLICE_COLUMN
        )
        return sorted_df.mapInArrow(
            lambda batches: cusum_batches.propagate_seeds(
                batches, settings, seed_schema
            ),
            _SEED_SCHEMA,
        )

    spanning_df = df.where(slices.may_span()).withColumn(
        "_untried", lit(None).cast("boolean")
    )
    summaries_df = hold(summarize_slices(spanning_df))
    if not summaries_df.where(size(flatten("sides.trial")) > 0).count():
        return derive_seeds(summaries_df).drop("_untried")
    while True:
        seeds_df = materialize(derive_seeds(summaries_df))
        pending_slices = [
            slice_id
            for (slice_id,) in seeds_df.where("_untried")
            .select(SLICE_COLUMN)
            .distinct()
            .collect()
        ]
        if not pending_slices:
            return seeds_df.drop("_untried")
        is_pending = col(SLICE_COLUMN).isin(pending_slices)
        recomputed_df = summarize_slices(
            spanning_df.unionByName(seeds_df, allowMissingColumns=True).where(
                is_pending
            )
        )
        summaries_df = materialize(
            summaries_df.where(~is_pending).unionByName(recomputed_df)
        )


def _decode_steps(steps_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Replace detector indices with their settings, and ``upper``/``lower`` with a direction and signed sums."""
    settings = constant(
        [
            {**asdict(detector), "threshold": detector.threshold}
            for detector in detectors
        ],
        f"array<{_DETECTOR_TYPE}>",
    )
    upper = col("upper")
    lower = 0.0 - col("lower")
    is_positive_alert = upper > col("threshold")
    is_negative_alert = col("lower") > col("threshold")
    return (
        steps_df.withColumn("detector", settings[col("detector")])
        .select("*", "detector.*")
        .withColumns(
            {
                "direction": when(is_positive_alert, "positive").when(
                    is_negative_alert, "negative"
                ),
                "cusum_value": when(is_positive_alert, upper).when(
                    is_negative_alert, lower
                ),
                "positive_sum": when(is_positive_alert, 0.0).otherwise(upper),
                "negative_sum": when(is_negative_alert, 0.0).otherwise(lower),
            }
        )
        .drop("detector", "upper", "lower")
    )
