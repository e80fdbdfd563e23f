"""Audits of the run log and model registry: best runs, promotion decisions and active model periods."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from swipewatch.functions.json_text import to_json_object
from swipewatch.functions.numeric import null_if_missing
from swipewatch.functions.risk import selection_score
from swipewatch.operators.bounded import collect_at_most
from swipewatch.operators.ordering import (
    RunningMax,
    RunningSum,
    with_running_aggregates,
)
from swipewatch.operators.slicing import with_bucket_index
from swipewatch.schemas import QUALITY_METRICS, REGISTRATION_ORDER, RUN_ORDER
from swipewatch.session import materialize

MAX_REGISTRATIONS = 100_000


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Return the run with the highest selection score in each training suite, breaking ties by earliest run."""
    pr_auc, f1, recall = (
        null_if_missing(col("metrics")[name]) for name in ("pr_auc", "f1", "recall")
    )
    valid_runs = runs.withColumns(
        {
            "pr_auc": pr_auc,
            "selection_score": selection_score(pr_auc, f1, recall),
            "feature_count": array_size("feature_names"),
        }
    ).filter(col("selection_score").isNotNull())
    run_struct = struct(
        *RUN_ORDER,
        "started_by",
        "run_name",
        "pr_auc",
        "selection_score",
        "feature_count",
    )
    return (
        valid_runs.groupBy("suite_id")
        .agg(
            min_by(run_struct, struct(-col("selection_score"), *RUN_ORDER)).alias(
                "winner"
            ),
            count("*").alias("usable_runs"),
        )
        .select("suite_id", "winner.*", "usable_runs")
    )


def replay_gate(best_runs: DataFrame) -> DataFrame:
    """Replay the promotion gate over each training suite's best run, in run order.

    A manually triggered run is always accepted and starts a new ``era``. Within an era the incumbent's metric
    never decreases, so it can be computed as a running maximum instead of evaluating decisions sequentially.
    """
    is_manual = col("started_by") == "train"
    runs_with_era = with_running_aggregates(
        materialize(best_runs), {"era": RunningSum(is_manual.cast("int"))}, RUN_ORDER
    )
    runs_with_era = materialize(
        runs_with_era.withColumn("era", col("era") + is_manual.cast("int"))
    )
    runs_with_incumbent = with_running_aggregates(
        runs_with_era,
        {"incumbent": RunningMax(struct("era", "pr_auc", *RUN_ORDER, "suite_id"))},
        RUN_ORDER,
    )
    incumbent_metric = coalesce("incumbent.pr_auc", lit(0.0))
    is_accepted = is_manual | (col("pr_auc") >= incumbent_metric)
    return runs_with_incumbent.select(
        "suite_id",
        "run_id",
        col("pr_auc").alias("challenger_metric"),
        incumbent_metric.alias("incumbent_metric"),
        is_accepted.alias("accepted"),
        when(is_accepted, col("suite_id"))
        .otherwise(col("incumbent.suite_id"))
        .alias("active_suite_id"),
    )


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Return the range, mean, best run and latest value of each quality metric per estimator."""
    id_columns = ["run_name", *RUN_ORDER]
    metrics = runs.select(
        *id_columns,
        *[
            null_if_missing(col("metrics")[name]).alias(name)
            for name in QUALITY_METRICS
        ],
    )
    return (
        metrics.unpivot(id_columns, list(QUALITY_METRICS), "metric_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("run_name", "metric_name")
        .agg(
            count("*").alias("runs"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            min_by("run_id", struct(-col("value"), "run_id")).alias("best_run_id"),
            max_by("value", struct(*RUN_ORDER)).alias("latest_value"),
        )
    )


class ActivePeriods:
    """The periods during which each model registration was active.

    The registry size is validated once, on construction. Events are assigned to periods by binary search over the
    start times, so this as-of join neither shuffles the events nor compares them with every registration.
    """

    def __init__(self, registrations: DataFrame):
        start_times = registrations.orderBy(*REGISTRATION_ORDER).select(
            to_json_object(col("registered_at").alias("event_timestamp"))
        )
        self._starts = [
            json.loads(start)
            for (start,) in collect_at_most(
                start_times, MAX_REGISTRATIONS, "registrations"
            )
        ]
        registration_window = Window.orderBy(*REGISTRATION_ORDER)
        self._periods = registrations.select(
            row_number().over(registration_window).alias("period"),
            "registration_id",
            col("model_version").alias("active_version"),
            col("registered_at").alias("active_from"),
            lead("registered_at").over(registration_window).alias("active_until"),
            (
                row_number().over(registration_window.partitionBy("model_version")) > 1
            ).alias("is_rollback"),
        )

    def with_event_counts(self, events: DataFrame) -> DataFrame:
        """Return every period with its total event count and the number of events scored by its active version."""
        counts = self._place(events).groupBy("period", "model_version").count()
        active_version_count = when(
            col("model_version") == col("active_version"), col("count")
        )
        totals = (
            counts.join(broadcast(self._periods), "period")
            .groupBy("period")
            .agg(
                F.sum("count").alias("events"),
                F.sum(active_version_count).alias("own_events"),
            )
        )
        return self._periods.join(totals, "period", "left").select(
            "registration_id",
            col("active_version").alias("model_version"),
            "active_from",
            "active_until",
            col("active_until").isNull().alias("is_active"),
            "is_rollback",
            coalesce("events", lit(0)).alias("events"),
            coalesce("own_events", lit(0)).alias("events_by_this_version"),
        )

    def stale_events(self, events: DataFrame) -> DataFrame:
        """Return events scored by a version that was not active at the time, with ``active_version`` and ``reason``."""
        first_activations = self._periods.groupBy(
            col("active_version").alias("model_version")
        ).agg(F.min("active_from").alias("debut"))
        reason = (
            when(col("debut").isNull(), "unregistered")
            .when(col("debut") > col("event_timestamp"), "early")
            .otherwise("superseded")
        )
        return (
            self._place(events)
            .join(broadcast(self._periods), "period", "left")
            .filter(~col("model_version").eqNullSafe(col("active_version")))
            .join(broadcast(first_activations), "model_version", "left")
            .select(*events.columns, "active_version", reason.alias("reason"))
        )

    def _place(self, events: DataFrame) -> DataFrame:
        return with_bucket_index(events, ["event_timestamp"], self._starts, "period")
