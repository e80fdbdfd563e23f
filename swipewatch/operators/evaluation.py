"""Evaluation metrics for fraud scores. Inputs must have non-missing ``probability`` and ``is_fraud`` values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    min_by,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from swipewatch.functions.numeric import is_missing, ratio_or_zero, rounded
from swipewatch.functions.risk import (
    promotion_decision_columns,
    predicts_fraud,
    risk_level,
    selection_score,
)
from swipewatch.operators.bounded import SizedLookup
from swipewatch.operators.ordering import (
    RunningCount,
    RunningSum,
    with_running_aggregates,
)
from swipewatch.schemas import LABEL, QUALITY_METRICS
from swipewatch.session import materialize

INCUMBENT = "incumbent"
BINS_PER_LOGIT = 256


def clean_scores(scores: DataFrame) -> DataFrame:
    """Drop held-out scores with a missing probability or label, and deduplicate rows logged more than once."""
    return scores.filter(~is_missing("probability") & col(LABEL).isNotNull()).distinct()


def compute_ranking_curves(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the precision-recall and ROC curves per group, with a point at every distinct probability."""
    counts = materialize(_count_classes_by(scores, *by, "probability"))
    totals = counts.groupBy(*by).agg(
        F.sum("frauds").alias("all_frauds"), F.sum("others").alias("all_others")
    )
    return (
        SizedLookup(totals, by)
        .attach(_with_cumulative_counts(counts, by))
        .select(
            *by,
            "point_no",
            col("probability").alias("threshold"),
            "true_positives",
            "false_positives",
            _precision().alias("precision"),
            ratio_or_zero("true_positives", "all_frauds").alias("recall"),
            ratio_or_zero("false_positives", "all_others").alias("false_positive_rate"),
        )
    )


def quality(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``scored_rows``, ``frauds`` and the five exact, unrounded quality metrics per group.

    ``roc_auc`` gives ties half weight and is null unless both classes are present. ``pr_auc`` is the average
    precision, the step-wise area that Spark ML's interpolated ``areaUnderPR`` only approximates.
    """
    is_flagged = predicts_fraud("probability")
    true_positives = F.sum(when(is_flagged, col("frauds")).otherwise(0))
    predicted_positives = F.sum(
        when(is_flagged, col("frauds") + col("others")).otherwise(0)
    )
    return (
        _with_cumulative_counts(
            materialize(_count_classes_by(scores, *by, "probability")), by
        )
        .groupBy(*by)
        .agg(
            *_sizes(),
            ratio_or_zero(true_positives, predicted_positives).alias("precision"),
            ratio_or_zero(true_positives, F.sum("frauds")).alias("recall"),
            ratio_or_zero(
                2 * true_positives, predicted_positives + F.sum("frauds")
            ).alias("f1"),
            *_auc_aggs(),
        )
    )


def compute_rounded_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the result of ``quality`` with the metrics rounded to four decimals."""
    # Round to twelve decimals first so that floating-point summation error cannot break an exact tie.
    return quality(scores, by).withColumns(
        {name: rounded(rounded(name, 12)) for name in QUALITY_METRICS}
    )


def with_selection_score(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "selection_score", selection_score(col("pr_auc"), col("f1"), col("recall"))
    )


def select_candidate(scores: DataFrame) -> DataFrame:
    """Return each candidate's rounded metrics, with ``selected`` marking the best non-incumbent candidate."""
    metrics = materialize(
        with_selection_score(compute_rounded_metrics(scores, ["candidate"]))
    )
    challengers = metrics.filter(col("candidate") != INCUMBENT)
    best_challenger = challengers.select(
        min_by("candidate", struct(-col("selection_score"), "candidate"))
    ).scalar()
    return metrics.withColumn("selected", col("candidate").eqNullSafe(best_challenger))


def approximate_auc(
    scores: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ``roc_auc`` and ``pr_auc`` from a score histogram, guaranteed to be within the given tolerances.

    Bins have equal width in log odds, giving at most 200,000 per group. The best-case and worst-case row
    orderings within each bin bound the error. Groups whose scores are too tightly clustered to meet the
    tolerances fall back to exact computation.
    """
    probability = col("probability")
    positives = col("frauds")
    negatives = col("others")
    log_odds = coalesce(
        log(probability) - log1p(-probability), (probability - 0.5) * 2_000
    )
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bins = (
        scores.groupBy(*by, floor(log_odds * BINS_PER_LOGIT).alias("bin"))
        .agg(*_classes(), (F.min(probability) < F.max(probability)).alias("mixed"))
        .withColumns(
            {
                "true_positives": F.sum(positives).over(cumulative_window),
                "false_positives": F.sum(negatives).over(cumulative_window),
            }
        )
    )
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    unranked_positives = when(col("mixed"), positives).otherwise(0).cast("double")
    max_precision = ratio_or_zero(
        true_positives, true_positives + false_positives - negatives
    )
    min_precision = (true_positives - positives + 1) / (
        true_positives - positives + 1 + false_positives
    )
    within_tolerance = (
        ratio_or_zero(F.sum(unranked_positives * negatives / 2), _pair_count())
        <= roc_tolerance
    ) & (
        ratio_or_zero(
            F.sum(unranked_positives * (max_precision - min_precision)),
            F.sum(positives),
        )
        <= pr_tolerance
    )
    estimates = materialize(
        bins.groupBy(*by).agg(
            *_sizes(), *_auc_aggs(), within_tolerance.alias("certain")
        )
    )
    valid_estimates = estimates.filter("certain").drop("certain")
    fallback_groups = estimates.filter(~col("certain"))
    if fallback_groups.isEmpty():
        return valid_estimates
    fallback_scores = (
        SizedLookup(fallback_groups.select(*by, "certain"), by)
        .attach(scores)
        .filter(~col("certain"))
    )
    return valid_estimates.unionByName(
        quality(fallback_scores, by).select(*valid_estimates.columns)
    )


def compute_confusion_matrix(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, precision and recall per group at the fraud threshold."""
    is_flagged = predicts_fraud("probability")
    is_fraud = col(LABEL) == 1
    counts = scores.groupBy(*by).agg(
        count_if(is_flagged & is_fraud).alias("true_positives"),
        count_if(is_flagged & ~is_fraud).alias("false_positives"),
        count_if(~is_flagged & is_fraud).alias("false_negatives"),
        count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
    )
    return counts.withColumns({"precision": _precision(), "recall": _recall()})


def compute_confusion_by_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and F1 per group at each threshold from 1% to 99%; ``best`` marks the highest F1.

    Each row is counted once, at the highest threshold it meets, and the 100 counts are then summed cumulatively.
    """
    # 0.29 * 100 is just below 29 in floating point, so the nearest percent is tested by division instead.
    nearest_percent = rint(col("probability") * 100)
    threshold_bucket = least(
        nearest_percent - (nearest_percent / 100 > col("probability")).cast("int"),
        lit(99),
    ).cast("int")
    counts = _count_classes_by(scores, *by, threshold_bucket.alias("percent"))
    threshold_grid = (
        counts.groupBy(*by)
        .agg(
            map_from_entries(
                collect_list(struct("percent", struct("frauds", "others")))
            ).alias("counts")
        )
        .withColumn("threshold_percent", explode(sequence(lit(0), lit(99))))
        .withColumn("counts", try_element_at("counts", "threshold_percent"))
    )
    threshold_window = Window.partitionBy(*by).orderBy("threshold_percent")

    def sum_counts(field: str, start: int, end: int) -> Column:
        return coalesce(
            F.sum(f"counts.{field}").over(threshold_window.rowsBetween(start, end)),
            lit(0),
        )

    confusion_counts = threshold_grid.select(
        *by,
        "threshold_percent",
        sum_counts("frauds", 0, Window.unboundedFollowing).alias("true_positives"),
        sum_counts("others", 0, Window.unboundedFollowing).alias("false_positives"),
        sum_counts("frauds", Window.unboundedPreceding, -1).alias("false_negatives"),
        sum_counts("others", Window.unboundedPreceding, -1).alias("true_negatives"),
    ).filter(col("threshold_percent") > 0)
    f1_numerator = 2 * col("true_positives")
    f1 = ratio_or_zero(
        f1_numerator, f1_numerator + col("false_positives") + col("false_negatives")
    )
    f1_rank = row_number().over(
        Window.partitionBy(*by).orderBy(desc("f1"), "threshold_percent")
    )
    return confusion_counts.withColumns(
        {"precision": _precision(), "recall": _recall(), "f1": f1}
    ).withColumn("best", f1_rank == 1)


def summarize_risk_levels(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize each risk level's transaction count and share of its group's frauds."""
    level_stats = scores.groupBy(
        *by, risk_level("probability").alias("risk_level")
    ).agg(
        count("*").alias("transactions"),
        count_if(col(LABEL) == 1).alias("frauds"),
        (count_if(col(LABEL) == 1) / count("*")).alias("fraud_rate"),
        avg("probability").alias("mean_probability"),
    )
    return level_stats.withColumn(
        "share_of_frauds",
        ratio_or_zero("frauds", F.sum("frauds").over(Window.partitionBy(*by))),
    )


def gate_challengers(scores: DataFrame) -> DataFrame:
    """Compare each challenger's average precision with the incumbent's on the transactions that both scored."""
    scores = materialize(scores)
    is_incumbent = col("candidate") == INCUMBENT
    incumbent_scores = scores.filter(is_incumbent).drop("candidate")
    challenger_scores = scores.filter(~is_incumbent)
    comparable_scores = (
        challenger_scores
        if incumbent_scores.isEmpty()
        else challenger_scores.join(incumbent_scores, "transaction_id", "left_semi")
    )
    shared_transactions = comparable_scores.select(
        "candidate", "transaction_id"
    ).distinct()
    shared_counts = shared_transactions.groupBy("candidate").agg(
        count("*").alias("compared_transactions")
    )
    challenger_counts = (
        challenger_scores.select("candidate")
        .distinct()
        .join(shared_counts, "candidate", "left")
    )
    paired_scores = (
        comparable_scores.withColumn("defending", lit(False))
        .unionByName(
            incumbent_scores.join(shared_transactions, "transaction_id").withColumn(
                "defending", lit(True)
            )
        )
        .withColumnRenamed("candidate", "contest")
    )
    metrics = (
        compute_rounded_metrics(paired_scores, ["contest", "defending"])
        .groupBy(col("contest").alias("candidate"))
        .agg(
            F.max(when(~col("defending"), col("pr_auc"))).alias("challenger_metric"),
            F.max(when(col("defending"), col("pr_auc"))).alias("incumbent_metric"),
        )
    )
    return (
        challenger_counts.join(metrics, "candidate", "left")
        .fillna(0)
        .withColumns(promotion_decision_columns())
    )


def _classes() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("frauds"),
        count_if(col(LABEL) != 1).alias("others"),
    ]


def _count_classes_by(scores: DataFrame, *keys: Column | str) -> DataFrame:
    return scores.groupBy(*keys).agg(*_classes())


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each distinct probability's descending rank and the cumulative class counts at or above it."""
    aggregates = {
        "point_no": RunningCount(),
        "true_positives": RunningSum("frauds"),
        "false_positives": RunningSum("others"),
    }
    preceding_counts = with_running_aggregates(
        counts.withColumn("_descending", -col("probability")),
        aggregates,
        ["_descending"],
        by,
    )
    return preceding_counts.withColumns(
        {
            "point_no": col("point_no") + 1,
            "true_positives": col("true_positives") + col("frauds"),
            "false_positives": col("false_positives") + col("others"),
        }
    )


def _precision() -> Column:
    return ratio_or_zero(
        "true_positives", col("true_positives") + col("false_positives")
    )


def _recall() -> Column:
    return ratio_or_zero(
        "true_positives", col("true_positives") + col("false_negatives")
    )


def _pair_count() -> Column:
    """Return the number of (fraud, non-fraud) pairs, as a double because it can overflow a 64-bit integer."""
    return F.sum("frauds").cast("double") * F.sum("others")


def _sizes() -> list[Column]:
    return [
        F.sum(col("frauds") + col("others")).alias("scored_rows"),
        F.sum("frauds").alias("frauds"),
    ]


def _auc_aggs() -> list[Column]:
    concordant_pairs = col("others") * (col("true_positives") - col("frauds") / 2)
    return [
        try_divide(F.sum(concordant_pairs), _pair_count()).alias("roc_auc"),
        ratio_or_zero(F.sum(col("frauds") * _precision()), F.sum("frauds")).alias(
            "pr_auc"
        ),
    ]
