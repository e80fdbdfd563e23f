"""Training data preparation: stratified holdout split, downsampling and weights for class imbalance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from swipewatch.functions.draws import uniform
from swipewatch.operators.quantiles import compute_exact_quantiles
from swipewatch.schemas import LABEL

SEED = 42
HELD_OUT_FRACTION = 0.25
BOOSTED_FRAUD_WEIGHT = 8.0


def mark_held_out(
    df: DataFrame,
    fraction: float = HELD_OUT_FRACTION,
    seed: int = SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Fill null labels with 0 and add ``held_out``, true for ``fraction`` of each class to within one row.

    Each row gets a pseudorandom value derived from its ``row_id``, and the lowest values in each class are held
    out. Only the two cutoffs are computed, so the rows are not shuffled and their order has no effect.
    """
    df = df.fillna(0, LABEL)
    random_value = uniform(seed, col("row_id"))
    is_fraud = col(LABEL) == 1
    values_by_class = array(when(is_fraud, random_value), when(~is_fraud, random_value))
    fraud_cutoff, legit_cutoff = compute_exact_quantiles(
        df, values_by_class, 2, fraction, row_count
    )
    return df.withColumn(
        "held_out",
        random_value
        < when(is_fraud, fraud_cutoff or 0.0).otherwise(legit_cutoff or 0.0),
    )


def compute_class_quotas(sizes: Mapping[int, int], limit: int | None) -> dict[int, int]:
    """Split ``limit`` rows evenly between classes, reallocating unused minority quota to the majority class."""
    if limit is None:
        return dict(sizes)
    if limit < 2:
        raise ValueError("Training needs room for at least one row of each class.")
    quotas: dict[int, int] = {}
    for label in sorted(sizes, key=sizes.get):
        quotas[label] = min(
            sizes[label], (limit - sum(quotas.values())) // (len(sizes) - len(quotas))
        )
    return quotas


def sample_classes(
    df: DataFrame, sizes: Mapping[int, int], quotas: Mapping[int, int]
) -> DataFrame:
    """Downsample each class to its exact quota by keeping the lowest pseudorandom values, without shuffling rows."""
    random_value = uniform(SEED, "training", col("row_id"))
    for label, size in sizes.items():
        if quotas[label] < size:
            in_class = col(LABEL) == label
            midpoint_quantile = (quotas[label] - 0.5) / (size - 1)
            (cutoff,) = compute_exact_quantiles(
                df.filter(in_class), array(random_value), 1, midpoint_quantile, size
            )
            df = df.filter(~in_class | (random_value < cutoff))
    return df


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Compute the row count, proportion and training weights of each class. Null labels count as 0."""
    is_fraud = col(LABEL) == 1
    class_count = col("class_rows")
    total_count = col("all_rows")
    return (
        df.agg(count("*").alias("all_rows"), count_if(is_fraud).alias("frauds"))
        .select(
            "all_rows",
            posexplode(array(total_count - col("frauds"), "frauds")).alias(
                LABEL, "class_rows"
            ),
        )
        .filter(class_count > 0)
        .select(
            LABEL,
            class_count,
            (class_count / total_count).alias("class_share"),
            (total_count / (2 * class_count)).alias("balanced_weight"),
            when(is_fraud, BOOSTED_FRAUD_WEIGHT)
            .otherwise(1.0)
            .alias("boosting_weight"),
        )
    )
