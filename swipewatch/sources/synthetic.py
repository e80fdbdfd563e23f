"""Synthetic labelled transaction history, for running the jobs where real data is not permitted."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    sequence,
    transform,
    when,
)

from swipewatch.functions.draws import normal, uniform
from swipewatch.operators.ordering import RunningCount, with_running_aggregates
from swipewatch.operators.slicing import choose_slice_count
from swipewatch.schemas import LABEL, SIGNALS
from swipewatch.session import prepare_session

SECONDS_PER_DAY = 86_400
MIN_AMOUNT = 1.0
# Normal distribution parameters as (mean, standard deviation), and the signals that are shifted for fraud rows.
FRAUD_AMOUNT_MEAN_STD = (380.0, 110.0)
GENUINE_AMOUNT_MEAN_STD = (92.0, 45.0)
FRAUD_SHIFT_MEAN_STD = (1.8, 0.35)
SHIFTED_SIGNALS = (4, 10, 12, 14, 17)


def generate_synthetic_rows(
    spark: SparkSession, num_rows: int, fraud_rate: float = 0.15, seed: int = 42
) -> DataFrame:
    """Generate a day of anonymous transactions in time order, with exactly ``floor(num_rows * fraud_rate)`` frauds.

    The lowest IDs are labelled as fraud, and sorting by random timestamps distributes them over the day. Signals
    are generated after the sort, so only IDs and timestamps are shuffled.
    """
    if num_rows < 0 or not 0 <= fraud_rate <= 1:
        raise ValueError(
            "The row count must not be negative, and the fraud share must lie within 0..1."
        )
    prepare_session(spark)
    row_id = col("id")
    is_fraud = row_id < math.floor(num_rows * Fraction(str(fraud_rate)))

    def sample(mean_std: tuple[float, float], *keys: Column | str) -> Column:
        return mean_std[0] + mean_std[1] * normal(seed, row_id, *keys)

    def generate_signal(index: Column) -> Column:
        shift = when(
            is_fraud & index.isin(*SHIFTED_SIGNALS),
            sample(FRAUD_SHIFT_MEAN_STD, "shift", index),
        )
        return normal(seed, row_id, index) + coalesce(shift, lit(0.0))

    ids_df = spark.range(0, num_rows, numPartitions=choose_slice_count(spark, num_rows))
    ordered_df = with_running_aggregates(
        ids_df.withColumn("moment", uniform(seed, row_id, "time")),
        {"row_no": RunningCount()},
        ["moment", "id"],
    )
    amount = when(is_fraud, sample(FRAUD_AMOUNT_MEAN_STD, "amount")).otherwise(
        sample(GENUINE_AMOUNT_MEAN_STD, "amount")
    )
    return ordered_df.select(
        "row_no",
        floor(col("moment") * SECONDS_PER_DAY).cast("double").alias("time_s"),
        greatest(amount, lit(MIN_AMOUNT)).alias("amount"),
        transform(sequence(lit(1), lit(len(SIGNALS))), generate_signal).alias(
            "signals"
        ),
        is_fraud.cast("int").alias(LABEL),
    )
