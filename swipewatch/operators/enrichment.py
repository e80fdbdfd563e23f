"""Build the feature table: time, account history, region and amount features for labelled transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    hour,
    lit,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    when,
)

from swipewatch.functions.features import (
    amount_ratio,
    amount_zscore,
    combined_risk,
    is_night,
)
from swipewatch.functions.numeric import (
    fill_missing,
    in_cents,
    is_missing,
    mean_of_cents,
    rounded,
)
from swipewatch.functions.times import history_time
from swipewatch.operators.bounded import SizedLookup
from swipewatch.operators.history import with_account_history
from swipewatch.operators.quantiles import compute_exact_quantiles
from swipewatch.schemas import (
    DERIVED_FEATURES,
    ENRICHED_MARKER_COLUMN,
    LABEL,
    require_columns,
)
from swipewatch.session import run_concurrently, materialize

REQUIRED_COLUMNS = (
    "row_id",
    "account_id",
    "time_s",
    "amount",
    "merchant_category",
    "region",
    LABEL,
)
ENRICHED_COLUMNS = ("transaction_timestamp", *DERIVED_FEATURES)
MIN_AMOUNT_STD = 1.0


@dataclass(frozen=True)
class HistoryStatistics:
    """Global statistics, treating missing amounts and labels as 0. Only the counts are set for an empty table."""

    transactions: int
    filled_amounts: int
    mean_amount: float | None
    std_amount: float | None
    median_amount: float | None
    fraud_rate: float | None

    @classmethod
    def of(cls, history: DataFrame, moments: Row | None = None) -> HistoryStatistics:
        moments = moments or history.agg(*_moment_aggs()).first()
        (median,) = compute_exact_quantiles(
            history, array(fill_missing("amount")), 1, row_count=moments.transactions
        )
        return cls(median_amount=median, **moments.asDict())

    def amount_features(
        self, avg_amount: Column, region_risk: Column
    ) -> dict[str, Column]:
        """Return the features that compare ``amount`` with the history. Null inputs fall back to global statistics."""
        avg_amount = coalesce(avg_amount, lit(self.median_amount))
        return {
            "avg_spend_rolling": avg_amount,
            "region_risk_score": coalesce(region_risk, lit(self.fraud_rate)),
            "amount_zscore": amount_zscore(
                col("amount"), self.mean_amount, self.std_amount
            ),
            "amount_to_avg_ratio": amount_ratio(
                col("amount"), avg_amount, self.mean_amount
            ),
        }


ZERO_STATISTICS = HistoryStatistics(
    0, 0, mean_amount=0.0, std_amount=MIN_AMOUNT_STD, median_amount=0.0, fraud_rate=0.0
)


def enrich(history: DataFrame) -> DataFrame:
    """Add ``ENRICHED_COLUMNS`` and fill missing numeric values in the input columns with 0.

    The wide rows are shuffled once. The output is ordered by account, time and ``row_id`` across partitions,
    so a written table is sorted without a second shuffle.
    """
    require_columns(history.columns, REQUIRED_COLUMNS)
    history = history.drop(*ENRICHED_COLUMNS).fillna(0, ["time_s", "amount"])
    region_lookup, moments = compute_region_risks_and_moments(history)
    statistics, transactions = run_concurrently(
        history.sparkSession,
        lambda: HistoryStatistics.of(history, moments),
        lambda: with_account_history(
            region_lookup.attach(history),
            basis=history,
            row_count=moments and moments.transactions,
        ),
    )
    event_time = history_time("time_s")
    features = {
        "transaction_timestamp": event_time,
        "hour_of_day": hour(event_time),
        "weekend_flag": is_night(hour(event_time)),
        **statistics.amount_features(
            col("earlier_mean_amount"), col("region_risk_score")
        ),
    }
    risk = combined_risk(
        col("amount_to_avg_ratio"), col("txn_velocity_score"), col("region_risk_score")
    )
    return (
        transactions.withColumns(features)
        .withColumn("risk_aggregation_score", risk)
        .select(*history.columns, *ENRICHED_COLUMNS)
        .fillna(0, history.columns)
    )


def enrich_if_raw(history: DataFrame) -> DataFrame:
    """Enrich the history unless it already contains ``ENRICHED_MARKER_COLUMN``."""
    return history if ENRICHED_MARKER_COLUMN in history.columns else enrich(history)


def compute_region_risks_and_moments(
    history: DataFrame,
) -> tuple[SizedLookup, Row | None]:
    """Compute each region's ``region_risk_score`` and the moments for ``HistoryStatistics`` in one scan.

    The moments are ``None`` if the history is empty.
    """
    rollup = history.rollup("region")
    rollup_stats = materialize(
        rollup.agg(
            grouping("region").alias("total"), struct(*_moment_aggs()).alias("moments")
        )
    )
    region_risks = rollup_stats.dropna(subset="region").select(
        "region", col("moments.fraud_rate").alias("region_risk_score")
    )
    global_moments = rollup_stats.filter("total = 1").select("moments.*")
    return run_concurrently(
        history.sparkSession,
        lambda: SizedLookup(region_risks, ["region"]),
        global_moments.first,
    )


def compute_region_fraud_rates(history: DataFrame) -> DataFrame:
    """Compute the transaction count, fraud count and fraud rate per region. The null region uses the overall rate."""
    counts = _count_frauds_by(history, "region")
    overall_rate = counts.select(
        rounded(try_divide(F.sum("frauds"), F.sum("transactions")))
    ).scalar()
    region_rate = when(
        col("region").isNotNull(), rounded(col("frauds") / col("transactions"))
    )
    return counts.withColumns(
        {
            "region_risk_score": coalesce(region_rate, overall_rate),
            "overall_rate": overall_rate,
        }
    )


def with_point_in_time_region_risk(history: DataFrame) -> DataFrame:
    """Add a region risk score computed from prior days only, to prevent label leakage.

    A region with no prior rows falls back to the rate across all prior rows. The windows run over daily aggregates.
    """
    dated_history = history.withColumn(
        "txn_day", to_date(history_time(fill_missing("time_s")))
    )
    daily_counts = _count_frauds_by(dated_history, "region", "txn_day")

    def sum_prior_days(column: str, *partition_by: str) -> Column:
        prior_days_window = (
            Window.partitionBy(*partition_by)
            .orderBy("txn_day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum(column).over(prior_days_window)

    overall_rates = (
        daily_counts.groupBy("txn_day")
        .agg(
            F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds")
        )
        .select(
            "txn_day",
            (sum_prior_days("frauds") / sum_prior_days("transactions")).alias(
                "overall_rate"
            ),
        )
    )
    prior_row_count = when(
        col("region").isNotNull(), sum_prior_days("transactions", "region")
    )
    region_rates = daily_counts.join(overall_rates, "txn_day", "left").select(
        "region",
        "txn_day",
        coalesce(prior_row_count, lit(0)).alias("history_rows"),
        rounded(
            coalesce(
                sum_prior_days("frauds", "region") / prior_row_count, "overall_rate"
            )
        ).alias("region_risk_score"),
    )
    return SizedLookup(region_rates, ["region", "txn_day"]).attach(dated_history)


class HistoryFeatures:
    """Account, region and global statistics from a stored history, used to enrich new transactions."""

    def __init__(self, history: DataFrame):
        account_stats = history.groupBy("account_id").agg(
            count("*").alias("previous_txn_count"),
            mean_of_cents(F.sum(in_cents(fill_missing("amount"))), count("*")).alias(
                "avg_spend_rolling"
            ),
        )
        self._regions, moments = compute_region_risks_and_moments(history)
        self._statistics, self._accounts = run_concurrently(
            history.sparkSession,
            lambda: HistoryStatistics.of(history, moments),
            lambda: SizedLookup(account_stats, ["account_id"]),
        )

    def attach(self, transactions: DataFrame) -> DataFrame:
        """Add the history features to each new transaction, independently of the others."""
        features = self._statistics.amount_features(
            col("avg_spend_rolling"), col("region_risk_score")
        )
        joined_df = self._accounts.attach(self._regions.attach(transactions))
        return joined_df.withColumns(
            {"previous_txn_count": coalesce("previous_txn_count", lit(0)), **features}
        )


def _fraud_count_agg() -> Column:
    return coalesce(F.sum(LABEL), lit(0))


def _count_frauds_by(history: DataFrame, *keys: str) -> DataFrame:
    return history.groupBy(*keys).agg(
        count("*").alias("transactions"), _fraud_count_agg().alias("frauds")
    )


def _moment_aggs() -> list[Column]:
    amount = fill_missing("amount")
    return [
        count("*").alias("transactions"),
        count_if(is_missing("amount")).alias("filled_amounts"),
        mean_of_cents(F.sum(in_cents(amount)), count("*")).alias("mean_amount"),
        when(count("*") > 0, greatest(stddev_pop(amount), lit(MIN_AMOUNT_STD))).alias(
            "std_amount"
        ),
        rounded(try_divide(_fraud_count_agg(), count("*"))).alias("fraud_rate"),
    ]
