"""Feature engineering and statistics jobs for the labelled transaction history."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, try_divide

from swipewatch.functions.numeric import fill_missing, null_if_not_finite, is_missing
from swipewatch.functions.times import history_time
from swipewatch.operators import enrichment, profiling, windows
from swipewatch.operators.history import ACCOUNT
from swipewatch.operators.ordering import (
    RunningCount,
    get_first_rows,
    with_row_number,
    with_running_aggregates,
)
from swipewatch.schemas import (
    CATEGORIES,
    DERIVED_FEATURES,
    HISTORY_ORDER,
    IDENTIFIERS,
    LABEL,
    STORED_NUMERIC_COLUMNS,
)
from swipewatch.session import spread
from swipewatch.sources.tables import from_records, read_table
from swipewatch.workspace import Workspace

_HISTORY_TABLE = "card_transactions"


def enrich_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add time, account history, velocity, region and risk features to every historical transaction.

    The enriched table keeps all input columns, is sorted by account and time, and is overwritten on each run.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    enriched = workspace.enriched.replace(enrichment.enrich(workspace.history()))
    return enriched.select(
        "row_id",
        "account_id",
        "transaction_timestamp",
        "amount",
        *DERIVED_FEATURES,
        LABEL,
    )


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact global amount statistics used for feature defaults and scaling."""
    statistics = enrichment.HistoryStatistics.of(
        read_table(spark, data_dir, _HISTORY_TABLE)
    )
    schema = "transactions bigint, filled_amounts bigint, mean_amount double, std_amount double, median_amount double"
    return from_records(spark, [asdict(statistics)], schema)


def region_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per region, used as the lookup table for the region risk feature."""
    return enrichment.compute_region_fraud_rates(
        read_table(spark, data_dir, _HISTORY_TABLE)
    )


def region_risk_from_earlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's point-in-time region risk from prior days only, to avoid label leakage in training."""
    with_risk = enrichment.with_point_in_time_region_risk(
        read_table(spark, data_dir, _HISTORY_TABLE)
    )
    return with_risk.select("row_id", "txn_day", "history_rows", "region_risk_score")


def account_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``events`` by region, for feeds whose region is only available in the account master data.

    Events are pre-aggregated to one row per account, so high-volume accounts do not skew the joins.
    """
    events, customers, nations, regions = (
        read_table(spark, data_dir, name)
        for name in ("events", "customer", "nation", "region")
    )
    amount = null_if_not_finite(col("value"))
    account_totals = events.groupBy("user_id").agg(
        count("*").alias("transactions"),
        F.sum(amount).alias("total"),
        count(amount).alias("amounts"),
    )
    region_lookup = nations.join(
        regions, col("n_regionkey") == col("r_regionkey")
    ).select(col("n_nationkey").alias("c_nationkey"), col("r_name").alias("region"))
    sum_aggs = [
        F.sum(name).alias(name) for name in ("transactions", "total", "amounts")
    ]
    return (
        account_totals.join(customers, col("user_id") == col("c_custkey"), "left")
        .groupBy("c_nationkey")
        .agg(*sum_aggs, count("user_id").alias("accounts"))
        .join(region_lookup, "c_nationkey", "left")
        .groupBy("region")
        .agg(*sum_aggs, F.sum("accounts").alias("accounts"))
        .select(
            "region",
            "transactions",
            "accounts",
            try_divide("total", "amounts").alias("mean_amount"),
        )
    )


def account_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stream's ten-minute sliding window account features over the full history."""
    return windows.aggregate_account_windows(
        _read_history_with_event_time(spark, data_dir)
    )


def account_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's ten-minute window with the most transactions, to detect bursts such as card testing."""
    return windows.find_peak_windows(_read_history_with_event_time(spark, data_dir))


def number_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction a row number in global time order, within its account, and in the account-sorted export."""
    df = read_table(spark, data_dir, _HISTORY_TABLE).select(
        "row_id", "account_id", fill_missing("time_s").alias("time_s")
    )
    running_counts = {
        "account_event_no": RunningCount(),
        "export_no": RunningCount(per=()),
    }
    numbered = with_running_aggregates(
        with_row_number(df, HISTORY_ORDER, "event_no"),
        running_counts,
        HISTORY_ORDER,
        ACCOUNT,
        basis=df,
    )
    return numbered.select(
        "row_id",
        "account_id",
        "event_no",
        *[(col(name) + 1).alias(name) for name in running_counts],
    )


def first_transactions(
    spark: SparkSession, data_dir: str, limit: int = 120
) -> DataFrame:
    """Return the earliest transactions in the history, for use as the first batch of a replay."""
    history = (
        read_table(spark, data_dir, _HISTORY_TABLE)
        .select("row_id", *IDENTIFIERS, "time_s", "amount")
        .fillna(0)
    )
    return get_first_rows(history, HISTORY_ORDER, limit, "event_no").select(
        col("event_no").cast("bigint"),
        "row_id",
        *IDENTIFIERS,
        history_time("time_s").alias("transaction_timestamp"),
        "amount",
    )


def profile_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each history column as numeric, categorical or excluded, and count its missing and distinct values."""
    return profiling.profile_columns(spread(Workspace(spark, data_dir).history()))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric feature in one scan, for cheap imputation on a very large history."""
    history = read_table(spark, data_dir, _HISTORY_TABLE).select(
        *STORED_NUMERIC_COLUMNS
    )
    return profiling.approximate_quartiles(spread(history), STORED_NUMERIC_COLUMNS)


def approx_category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and overall cardinality of each categorical column, to decide which can be encoded."""
    day = to_date(history_time(fill_missing("time_s")))
    return profiling.approximate_cardinalities(
        read_table(spark, data_dir, _HISTORY_TABLE), IDENTIFIERS + CATEGORIES, day
    )


def _read_history_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, _HISTORY_TABLE).filter(~is_missing("time_s"))
    return history.withColumn("event_time", history_time("time_s"))
