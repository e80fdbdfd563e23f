"""DuckDB reference queries for the jobs in ``features``."""

from swipewatch.plans.shared_sql import (
    ENRICHED_CTE,
    zero_if_missing,
    round_half_even,
    seconds_to_timestamp,
    present,
    sliding_windows,
)
from swipewatch.schemas import CATEGORIES, DERIVED_FEATURES, IDENTIFIERS, SIGNALS

ENRICHED_TRANSACTIONS = f"""
    WITH {ENRICHED_CTE}
    SELECT row_id, account_id, transaction_timestamp, amount, {", ".join(DERIVED_FEATURES)}, is_fraud FROM enriched"""

AMOUNT_STATISTICS = f"""
    SELECT count(*) AS transactions, count(*) FILTER ({present("amount")} IS NULL) AS filled_amounts,
           avg(x) AS mean_amount, CASE WHEN count(*) > 0 THEN greatest(stddev_pop(x), 1) END AS std_amount,
           median(x) AS median_amount
    FROM (SELECT amount, {zero_if_missing("amount")} AS x FROM card_transactions)"""

REGION_FRAUD_RATES = f"""
    SELECT region, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS frauds,
           {round_half_even("if(region IS NULL, any_value(rate), frauds / transactions)")} AS region_risk_score,
           {round_half_even("any_value(rate)")} AS overall_rate
    FROM (SELECT *, avg(coalesce(is_fraud, 0)) OVER () AS rate FROM card_transactions) GROUP BY region"""

POINT_IN_TIME_REGION_RISK = f"""
    WITH dated AS (
        SELECT row_id, region, {seconds_to_timestamp(zero_if_missing("time_s"))}::DATE AS txn_day, coalesce(is_fraud, 0) AS y
        FROM card_transactions),
    rated AS (
        SELECT row_id, txn_day, count(region) OVER own AS history_rows,
               coalesce(avg(y) FILTER (region IS NOT NULL) OVER own, avg(y) OVER everyone) AS rate
        FROM dated
        WINDOW own AS (PARTITION BY region ORDER BY txn_day
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
               everyone AS (ORDER BY txn_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT row_id, txn_day, history_rows, {round_half_even("rate")} AS region_risk_score FROM rated"""

REGION_ACTIVITY = """
    SELECT r_name AS region, count(*) AS transactions, count(DISTINCT user_id) AS accounts,
           avg(value) FILTER (isfinite(value)) AS mean_amount
    FROM events
    LEFT JOIN customer ON user_id = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    GROUP BY r_name"""

_WINDOWS_CTE = f"""
    timed AS (
        SELECT *, {seconds_to_timestamp(zero_if_missing("time_s"))} AS event_time,
               count(*) OVER (PARTITION BY account_id) AS account_txn_count
        FROM card_transactions WHERE {present("time_s")} IS NOT NULL),
    windows AS (
        SELECT account_id, window_start, window_end, count(*) AS window_txn_count,
               avg({present("amount")}) AS window_avg_amount, count(*) FILTER (is_fraud = 1) AS window_frauds,
               account_txn_count
        FROM {sliding_windows("timed")} GROUP BY ALL)"""

ACCOUNT_WINDOWS = f"WITH {_WINDOWS_CTE} SELECT * EXCLUDE (window_frauds, account_txn_count) FROM windows"

PEAK_WINDOWS = f"""
    WITH {_WINDOWS_CTE}
    SELECT * EXCLUDE (window_end) FROM windows
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY window_txn_count DESC, window_start) = 1"""

_TRANSACTIONS_WITH_SECONDS = (
    f"(SELECT *, {zero_if_missing('time_s')} AS seconds FROM card_transactions)"
)

TRANSACTION_POSITIONS = f"""
    SELECT row_id, account_id, row_number() OVER (ORDER BY seconds, row_id) AS event_no,
           row_number() OVER (PARTITION BY account_id ORDER BY seconds, row_id) AS account_event_no,
           row_number() OVER (ORDER BY account_id, seconds, row_id) AS export_no
    FROM {_TRANSACTIONS_WITH_SECONDS}"""

FIRST_TRANSACTIONS = f"""
    SELECT row_number() OVER (ORDER BY seconds, row_id) AS event_no, row_id, transaction_id, account_id,
           {seconds_to_timestamp("seconds")} AS transaction_timestamp, {zero_if_missing("amount")} AS amount
    FROM {_TRANSACTIONS_WITH_SECONDS} QUALIFY event_no <= 120"""

_COLUMN_KINDS = {
    "row_id": "excluded",
    **dict.fromkeys(IDENTIFIERS, "categorical"),
    **dict.fromkeys(("time_s", "amount"), "numeric"),
    **dict.fromkeys(CATEGORIES, "categorical"),
    **dict.fromkeys(("account_age_days", *SIGNALS), "numeric"),
    "is_fraud": "excluded",
}
COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{kind}' AS feature_kind,
           count(*) - count(x) AS missing_count, count(DISTINCT x) AS distinct_count
    FROM (SELECT {present(name) if kind == "numeric" else name} AS x FROM card_transactions)"""
    for position, (name, kind) in enumerate(_COLUMN_KINDS.items(), 1)
)
