"""DuckDB reference queries for the final output of the streaming jobs in ``messages``."""

from swipewatch.plans.shared_sql import (
    DECODED_CTE,
    ENRICHED_CTE,
    failed_fields,
    round_half_even,
    safe_divide,
    velocity_score,
)
from swipewatch.schemas import CATEGORIES, IDENTIFIERS

MESSAGE_CHECKS = {
    **{name: f"{name} IS NOT NULL" for name in IDENTIFIERS + CATEGORIES},
    "timestamp": "event_time IS NOT NULL",
    "Amount": "amount >= 0",
    "account_age_days": "account_age_days >= 0",
    "hour_of_day": "hour_of_day BETWEEN 0 AND 23",
}

MESSAGE_VALIDATION_RESULTS = f"""
    WITH {DECODED_CTE}
    SELECT message_id, len(failures) = 0 AS valid, failures AS failed_fields
    FROM (SELECT message_id, {failed_fields(MESSAGE_CHECKS)} AS failures FROM decoded)"""

LIVE_ACCOUNT_FEATURES = f"""
    WITH {DECODED_CTE}
    SELECT *, {velocity_score("time_delta_seconds")} AS txn_velocity_score FROM (
        SELECT message_id, account_id, row_number() OVER account - 1 AS previous_txn_count,
               avg(coalesce(amount, 0)) OVER (account ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS avg_spend_rolling,
               row_number() OVER (PARTITION BY account_id, merchant_category ORDER BY received_at, message_id) - 1
                   AS merchant_txn_count,
               greatest((epoch_us(event_time) - lag(epoch_us(event_time)) OVER account) / 1e6, 0) AS time_delta_seconds
        FROM activity WINDOW account AS (PARTITION BY account_id ORDER BY received_at, message_id))"""

FEATURES_FROM_HISTORY = f"""
    WITH {DECODED_CTE}, {ENRICHED_CTE},
    accounts AS (
        SELECT account_id, count(*) AS n, avg(amount::DECIMAL(38, 12)) AS usual FROM zeroed GROUP BY account_id),
    regions AS (SELECT region, avg(is_fraud) AS rate FROM zeroed GROUP BY region)
    SELECT message_id, account_id, coalesce(n, 0) AS previous_txn_count,
           coalesce(usual, median_amount) AS avg_spend_rolling,
           least(greatest({safe_divide("amount", "coalesce(nullif(avg_spend_rolling, 0), mean_amount)")}, 0), 50)
               AS amount_to_avg_ratio,
           {round_half_even("coalesce(rate, fraud_rate)")} AS region_risk_score,
           {round_half_even("(amount - mean_amount) / std_amount")} AS amount_zscore
    FROM decoded LEFT JOIN accounts USING (account_id) LEFT JOIN regions USING (region), overall
    WHERE account_id IS NOT NULL AND amount IS NOT NULL"""
