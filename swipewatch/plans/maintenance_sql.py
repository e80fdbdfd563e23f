"""DuckDB reference queries for the tables written by the jobs in ``maintenance``, as of the final batch."""

from swipewatch.plans.shared_sql import ENRICHED_CTE, present

ACCOUNT_HISTORY = f"""
    WITH {ENRICHED_CTE}
    SELECT row_id, account_id, previous_txn_count, earlier_mean_amount, merchant_txn_count, time_delta_seconds,
           txn_velocity_score
    FROM enriched"""

ACCOUNT_PROFILES = f"""
    WITH {ENRICHED_CTE}
    SELECT account_id, count(*) AS txn_count, avg(amount) AS mean_amount,
           last(row_id ORDER BY time_s, row_id) AS last_row_id, max(time_s) AS last_time_s,
           count(DISTINCT [merchant_category]) AS merchant_categories
    FROM zeroed GROUP BY account_id"""

LATEST_SCORES = f"""
    SELECT transaction_id, log_id, event_timestamp, model_version, {present("fraud_probability")} AS fraud_probability,
           risk_level, count(*) OVER same AS times_scored, min(event_timestamp) OVER same AS first_scored_at
    FROM scored_events WINDOW same AS (PARTITION BY transaction_id)
    QUALIFY row_number() OVER (same ORDER BY event_timestamp DESC, log_id DESC) = 1"""

STORED_EVENTS = f"""
    SELECT log_id, event_timestamp::DATE AS event_date, event_timestamp,
           coalesce(stored_at, TIMESTAMP '2024-02-01') AS stored_at, transaction_id, model_version,
           {present("fraud_probability")} AS fraud_probability, risk_level, raw_transaction, actual_label
    FROM scored_events"""
