"""DuckDB reference queries for the final output of the streaming jobs in ``monitor`` that do not train a model."""

from swipewatch.plans.shared_sql import (
    ACTIVE_MODEL_CTE,
    DECODED_CTE,
    ENRICHED_CTE,
    detector_steps_cte,
    round_half_even,
    seconds_to_timestamp,
    risk_level_case,
    probabilities_cte,
    safe_divide,
    request_observations,
    velocity_score,
)
from swipewatch.streaming.messages_sql import MESSAGE_CHECKS

# Defines the ``scored`` and ``steps`` CTEs. The enclosing query must define ``arrivals``.
SCORING_AND_DRIFT_CTES = f"""
    {probabilities_cte("scored", "arrivals", "request_id")}, {detector_steps_cte(request_observations(table="arrivals"))}"""
ARRIVALS_WITH_TRANSACTION_ID = (
    "arrivals AS (FROM prediction_requests WHERE transaction_id IS NOT NULL)"
)
_LIVE_ORDER = "ORDER BY received_at NULLS FIRST, message_id, time_s, row_id"

MONITOR_TOTALS = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {ARRIVALS_WITH_TRANSACTION_ID}, {SCORING_AND_DRIFT_CTES},
    raised AS (SELECT count(direction) AS drift_alerts FROM steps)
    SELECT processed_events, high_risk_events, drift_alerts, drift_alerts // 3 AS retrain_requests,
           model_version AS latest_model_version
    FROM (SELECT count(*) AS processed_events, count(*) FILTER (p >= 0.8) AS high_risk_events FROM scored),
         raised, active"""

MONITORED_MESSAGES = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {DECODED_CTE}, {ENRICHED_CTE},
    timeline AS (
        SELECT account_id, merchant_category, amount, {seconds_to_timestamp("time_s")} AS event_time, time_s, row_id FROM zeroed
        UNION ALL BY NAME FROM decoded WHERE {" AND ".join(MESSAGE_CHECKS.values())}),
    followed AS (
        SELECT *, row_number() OVER account - 1 AS previous_txn_count,
               row_number() OVER (PARTITION BY account_id, merchant_category {_LIVE_ORDER}) - 1 AS merchant_txn_count,
               avg(amount::DECIMAL(38, 12)) OVER (account ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual,
               greatest((epoch_us(event_time) - lag(epoch_us(event_time)) OVER account) / 1e6, 0) AS time_delta_seconds
        FROM timeline WINDOW account AS (PARTITION BY account_id {_LIVE_ORDER})),
    regions AS (SELECT region, avg(is_fraud) AS rate FROM zeroed GROUP BY region),
    arrivals AS MATERIALIZED (
        SELECT followed.*, message_id AS request_id, hour_of_day >= 22 OR hour_of_day <= 5 AS weekend_flag,
               coalesce(usual, median_amount, 0) AS avg_spend_rolling,
               {velocity_score("time_delta_seconds")} AS txn_velocity_score,
               {round_half_even("coalesce(rate, fraud_rate, 0)")} AS region_risk_score,
               {round_half_even("(amount - coalesce(mean_amount, 0)) / std_amount")} AS amount_zscore,
               least(greatest({safe_divide("amount", "coalesce(nullif(avg_spend_rolling, 0), mean_amount)")}, 0), 50)
                   AS amount_to_avg_ratio,
               0.45 * amount_to_avg_ratio + 0.035 * txn_velocity_score + 2 * region_risk_score AS risk_aggregation_score
        FROM followed LEFT JOIN regions USING (region), overall WHERE message_id IS NOT NULL
        UNION ALL BY NAME (FROM prediction_requests LIMIT 0)),
    {SCORING_AND_DRIFT_CTES},
    drifted AS (
        SELECT request_id, list(feature_name ORDER BY feature_name) AS names
        FROM steps WHERE direction IS NOT NULL GROUP BY request_id)
    SELECT message_id, account_id, previous_txn_count, merchant_txn_count, avg_spend_rolling, time_delta_seconds,
           txn_velocity_score, region_risk_score, amount_zscore, amount_to_avg_ratio, risk_aggregation_score,
           {round_half_even("p")} AS fraud_probability, {risk_level_case("p")} AS risk_level, coalesce(names, []) AS drifted_features
    FROM arrivals JOIN scored ON id = message_id LEFT JOIN drifted USING (request_id)"""

ACCOUNT_ALERTS = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {detector_steps_cte(request_observations("account_id"))}
    SELECT request_id, feature_name, stream AS account_id, direction, received_at AS raised_at, drift_score, threshold,
           observed_value
    FROM steps WHERE direction IS NOT NULL"""
