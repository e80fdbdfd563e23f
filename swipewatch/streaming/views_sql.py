"""DuckDB reference queries for the final output of the streaming jobs in ``views``."""

from swipewatch.plans.drift_sql import RETRAIN_TRIGGERS
from swipewatch.plans.shared_sql import ACTIVE_MODEL_CTE, risk_level_case, present
from swipewatch.streaming.monitor_sql import (
    ARRIVALS_WITH_TRANSACTION_ID,
    SCORING_AND_DRIFT_CTES,
)

VERSION_COUNTERS = """
    SELECT model_version, count(*) AS processed_events, count(*) FILTER (risk_level = 'HIGH') AS high_risk_events,
           max(event_timestamp) AS last_event_at
    FROM scored_events GROUP BY model_version"""

LATEST_EVENTS = f"""
    SELECT (row_number() OVER (ORDER BY event_timestamp, log_id))::INT AS view_no, log_id, event_timestamp,
           transaction_id,
           {present("fraud_probability")} AS fraud_probability, risk_level
    FROM (FROM scored_events ORDER BY event_timestamp DESC, log_id DESC LIMIT 20)"""

RETRAIN_REQUESTS = f"""
    SELECT request_no, alert_no, alert_id, feature_name, raised_at AS requested_at FROM ({RETRAIN_TRIGGERS})"""

REFRESHED_TOTALS = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {ARRIVALS_WITH_TRANSACTION_ID}, {SCORING_AND_DRIFT_CTES},
    entries AS (
        SELECT *, row_number() OVER (ORDER BY event_timestamp DESC, is_new DESC, log_id DESC) AS age FROM (
            SELECT event_timestamp, false AS is_new, log_id, transaction_id, risk_level FROM scored_events
            UNION ALL
            SELECT received_at, true, id, transaction_id, {risk_level_case("p")} FROM arrivals JOIN scored ON id = request_id)),
    marked AS (SELECT *, age = min(age) OVER (PARTITION BY transaction_id) AS is_latest FROM entries),
    raised AS (SELECT count(direction) + (SELECT count(*) FROM drift_alert_log) FROM steps)
    SELECT count(*) AS processed_events, count(*) FILTER (risk_level = 'HIGH') AS high_risk_events,
           (FROM raised) AS drift_alerts, (FROM raised) // 3 AS retrain_requests, count(*) AS distinct_log_ids,
           (FROM raised) AS distinct_alert_ids, count(DISTINCT transaction_id) AS scored_transactions,
           count(*) FILTER (is_latest AND risk_level = 'HIGH') AS high_risk_transactions,
           coalesce(list(transaction_id ORDER BY age DESC) FILTER (age <= 20), []) AS recent_transaction_ids
    FROM marked"""
