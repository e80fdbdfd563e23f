"""DuckDB reference queries for the jobs in ``monitoring``."""

from swipewatch.plans.shared_sql import (
    ACTIVE_MODEL_CTE,
    DECODED_CTE,
    DETAILED_EVENTS_CTE,
    present,
    sliding_windows,
)

LIVE_SNAPSHOT = f"""
    WITH {ACTIVE_MODEL_CTE}
    SELECT processed_events, high_risk_events, (SELECT count(*) FROM drift_alert_log) AS drift_alerts,
           coalesce(model_version, 'untrained') AS latest_model_version, {present("precision_score")} AS "precision",
           {present("recall_score")} AS recall, {present("f1_score")} AS f1, {present("roc_auc")} AS roc_auc,
           {present("pr_auc")} AS pr_auc,
           (SELECT max(logged_at) FROM training_runs WHERE started_by = 'retrain') AS last_retrained_at,
           (SELECT coalesce(list(log_id ORDER BY event_timestamp, log_id)[-20:], []) FROM scored_events)
               AS recent_log_ids,
           (SELECT coalesce(list(alert_id ORDER BY raised_at, alert_id)[-20:], []) FROM drift_alert_log)
               AS recent_alert_ids
    FROM (SELECT count(*) AS processed_events, count(*) FILTER (risk_level = 'HIGH') AS high_risk_events
          FROM scored_events)
    LEFT JOIN active ON true"""

EVENT_CARDS = f"""
    WITH {DETAILED_EVENTS_CTE}
    SELECT (row_number() OVER (ORDER BY event_timestamp DESC, log_id DESC))::INT AS feed_no, log_id, transaction_id,
           {present("fraud_probability")} AS fraud_probability,
           coalesce(nullif(lower(risk_level), ''), 'low') AS level_class,
           amount, merchant_category, region
    FROM detailed QUALIFY feed_no <= 50"""

ALERT_CARDS = f"""
    SELECT (row_number() OVER (ORDER BY raised_at DESC, alert_id DESC))::INT AS feed_no, alert_id, raised_at,
           feature_name,
           direction || ' drift' AS headline, message, {present("drift_score")} AS drift_score,
           {present("threshold")} AS threshold
    FROM drift_alert_log QUALIFY feed_no <= 50"""

EVENT_LOG_TAIL = """
    SELECT *, (row_number() OVER (ORDER BY event_timestamp, log_id))::INT AS tail_no
    FROM (FROM scored_events ORDER BY event_timestamp DESC, log_id DESC LIMIT 50)"""

ALERT_LOG_TAIL = """
    SELECT *, (row_number() OVER (ORDER BY raised_at, alert_id))::INT AS tail_no
    FROM (FROM drift_alert_log ORDER BY raised_at DESC, alert_id DESC LIMIT 50)"""

HOURLY_COUNTERS = """
    WITH logged AS (
        SELECT event_timestamp AS logged_at, 'event' AS kind, risk_level FROM scored_events
        UNION ALL SELECT raised_at, 'alert', NULL FROM drift_alert_log),
    hours AS (
        SELECT date_trunc('hour', logged_at) AS hour_start, count(*) FILTER (kind = 'event') AS processed_events,
               count(*) FILTER (risk_level = 'HIGH') AS high_risk_events,
               count(*) FILTER (kind = 'alert') AS drift_alerts
        FROM logged GROUP BY hour_start)
    SELECT *, (sum(processed_events) OVER so_far)::BIGINT AS processed_total,
           (sum(high_risk_events) OVER so_far)::BIGINT AS high_risk_total,
           (sum(drift_alerts) OVER so_far)::BIGINT AS drift_alerts_total
    FROM hours WINDOW so_far AS (ORDER BY hour_start)"""

DAILY_ALERTS = f"""
    SELECT *, (sum(alerts) OVER (PARTITION BY feature_name, direction ORDER BY alert_day))::BIGINT AS alerts_so_far
    FROM (SELECT raised_at::DATE AS alert_day, feature_name, direction, count(*) AS alerts,
                 max({present("drift_score")}) AS max_drift_score,
                 last(alert_id ORDER BY raised_at, alert_id) AS last_alert_id
          FROM drift_alert_log GROUP BY ALL)"""

REVIEW_QUEUE = f"""
    WITH {DETAILED_EVENTS_CTE},
    latest AS (
        SELECT *, event_timestamp::DATE AS event_day FROM detailed
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp DESC, log_id DESC) = 1)
    SELECT event_day,
           (row_number() OVER (PARTITION BY event_day ORDER BY fraud_probability DESC, event_timestamp, log_id))::INT
               AS queue_no,
           log_id, transaction_id, fraud_probability, amount
    FROM latest WHERE risk_level = 'HIGH' AND {present("fraud_probability")} BETWEEN 0 AND 1 QUALIFY queue_no <= 10"""

LATE_MESSAGES = f"""
    WITH {DECODED_CTE},
    late AS (
        SELECT *, max(event_time) OVER (
                   ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
        FROM activity QUALIFY event_time < high_mark - INTERVAL 2 MINUTE)
    SELECT message_id, account_id, event_time, (epoch_us(high_mark) - epoch_us(event_time)) / 1e6 AS lateness_seconds,
           (count(*) FILTER (window_end <= high_mark - INTERVAL 2 MINUTE))::INT AS closed_windows
    FROM {sliding_windows("late")} GROUP BY 1, 2, 3, 4"""
