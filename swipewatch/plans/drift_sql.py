"""DuckDB reference queries for the jobs in ``drift``."""

from swipewatch.plans.shared_sql import (
    ACTIVE_MODEL_CTE,
    ENRICHED_CTE,
    detector_steps_cte,
    round_half_even,
    unpivot,
    present,
    request_observations,
    with_null_row,
)
from swipewatch.schemas import TRACKED_FEATURES

DRIFT_BASELINES = f"""
    WITH {ENRICHED_CTE}
    SELECT feature_name, {round_half_even("avg(x)", 6)} AS mean_value,
           {round_half_even("greatest(stddev_pop(x), 1e-6)", 6)} AS std_value
    FROM ({unpivot(with_null_row("enriched"), TRACKED_FEATURES, "row_id")}) GROUP BY feature_name"""

DRIFT_ALERTS = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {detector_steps_cte(request_observations())}
    SELECT request_id, feature_name, direction, received_at AS raised_at, drift_score, threshold, observed_value,
           'CUSUM drift detected for ' || feature_name || ' with ' || direction || ' movement.' AS message
    FROM steps WHERE direction IS NOT NULL"""

ACCOUNT_DRIFT_ALERTS = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {detector_steps_cte(request_observations("account_id"))}
    SELECT request_id, feature_name, stream AS account_id, direction, drift_score, threshold, observed_value,
           if(direction = 'positive', high, low) AS cusum_value
    FROM steps WHERE direction IS NOT NULL"""

ACCOUNT_DRIFT_STATES = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {detector_steps_cte(request_observations("account_id"))}
    SELECT stream AS account_id, feature_name, count(*) AS observations,
           count(*) FILTER (direction = 'positive') AS positive_alerts,
           count(*) FILTER (direction = 'negative') AS negative_alerts,
           arg_max(positive_sum, n) AS positive_sum, arg_max(negative_sum, n) AS negative_sum
    FROM steps GROUP BY stream, feature_name"""

_HOURLY_MEANS = f"""
    SELECT stream, feature_name, date_trunc('hour', received_at) AS received_at, 0 AS request_id,
           avg(x) AS x, count(x) AS observations
    FROM ({request_observations()}) GROUP BY 1, 2, 3"""

HOURLY_DRIFT = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {detector_steps_cte(_HOURLY_MEANS)}
    SELECT feature_name, received_at AS hour_start, observations, x AS hourly_mean, direction, positive_sum,
           negative_sum
    FROM steps"""

_SWEEP_GRID = ", ".join(
    f"({threshold}, {slack})"
    for threshold in (3.0, 5.0, 8.0)
    for slack in (0.2, 0.5, 1.0)
)

SETTING_SWEEP = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {detector_steps_cte(request_observations(), _SWEEP_GRID)}
    SELECT feature_name, h AS threshold_multiplier, k AS slack_multiplier,
           count(*) FILTER (direction = 'positive') AS positive_alerts,
           count(*) FILTER (direction = 'negative') AS negative_alerts,
           arg_min(request_id, n) FILTER (direction IS NOT NULL) AS first_alert_request_id
    FROM watched LEFT JOIN steps USING (feature_name, h, k) GROUP BY feature_name, h, k"""

SHIFTED_REQUESTS_CTE = f"""
    numbered AS (SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS event_no FROM prediction_requests),
    inflated AS (
        SELECT * REPLACE (
            {present("amount")} * if(event_no >= 70, 3.5, 1) AS amount,
            {present("amount_to_avg_ratio")} * if(event_no >= 70, 2, 1) AS amount_to_avg_ratio,
            {present("txn_velocity_score")} * if(event_no >= 70, 1.75, 1) AS txn_velocity_score,
            {present("risk_aggregation_score")} * if(event_no >= 70, 2.4, 1) AS risk_aggregation_score)
        FROM numbered)"""

_BOTH_STREAMS = f"""{request_observations("'plain'")} UNION ALL {request_observations("'shifted'", "inflated")}"""

SHIFT_RESPONSE = f"""
    WITH RECURSIVE {ACTIVE_MODEL_CTE}, {SHIFTED_REQUESTS_CTE}, {detector_steps_cte(_BOTH_STREAMS)}
    SELECT feature_name, count(direction) FILTER (stream = 'plain') AS alerts_plain,
           count(direction) FILTER (stream = 'shifted') AS alerts_shifted,
           min(event_no) FILTER (stream = 'shifted' AND direction = 'positive' AND event_no >= 70) - 70 AS delay_events
    FROM watched LEFT JOIN steps USING (feature_name) LEFT JOIN numbered USING (request_id) GROUP BY feature_name"""

DAILY_BASELINE_DEVIATIONS = f"""
    SELECT model_version, feature_name, received_at::DATE AS received_day, count(*) AS observations, avg(z) AS mean_z,
           max(abs(z)) AS max_abs_z, count(*) FILTER (abs(z) > 5) AS beyond_threshold
    FROM (SELECT *, (x - mean_value) / greatest(coalesce({present("std_value")}, 1), 1e-6) AS z
          FROM ({request_observations()}) JOIN model_baselines USING (feature_name) WHERE x IS NOT NULL)
    GROUP BY ALL"""

RETRAIN_TRIGGERS = """
    SELECT alert_id, alert_no, alert_no // 3 AS request_no, raised_at, feature_name,
           (epoch_us(raised_at) - lag(epoch_us(raised_at)) OVER (ORDER BY alert_no)) / 1e6 AS seconds_since_previous
    FROM (SELECT *, row_number() OVER (ORDER BY raised_at, alert_id) AS alert_no FROM drift_alert_log)
    WHERE alert_no % 3 = 0"""
