"""DuckDB reference queries for the jobs in ``scoring``."""

from swipewatch.plans.drift_sql import SHIFTED_REQUESTS_CTE
from swipewatch.plans.shared_sql import (
    ACTIVE_MODEL_CTE,
    ENRICHED_CTE,
    zero_if_missing,
    round_half_even,
    risk_level_case,
    probabilities_cte,
)
from swipewatch.schemas import SIGNALS, TRACKED_FEATURES

_REQUEST_SCORES_CTE = f"{ACTIVE_MODEL_CTE}, {probabilities_cte('scored', 'prediction_requests', 'request_id')}"

PREDICTIONS = f"""
    WITH {_REQUEST_SCORES_CTE}
    SELECT request_id, transaction_id, {round_half_even("p")} AS fraud_probability, {risk_level_case("p")} AS risk_level, model_name,
           model_version, is_fraud AS actual_label
    FROM prediction_requests JOIN scored ON id = request_id JOIN active USING (model_version)
    WHERE transaction_id IS NOT NULL"""

REGION_RISK_OVERVIEW = f"""
    WITH {_REQUEST_SCORES_CTE}
    SELECT region, count(*) AS requests, avg(p) AS mean_probability, count(*) FILTER (p >= 0.8) AS high_risk,
           count(*) FILTER (p >= 0.45 AND p < 0.8) AS medium_risk,
           sum(if(p >= 0.8, {zero_if_missing("amount")}, 0)) AS high_risk_amount
    FROM prediction_requests JOIN scored ON id = request_id GROUP BY region"""

HISTORY_SCORES = f"""
    WITH {ACTIVE_MODEL_CTE}, {ENRICHED_CTE},
    complete AS MATERIALIZED (
        SELECT * REPLACE ({", ".join(f"{zero_if_missing(name)} AS {name}" for name in ("account_age_days", *SIGNALS))})
        FROM enriched),
    {probabilities_cte("scored", "complete", "row_id")}
    SELECT row_id, transaction_id, {round_half_even("p")} AS fraud_probability, {risk_level_case("p")} AS risk_level, model_version,
           is_fraud AS actual_label
    FROM complete JOIN scored ON id = row_id"""

SHIFT_SCENARIO = f"""
    WITH {_REQUEST_SCORES_CTE}, {SHIFTED_REQUESTS_CTE}, {probabilities_cte("rescored", "inflated", "request_id")}
    SELECT request_id, event_no, event_no >= 70 AS shifted, {", ".join(TRACKED_FEATURES)},
           scored.p AS probability_before, rescored.p AS probability_after, {risk_level_case("rescored.p")} AS risk_level_after
    FROM inflated JOIN scored ON scored.id = request_id JOIN rescored ON rescored.id = request_id"""
