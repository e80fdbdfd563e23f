"""DuckDB reference query for raw message scoring."""

from swipewatch.plans.shared_sql import (
    ACTIVE_MODEL_CTE,
    DECODED_CTE,
    round_half_even,
    risk_level_case,
    probabilities_cte,
)
from swipewatch.streaming.messages_sql import MESSAGE_CHECKS

MESSAGE_SCORES = f"""
    WITH {ACTIVE_MODEL_CTE}, {DECODED_CTE},
    accepted AS MATERIALIZED (
        SELECT *, hour_of_day >= 22 OR hour_of_day <= 5 AS weekend_flag FROM decoded
        WHERE {" AND ".join(MESSAGE_CHECKS.values())}
        UNION ALL BY NAME (FROM prediction_requests LIMIT 0)),
    {probabilities_cte("scored", "accepted", "message_id")}
    SELECT message_id, transaction_id, account_id, event_time, {round_half_even("p")} AS fraud_probability,
           {risk_level_case("p")} AS risk_level
    FROM accepted JOIN scored ON id = message_id"""
