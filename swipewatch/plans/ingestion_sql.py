"""DuckDB reference queries for the jobs in ``ingestion``."""

from swipewatch.plans.shared_sql import (
    DECODED_CTE,
    failed_fields,
    json_object_or_null,
    present,
)

_FILE_LINES_CTE = """
    split AS (
        SELECT *, [regexp_replace(field, '^"(.*)"$', '\\1') FOR field IN string_split(line, ',')] AS fields
        FROM card_file_lines),
    headers AS (
        SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 0), []) AS names,
               [name FOR name IN ['Amount', 'Class', 'Time'] IF NOT list_contains(names, name)] AS missing_columns,
               count(*) FILTER (line_no <> 0) AS data_lines
        FROM split GROUP BY file_name)"""

CARD_FILE_HEADERS = f"""
    WITH {_FILE_LINES_CTE}
    SELECT file_name, len(names)::INT AS column_count, missing_columns, len(missing_columns) = 0 AS accepted,
           len([n FOR n IN range(1, 29) IF NOT list_contains(names, 'V' || n)])::INT AS absent_signals, data_lines
    FROM headers"""

INGESTED_LINES = rf"""
    WITH {_FILE_LINES_CTE},
    judged AS (
        SELECT *, CASE WHEN len(missing_columns) > 0 THEN 'file_refused'
                       WHEN len(fields) <> len(names) THEN 'field_count'
                       WHEN len([f FOR f IN fields
                                 IF NOT regexp_full_match(f, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')]) > 0
                       THEN 'not_a_number' ELSE 'ok' END AS status
        FROM split JOIN headers USING (file_name) WHERE line_no <> 0),
    picked AS (
        SELECT *, CASE WHEN status = 'ok' THEN [
                   {present("TRY_CAST(fields[list_position(names, name)] AS DOUBLE)")}
                   FOR name IN ['Time', 'Amount', 'Class'] || ['V' || n FOR n IN range(1, 29)]] END AS given,
               [coalesce(x, 0) FOR x IN given] AS numbers
        FROM judged)
    SELECT line_id, file_name, status, numbers[1] AS time_s, numbers[2] AS amount, trunc(numbers[3])::INT AS is_fraud,
           numbers[4:] AS signals, len([x FOR x IN given IF x IS NULL])::INT AS filled_values
    FROM picked"""

DECODED_MESSAGES = f"WITH {DECODED_CTE} SELECT * EXCLUDE (received_at) FROM decoded"

_REQUEST_RANGES = {
    **dict.fromkeys(
        (
            "transaction_id",
            "event_time",
            "account_id",
            "merchant_category",
            "transaction_type",
            "region",
        )
    ),
    "weekend_flag": None,
    **dict.fromkeys(
        ("txn_velocity_score", "region_risk_score", "amount_zscore"), "> '-inf'::DOUBLE"
    ),
    **dict.fromkeys(
        ("amount", "account_age_days", "previous_txn_count", "merchant_txn_count"),
        ">= 0",
    ),
    **dict.fromkeys(
        ("avg_spend_rolling", "amount_to_avg_ratio", "time_delta_seconds"), ">= 0"
    ),
    "hour_of_day": "BETWEEN 0 AND 23",
}
# Each check evaluates to NULL if the field is missing and to false if it is out of range.
_REQUEST_CHECKS = {
    name: f"{present(name)} {constraint}" if constraint else f"{name} = {name}"
    for name, constraint in sorted(_REQUEST_RANGES.items())
}

REQUEST_VALIDATION_RESULTS = f"""
    SELECT request_id, len(failures) = 0 AS valid, failures AS failed_fields
    FROM (SELECT request_id, {failed_fields(_REQUEST_CHECKS)} AS failures FROM prediction_requests)"""

_UNPIVOTED_CHECKS = " UNION ALL ".join(
    f"SELECT received_at::DATE AS received_day, '{name}' AS field_name, {check} AS passed FROM prediction_requests"
    for name, check in _REQUEST_CHECKS.items()
)
DAILY_VALIDATION_FAILURES = f"""
    SELECT received_day, field_name, count(*) FILTER (passed IS NULL) AS missing_count,
           count(*) FILTER (NOT passed) AS range_count, (missing_count + range_count) / count(*) AS failure_rate
    FROM ({_UNPIVOTED_CHECKS}) GROUP BY received_day, field_name HAVING failure_rate > 0"""

_EVENT_CHECKS = {
    "fraud_probability": f"{present('fraud_probability')} BETWEEN 0 AND 1",
    "latency_ms": f"{present('latency_ms')} >= 0",
    "raw_transaction": f"{json_object_or_null('raw_transaction')} IS NOT NULL",
    "risk_level": "risk_level IN ('LOW', 'MEDIUM', 'HIGH')",
}
EVENT_VALIDATION_RESULTS = f"""
    SELECT log_id, len(failures) = 0 AS valid, failures AS failed_fields
    FROM (SELECT log_id, {failed_fields(_EVENT_CHECKS)} AS failures FROM scored_events)"""
