"""Reusable DuckDB SQL fragments: straightforward implementations of the logic shared by several jobs."""

from __future__ import annotations

from swipewatch.schemas import (
    CATEGORIES,
    DERIVED_FEATURES,
    IDENTIFIERS,
    REQUEST_NUMERIC_COLUMNS,
    TRACKED_FEATURES,
)


def present(value: str) -> str:
    return f"(CASE WHEN NOT isnan(({value})::DOUBLE) THEN ({value})::DOUBLE END)"


def zero_if_missing(value: str) -> str:
    return f"coalesce({present(value)}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def round_half_even(value: str, digits: int = 4) -> str:
    return f"(round_even(round(({value}) * 1e{digits}, 8), 0) / 1e{digits})"


def seconds_to_timestamp(seconds: str) -> str:
    return (
        f"(TIMESTAMP '2024-01-01' + to_microseconds(round(({seconds}) * 1e6)::BIGINT))"
    )


def risk_level_case(probability: str) -> str:
    return f"CASE WHEN {probability} >= 0.8 THEN 'HIGH' WHEN {probability} >= 0.45 THEN 'MEDIUM' ELSE 'LOW' END"


def velocity_score(time_delta: str) -> str:
    return (
        f"CASE WHEN {time_delta} = 0 THEN 120 ELSE least(3600 / {time_delta}, 120) END"
    )


def json_object_or_null(text: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_number(document: str, field: str, sql_type: str = "DOUBLE") -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    value = f"TRY_CAST({document} ->> '$.{field}' AS {sql_type})"
    return f"CASE WHEN json_type({document}, '$.{field}') IN ({json_types}) THEN {value} END"


def unpivot(
    table: str, columns: tuple[str, ...], id_columns: str, sql_type: str = "DOUBLE"
) -> str:
    """Build a query that unpivots ``columns`` into rows of ``feature_no``, ``feature_name`` and the value ``x``."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, {index} AS feature_no, '{name}' AS feature_name, "
        f"{present(name) if sql_type == 'DOUBLE' else name} AS x FROM {table}"
        for index, name in enumerate(columns)
    )


def with_null_row(table: str) -> str:
    """Append an all-null row, so that every feature has a group even if the table is empty."""
    return f"(FROM {table} UNION ALL BY NAME SELECT NULL AS row_id)"


def probabilities_cte(
    name: str,
    table: str,
    row_id: str,
    versions: str = "SELECT model_version FROM active",
) -> str:
    """Build the CTE ``name`` with ``id``, ``model_version`` and the probability ``p`` from the summed model terms."""
    numeric_sql = unpivot(
        table, (*REQUEST_NUMERIC_COLUMNS, *DERIVED_FEATURES), f"{row_id} AS id"
    )
    categorical_sql = unpivot(
        table, CATEGORIES + IDENTIFIERS, f"{row_id} AS id", "VARCHAR"
    )
    return f"""
    {name} AS (
        SELECT id, model_version, 1 / (1 + exp(least(-sum(z ORDER BY feature_name), 709))) AS p
        FROM (
            SELECT id, model_version, feature_name, weight * (coalesce(x, fill_value) - center) / spread AS z
            FROM ({numeric_sql}) JOIN model_terms USING (feature_name) WHERE kind = 'numeric'
            UNION ALL
            SELECT id, model_version, feature_name, weight FROM ({categorical_sql}) JOIN model_terms USING (feature_name)
            WHERE kind = 'category' AND (x = category OR (x IS NULL AND is_default))
            UNION ALL
            SELECT {row_id}, model_version, '', weight FROM {table}, model_terms WHERE kind = 'intercept')
        WHERE model_version IN ({versions})
        GROUP BY id, model_version)"""


def quality(scores: str, group_by: str) -> str:
    """Build the ``points`` and ``quality`` CTEs, which compute metrics from a probability ``p`` and a label ``y``."""
    return f"""
    points AS (
        SELECT {group_by}, p, sum(y) AS pos, sum(1 - y) AS neg, row_number() OVER ranking AS point_no,
               sum(sum(y)) OVER ranking AS tp, sum(sum(1 - y)) OVER ranking AS fp
        FROM {scores} GROUP BY {group_by}, p WINDOW ranking AS (PARTITION BY {group_by} ORDER BY p DESC)),
    quality AS (
        SELECT {group_by}, sum(pos + neg)::BIGINT AS scored_rows, sum(pos)::BIGINT AS frauds,
               {safe_divide("sum(pos) FILTER (p >= 0.5)", "sum(pos + neg) FILTER (p >= 0.5)")} AS "precision",
               {safe_divide("sum(pos) FILTER (p >= 0.5)", "sum(pos)")} AS recall,
               {safe_divide('2 * "precision" * recall', '"precision" + recall')} AS f1,
               sum(neg * (tp - pos / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
               {safe_divide("sum(pos * tp / (tp + fp))", "sum(pos)")} AS pr_auc
        FROM points GROUP BY {group_by})"""


def detector_steps_cte(observations: str, settings: str = "(5.0, 0.5)") -> str:
    """Build the ``steps`` CTE: the CUSUM state after each observation. Requires ``WITH RECURSIVE`` and ``active``.

    ``observations`` must have ``stream``, ``feature_name``, ``received_at``, ``request_id`` and ``x``.
    """
    return f"""
    watched AS (
        SELECT feature_name, mean_value, greatest(coalesce({present("std_value")}, 1), 1e-6) AS s,
               h::DOUBLE AS h, k::DOUBLE AS k
        FROM model_baselines JOIN active USING (model_version), (VALUES {settings}) AS settings(h, k)
        WHERE feature_name IN {TRACKED_FEATURES}),
    queued AS MATERIALIZED (
        SELECT *, x - mean_value AS d, dense_rank() OVER (ORDER BY stream, feature_name, h, k) AS detector,
               row_number() OVER (PARTITION BY stream, feature_name, h, k ORDER BY received_at, request_id) AS n
        FROM ({observations}) JOIN watched USING (feature_name) WHERE x IS NOT NULL AND stream IS NOT NULL),
    walk(detector, n, high, low, direction) AS (
        SELECT DISTINCT detector, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, NULL::VARCHAR FROM queued
        UNION ALL
        SELECT q.detector, q.n, greatest(0, if(w.direction = 'positive', 0, w.high) + d - k * s) AS next_high,
               least(0, if(w.direction = 'negative', 0, w.low) + d + k * s) AS next_low,
               CASE WHEN next_high > h * s THEN 'positive' WHEN next_low < -h * s THEN 'negative' END
        FROM walk w JOIN queued q ON q.detector = w.detector AND q.n = w.n + 1),
    steps AS (
        SELECT *, if(direction = 'positive', 0, high) AS positive_sum,
               if(direction = 'negative', 0, low) AS negative_sum,
               {round_half_even("abs(d)")} AS drift_score, {round_half_even("h * s")} AS threshold,
               {round_half_even("x")} AS observed_value
        FROM walk JOIN queued USING (detector, n))"""


def request_observations(stream: str = "''", table: str = "prediction_requests") -> str:
    return unpivot(
        table, TRACKED_FEATURES, f"{stream} AS stream, received_at, request_id"
    )


def failed_fields(conditions: dict[str, str]) -> str:
    """Build an expression that lists the fields whose condition is false or null."""
    failures = ", ".join(
        f"CASE WHEN ({condition}) IS NOT TRUE THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{failures}], lambda name: name IS NOT NULL)"


def sliding_windows(table: str) -> str:
    """Build a subquery that repeats each row for each of its 10-minute windows, sliding by one minute."""
    return f"""(
        SELECT *, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
               window_start + INTERVAL 10 MINUTE AS window_end
        FROM {table}, range(10) AS offsets(back))"""


ACTIVE_MODEL_CTE = "active AS (SELECT * FROM model_registry ORDER BY registered_at DESC, registration_id DESC LIMIT 1)"

ENRICHED_CTE = f"""
    zeroed AS (
        SELECT * REPLACE ({zero_if_missing("time_s")} AS time_s, {zero_if_missing("amount")} AS amount, coalesce(is_fraud, 0) AS is_fraud)
        FROM card_transactions),
    overall AS (
        SELECT avg(amount::DECIMAL(38, 12)) AS mean_amount, greatest(stddev_pop(amount), 1) AS std_amount,
               median(amount) AS median_amount, avg(is_fraud) AS fraud_rate
        FROM zeroed),
    sequenced AS (
        SELECT *, {seconds_to_timestamp("time_s")} AS transaction_timestamp,
               row_number() OVER account - 1 AS previous_txn_count,
               row_number() OVER (PARTITION BY account_id, merchant_category ORDER BY time_s, row_id) - 1
                   AS merchant_txn_count,
               avg(amount::DECIMAL(38, 12)) OVER (account ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS earlier_mean_amount,
               coalesce(time_s - lag(time_s) OVER account, 0) AS time_delta_seconds,
               CASE WHEN region IS NOT NULL THEN avg(is_fraud) OVER (PARTITION BY region) END AS region_rate
        FROM zeroed WINDOW account AS (PARTITION BY account_id ORDER BY time_s, row_id)),
    enriched AS (
        SELECT sequenced.*, hour(transaction_timestamp)::INT AS hour_of_day,
               hour_of_day >= 22 OR hour_of_day <= 5 AS weekend_flag,
               coalesce(earlier_mean_amount, median_amount) AS avg_spend_rolling,
               {velocity_score("time_delta_seconds")} AS txn_velocity_score,
               {round_half_even("coalesce(region_rate, fraud_rate)")} AS region_risk_score,
               {round_half_even("(amount - mean_amount) / std_amount")} AS amount_zscore,
               least(greatest({safe_divide("amount", "coalesce(nullif(avg_spend_rolling, 0), mean_amount)")}, 0), 50)
                   AS amount_to_avg_ratio,
               0.45 * amount_to_avg_ratio + 0.035 * txn_velocity_score + 2 * region_risk_score AS risk_aggregation_score
        FROM sequenced, overall)"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
)
DECODED_CTE = f"""
    decoded AS (
        SELECT message_id, received_at, document IS NOT NULL AS is_object,
               {", ".join(f"document ->> '$.{name}' AS {name}" for name in IDENTIFIERS + CATEGORIES)},
               CASE WHEN regexp_full_match(stamp, '{_TIMESTAMP_PATTERN}') THEN make_timestamp(epoch_us(TRY_CAST(
                   stamp || if(regexp_matches(stamp, '(Z|[+-]..:..)$'), '', 'Z') AS TIMESTAMPTZ))) END AS event_time,
               {json_number("document", "Amount")} AS amount,
               {json_number("document", "account_age_days", "INT")} AS account_age_days,
               {json_number("document", "hour_of_day", "INT")} AS hour_of_day
        FROM (SELECT *, {json_object_or_null("payload")} AS document, document ->> '$.timestamp' AS stamp
              FROM transaction_messages)),
    activity AS (SELECT * FROM decoded WHERE account_id IS NOT NULL AND event_time IS NOT NULL)"""

DETAILED_EVENTS_CTE = f"""
    detailed AS (
        SELECT *, {", ".join(f"coalesce(document ->> '$.{name}', '-') AS {name}" for name in CATEGORIES)},
               coalesce({json_number("document", "Amount")}, {json_number("document", "amount")}) AS amount
        FROM (SELECT *, {json_object_or_null("raw_transaction")} AS document FROM scored_events))"""
