"""Equivalent DuckDB queries for the ``training`` jobs that do not fit a model."""

from swipewatch.plans.shared_sql import unpivot, with_null_row
from swipewatch.schemas import (
    CATEGORIES,
    REQUEST_NUMERIC_COLUMNS,
    STORED_NUMERIC_COLUMNS,
)

CLASS_WEIGHTS = """
    SELECT y AS is_fraud, count(*) AS class_rows, count(*) / any_value(n) AS class_share,
           any_value(n) / (2 * count(*)) AS balanced_weight, if(y = 1, 8, 1)::DOUBLE AS boosting_weight
    FROM (SELECT coalesce(is_fraud, 0) AS y, count(*) OVER () AS n FROM card_transactions) GROUP BY y"""

_HISTORY_WITH_NULL_ROW = with_null_row("card_transactions")
_FEATURE_STATS_CTE = f"""
    numbers AS (
        SELECT *, coalesce(median(x) OVER (PARTITION BY feature_name), 0) AS fill_value
        FROM ({unpivot(_HISTORY_WITH_NULL_ROW, STORED_NUMERIC_COLUMNS, "row_id")})),
    scales AS (
        SELECT feature_name, 'numeric' AS feature_kind, count(row_id) - count(x) AS missing_count, fill_value,
               coalesce(avg(coalesce(x, fill_value)) FILTER (row_id IS NOT NULL), 0) AS center,
               if(count(DISTINCT x) > 1, stddev_pop(coalesce(x, fill_value)) FILTER (row_id IS NOT NULL), 1) AS spread
        FROM numbers GROUP BY feature_name, fill_value),
    texts AS (
        SELECT feature_name, x, count(row_id) AS n
        FROM ({unpivot(_HISTORY_WITH_NULL_ROW, CATEGORIES, "row_id", "VARCHAR")}) GROUP BY ALL),
    lists AS (
        SELECT feature_name, 'categorical' AS feature_kind,
               coalesce(sum(n) FILTER (x IS NULL), 0)::BIGINT AS missing_count,
               first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS fill_category,
               coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), []) AS categories
        FROM texts GROUP BY feature_name)"""

PREPROCESSING_STATS = (
    f"WITH {_FEATURE_STATS_CTE} FROM scales UNION ALL BY NAME FROM lists"
)

PREPROCESSED_REQUESTS = f"""
    WITH {_FEATURE_STATS_CTE}
    SELECT * FROM (
        SELECT request_id, list((coalesce(x, fill_value) - center) / spread ORDER BY feature_no) AS numbers
        FROM ({unpivot("prediction_requests", REQUEST_NUMERIC_COLUMNS, "request_id")}) JOIN scales USING (feature_name)
        GROUP BY request_id
    ) JOIN (
        SELECT request_id,
               flatten(list([(known = coalesce(x, fill_category))::INT FOR known IN categories] ORDER BY feature_no))
                   AS indicators
        FROM ({unpivot("prediction_requests", CATEGORIES, "request_id", "VARCHAR")}) JOIN lists USING (feature_name)
        GROUP BY request_id
    ) USING (request_id)"""
