"""DuckDB reference query for the windows emitted when all messages are available at the start of the stream."""

from swipewatch.plans.shared_sql import DECODED_CTE, sliding_windows

CLOSED_WINDOWS = f"""
    WITH {DECODED_CTE}
    SELECT account_id, window_start, window_end, count(*) AS window_txn_count, avg(amount) AS window_avg_amount,
           '1.0' AS schema_version
    FROM {sliding_windows("activity")}
    WHERE window_end <= (SELECT max(event_time) FROM activity) - INTERVAL 2 MINUTE
    GROUP BY account_id, window_start, window_end"""
