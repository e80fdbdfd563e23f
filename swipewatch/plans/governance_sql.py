"""DuckDB reference queries for the jobs in ``governance``."""

from swipewatch.plans.shared_sql import present
from swipewatch.schemas import QUALITY_METRICS

_BEST_RUNS_CTE = f"""
    winners AS (
        SELECT *, metrics.pr_auc AS pr_auc, count(*) OVER (PARTITION BY suite_id) AS usable_runs
        FROM (SELECT *, round({present("0.5 * metrics.pr_auc + 0.3 * metrics.f1 + 0.2 * metrics.recall")}, 5)
                  AS selection_score
              FROM training_runs)
        WHERE selection_score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY suite_id ORDER BY selection_score DESC, logged_at, run_id) = 1)"""

BEST_RUNS = f"""
    WITH {_BEST_RUNS_CTE}
    SELECT suite_id, run_id, run_name, pr_auc, selection_score, usable_runs, len(feature_names)::INT AS feature_count
    FROM winners"""

GATE_REPLAY = f"""
    WITH RECURSIVE {_BEST_RUNS_CTE},
    queued AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY logged_at, run_id) AS n FROM winners),
    gate(n, incumbent_metric, accepted, active_metric, active_suite_id) AS (
        SELECT 0::BIGINT, 0::DOUBLE, false, 0::DOUBLE, NULL::BIGINT
        UNION ALL
        SELECT q.n, active_metric, started_by = 'train' OR pr_auc >= active_metric AS passes,
               if(passes, pr_auc, active_metric), if(passes, suite_id, active_suite_id)
        FROM gate JOIN queued q ON q.n = gate.n + 1)
    SELECT suite_id, run_id, pr_auc AS challenger_metric, incumbent_metric, accepted, active_suite_id
    FROM gate JOIN queued USING (n)"""

_UNPIVOTED_METRICS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS metric_name, {present(f'metrics.{name}')} AS x FROM training_runs"
    for name in QUALITY_METRICS
)
RUN_SUMMARY = f"""
    SELECT run_name, metric_name, count(*) AS runs, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value,
           first(run_id ORDER BY x DESC, run_id) AS best_run_id, last(x ORDER BY logged_at, run_id) AS latest_value
    FROM ({_UNPIVOTED_METRICS}) WHERE x IS NOT NULL GROUP BY run_name, metric_name"""

_PERIODS_CTE = """
    periods AS (
        SELECT registration_id, model_version, registered_at AS active_from,
               lead(registered_at) OVER (ORDER BY registered_at, registration_id) AS active_until,
               active_until IS NULL AS is_active,
               row_number() OVER (PARTITION BY model_version ORDER BY registered_at, registration_id) > 1 AS is_rollback
        FROM model_registry)"""
_IN_ACTIVE_PERIOD = "event_timestamp >= active_from AND event_timestamp < coalesce(active_until, 'infinity')"

ACTIVE_PERIODS = f"""
    WITH {_PERIODS_CTE}
    SELECT p.*, count(log_id) AS events, count(*) FILTER (e.model_version = p.model_version) AS events_by_this_version
    FROM periods p LEFT JOIN scored_events e ON {_IN_ACTIVE_PERIOD} GROUP BY ALL"""

STALE_SCORES = f"""
    WITH {_PERIODS_CTE}
    SELECT log_id, transaction_id, e.model_version, p.model_version AS active_version,
           CASE WHEN e.model_version NOT IN (SELECT model_version FROM model_registry) THEN 'unregistered'
                WHEN event_timestamp < ALL (
                    SELECT registered_at FROM model_registry r WHERE r.model_version = e.model_version)
                THEN 'early' ELSE 'superseded' END AS reason
    FROM scored_events e LEFT JOIN periods p ON {_IN_ACTIVE_PERIOD}
    WHERE e.model_version IS DISTINCT FROM p.model_version"""
