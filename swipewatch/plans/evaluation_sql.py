"""DuckDB reference queries for the jobs in ``evaluation``."""

from swipewatch.functions.risk import ACCEPTED_REASON, REJECTED_REASON
from swipewatch.plans.shared_sql import (
    ACTIVE_MODEL_CTE,
    DETAILED_EVENTS_CTE,
    round_half_even,
    risk_level_case,
    unpivot,
    present,
    probabilities_cte,
    quality,
    safe_divide,
)
from swipewatch.schemas import CATEGORIES, QUALITY_METRICS

_SCORES_CTE = f"""
    scores AS (
        SELECT DISTINCT transaction_id, candidate, probability AS p, is_fraud AS y
        FROM holdout_scores WHERE {present("probability")} IS NOT NULL AND is_fraud IS NOT NULL)"""
_ROUNDED_METRICS = ", ".join(
    round_half_even(f'quality."{name}"') + f' AS "{name}"' for name in QUALITY_METRICS
)
_LABELLED_FILTER = (
    f"actual_label IS NOT NULL AND {present('fraud_probability')} BETWEEN 0 AND 1"
)
_CONFUSION_AGGS = f"""
    count(*) FILTER (flagged AND y = 1) AS true_positives, count(*) FILTER (flagged AND y = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND y = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND y = 0) AS true_negatives,
    {safe_divide("true_positives", "true_positives + false_positives")} AS "precision",
    {safe_divide("true_positives", "true_positives + false_negatives")} AS recall"""
_ALL_VERSION_SCORES_CTE = probabilities_cte(
    "scored",
    "prediction_requests",
    "request_id",
    "SELECT model_version FROM model_registry",
)

CANDIDATE_QUALITY = f"""
    WITH {_SCORES_CTE}, {quality("scores", "candidate")},
    ranked AS (
        SELECT *, round(0.5 * pr_auc + 0.3 * f1 + 0.2 * recall, 5) AS selection_score
        FROM (SELECT candidate, scored_rows, frauds, {_ROUNDED_METRICS} FROM quality))
    SELECT *, candidate IN (
        SELECT candidate FROM ranked WHERE candidate <> 'incumbent' ORDER BY selection_score DESC, candidate LIMIT 1
    ) AS selected
    FROM ranked"""

RANKING_CURVES = f"""
    WITH {_SCORES_CTE}, {quality("scores", "candidate")}
    SELECT candidate, point_no, p AS threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
           tp / (tp + fp) AS "precision", {safe_divide("tp", "frauds")} AS recall,
           {safe_divide("fp", "scored_rows - frauds")} AS false_positive_rate
    FROM points JOIN quality USING (candidate)"""

THRESHOLD_CONFUSION = f"""
    WITH {_SCORES_CTE},
    counted AS (
        SELECT candidate, cut::INT AS threshold_percent, {_CONFUSION_AGGS},
               {safe_divide("2 * true_positives", "2 * true_positives + false_positives + false_negatives")} AS f1
        FROM (SELECT *, p >= cut / 100 AS flagged FROM scores, range(1, 100) AS cuts(cut)) GROUP BY candidate, cut)
    SELECT *, row_number() OVER (PARTITION BY candidate ORDER BY f1 DESC, threshold_percent) = 1 AS best FROM counted"""

RISK_LEVEL_OUTCOMES = f"""
    WITH {_SCORES_CTE}
    SELECT candidate, risk_level, count(*) AS transactions, sum(y)::BIGINT AS frauds, avg(y) AS fraud_rate,
           avg(p) AS mean_probability, {safe_divide("sum(y)", "any_value(all_frauds)")} AS share_of_frauds
    FROM (SELECT *, {risk_level_case("p")} AS risk_level, sum(y) OVER (PARTITION BY candidate) AS all_frauds FROM scores)
    GROUP BY candidate, risk_level"""

GATE_DECISIONS = f"""
    WITH {_SCORES_CTE},
    defended AS (SELECT * FROM scores WHERE candidate = 'incumbent'),
    shared AS (
        SELECT DISTINCT candidate AS contest, transaction_id FROM scores
        WHERE candidate <> 'incumbent'
          AND (transaction_id IN (SELECT transaction_id FROM defended) OR NOT EXISTS (FROM defended))),
    compared AS (FROM shared JOIN scores USING (transaction_id) WHERE candidate IN (contest, 'incumbent')),
    {quality("compared", "contest, candidate")},
    measured AS (
        SELECT contest AS candidate,
               {round_half_even("max(pr_auc) FILTER (quality.candidate = contest)")} AS challenger,
               {round_half_even("max(pr_auc) FILTER (quality.candidate <> contest)")} AS incumbent
        FROM quality GROUP BY contest)
    SELECT candidate, coalesce(ids, 0) AS compared_transactions, coalesce(challenger, 0) AS challenger_metric,
           coalesce(incumbent, 0) AS incumbent_metric, challenger_metric >= incumbent_metric AS accepted,
           if(accepted, '{ACCEPTED_REASON}', '{REJECTED_REASON}') AS reason
    FROM (SELECT DISTINCT candidate FROM scores WHERE candidate <> 'incumbent')
    LEFT JOIN (SELECT contest AS candidate, count(*) AS ids FROM shared GROUP BY contest) USING (candidate)
    LEFT JOIN measured USING (candidate)"""

LIVE_QUALITY = f"""
    WITH scores AS (
        SELECT model_version, fraud_probability AS p, actual_label AS y FROM scored_events WHERE {_LABELLED_FILTER}),
    {quality("scores", "model_version")},
    registered AS (
        SELECT model_version, last({present("pr_auc")} ORDER BY registered_at, registration_id) AS registered_pr_auc
        FROM model_registry GROUP BY model_version)
    SELECT model_version, scored_rows AS labelled_events, frauds, {_ROUNDED_METRICS}, registered_pr_auc
    FROM quality LEFT JOIN registered USING (model_version)"""

SEGMENT_QUALITY = f"""
    WITH {DETAILED_EVENTS_CTE},
    labelled AS (SELECT *, fraud_probability >= 0.5 AS flagged, actual_label AS y FROM detailed WHERE {_LABELLED_FILTER})
    SELECT feature_name AS dimension, x AS segment, {_CONFUSION_AGGS}
    FROM ({unpivot("labelled", CATEGORIES, "flagged, y", "VARCHAR")}) GROUP BY feature_name, x"""

BACKTEST = f"""
    WITH {_ALL_VERSION_SCORES_CTE},
    scores AS (
        SELECT model_version, p, is_fraud AS y FROM scored JOIN prediction_requests ON id = request_id
        WHERE is_fraud IS NOT NULL),
    {quality("scores", "model_version")}
    SELECT model_version, coalesce(scored_rows, 0) AS labelled_requests, coalesce(frauds, 0) AS frauds,
           coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall, roc_auc,
           coalesce(pr_auc, 0) AS pr_auc
    FROM (SELECT DISTINCT model_version FROM model_registry) LEFT JOIN quality USING (model_version)"""

SHADOW_LEVELS = f"""
    WITH {ACTIVE_MODEL_CTE}, {_ALL_VERSION_SCORES_CTE}
    SELECT shadow.model_version, {risk_level_case("live.p")} AS active_level, {risk_level_case("shadow.p")} AS shadow_level,
           count(*) AS requests, avg(abs(shadow.p - live.p)) AS mean_abs_change
    FROM scored live JOIN scored shadow ON live.id = shadow.id AND live.model_version <> shadow.model_version
    WHERE live.model_version = (SELECT model_version FROM active)
    GROUP BY ALL"""
