"""Column groups and the declared schemas of the tables and messages."""

from collections.abc import Iterable

SCHEMA_VERSION = "1.0"

SIGNALS = tuple(f"v{number}" for number in range(1, 29))
CATEGORIES = ("merchant_category", "transaction_type", "region")
IDENTIFIERS = ("transaction_id", "account_id")
LABEL = "is_fraud"

STORED_NUMERIC_COLUMNS = ("time_s", "amount", "account_age_days", *SIGNALS)
REQUEST_NUMERIC_COLUMNS = ("amount", "account_age_days", *SIGNALS)
DERIVED_FEATURES = (
    "hour_of_day",
    "weekend_flag",
    "previous_txn_count",
    "merchant_txn_count",
    "avg_spend_rolling",
    "time_delta_seconds",
    "txn_velocity_score",
    "region_risk_score",
    "amount_zscore",
    "amount_to_avg_ratio",
    "risk_aggregation_score",
)
# A transaction history with this column is treated as already enriched.
ENRICHED_MARKER_COLUMN = "amount_to_avg_ratio"
# Maps transaction history columns to their names in the source files.
SOURCE_COLUMN_NAMES = {
    "time_s": "Time",
    "amount": "Amount",
    LABEL: "Class",
    **{name: name.upper() for name in SIGNALS},
}
# Features monitored for drift.
TRACKED_FEATURES = (
    "amount",
    "amount_to_avg_ratio",
    "txn_velocity_score",
    "risk_aggregation_score",
)
QUALITY_METRICS = ("precision", "recall", "f1", "roc_auc", "pr_auc")
COUNTERS = ("processed_events", "high_risk_events", "drift_alerts")
# Placeholder model version, reported until a model is registered.
UNTRAINED = "untrained"

# Sort keys that define a total order for each record type: a time column, then a unique id as the tiebreaker.
HISTORY_ORDER = ("time_s", "row_id")
REQUEST_ORDER = ("received_at", "request_id")
MESSAGE_ORDER = ("received_at", "message_id")
EVENT_ORDER = ("event_timestamp", "log_id")
ALERT_ORDER = ("raised_at", "alert_id")
RUN_ORDER = ("logged_at", "run_id")
REGISTRATION_ORDER = ("registered_at", "registration_id")

# The nine fields of a raw transaction message, using their wire format names.
MESSAGE_FIELDS = (
    "transaction_id string, account_id string, merchant_category string, transaction_type string, "
    "region string, timestamp string, Amount double, account_age_days int, hour_of_day int"
)

_SIGNAL_FIELDS = ", ".join(f"{name} double" for name in SIGNALS)
_CATEGORY_FIELDS = ", ".join(f"{name} string" for name in CATEGORIES)

TABLE_SCHEMAS = {
    "card_transactions": f"""
        row_id bigint, transaction_id string, account_id string, time_s double, amount double,
        {_CATEGORY_FIELDS}, account_age_days int, {_SIGNAL_FIELDS}, is_fraud int""",
    "card_file_lines": "line_id bigint, file_name string, line_no int, line string",
    "transaction_messages": "message_id bigint, received_at timestamp, payload string",
    "prediction_requests": f"""
        request_id bigint, received_at timestamp, transaction_id string, account_id string,
        event_time timestamp, amount double, {_CATEGORY_FIELDS}, account_age_days int, hour_of_day int,
        previous_txn_count int, merchant_txn_count int, weekend_flag boolean, avg_spend_rolling double,
        time_delta_seconds double, txn_velocity_score double, region_risk_score double, amount_zscore double,
        amount_to_avg_ratio double, risk_aggregation_score double, {_SIGNAL_FIELDS}, is_fraud int""",
    "scored_events": """
        log_id bigint, event_timestamp timestamp, stored_at timestamp, schema_version string,
        transaction_id string, model_name string, model_version string, fraud_probability double,
        risk_level string, latency_ms double, raw_transaction string, actual_label int""",
    "drift_alert_log": """
        alert_id bigint, raised_at timestamp, feature_name string, direction string, drift_score double,
        threshold double, observed_value double, message string""",
    "holdout_scores": "transaction_id string, candidate string, probability double, is_fraud int",
    "training_runs": """
        run_id bigint, suite_id bigint, logged_at timestamp, started_by string, run_name string,
        params struct<estimator: string, row_count: bigint>,
        metrics struct<precision: double, recall: double, f1: double, roc_auc: double, pr_auc: double>,
        feature_names array<string>""",
    "model_registry": """
        registration_id bigint, registered_at timestamp, model_name string, model_version string,
        selected_estimator string, precision_score double, recall_score double, f1_score double,
        roc_auc double, pr_auc double""",
    "model_terms": """
        model_version string, kind string, feature_name string, category string, is_default boolean,
        fill_value double, center double, spread double, weight double""",
    "model_baselines": "model_version string, feature_name string, mean_value double, std_value double",
    "events": "event_id bigint, user_id bigint, value double",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    missing = sorted(set(required).difference(columns))
    if missing:
        raise ValueError(
            f"The transactions lack required columns: {', '.join(missing)}"
        )
