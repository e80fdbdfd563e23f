"""Tests that streaming results are consistent across batch sizes, failures and restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from swipewatch.models.registry import ModelRegistry
from swipewatch.plans import scoring_sql
from swipewatch.plans.shared_sql import DECODED_CTE, sliding_windows
from swipewatch.sources.stores import JsonStateStore, Table
from swipewatch.streaming import messages, scoring, views, windows
from swipewatch.streaming.feeds import Feed
from swipewatch.workspace import Workspace
from tests.support import (
    DataFolder,
    timestamp_at,
    collect_by_key,
    run_duckdb_query,
    reference_ranking_metrics,
    collect_rows,
    read_stored_rows,
)


def run_with_injected_failure(job, job_args, store_name, batch_id, fail_after_write):
    """Run the job and inject a failure just before or after the given batch is written to the store."""

    def inject_failure(write_method):
        def wrapper(self, rows, write_id=None):
            if store_name not in Path(self.path).parts[-2:] or not str(
                write_id
            ).endswith(f"-{batch_id}"):
                return write_method(self, rows, write_id)
            if fail_after_write:
                write_method(self, rows, write_id)
            raise RuntimeError("made-up power cut")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        for store_class, method_name in [
            (Table, "append"),
            (Table, "replace"),
            (JsonStateStore, "commit"),
        ]:
            patch.setattr(
                store_class,
                method_name,
                inject_failure(getattr(store_class, method_name)),
            )
        job(*job_args)


def make_message(message_id, event_time, amount=10.0):
    timestamp = (
        event_time
        if isinstance(event_time, str)
        else timestamp_at(event_time).isoformat()
    )
    payload = {"account_id": "a", "timestamp": timestamp, "Amount": amount}
    return {
        "message_id": message_id,
        "received_at": timestamp_at(message_id),
        "payload": json.dumps(payload),
    }


def test_scored_events_include_full_request_payload(spark, odd_data):
    events = collect_by_key(
        scoring.stream_scored_events(spark, odd_data, feed=Feed(batches=2)),
        "request_id",
    )
    requests = {
        row["request_id"]: row
        for row in read_stored_rows(odd_data, "prediction_requests")
    }
    predictions = run_duckdb_query(odd_data, scoring_sql.PREDICTIONS).to_pylist()
    assert len(events) == len(predictions)
    for prediction in predictions:
        event, request = (
            events[prediction["request_id"]],
            requests[prediction["request_id"]],
        )
        assert (
            event.items()
            >= {
                **prediction,
                "actual_label": request["is_fraud"] or 0,
                "schema_version": "1.0",
            }.items()
        )
        fields = {
            name: value if value == value else None
            for name, value in list(request.items())[2:]
        }
        fields["event_time"] = (
            request["event_time"]
            and request["event_time"].isoformat(timespec="microseconds") + "Z"
        )
        assert json.loads(event["raw_transaction"]) == fields
        del fields["is_fraud"]
        assert json.loads(event["features"]) == fields


def test_initial_model_is_trained_once_and_reused_for_later_requests(
    spark, data, folder, output
):
    requests = read_stored_rows(data, "prediction_requests")
    folder.copy(data, "card_transactions", "prediction_requests", "model_registry")
    initial_scores = collect_by_key(
        scoring.stream_score_trained_model(spark, folder.path, output), "request_id"
    )
    folder.add(
        "prediction_requests",
        [{**row, "request_id": -1 - row["request_id"]} for row in requests],
    )
    all_scores = collect_by_key(
        scoring.stream_score_trained_model(spark, folder.path, output), "request_id"
    )
    assert all_scores == initial_scores | {
        -1 - key: {**row, "request_id": -1 - key} for key, row in initial_scores.items()
    }
    (model_dir,) = Path(output, "models").iterdir()
    assert {row["model_version"] for row in all_scores.values()} == {model_dir.name}
    assert (
        ModelRegistry(Workspace(spark, folder.path, output)).active()
        == ModelRegistry(Workspace(spark, data)).active()
    )
    labelled_requests = [
        row
        for row in requests
        if row["is_fraud"] is not None and row["transaction_id"] is not None
    ]
    roc_auc, pr_auc = reference_ranking_metrics(
        [
            (initial_scores[row["request_id"]]["fraud_probability"], row["is_fraud"])
            for row in labelled_requests
        ]
    )
    assert roc_auc >= 0.85 and pr_auc >= 0.4


def set_up_incumbent(folder, source_dir, pr_auc):
    folder.add(
        "model_registry",
        [
            {**row, "pr_auc": pr_auc}
            for row in read_stored_rows(source_dir, "model_registry")
        ],
    )
    return folder.copy(
        source_dir,
        "card_transactions",
        "prediction_requests",
        "model_terms",
        "model_baselines",
    ).path


def test_file_source_preserves_message_order_and_duplicates(
    spark, folder, tmp_path, output
):
    (tmp_path / "topic").mkdir()
    for name, minutes in [("b", [0, 1, 2, 3, 4, 5, 5]), ("a", [7, 10])]:
        (tmp_path / "topic" / name).write_text(
            "".join(
                make_message(0, 60 * minute)["payload"] + "\n" for minute in minutes
            )
        )
        runner = Feed(source=str(tmp_path / "topic"), batch_limit=1)
        features = collect_by_key(
            messages.stream_account_history(spark, folder.path, output, runner),
            "message_id",
        )
    assert [row["time_delta_seconds"] for _, row in sorted(features.items())] == [
        0,
        60,
        60,
        60,
        60,
        60,
        0,
        120,
        180,
    ]


def test_windows_accept_late_messages_across_restarts_and_emit_once(
    spark, folder, output
):
    def process_messages(*records):
        folder.add("transaction_messages", list(records))
        emitted = collect_by_key(
            windows.stream_account_window_features(spark, folder.path, output),
            "window_start",
        )
        return {
            start: (row["window_txn_count"], row["window_avg_amount"])
            for start, row in emitted.items()
        }

    assert process_messages(make_message(1, 30), make_message(2, 179)) == {}
    initial_windows = process_messages(
        make_message(3, 40, amount=20.0), make_message(4, 180)
    )
    assert initial_windows == {timestamp_at(-540): (2, 15.0)}
    all_windows = process_messages(
        make_message(5, 50, amount=None), make_message(6, 240)
    )
    assert all_windows == {**initial_windows, timestamp_at(-480): (3, 15.0)}


@pytest.mark.parametrize("tables", ["data", "odd_data", "empty_data"])
def test_watermark_drops_only_late_messages(spark, request, tables):
    tables = request.getfixturevalue(tables)
    bounds_sql = f"""
        WITH {DECODED_CTE},
        marked AS (
            SELECT *, max(event_time) OVER (ORDER BY received_at, message_id) - INTERVAL 2 MINUTE AS mark FROM activity)
        SELECT account_id, window_start, count(*) FILTER (event_time >= mark) AS timely, count(*) AS total,
               avg(amount) AS mean
        FROM {sliding_windows("marked")} WHERE window_end <= (SELECT max(mark) FROM marked) GROUP BY ALL"""
    rows = collect_rows(windows.stream_windows_with_late_messages(spark, tables))
    rows_by_key = {(row["account_id"], row["window_start"]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    for window in run_duckdb_query(tables, bounds_sql).to_pylist():
        row = rows_by_key.pop(
            (window["account_id"], window["window_start"]), {"window_txn_count": 0}
        )
        assert window["timely"] <= row["window_txn_count"] <= window["total"]
        if row["window_txn_count"] == window["total"]:
            assert row["window_avg_amount"] == pytest.approx(window["mean"])
    assert not rows_by_key


def test_stream_with_trigger_interval_keeps_ingesting_new_files(spark, folder, output):
    features_table = Workspace(spark, folder.path, output).live_table(
        "account_history/features"
    )
    folder.add("transaction_messages", [make_message(1, 0)])
    staging_folder = DataFolder(Path(output, "later")).add(
        "transaction_messages", [make_message(2, 60)]
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not features_table.has(batch_id):
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            messages.stream_account_history,
            spark,
            folder.path,
            output,
            Feed(interval="1 second"),
        )
        try:
            wait_for_batch("account_history-0")
            for file in Path(staging_folder.path).glob("*/*.parquet"):
                Path(folder.path, file.parent.name, file.name).hardlink_to(file)
            wait_for_batch("account_history-1")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert dict(job.result().select("message_id", "time_delta_seconds").collect()) == {
        1: 0,
        2: 60,
    }


def test_resuming_with_different_feed_or_checkpoint_raises(
    spark, small_data, tmp_path, output
):
    views.stream_running_counters(
        spark, small_data, output, Feed(checkpoint=str(tmp_path / "first"))
    )
    with pytest.raises(ValueError, match="another feed"):
        views.stream_running_counters(spark, small_data, output, Feed(batches=2))
    with pytest.raises(ValueError, match="another checkpoint"):
        views.stream_running_counters(
            spark, small_data, output, Feed(checkpoint=str(tmp_path / "second"))
        )
