"""Tests that reruns process new data incrementally, without data loss or double counting."""

from pathlib import Path

import pytest
from swipewatch.plans import maintenance, scoring
from swipewatch.streaming import views, windows
from swipewatch.workspace import CurrentMetrics, Workspace
from tests.support import MODEL_TABLES, timestamp_at, collect_by_key, read_stored_rows
from tests.test_streaming import make_message


def power_cut(*_):
    raise RuntimeError("made-up power cut")


def make_request(request_id, amount=1.0):
    return {
        "request_id": request_id,
        "received_at": timestamp_at(request_id),
        "transaction_id": f"t{request_id}",
        "amount": amount,
    }


def test_alert_count_continues_across_runs_including_late_alerts(spark, folder, output):
    for alert_ids in (range(10, 14), range(5), range(20, 23)):
        folder.add(
            "drift_alert_log",
            [{"alert_id": i, "raised_at": timestamp_at(i)} for i in alert_ids],
        )
        requests_df = views.stream_retrain_requests(spark, folder.path, output)
    assert dict(requests_df.select("request_no", "alert_id").collect()) == {
        1: 12,
        2: 1,
        3: 4,
        4: 22,
    }


def test_windows_include_message_appended_out_of_order(spark, folder, output):
    for batch in ([make_message(5, 30)], [make_message(1, 40), make_message(9, 180)]):
        folder.add("transaction_messages", batch)
        published_df = windows.stream_windows_with_late_messages(
            spark, folder.path, output
        )
    assert [row.window_txn_count for row in published_df.collect()] == [2]


def test_rerun_raises_when_input_file_is_modified_in_place(spark, folder, output):
    maintenance.upsert_account_profiles(
        spark, folder.add("card_transactions", []).path, output
    )
    (file,) = Path(folder.path).glob("*/*.parquet")
    file.write_bytes(file.read_bytes() * 2)
    with pytest.raises(ValueError, match="has changed since it was read"):
        maintenance.upsert_account_profiles(spark, folder.path, output)


def test_batch_predict_rerun_logs_only_new_requests_and_uses_active_model(
    spark, small_data, folder, output
):
    folder.copy(small_data, "model_terms").add(
        "prediction_requests", [make_request(i) for i in range(1, 201)]
    )
    old_model, new_model = read_stored_rows(small_data, "model_registry")[:2]
    folder.add("model_registry", [{**old_model, "registered_at": timestamp_at(0)}])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(CurrentMetrics, "add", power_cut)
        scoring.batch_predict(spark, folder.path, output)
    folder.add("prediction_requests", [make_request(0)]).add(
        "model_registry", [{**new_model, "registered_at": timestamp_at(1)}]
    )
    versions = [
        row.model_version
        for row in scoring.batch_predict(spark, folder.path, output).collect()
    ]
    workspace = Workspace(spark, folder.path, output)
    assert (
        versions
        == [new_model["model_version"]] * 201
        != [old_model["model_version"]] * 201
    )
    assert (
        len(collect_by_key(workspace.read("scored_events"), "log_id"))
        == workspace.metrics.read()["processed_events"]
        == 201
    )


def test_sparse_and_duplicate_request_ids_get_sequential_log_ids(
    spark, small_data, folder, output
):
    request_ids = [-(2**63), 3, 3, 2**63 - 1]
    folder.copy(small_data, *MODEL_TABLES).add("scored_events", [{"log_id": 2**62 + 1}])
    folder.add(
        "prediction_requests",
        [{**make_request(1), "request_id": request_id} for request_id in request_ids],
    )
    scoring.batch_predict(spark, folder.path, output)
    events_df = Workspace(spark, folder.path, output).log("scored_events").read()
    assert sorted(events_df.select("log_id", "request_id").collect()) == list(
        enumerate(request_ids, 2**62 + 2)
    )


def test_archived_log_ids_stay_unique_after_state_reset(
    spark, small_data, folder, output
):
    folder.copy(small_data, *MODEL_TABLES).add("prediction_requests", [make_request(1)])
    for _ in range(2):
        scoring.batch_predict(spark, folder.path, output)
        archive_df = maintenance.append_event_store(spark, folder.path, output)
        Workspace(spark, folder.path, output).clear_live_state()
    assert len(collect_by_key(archive_df, "log_id")) == 2
