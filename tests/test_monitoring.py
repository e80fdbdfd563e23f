"""Tests for the dashboard snapshot and feeds."""

import json
from pathlib import Path

import pytest

from swipewatch.plans import monitoring
from swipewatch.workspace import Workspace


def test_snapshot_is_single_json_document_with_full_records(spark, odd_data, output):
    rows = [
        monitoring.live_snapshot(spark, odd_data, output).collect() for _ in range(2)
    ][-1]
    (snapshot_dir,) = Workspace(spark, odd_data, output).table("snapshot").folders()
    (file,) = Path(snapshot_dir).glob("*.json")
    snapshot = json.loads(file.read_bytes())
    assert [event["log_id"] for event in snapshot["events"]] == rows[0].recent_log_ids
    assert len(rows) == 1 and len(snapshot["alerts"]) == 20
    assert (
        "raw_transaction" in snapshot["events"][0]
        and "message" in snapshot["alerts"][0]
    )


def test_missing_stores_are_treated_as_empty(spark, folder):
    assert monitoring.live_snapshot(spark, folder.path).collect() == [
        (0, 0, 0, "untrained", *[None] * 6, [], [])
    ]


@pytest.mark.parametrize(
    "feed", [monitoring.recent_event_feed, monitoring.recent_alert_feed]
)
def test_feed_respects_limit(spark, small_data, feed):
    assert feed(spark, small_data, limit=0).isEmpty()
    assert (
        feed(spark, small_data, limit=2).collect()
        == feed(spark, small_data).collect()[:2]
    )
