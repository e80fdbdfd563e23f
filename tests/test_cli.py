"""Tests for the command-line interface."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from swipewatch import cli
from swipewatch.plans.monitoring import live_snapshot


def test_stream_replay_uses_requested_batch_count(spark, small_data, output):
    cli.main(
        [
            "stream_running_counters",
            small_data,
            "--output-dir",
            output,
            "--batches",
            "3",
        ]
    )
    (commits_dir,) = Path(output).rglob("commits")
    assert sorted(commit.name for commit in commits_dir.glob("[0-9]*")) == [
        "0",
        "1",
        "2",
    ]


def test_shows_and_resets_current_metrics(spark, small_data, output, capsys):
    def run_and_get_metrics(*command):
        cli.main(command)
        capsys.readouterr()
        cli.main(["show_metrics", output])
        return json.loads(capsys.readouterr().out)

    assert (
        run_and_get_metrics("batch_predict", small_data, "--output-dir", output)[
            "processed_events"
        ]
        > 0
    )
    assert run_and_get_metrics("reset_state", output)["processed_events"] == 0


def test_show_folders_prints_path_readable_by_external_tools(
    spark, small_data, output, capsys
):
    for _ in range(2):
        cli.main(["fit_drift_baselines", small_data, "--output-dir", output])
    capsys.readouterr()
    cli.main(["show_folders", f"{output}/baselines"])
    assert len(pq.read_table(capsys.readouterr().out.strip())) == 4
