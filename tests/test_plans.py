"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from collections import Counter

import pytest

from swipewatch.operators.enrichment import enrich
from swipewatch.operators.messages import filter_account_activity
from swipewatch.operators.slicing import SLICE_ROWS_SETTING
from swipewatch.plans import evaluation, features, monitoring, scoring
from swipewatch.session import default_settings
from swipewatch.sources.tables import read_table
from swipewatch.workspace import Workspace


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_enrichment_shuffles_wide_rows_once_and_sorts_twice(spark, data, plan_of):
    plan = plan_of(enrich(read_table(spark, data, "card_transactions")))
    post_shuffle_plan, *_ = plan.split("Exchange", 1)
    assert post_shuffle_plan.count("Sort [") == 2
    assert len(re.findall(r"FileScan parquet \[[^\]]*v1#", plan)) == 1
    assert not re.search(
        "SinglePartition|Python|Cartesian|NestedLoop|rangepartitioning", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        features.number_transactions,
        evaluation.ranking_curves,
        scoring.shift_scenario_scores,
        monitoring.late_message_audit,
    ],
)
def test_ordered_jobs_partition_windows_by_slice(
    spark, small_data, tiny_slices, plan_of, job
):
    window_nodes = [
        line
        for line in plan_of(job(spark, small_data)).splitlines()
        if "Window [" in line
    ]
    assert window_nodes and all("_slice" in line for line in window_nodes)


def test_scoring_uses_no_joins_or_python_udfs(spark, data, plan_of):
    plan = plan_of(scoring.risk_overview_by_region(spark, data))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python|UDF", plan)


def test_feeds_apply_top_n_limit_per_partition(spark, data, plan_of):
    assert "TakeOrderedAndProject(limit=50" in plan_of(
        monitoring.recent_event_feed(spark, data)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(monitoring.high_risk_review_queue(spark, data)),
    )


def test_filters_do_not_reparse_json(spark, data, plan_of):
    assert (
        plan_of(
            filter_account_activity(read_table(spark, data, "transaction_messages"))
        ).count("from_json")
        == 1
    )


def test_scans_prune_unused_columns(spark, data, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)",
        plan_of(features.account_window_backfill(spark, data), "formatted"),
    )
    assert schemas == ["struct<account_id:string,time_s:double,amount:double>"]


def test_batch_range_filters_are_pushed_down(spark, data, output, plan_of):
    _, (_, middle_df), _ = (
        Workspace(spark, data).inputs("scored_events").deliveries(["log_id"], 3, output)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(log_id.*LessThan\(log_id",
        plan_of(middle_df, "formatted"),
    )


def test_windows_per_partition_stay_bounded_for_long_history(spark, folder):
    rows = [
        {"row_id": n, "account_id": f"a{n % 500}", "time_s": 600.0 * n, "amount": 1.0}
        for n in range(4_000)
    ]
    with default_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        windows_df = features.account_window_backfill(
            spark, folder.add("card_transactions", rows).path
        )
        partition_sizes = Counter(
            partition
            for (partition,) in windows_df.selectExpr("spark_partition_id()").collect()
        )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 2_000
