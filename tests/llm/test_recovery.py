"""Test that operators clean up their temporary tables and that results survive both the cleanup and executor loss."""

import pytest

from swipewatch.llm.decontamination import find_benchmark_matches
from swipewatch.llm.line_dedup import dedup_lines
from swipewatch.llm.substring_dedup import SubstringDedupConfig, find_repeated_spans
from swipewatch.session import get_shared_dir
from swipewatch.sources.files import FileSystemClient
from tests.llm.corpora import make_documents, table

SHARED_LINE = "a line that two documents have in common"


def quotes(docs):
    benchmark_df = table(
        docs.sparkSession, "item_id bigint, text string", [(1, "two documents")]
    )
    return find_benchmark_matches(docs, benchmark_df).select("doc_id", "start")


def passages(docs):
    return find_repeated_spans(docs, SubstringDedupConfig(window=len(SHARED_LINE)))


def lines(docs):
    return dedup_lines(docs).select("doc_id", "n_removed").filter("n_removed > 0")


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks. A local session runs its tasks in a single executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "operator, expected",
    [
        (quotes, [(0, 3), (1, 4)]),
        (passages, [(0, 0, 40), (1, 4, 44)]),
        (lines, [(1, 1)]),
    ],
)
def test_results_survive_temp_table_cleanup_and_executor_loss(
    spark, operator, expected
):
    fs = FileSystemClient(spark)
    shared_dir = get_shared_dir(spark)
    paths_before = fs.matching(shared_dir, "*")
    result_df = operator(
        make_documents(spark, [SHARED_LINE, f"own\n{SHARED_LINE}", "other words", None])
    )
    assert fs.matching(shared_dir, "*") == paths_before
    assert sorted(result_df.collect()) == expected
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
