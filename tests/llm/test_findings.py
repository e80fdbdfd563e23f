"""Tests that joins against findings match a plain join under the broadcast, Bloom filter and shuffle strategies."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif

from swipewatch.llm import warc
from swipewatch.llm.findings import SparseLookup, KeyBloomFilter
from swipewatch.operators.bounded import BROADCAST_BYTES_SETTING
from swipewatch.session import default_settings
from tests.llm.corpora import table


@pytest.mark.parametrize(
    "limit", [1 << 20, 2400, 0], ids=["broadcast", "filtered", "shuffled"]
)
def test_all_join_types_match_plain_join(spark, limit):
    # The join key has duplicates, nulls and a narrower type than the findings' key.
    # The other column names deliberately collide with the Bloom filter's internal columns.
    join_key = nullif((col("id") % 900 - 300).cast("int"), lit(7)).alias("doc_id")
    df = spark.range(1000).select(
        join_key,
        *(col("id").alias(name) for name in ("block", "bits", "bloom", "tested")),
    )
    findings_df = spark.range(400).select(
        (col("id") % 350 * 3 - 402).alias("doc_id"), col("id").alias("finding")
    )
    with default_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        lookup = SparseLookup(findings_df)
    for how in ("inner", "left", "left_semi", "left_anti"):
        actual_df = lookup.join(df, how)
        expected_df = df.join(findings_df, "doc_id", how)
        assert actual_df.dtypes == expected_df.dtypes
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    df = spark.range(100_000).toDF("doc_id")
    candidates_df, unmatched_df = KeyBloomFilter(
        df.filter("doc_id % 20 = 0"), "doc_id"
    ).split(df)
    assert unmatched_df.filter("doc_id % 20 = 0").isEmpty()
    assert 5_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 6_500
    for split_df in (candidates_df, unmatched_df):
        assert (
            "Exchange hashpartitioning"
            not in split_df._jdf.queryExecution().executedPlan().toString()
        )


def test_archives_include_shuffled_and_unshuffled_pages(spark, output):
    rows = [(page_id, None, str(max(page_id, 3)) * 1000) for page_id in range(12)]
    with default_settings(spark, {BROADCAST_BYTES_SETTING: "24"}):
        warc.write_archives(
            table(spark, "page_id bigint, url string, html string", rows), output
        )
    pages = warc.build_page_inventory(warc.read_archives(spark, output)).select(
        "page_id", "refers_to"
    )
    assert sorted(pages.collect()) == [
        (page_id, 3 if page_id < 3 else None) for page_id in range(12)
    ]
