"""Tests for sliced running aggregates, exact quantiles and size-checked lookups against Python references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, pandas_udf, when

from swipewatch.operators import quantiles
from swipewatch.operators.bounded import SizedLookup, collect_at_most
from swipewatch.operators.ordering import (
    RunningCount,
    RunningMax,
    Lag,
    RunningSum,
    with_running_aggregates,
)
from swipewatch.operators.slicing import SLICE_COLUMN, SliceBoundaries
from swipewatch.sources.tables import from_records
from tests.support import NAN, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the same key and time."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, "hot").otherwise((col("id") % 997).cast("string"))
    time = when(is_hot, 0).otherwise(col("id"))
    return spark.range(60_000).select("id", key.alias("key"), time.alias("time"))


def test_running_aggregates_match_sequential_reference(spark, tiny_slices):
    rng = random.Random(1)
    records = [
        {
            "key": rng.choice(["hot", "hot", "a", "", None]),
            "kind": rng.choice(["x", None]),
            "time": rng.randrange(9),
        }
        | {"id": row_id, "value": rng.randrange(-50, 50)}
        for row_id in range(400)
    ]
    aggregates = {
        "count": RunningCount(),
        "total": RunningSum("value"),
        "greatest": RunningMax("value"),
        "previous": Lag("value"),
        "of_kind": RunningCount(per=["key", "kind"]),
        "overall": RunningCount(per=()),
    }
    df = from_records(
        spark, records, "key string, kind string, time int, id int, value int"
    )

    preceding_rows, expected = defaultdict(list), []
    for i, row in enumerate(
        sorted(
            records, key=lambda r: (r["key"] is not None, r["key"], r["time"], r["id"])
        )
    ):
        values = [prev["value"] for prev in preceding_rows[row["key"]]]
        kind_count = sum(
            prev["kind"] == row["kind"] for prev in preceding_rows[row["key"]]
        )
        results = (
            len(values),
            sum(values),
            max(values, default=None),
            values[-1] if values else None,
            kind_count,
            i,
        )
        expected.append(row | dict(zip(aggregates, results)))
        preceding_rows[row["key"]].append(row)
    assert (
        collect_rows(with_running_aggregates(df, aggregates, ["time", "id"], ["key"]))
        == expected
    )


def test_slices_stay_balanced_with_hot_key_and_tied_times(skewed):
    boundaries = SliceBoundaries.of(skewed, ["time", "id"], ["key"], count=30)
    sizes = dict(boundaries.assign(skewed).groupBy(SLICE_COLUMN).count().collect())
    assert sorted(sizes) == list(range(30))
    assert max(sizes.values()) < 1.5 * 60_000 / 30


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, skewed, no_broadcasts):
    lookup = SizedLookup(skewed.groupBy("key").count(), ["key"])
    joined_df = lookup.attach(skewed)
    assert not lookup.is_small
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(
        row["count"] for row in collect_rows(joined_df.where("key = 'hot'"))
    ) == {20_000: 20_000}
    assert joined_df.where("count IS NOT NULL").count() == 60_000


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


@pytest.mark.parametrize(("level", "margin"), [(0.5, 5.0), (0.25, 5.0), (0.5, 1.0)])
def test_quantiles_are_exact_with_unrepresentative_sample(
    spark, monkeypatch, level, margin
):
    monkeypatch.setattr(quantiles, "BRACKET_VALUES", 300)
    monkeypatch.setattr(quantiles, "SAMPLED_VALUES", 600)
    monkeypatch.setattr(quantiles, "MARGIN_DEVIATIONS", margin)
    rng = np.random.default_rng(3)
    columns = [
        rng.normal(size=6_000),
        np.exp(rng.normal(0, 90, 6_000)),
        rng.integers(0, 3, 6_000).astype(float),
        np.repeat([1.0, 2.0], 3_000),
        np.full(6_000, 7.0),
        np.where(rng.random(6_000) < 0.999, NAN, rng.random(6_000)),
    ]
    records = [{"values": [*row, None]} for row in zip(*columns)]
    actual = quantiles.compute_exact_quantiles(
        from_records(spark, records, "values array<double>"), col("values"), 7, level
    )
    assert actual == [
        *(
            pytest.approx(np.nanquantile(column, level), rel=1e-12)
            for column in columns
        ),
        None,
    ]


def test_bracket_estimation_does_not_evaluate_every_row(spark):
    row_count = 300_001
    evaluated_rows = spark.sparkContext.accumulator(0)

    @pandas_udf("double")
    def track_evaluations(ids):
        evaluated_rows.add(len(ids))
        return ids.astype(float)

    series = array(track_evaluations("id"), when(col("id") == 7, 7.0))
    assert quantiles.compute_exact_quantiles(
        spark.range(row_count, numPartitions=2), series, 2, row_count=row_count
    ) == [150_000, 7]
    assert row_count <= evaluated_rows.value < 1.1 * row_count
