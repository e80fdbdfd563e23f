import random
from collections import Counter

import pytest

from swipewatch.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import NAN, collect_by_key, collect_rows

SCHEMA = "doc_id bigint, text string, source string, grade double"


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name, weight in uncapped_weights.items()
            if weight * rate > 2 * sizes[name]
        }
        if not capped:
            return targets | {
                source: weight * rate for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def test_plan_meets_capped_source_targets_with_full_and_partial_epochs(
    spark, tiny_slices
):
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "Web", "", "é", "￿", "𝄞", None], [30, 1, 9, 4, 12, 6, 8], k=400
    )
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 30)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(500 + i, text, "web") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (600, None, "void")
    ]
    plan = collect_by_key(plan_mix(table(spark, SCHEMA, rows)), "doc_id")
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in rows:
        assert plan[doc_id]["size"] == len((text or "").encode().split())
        source_sizes[source] += plan[doc_id]["size"]
        sampled_sizes[source] += plan[doc_id]["taken"]
    targets = reference_target_sizes(source_sizes)
    assert all(
        abs(sampled_sizes[source] - target) <= 15 for source, target in targets.items()
    )
    for row in plan.values():
        size, target = source_sizes[row["source"]], targets[row["source"]]
        assert (row["source_size"], row["target"]) == (size, pytest.approx(target))
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        assert not row["size"] or row["copies"] - target // size in (0, 1)
    assert (
        collect_by_key(
            plan_mix(table(spark, SCHEMA, rows[::-1], partitions=1)), "doc_id"
        )
        == plan
    )


@pytest.mark.parametrize(
    "recipe",
    [MixConfig(), MixConfig(total=0.9, quality="grade")],
    ids=["variety", "tied_grades"],
)
def test_mix_matches_planned_copy_counts(spark, recipe):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 30), 20) for _ in range(300)),
    ]
    sources = ["web", "web", "books", "code", None]
    grades = [None, 0.0, NAN, 2.0]
    rows = [
        (doc_id, text, rng.choice(sources), rng.choice(grades))
        for doc_id, text in enumerate(texts)
    ]
    docs = table(spark, f"{SCHEMA}, epoch string", [*rows, (900, None, "void")])
    expected = [
        (row.doc_id, i + 1)
        for row in plan_mix(docs, recipe).collect()
        for i in range(row.copies)
    ]
    assert sorted(
        mix_sources(docs, recipe).select("doc_id", "epoch").collect()
    ) == sorted(expected)


def test_sampling_is_weighted_by_quality(spark):
    grades = [9.0, 1.0, None, NAN, -1.0]
    docs = table(
        spark,
        SCHEMA,
        [(doc_id, "word", "web", grades[doc_id % 5]) for doc_id in range(5000)],
    )
    sample_counts = Counter(
        row["doc_id"] % 5
        for row in collect_rows(
            mix_sources(docs, MixConfig(total=0.08, quality="grade"))
        )
    )
    assert sample_counts.keys() == {0, 1} and sample_counts.total() == 400
    assert 5 < sample_counts[0] / sample_counts[1] < 11


def test_per_source_weights_yield_one_row_per_epoch(spark):
    docs = table(
        spark, SCHEMA, [(1, "a b", "books"), (2, "c d", None), (3, "e f", "unlisted")]
    )
    mixed_df = mix_sources(
        docs, MixConfig({"books": 2, None: 1}, total=1.0, max_epochs=3)
    )
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert sorted((row["doc_id"], row["epoch"]) for row in collect_rows(mixed_df)) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
