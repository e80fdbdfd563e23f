import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import edit_join
from swipewatch.llm.edit_distance import EncodedLines
from swipewatch.llm.edit_join import LineMatchConfig
from swipewatch.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    find_duplicate_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    smallest_reachable,
    table,
)
from tests.support import collect_by_key


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "𝄞"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def reference_line_clusters(texts, config):
    positions_by_line = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            positions_by_line.setdefault(line.strip(" \t\r"), []).append(
                (doc_id, line_no)
            )
    positions_by_line.pop("", None)
    long_lines = [line for line in positions_by_line if len(line) >= config.min_chars]
    links = [
        (a, b)
        for a, b in combinations(long_lines, 2)
        if abs(len(a) - len(b)) <= config.max_edits >= edit_distance(a, b)
    ]
    roots = smallest_reachable(
        [positions[0] for positions in positions_by_line.values()],
        [(positions_by_line[a][0], positions_by_line[b][0]) for a, b in links],
    )
    return sorted(
        (*pos, *roots[positions[0]], len(positions), n_links)
        for line, positions in positions_by_line.items()
        if (n_links := sum(line in link for link in links)) or len(positions) > 1
        for pos in positions
    )


@settings(deadline=None, max_examples=400)
@given(st.text("ab\0", max_size=9), st.text("ab\0", max_size=9), st.integers(0, 3))
def test_banded_edit_distance_is_exact_within_band(left, right, slack):
    left, right = sorted([left, right], key=len)
    band = len(right) - len(left) + slack
    assert EncodedLines([left, right]).distances(
        np.array([0]), np.array([1]), band
    ) == min(edit_distance(left, right), band + 1)


@pytest.mark.parametrize(
    "match",
    [LineMatchConfig(), LineMatchConfig(3, 7, tile_lines=4), LineMatchConfig(0, 1)],
)
def test_clusters_and_link_counts_match_pairwise_reference(spark, match):
    rng = random.Random(1)
    base_lines = [
        generate_text(rng, 5),
        generate_text(rng, 6),
        "a" * 26,
        "ab" * 13,
        "short one",
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5))
        + rng.choice(["", " \r"])
        for _ in range(160)
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(lines[start : start + 4]) for start in range(0, 160, 4)
    ]
    assert sorted(
        find_duplicate_lines(make_documents(spark, texts), match).collect()
    ) == reference_line_clusters(texts, match)


def test_templated_lines_are_resegmented_without_losing_links(spark, monkeypatch):
    rng = random.Random(2)
    config = LineMatchConfig(tile_lines=4)
    tiled_row_counts = []
    original_tiled = edit_join._tiled

    def spy_tiled(*args):
        tiled_row_counts.append(original_tiled(*args).count())
        return original_tiled(*args)

    monkeypatch.setattr(edit_join, "_tiled", spy_tiled)
    lines = [
        f"{rng.getrandbits(16):04x} wrote this on day {rng.getrandbits(16):04x}"
        for _ in range(130)
    ]
    lines += [
        apply_random_edits(rng, rng.choice(lines), rng.randrange(4)) for _ in range(50)
    ]
    assert sorted(
        find_duplicate_lines(make_documents(spark, lines), config).collect()
    ) == reference_line_clusters(lines, config)
    assert tiled_row_counts[0] < 3 * len(lines)


def test_keeps_first_line_of_cluster_even_when_very_long(spark, no_broadcasts):
    long_line = generate_text(random.Random(1), 3_000)
    rows = collect_by_key(
        dedup_lines(
            make_documents(
                spark, [f"{long_line}\n\nYes\nYes", f"\nx{long_line}y\nYet\n", None]
            )
        ),
        "doc_id",
    )
    assert [
        (row["text"], row["n_lines"], row["n_removed"])
        for _, row in sorted(rows.items())
    ] == [
        (f"{long_line}\n\nYes", 4, 1),
        ("\nYet\n", 4, 1),
        (None, 0, 0),
    ]
    assert [rows[doc_id]["n_links"] for doc_id in range(3)] == [1, 1, 0]


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [(1, "a\nb", 3), (2, "b\né", 3), (3, "a\n", 2), (4, "", 0)]
    docs = table(spark, "doc_id bigint, text string, n_chars bigint", rows)
    assert sorted(drop_repeated_lines(docs).collect()) == [
        (1, "a\nb", 3),
        (2, "é", 1),
        (4, "", 0),
    ]
