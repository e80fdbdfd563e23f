import os
import random
import tempfile
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm.induced_sort import (
    allocate_text,
    iter_sorted_suffixes,
    with_previous_positions,
)
from swipewatch.llm.spill import BucketQueue, ScratchSpace
from swipewatch.llm.substring_dedup import SubstringDedupConfig, remove_repeated_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_by_key


def make_text(content, scratch):
    text = allocate_text(len(content), 256, scratch)
    text[: len(content)] = np.frombuffer(content, np.uint8) + np.uint16(1)
    return text


def reference_substring_dedup(texts, window):
    """Yield the removed spans and remaining bytes of each text, found by brute-force counting of all windows."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in contents
        for start in range(len(data) - window + 1)
    )
    for content in contents:
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if window_counts[content[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(content)), removed_mask.__getitem__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield spans, np.frombuffer(content, np.uint8)[~removed_mask].tobytes()


def assert_matches_reference(spark, texts, config):
    rows = collect_by_key(
        remove_repeated_spans(make_documents(spark, texts), config), "doc_id"
    )
    for doc_id, (expected_spans, expected_bytes) in enumerate(
        reference_substring_dedup(texts, config.window)
    ):
        assert (rows[doc_id]["spans"], rows[doc_id]["kept"]) == (
            expected_spans,
            expected_bytes,
        )
        assert rows[doc_id]["n_bytes"] == len((texts[doc_id] or "").encode())
    return rows


@settings(deadline=None, max_examples=150)
@given(
    st.one_of(st.binary(max_size=80), st.text("ab", max_size=80).map(str.encode)),
    st.integers(1, 3),
    st.sampled_from([1, 4, 400]),
    st.sampled_from([256, 2048, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    pattern, repeats, max_lcp, memory_bytes
):
    content = pattern * repeats
    scratch = ScratchSpace(tempfile.gettempdir(), memory_bytes)
    suffixes = sorted(content[start:] for start in range(len(content)))
    lcp_lengths = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    blocks = iter_sorted_suffixes(make_text(content, scratch), max_lcp, scratch)
    actual = [
        (content[start:], length) for block in blocks for start, length in zip(*block)
    ]
    assert actual == list(zip(suffixes, lcp_lengths))


def test_shard_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    content = generate_text(random.Random(1), 100_000).encode()
    scratch = ScratchSpace(str(tmp_path), 1 << 19)
    text, count = make_text(content, scratch), 0
    tracemalloc.start()
    for prev_positions, positions, _ in with_previous_positions(
        iter_sorted_suffixes(text, 50, scratch)
    ):
        count += len(positions)
        assert (
            content[prev_positions[-1] : prev_positions[-1] + 99]
            <= content[positions[-1] : positions[-1] + 99]
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(content) and peak_bytes < 8 * len(content)
    assert not list(tmp_path.iterdir())


def test_bucket_queue_preserves_order_across_spills(tmp_path):
    with BucketQueue(ScratchSpace(str(tmp_path), 1024), 2) as queue:
        for block in np.arange(1000).reshape(-1, 10):
            queue.push(0, block)
            queue.push(1, block)
        assert np.concatenate(list(queue.drain(0))).tolist() == list(range(1000))
        assert (
            np.concatenate(list(queue.drain_backwards(1))).tolist()
            == list(range(1000))[::-1]
        )


def test_removes_all_occurrences_of_repeated_400_byte_spans(spark):
    rng = random.Random(1)
    passage, repeated_text, duplicate_text, split_text = (
        generate_text(rng, 100)[:400] for _ in range(4)
    )
    texts = [
        f"<{passage}>",
        f"({passage})",
        f"[{passage[:399]}]",
        f"{repeated_text}|{repeated_text}",
        duplicate_text,
        duplicate_text,
        "é" * 201,
        "a" * 400,
    ]
    texts += [
        split_text[:200],
        split_text[200:],
        split_text,
        f"{generate_text(rng, 15_000)}{passage}{'xyz' * 30_000}",
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_matches_reference(spark, texts, SubstringDedupConfig())
    assert [rows[doc_id]["text"] for doc_id in range(8)] == [
        "<>",
        "()",
        texts[2],
        "|",
        "",
        "",
        "",
        "a" * 400,
    ]


def test_matches_reference_with_skewed_anchors_and_spilled_shards(spark, no_broadcasts):
    rng = random.Random(2)
    passage = generate_text(rng, 8)
    texts = [
        f"{generate_text(rng, 6, 3)}é{passage}è{generate_text(rng, 6, 3)}"
        for _ in range(60)
    ] + ["ab" * 99] * 3
    assert_matches_reference(
        spark,
        texts,
        SubstringDedupConfig(
            window=75, shard_bytes=4000, max_anchor_segments=2, memory_bytes=8192
        ),
    )


def test_splitting_multibyte_character_yields_valid_text(spark):
    rows = assert_matches_reference(
        spark, ["abcé", "abcè"], SubstringDedupConfig(window=3)
    )
    assert (rows[0]["kept"], rows[0]["text"]) == (b"\xa9", "�")
