import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from swipewatch.llm.components import find_connected_components
from swipewatch.llm.simhash import (
    to_bit_planes,
    drop_near_duplicates,
    find_fingerprint_links,
    find_lanes_within_radius,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    smallest_reachable,
    table,
)
from tests.support import collect_by_key


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius=3):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= radius
    ]
    return smallest_reachable(range(len(fingerprints)), edges)


def flip_random_bits(rng, value, count):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_clusters_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "TWO\twords ",
        "a b c d",
        "éa 𝄞",
        generate_text(rng, 40_000),
    ]
    for words in (generate_text(rng, 300).split() for _ in range(4)):
        for _ in range(15):
            words[rng.randrange(300)] = "edited"
            texts.append(" ".join(words))
    fingerprints = list(map(fingerprint, texts))
    docs = make_documents(spark, texts)
    rows = collect_by_key(find_near_duplicates(docs), "doc_id")
    roots = reference_clusters(fingerprints)
    assert [rows[doc_id]["fingerprint"] % 2**64 for doc_id in roots] == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in rows.items()} == roots
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )
    assert collect_by_key(drop_near_duplicates(docs), "doc_id").keys() == set(
        roots.values()
    )


@pytest.mark.parametrize("radius, max_bucket", [(3, 30), (5, 4096), (0, 1)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, max_bucket):
    rng = random.Random(2)
    fingerprints = list(
        {
            flip_random_bits(rng, 0xF0F0_0123_4567_89AB, rng.randint(2, 5))
            for _ in range(400)
        }
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = table(
        spark, "node bigint, fingerprint bigint", enumerate(signed_fingerprints)
    )
    roots = dict(
        find_connected_components(
            find_fingerprint_links(nodes_df, radius, max_bucket)
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in reference_clusters(fingerprints, radius).items()
        if node != root
    }


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_counters_match_hamming_distances(radius):
    rng = random.Random(radius)
    query = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(rng, query, rng.randint(0, 10)) for _ in range(128)
    ] + [flip_random_bits(rng, query, 30)] * 64
    all_lanes_mask, queries = (
        np.full(3, value, np.uint64) for value in (2**64 - 1, query)
    )
    blocks, lane_masks = find_lanes_within_radius(
        to_bit_planes(np.array(fingerprints, np.uint64)),
        np.arange(3),
        queries,
        all_lanes_mask,
        radius,
    )
    matches = [
        64 * block + lane
        for block, mask in zip(blocks, lane_masks.tolist())
        for lane in range(64)
        if mask >> lane & 1
    ]
    assert matches == [
        i
        for i, candidate in enumerate(fingerprints)
        if (candidate ^ query).bit_count() <= radius
    ]
    assert 2 not in blocks


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
    ]
    roots = dict(
        find_connected_components(
            table(spark, "one bigint, other bigint", edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
