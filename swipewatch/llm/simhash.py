"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Each bit of a document's fingerprint is a majority vote over the XXH64 hashes of its word shingles. Documents are linked
if their fingerprints differ in at most ``radius`` bits, and a cluster is a connected component of those links.

Only distinct fingerprints are compared. Two fingerprints within the radius match on at least one of any ``radius + 1``
disjoint bit bands, so they share a bucket keyed by that band. Oversized buckets are split recursively on their
remaining bits, which bounds the work per task without losing any links.

A text with fewer words than the shingle size is a single shingle. Null and empty texts have fingerprint 0 and are
linked like any other text. Tied votes produce a 0 bit. The subpackage's conventions also apply.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit

from swipewatch.llm.arrays import (
    iter_chunk_slices,
    split_batches,
    ragged_indices,
    mark_run_starts,
    merge_components,
    rebatch_by_group,
)
from swipewatch.llm.components import find_connected_components
from swipewatch.llm.corpus import (
    deduplicate_by_key,
    limit_arrow_batch_size,
    select_texts,
)
from swipewatch.llm.findings import SparseLookup
from swipewatch.operators.bounded import prepare_join_side
from swipewatch.session import materialize, spread

SHINGLE_WORDS = 3
RADIUS = 3
MAX_BUCKET_SIZE = 4096
HASH_SEED = 42
BITS = 64

_SHINGLE_BATCH_SIZE = 1 << 15
_BLOCK_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = np.uint64(2**BITS - 1)
_LANES_BELOW = np.array([(1 << lane) - 1 for lane in range(BITS + 1)], np.uint64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint`` (a long) and ``component_id``, the smallest ``doc_id`` in its cluster."""
    return _classes(
        select_texts(deduplicate_by_key(docs)), shingle_words, radius, max_bucket_size
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicates = _classes(
        select_texts(docs), shingle_words, radius, MAX_BUCKET_SIZE
    ).filter("doc_id != component_id")
    return SparseLookup(duplicates.select("doc_id")).join(docs, "left_anti")


def find_fingerprint_links(
    nodes: DataFrame, radius: int = RADIUS, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (``node``, ``linked``) edges that span each cluster.

    ``nodes`` must be materialized and unique on ``fingerprint``.
    """
    if not 0 <= radius < BITS or max_bucket_size < 1:
        raise ValueError(
            f"The radius must lie between 0 and {BITS - 1}, and buckets must hold something."
        )
    bucket_keys = ["mask", "value"]
    return (
        _assign_buckets(nodes, radius, max(max_bucket_size, 2**radius))
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys, "fingerprint")
        .mapInArrow(
            lambda batches: (
                _find_bucket_links(batch, radius)
                for batch in rebatch_by_group(batches, bucket_keys)
            ),
            "node bigint, linked bigint",
        )
    )


def _classes(
    texts: DataFrame, shingle_words: int, radius: int, max_bucket_size: int
) -> DataFrame:
    schema = "doc_id bigint, fingerprint bigint"
    with limit_arrow_batch_size(texts.sparkSession):
        fingerprints = materialize(
            spread(texts).mapInArrow(
                lambda batches: _fingerprint_batches(batches, shingle_words), schema
            )
        )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    roots = find_connected_components(
        find_fingerprint_links(nodes.drop("copies"), radius, max_bucket_size)
    )
    component_lookup = (
        nodes.join(roots, "node", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("fingerprint", coalesce("root", "node").alias("component_id"))
    )
    clustered = fingerprints.join(
        prepare_join_side(component_lookup), "fingerprint", "left"
    )
    return clustered.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": np.frombuffer(fingerprints, "<i8"),
            }
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as eight little-endian bytes. Lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    votes = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        count = min(_SHINGLE_BATCH_SIZE, num_shingles - start)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + shift : start + shift + count]
                    for shift in range(width)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(count, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * votes > num_shingles).tobytes()


def _assign_buckets(nodes: DataFrame, radius: int, max_bucket_size: int) -> DataFrame:
    """Assign nodes to buckets of at most ``max_bucket_size``, keyed by ``mask`` and the masked fingerprint ``value``."""
    bucketed_dfs, masks = [], [0]
    pending = nodes.withColumn("mask", lit(0).cast("long"))
    while masks:
        refined_masks = create_map(
            *(
                lit(item)
                for mask in masks
                for item in (np.int64(mask), _refine_mask(mask, radius + 1))
            )
        )
        pending = pending.withColumn("mask", explode(refined_masks[col("mask")]))
        pending = pending.select(
            "node",
            "fingerprint",
            "mask",
            col("fingerprint").bitwiseAND(col("mask")).alias("value"),
        )
        oversized = prepare_join_side(
            pending.groupBy("mask", "value")
            .count()
            .filter(col("count") > max_bucket_size)
            .drop("count")
        )
        bucketed_dfs.append(pending.join(oversized, ["mask", "value"], "left_anti"))
        # Safe to collect: there are at most (radius + 1) ** depth masks, regardless of the row count.
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if masks:
            pending = materialize(
                pending.join(oversized, ["mask", "value"], "left_semi")
            )
    return reduce(DataFrame.unionByName, bucketed_dfs)


def _refine_mask(mask: int, num_bands: int) -> np.ndarray:
    """Split the unset bits of ``mask`` into ``num_bands`` disjoint bands and return ``mask | band`` for each."""
    unset_bits = np.array(
        [1 << bit for bit in range(BITS) if not mask >> bit & 1], np.uint64
    )
    return (
        np.array([band.sum() for band in np.array_split(unset_bits, num_bands)]).view(
            np.int64
        )
        | mask
    )


def _find_bucket_links(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Compare each row with the later rows of its bucket, 64 at a time, and return one link per merged node."""
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    nodes = batch["node"].to_numpy()
    bucket_sizes = np.diff(
        np.flatnonzero(
            mark_run_starts(batch["mask"].to_numpy(), batch["value"].to_numpy())
        ),
        append=len(batch),
    )
    labels = np.arange(len(batch))
    starts = labels + 1
    stops = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    planes = to_bit_planes(fingerprints)
    for chunk in iter_chunk_slices(block_counts, _BLOCK_BATCH_SIZE):
        query_idx, block_offset = ragged_indices(block_counts[chunk])
        query_idx += chunk.start
        block_idx = starts[query_idx] // BITS + block_offset
        start_lane, stop_lane = (
            np.clip(bound[query_idx] - block_idx * BITS, 0, BITS)
            for bound in (starts, stops)
        )
        lane_masks = _LANES_BELOW[stop_lane] & ~_LANES_BELOW[start_lane]
        matches, lane_masks = find_lanes_within_radius(
            planes, block_idx, fingerprints[query_idx], lane_masks, radius
        )
        match_idx, lane = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, BITS
            )
        )
        labels = merge_components(
            labels,
            query_idx[matches[match_idx]],
            block_idx[matches[match_idx]] * BITS + lane,
        )
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    is_merged = nodes != min_nodes[labels]
    return pa.record_batch(
        {"node": nodes[is_merged], "linked": min_nodes[labels][is_merged]}
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``l`` of ``planes[bit, block]`` is that bit of ``fingerprints[64 * block + l]``."""
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % BITS, np.uint64)]
    )
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (block, query) pairs with a lane within the radius, and masks of the matching lanes.

    Only lanes set in ``lane_masks`` can match. All 64 Hamming distances of a pair are accumulated at once in bit-sliced
    counters, one word per counter bit. The counters are initialized to overflow at ``radius + 1``, and a pair is pruned
    once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(blocks), _ALL_LANES if initial_count >> digit & 1 else 0, np.uint64)
        for digit in range(counter_bits)
    ]
    pair_idx, lane_masks = np.arange(len(blocks)), lane_masks.copy()
    # Fingerprints in a bucket share a contiguous bit range, so stride across the planes to prune at every check.
    for bits in np.arange(BITS, dtype=np.uint64).reshape(_PLANES_BETWEEN_CHECKS, -1).T:
        differences = [
            planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_LANES for bit in bits
        ]
        for left, right in zip(differences[::2], differences[1::2]):
            partial_sum = left ^ right
            carry = left & right | counter[0] & partial_sum
            counter[0] ^= partial_sum
            for digit in range(1, counter_bits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            lane_masks &= ~carry
        active_idx = np.flatnonzero(lane_masks)
        pair_idx, blocks, queries, lane_masks, *counter = (
            array[active_idx]
            for array in (pair_idx, blocks, queries, lane_masks, *counter)
        )
    return pair_idx, lane_masks
