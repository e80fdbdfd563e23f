"""Vectorized decision tree traversal over Arrow batches of feature vectors.

This module is pickled by value for executors, so it imports nothing from the package.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Up to this depth, levels have so few nodes that a bitmask per node is cheaper than a node lookup per row.
TOP_LEVELS = 7


def sum_leaf_values(vectors: pa.Array, nodes: Mapping[str, np.ndarray]) -> np.ndarray:
    """For each vector, sum the ``value`` of the leaf reached from each ``root``.

    The next node is at index ``right``, or ``right + 1`` if the ``feature`` is at or below the ``threshold``.
    Leaves point to themselves, so all rows can advance through a tree for the same ``depth`` steps.
    """
    if not len(vectors):
        return np.zeros(0)
    flat_features = vectors.flatten().to_numpy()
    sums = np.zeros(len(vectors))
    row_offsets = np.arange(len(vectors)) * (len(flat_features) // len(vectors))
    feature, threshold, right, value = (
        nodes[name] for name in ("feature", "threshold", "right", "value")
    )
    split_masks = _compute_split_bitmasks(
        flat_features.reshape(len(vectors), -1), nodes
    )
    for root, depth in zip(nodes["root"], nodes["depth"]):
        node_idx = _traverse_tree(
            root, min(depth, TOP_LEVELS), split_masks, len(vectors), nodes
        )
        for _ in range(depth - TOP_LEVELS):
            feature_values = flat_features.take(
                row_offsets + feature.take(node_idx, mode="clip")
            )
            node_idx = right.take(node_idx, mode="clip") + (
                feature_values <= threshold.take(node_idx, mode="clip")
            )
        sums += value.take(node_idx)
    return sums


def _compute_split_bitmasks(
    rows: np.ndarray, nodes: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Build a packed bitmask for each distinct split, with a bit set for each row at or below its threshold."""
    split_nodes = nodes["split_example"]
    masks = np.zeros((len(split_nodes), -(-len(rows) // 64)), np.uint64)
    split_features = nodes["feature"][split_nodes]
    for feature in np.unique(split_features):
        split_idx = np.flatnonzero(split_features == feature)
        packed = np.packbits(
            rows[:, feature].copy() <= nodes["threshold"][split_nodes[split_idx], None],
            axis=1,
        )
        masks.view(np.uint8)[split_idx, : packed.shape[1]] = packed
    return masks


def _traverse_tree(
    root: int,
    depth: int,
    split_masks: np.ndarray,
    count: int,
    nodes: Mapping[str, np.ndarray],
) -> np.ndarray:
    """Return the node that each of ``count`` rows reaches ``depth`` levels below ``root``.

    A row's branch decisions form the bits of that node's position within its level.
    """
    level_nodes = np.array([root])
    positions = np.zeros(count, np.uint8)
    node_masks, branch_masks = (
        np.empty((size, split_masks.shape[1]), np.uint64)
        for size in (1 << depth, depth)
    )
    node_masks[0] = ~np.uint64(0)
    for branch_mask in branch_masks:
        width = len(level_nodes)
        right = nodes["right"].take(level_nodes, mode="clip")
        within_threshold = split_masks.take(
            nodes["split"].take(level_nodes, mode="clip"), axis=0
        )
        left_masks = np.bitwise_and(
            node_masks[:width], within_threshold, out=node_masks[width : 2 * width]
        )
        node_masks[:width] ^= left_masks
        np.bitwise_or.reduce(left_masks, out=branch_mask)
        level_nodes = np.concatenate([right, right + 1])
    for branch_mask in np.unpackbits(branch_masks.view(np.uint8), axis=1, count=count)[
        ::-1
    ]:
        positions += positions
        positions += branch_mask
    return level_nodes.take(positions, mode="clip")
