"""A small network that predicts a masked token from the context tokens on both sides.

The context embeddings feed one hidden layer, followed by a hierarchical softmax. Tokens are assigned to the cells of a
square grid, and the network predicts the row and then the column. Cells with several tokens are split recursively, and
the network predicts the child node until one token remains. An exact distribution over a vocabulary of any size
therefore costs only a few small softmaxes.

On the input side, the lowest token IDs each have their own embedding. Every other token is represented by the sum of a
unique pair of shared embeddings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from swipewatch.llm.adam import SparseRowGradient
from swipewatch.llm.arrays import aligned_empty, whole_rows
from swipewatch.llm.products import multiply, row_blocks, sum_rows, sum_products

_LOGIT_LIMIT = 40.0
_MAX_LISTED_TOKENS = 1 << 18
# Rows of logits per block, sized to stay in the CPU cache across all passes of a softmax.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``radius`` context tokens per side and ``grid`` x ``grid`` output cells.

    ``sizes`` gives the number of tokens in each cell, defaulting to one.
    """

    radius: int = 2
    grid: int = 64
    embedding: int = 16
    hidden: int = 32
    sizes: tuple[int, ...] = field(default=(), repr=False)

    @property
    def cells(self) -> int:
        return self.grid**2

    @cached_property
    def edges(self) -> np.ndarray:
        """Cell boundaries: the first token ID of each cell, followed by the vocabulary size."""
        return np.cumsum([0, *self.sizes, *[1] * (self.cells - len(self.sizes))])

    @cached_property
    def pair_side(self) -> int:
        """The number of shared embeddings available for each half of a pair."""
        return math.ceil(math.sqrt(self.edges[-1] - self.cells))

    @cached_property
    def levels(self) -> int:
        """The maximum depth of the softmax hierarchy."""
        levels, node_size = 2, max(self.sizes, default=1)
        while node_size > 1:
            levels = levels + 1
            node_size = -(-node_size // self.grid)
        return levels

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return np.arange(self.cells, dtype=np.int32).repeat(
            np.diff(self.edges.clip(max=_MAX_LISTED_TOKENS))
        )

    def cells_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's cell. Low token IDs, the most frequent, use a lookup table instead of a binary search."""
        cells, (rare_idx,) = (
            self._first_cells.take(tokens, mode="clip"),
            (tokens >= _MAX_LISTED_TOKENS).nonzero(),
        )
        cells[rare_idx] = self.edges.searchsorted(tokens[rare_idx], "right") - 1
        return cells.astype(np.intp)

    @cached_property
    def partings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The size class of each cell, and the child sizes and child size classes for each class.

        Nodes with the same token count share a class. Classes are ordered by size: 0 is empty and 1 is a single token.
        """
        sizes = np.diff(self.edges)
        node_sizes = np.union1d(sizes, [0, 1])
        while True:
            child_sizes = (
                node_sizes[:, None] + np.arange(self.grid)[::-1]
            ) // self.grid
            if np.isin(child_sizes, node_sizes).all():
                return (
                    node_sizes.searchsorted(sizes),
                    child_sizes.astype(np.float32),
                    node_sizes.searchsorted(child_sizes),
                )
            node_sizes = np.union1d(node_sizes, child_sizes)

    def layers(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.cells + 2 * self.pair_side, self.embedding),
            "hidden": (2 * self.radius * self.embedding, self.hidden),
            "hidden_bias": (self.hidden,),
            "output": (self.levels, self.hidden, self.grid),
            "choice_embedding": (self.levels - 1, self.grid, self.hidden),
            "row_bias": (self.grid,),
            "column_bias": (self.grid, self.grid),
        }

    def views(self, parameters: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each layer as a view into the flat array used by the optimizer and for parameter averaging."""
        offset = 0
        for name, dims in self.layers().items():
            yield name, parameters[
                offset : (offset := offset + math.prod(dims))
            ].reshape(dims)


def fit_network_shape(
    shape: NetworkShape, counts: np.ndarray, lengths: np.ndarray
) -> tuple[NetworkShape, np.ndarray]:
    """Fit the grid to run-length encoded token frequencies, and return the new shape and each cell's frequency.

    Run ``i`` has ``lengths[i]`` tokens that each occur ``counts[i]`` times. Only tokens from the same run share a cell,
    so dividing a cell's frequency evenly recovers each token's count. The grid grows until every run has a cell, and
    spare cells are assigned to the lowest token IDs.
    """
    grid = max(shape.grid, math.ceil(math.sqrt(len(lengths))))
    run_edges = np.r_[0, np.cumsum(lengths)]
    extra_edges = np.setdiff1d(np.arange(grid**2 + 1), run_edges)[
        : grid**2 - len(lengths)
    ]
    edges = np.union1d(run_edges, extra_edges)
    sizes = np.diff(edges)
    token_freqs = np.append(counts, 0)[
        np.searchsorted(run_edges, edges[:-1], "right") - 1
    ]
    return replace(shape, grid=grid, sizes=tuple(sizes.tolist())), sizes * token_freqs


def initialize_parameters(
    shape: NetworkShape, cell_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return small random weights, with output biases initialized to the unigram distribution of ``cell_counts``."""
    num_parameters = sum(map(math.prod, shape.layers().values()))
    parameters = (
        np.random.default_rng(seed).normal(0, 0.1, num_parameters).astype(np.float32)
    )
    layers = dict(shape.views(parameters))
    smoothed_counts = (cell_counts + 0.5).reshape(shape.grid, shape.grid).T
    layers["row_bias"][:] = np.log(smoothed_counts.sum(axis=1) / smoothed_counts.sum())
    layers["column_bias"][:] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return parameters


class Prediction:
    """Forward and backward passes over ``contexts``, which has one row of context tokens per token in ``targets``.

    ``edges`` gives the batch boundaries; by default, all rows form one batch. Everything that does not depend on the
    parameters is precomputed for all batches at once.
    """

    def __init__(
        self,
        shape: NetworkShape,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        edges: np.ndarray | None = None,
    ):
        edges = np.array([0, len(targets)]) if edges is None else edges
        self._shape = shape
        self._parameters = parameters
        self._layers = dict(shape.views(parameters))
        self._neighbours = list(_neighbours(shape, contexts, edges))
        self._choices = list(_choices(shape, targets, edges))
        self._sizes = shape.partings[1].astype(parameters.dtype, copy=False)

        max_lookups = max(len(neighbours.entries) for neighbours in self._neighbours)
        max_steps = max(len(paths.chosen) for paths in self._choices)
        self._vectors = self._room(max_lookups, shape.embedding)
        self._hidden = self._room(max_steps, shape.hidden)
        self._weights = self._room(max_steps, shape.grid)
        self._row_starts = np.arange(max_steps) * shape.grid
        self._ones = np.ones(shape.grid, parameters.dtype)

    def log_probabilities(self) -> np.ndarray:
        return np.concatenate(
            list(map(self._log_probabilities, self._neighbours, self._choices))
        )

    def gradients(self) -> Iterator[SparseRowGradient]:
        """Yield the gradient of each batch's mean negative log-likelihood, using the parameters current at that batch.

        The buffer is reused, so each gradient overwrites the previous one.
        """
        flat_grad = self._room(len(self._parameters))
        table = self._layers["embedding"]
        grads = dict(self._shape.views(flat_grad))
        for neighbours, paths, lookups in zip(
            self._neighbours,
            self._choices,
            _index_embedding_lookups(self._neighbours, len(table)),
        ):
            grads["output"][2 + len(paths.later) :] = grads["choice_embedding"][
                1 + len(paths.later) :
            ] = 0
            vector_grads = self._propagated(neighbours, paths, grads)
            # Store the gradients of the used embedding rows directly before those of the other layers.
            row_grads = _gather_rows(
                vector_grads,
                lookups.firsts,
                grads["embedding"][-len(lookups.entries) :],
            )
            _scatter_add_rows(
                row_grads, lookups.repeated, vector_grads.take(lookups.repeats, 0)
            )
            flat_grad[table.size - row_grads.size :] /= paths.targets
            yield SparseRowGradient(lookups.entries, row_grads, flat_grad[table.size :])

    def gradient(self) -> np.ndarray:
        """Return the sum of ``gradients`` as a dense array with the same layout as the parameters."""
        total = np.zeros_like(self._parameters)
        for rows, row_grads, dense_grads in self.gradients():
            total[: -len(dense_grads)].reshape(-1, self._shape.embedding)[
                rows
            ] += row_grads
            total[-len(dense_grads) :] += dense_grads
        return total

    def _room(self, *dims: int) -> np.ndarray:
        return aligned_empty(math.prod(dims), self._parameters.dtype).reshape(dims)

    def _activated(
        self, neighbours: _NeighbourEntries, paths: _SoftmaxPaths
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's inputs and each softmax step's hidden activations, conditioned on the earlier steps."""
        layers = self._layers
        batch_size = paths.targets
        hidden = self._hidden[: len(paths.chosen)]
        h_row = hidden[:batch_size]
        h_col = hidden[batch_size : 2 * batch_size]
        h_subtree = hidden[2 * batch_size :]
        vectors = _gather_rows(layers["embedding"], neighbours.entries, self._vectors)
        num_neighbours = len(vectors) - len(neighbours.paired)
        _add_to_distinct_rows(vectors, neighbours.paired, vectors[num_neighbours:])
        inputs = vectors[:num_neighbours].reshape(batch_size, -1)
        multiply(inputs, layers["hidden"], h_row)
        h_row += layers["hidden_bias"][None].repeat(batch_size, 0)
        _gather_rows(
            layers["choice_embedding"].reshape(-1, self._shape.hidden),
            paths.told,
            hidden[batch_size:],
        )
        h_col += h_row
        for rows in paths.later:
            h_level = h_subtree[rows]
            h_level += hidden.take(paths.earlier[rows], 0)
        # Apply ReLU. NumPy vectorizes the maximum of two arrays, but not of an array and a scalar.
        zeros = np.zeros((_BLOCK_SIZE, self._shape.hidden), hidden.dtype)
        for start in range(0, len(hidden), _BLOCK_SIZE):
            block = hidden[start : start + _BLOCK_SIZE]
            np.maximum(block, zeros[: len(block)], out=block)
        return inputs, hidden

    def _grid_softmax(
        self, paths: _SoftmaxPaths, level: int, rows: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unnormalized softmax weights, their sums and flat target indices for the grid row or column level.

        Both levels have a learned bias.
        """
        layers = self._layers
        weights = self._weights[: rows.stop - rows.start]
        multiply(self._hidden[rows], layers["output"][level], weights)
        weights += (layers["column_bias"] if level else layers["row_bias"][None]).take(
            paths.prior[rows], 0
        )
        _exponentiate(weights)
        return (
            weights,
            weights.dot(self._ones),
            self._row_starts[: len(weights)] + paths.chosen[rows],
        )

    def _part_softmax(
        self, paths: _SoftmaxPaths
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``_grid_softmax``, but for all levels below the grid, weighting each child node by its token count."""
        start = 2 * paths.targets
        hidden, weights = (
            self._hidden[start:],
            self._weights[: len(paths.chosen) - start],
        )
        for rows, output in zip(paths.later, self._layers["output"][2:]):
            multiply(hidden[rows], output, weights[rows])
        _exponentiate(weights)
        weights *= self._sizes.take(paths.prior[start:], 0)
        totals = np.concatenate([weights[rows].dot(self._ones) for rows in paths.later])
        return weights, totals, self._row_starts[: len(weights)] + paths.chosen[start:]

    def _log_probabilities(
        self, neighbours: _NeighbourEntries, paths: _SoftmaxPaths
    ) -> np.ndarray:
        self._activated(neighbours, paths)
        batch_size = paths.targets
        probs = [
            _target_probabilities(*self._grid_softmax(paths, level, rows))
            for level in range(2)
            for rows in row_blocks(batch_size, _BLOCK_SIZE, level * batch_size)
        ]
        if paths.later:
            probs.append(_target_probabilities(*self._part_softmax(paths)))
        log_probs = np.log(np.concatenate(probs))
        for rows in reversed(paths.later):
            log_probs[paths.earlier[rows]] += log_probs[2 * batch_size :][rows]
        return log_probs[:batch_size] + log_probs[batch_size : 2 * batch_size]

    def _propagated(
        self,
        neighbours: _NeighbourEntries,
        paths: _SoftmaxPaths,
        grads: dict[str, np.ndarray],
    ) -> np.ndarray:
        """Backpropagate one batch and return the gradient of each looked-up embedding vector.

        The summed gradients of all other layers are written to ``grads``.
        """
        inputs, hidden = self._activated(neighbours, paths)
        batch_size = paths.targets
        output_weights = self._layers["output"]
        output_grads = grads["output"]
        h_row = hidden[:batch_size]
        h_col = hidden[batch_size : 2 * batch_size]
        h_subtree = hidden[2 * batch_size :]
        relu_mask = hidden > 0

        errors = _compute_softmax_errors(
            *self._grid_softmax(paths, 0, slice(0, batch_size))
        )
        grads["row_bias"][:] = sum_rows(errors)
        _backpropagate(h_row, output_weights[0], errors, output_grads[0])
        if paths.later:
            errors = _compute_softmax_errors(*self._part_softmax(paths))
            for level, rows in enumerate(paths.later, 2):
                _backpropagate(
                    h_subtree[rows],
                    output_weights[level],
                    errors[rows],
                    output_grads[level],
                )
        errors = _compute_softmax_errors(
            *self._grid_softmax(paths, 1, slice(batch_size, 2 * batch_size))
        )
        _backpropagate(h_col, output_weights[1], errors, output_grads[1])
        identity = _identity(self._shape.grid, hidden.dtype)
        one_hot_rows = identity.take(paths.outcome[:batch_size], 0)
        sum_products(one_hot_rows, errors, grads["column_bias"])

        hidden *= relu_mask
        one_hot_branches = _gather_rows(
            identity, paths.outcome[batch_size:], self._weights
        )
        for level, rows in reversed(list(enumerate(paths.later, 1))):
            sum_products(
                one_hot_branches[rows],
                h_subtree[rows],
                grads["choice_embedding"][level],
            )
            _add_to_distinct_rows(hidden, paths.earlier[rows], h_subtree[rows])
        sum_products(one_hot_rows, h_col, grads["choice_embedding"][0])
        h_row += h_col
        grads["hidden_bias"][:] = sum_rows(h_row)
        _backpropagate(inputs, self._layers["hidden"], h_row, grads["hidden"])
        neighbour_grads = inputs.reshape(-1, self._shape.embedding)
        _gather_rows(
            neighbour_grads, neighbours.paired, self._vectors[len(neighbour_grads) :]
        )
        return self._vectors[: len(neighbours.entries)]


class _NeighbourEntries(NamedTuple):
    """Embedding indices for a batch. ``entries`` has one per context token, then a second per ``paired`` position."""

    entries: np.ndarray
    paired: np.ndarray


def _neighbours(
    shape: NetworkShape, contexts: np.ndarray, edges: np.ndarray
) -> Iterator[_NeighbourEntries]:
    indices = contexts.flatten()
    edges = edges * contexts.shape[1]
    (paired,) = (indices >= shape.cells).nonzero()
    high, low = _fast_divmod(indices.take(paired) - shape.cells, shape.pair_side)
    indices[paired], second_indices = (
        shape.cells + low,
        shape.cells + shape.pair_side + high,
    )
    for (start, stop), (first, last) in zip(
        pairwise(edges.tolist()), pairwise(paired.searchsorted(edges).tolist())
    ):
        yield _NeighbourEntries(
            np.concatenate([indices[start:stop], second_indices[first:last]]),
            paired[first:last] - start,
        )


class _EmbeddingLookups(NamedTuple):
    """Deduplicated embedding lookups for a batch.

    ``entries`` holds the distinct embedding indices, ``firsts`` the position of each one's first lookup, and
    ``repeats`` the positions of all other lookups. ``repeated`` maps each repeat to its index in ``entries``. Lookups
    of the same embedding keep their original order.
    """

    entries: np.ndarray
    firsts: np.ndarray
    repeats: np.ndarray
    repeated: np.ndarray


def _index_embedding_lookups(
    batches: list[_NeighbourEntries], num_embeddings: int
) -> list[_EmbeddingLookups]:
    lookups = []
    positions = np.arange(max(len(batch.entries) for batch in batches))
    position_bits = len(positions).bit_length()
    key_dtype = np.min_scalar_type(num_embeddings << position_bits)
    for batch in batches:
        keys = (
            batch.entries << position_bits | positions[: len(batch.entries)]
        ).astype(key_dtype)
        keys.sort()
        indices = keys >> position_bits
        order = keys & (1 << position_bits) - 1
        is_repeat = np.zeros(len(keys), bool)
        np.equal(indices[1:], indices[:-1], is_repeat[1:])
        (firsts,), (repeats,) = (~is_repeat).nonzero(), is_repeat.nonzero()
        repeat_to_unique = repeats - positions[1 : len(repeats) + 1]
        lookups.append(
            _EmbeddingLookups(
                indices[firsts].astype(np.intp),
                order[firsts],
                order[repeats],
                repeat_to_unique,
            )
        )
    return lookups


class _SoftmaxPaths(NamedTuple):
    """Hierarchical softmax steps for a batch of ``targets`` tokens: grid rows, grid columns, then the ``later`` levels.

    For each step, ``chosen`` is the target branch and ``prior`` is either a bias row index or the size class of the
    node being split. From the column level on, ``outcome`` is the previous step's branch and ``told`` is its index in
    the choice embeddings. For the ``later`` levels, whose slices are relative to the end of the column steps,
    ``earlier`` is the index of the parent step.
    """

    targets: int
    later: list[slice]
    chosen: np.ndarray
    prior: np.ndarray
    outcome: np.ndarray
    told: np.ndarray
    earlier: np.ndarray


def _choices(
    shape: NetworkShape, targets: np.ndarray, edges: np.ndarray
) -> Iterator[_SoftmaxPaths]:
    (cell_classes, _, child_classes), cell = shape.partings, shape.cells_of(targets)
    column, row = _fast_divmod(cell, shape.grid)
    levels = [(slice(None), row, 0), (slice(None), column, row)]
    level_edges = [edges, edges]
    offset = targets - shape.edges.take(cell)
    size_class = cell_classes.take(cell)
    while len(non_leaf := (size_class > 1).nonzero()[0]):
        (offset, child), size_class = _fast_divmod(
            offset.take(non_leaf), shape.grid
        ), size_class.take(non_leaf)
        levels.append((non_leaf, child, size_class))
        level_edges.append(non_leaf.searchsorted(level_edges[-1]))
        size_class = child_classes.take(size_class * shape.grid + child)

    counts = np.diff(level_edges)
    stops = counts.cumsum(axis=0)
    batch_starts = np.cumsum(stops[-1]) - stops[-1]
    chosen, prior, parent_idx, outcome, embedding_idx = np.empty(
        (5, counts.sum()), np.intp
    )
    for level, (rows, branches, priors) in enumerate(levels):
        positions = np.arange(len(branches)) + (
            batch_starts + stops[level] - level_edges[level][1:]
        ).repeat(counts[level])
        chosen[positions], prior[positions] = branches, priors
        if level:
            prev_branches = levels[level - 1][1][rows]
            outcome[positions], embedding_idx[positions] = (
                prev_branches,
                prev_branches + (level - 1) * shape.grid,
            )
        if level > 1:
            parent_idx[positions] = prev_positions[rows] - batch_starts.repeat(
                counts[level]
            )
        prev_positions = positions
    for start, (batch_size, *ends) in zip(batch_starts.tolist(), stops.T.tolist()):
        slices = [
            slice(first - 2 * batch_size, stop - 2 * batch_size)
            for first, stop in pairwise(ends)
            if stop > first
        ]
        steps, after_rows, after_cols = (
            slice(start + skipped * batch_size, start + ends[-1])
            for skipped in range(3)
        )
        yield _SoftmaxPaths(
            batch_size,
            slices,
            chosen[steps],
            prior[steps],
            outcome[after_rows],
            embedding_idx[after_rows],
            parent_idx[after_cols],
        )


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``divmod`` using floor division, because NumPy vectorizes division but not ``divmod``."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _exponentiate(logits: np.ndarray) -> None:
    """Exponentiate in place. Checking the min and max first is much cheaper than clipping, which is rarely needed."""
    flat = logits.ravel()
    if flat[flat.argmin()] < -_LOGIT_LIMIT or flat[flat.argmax()] > _LOGIT_LIMIT:
        flat.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=flat)
    np.exp(flat, out=flat)


def _target_probabilities(
    weights: np.ndarray, totals: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    return weights.take(target_indices) / totals


def _compute_softmax_errors(
    weights: np.ndarray, totals: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy gradient with respect to the logits, overwriting ``weights``."""
    weights /= totals.repeat(weights.shape[1]).reshape(weights.shape)
    np.subtract.at(weights.ravel(), target_indices, weights.dtype.type(1))
    return weights


def _backpropagate(
    inputs: np.ndarray, weights: np.ndarray, errors: np.ndarray, weight_grad: np.ndarray
) -> None:
    """Backpropagate through ``inputs @ weights``, filling ``weight_grad`` and overwriting ``inputs`` with its gradient."""
    sum_products(inputs, errors, weight_grad)
    multiply(errors, weights.T, inputs)


def _gather_rows(table: np.ndarray, indices: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write ``table[indices]`` to the start of ``out``. Clip mode avoids the copy NumPy makes when checking bounds."""
    return table.take(indices, 0, out[: len(indices)], "clip")


def _add_to_distinct_rows(
    table: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Compute ``table[indices] += rows``, copying whole rows at a time."""
    sums = table.take(indices, axis=0)
    sums += rows
    whole_rows(table)[indices] = whole_rows(sums)


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to ``table`` at ``indices``, in order. A complex-number view processes two columns at a time."""
    if table.shape[1] % 2 == 0:
        complex_dtype = f"c{2 * table.itemsize}"
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    flat_indices = _flat_indices(1 << len(table).bit_length(), table.shape[1])
    np.add.at(
        table.reshape(-1), flat_indices.take(indices, axis=0).ravel(), rows.ravel()
    )


@lru_cache(maxsize=8)
def _flat_indices(length: int, width: int) -> np.ndarray:
    return np.arange(length * width).reshape(length, width)


@lru_cache(maxsize=4)
def _identity(width: int, dtype: np.dtype) -> np.ndarray:
    return np.eye(width, dtype=dtype)
