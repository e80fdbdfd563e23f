"""NumPy views of Arrow text batches, and array helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 1 << 19
COMPARE_WIDTH = 64
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CACHE_LINE_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``sizes``, each summing to less than ``limit`` excluding its last item."""
    starts = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(starts // limit, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    )


@lru_cache(maxsize=1024)
def even_parts(size: int, limit: int, width: int = 1) -> tuple[slice, ...]:
    """Split ``size`` items evenly into the fewest slices of at most ``limit``, aligned to rows of ``width`` items."""
    num_rows = size // width
    num_chunks = max(1, -(-num_rows // (limit // width)))
    return tuple(
        slice(*bounds)
        for bounds in pairwise(
            num_rows * i // num_chunks * width for i in range(num_chunks + 1)
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to keep intermediate arrays small."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_chunk_slices(
                pc.binary_length(batch[column]).to_numpy(), CHUNK_BYTES
            )
        )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective mixing function to 64-bit integers."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ragged_indices(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's run index and its offset within that run, for consecutive runs of the given lengths."""
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_indices,
        np.arange(len(run_indices))
        - (np.cumsum(run_lengths) - run_lengths)[run_indices],
    )


def aligned_empty(length: int, dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so vector loads do not straddle two cache lines."""
    buffer = np.empty(length * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(length, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def aligned_zeros(length: int, dtype: np.dtype) -> np.ndarray:
    zeros = aligned_empty(length, dtype)
    zeros.fill(0)
    return zeros


def whole_rows(table: np.ndarray) -> np.ndarray:
    """View a contiguous matrix as one element per row, so NumPy copies each row in a single operation."""
    return np.frombuffer(table, _void_dtype(table.shape[1] * table.itemsize))


@cache
def _void_dtype(size: int) -> np.dtype:
    return np.dtype(f"V{size}")


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row whose keys differ from the previous row's."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            mark_run_starts(*(combined[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the longest common prefix length for each pair of ``left`` and ``right`` offsets, capped at ``limit``.

    ``symbols`` must extend ``COMPARE_WIDTH`` elements past the last matching position of any pair.
    """
    limit = np.broadcast_to(limit, left.shape)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limit > 0)
    offset = 0
    width = 8
    while len(active_pairs):
        windows = sliding_window_view(symbols, width)
        mismatches = (
            windows[left[active_pairs] + offset]
            != windows[right[active_pairs] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active_pairs] = offset + np.where(is_full_match, width, first_mismatch)
        offset = offset + width
        width = min(4 * width, COMPARE_WIDTH)
        active_pairs = active_pairs[is_full_match & (limit[active_pairs] > offset)]
    return np.minimum(lengths, limit)


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the given edges. Input and output labels are each component's smallest node."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


class TokenizedWords(NamedTuple):
    """The row index, hash and first eight bytes of each word in a batch of texts, in text order."""

    row: np.ndarray
    code: np.ndarray
    head: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts into runs of lowercased ASCII letters, digits and non-ASCII characters.

    The hash covers a word's length and all of its bytes.
    """
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    # Unsigned subtraction wraps around, so bytes below a range also fail its upper-bound check.
    starts, stops = find_true_runs(
        (data > 127) | (data - ord("a") < 26) | (data - ord("0") < 10)
    )
    lengths = stops - starts
    windows = sliding_uint64(data)
    prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix_hash64(prefixes)
    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] = mix_hash64(
        hashes[long_words] + windows[stops[long_words] - 8]
    ) + lengths[long_words].astype(np.uint64)
    # Hash the bytes between the first and last eight in eight-byte blocks, mixing in each block's index.
    word_idx, block_idx = ragged_indices((lengths[long_words] - 9) // 8)
    block_hashes = mix_hash64(
        windows[starts[long_words[word_idx]] + 8 * (block_idx + 1)]
    ) + mix_hash64(block_idx.astype(np.uint64) + HASH_MULTIPLIER)
    np.add.at(hashes, long_words[word_idx], mix_hash64(mix_hash64(block_hashes)))
    row_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return TokenizedWords(row_idx, hashes.view(np.int64), prefixes)


def count_codes(
    codes: Iterable[np.ndarray], flush_threshold: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate code counts within a task using a bounded buffer, so only partial counts are shuffled."""
    buffer, size = [], 0
    for chunk in codes:
        buffer.append(chunk)
        size += len(chunk)
        if size >= flush_threshold:
            yield _build_count_batch(buffer)
            buffer, size = [], 0
    if buffer:
        yield _build_count_batch(buffer)


def _build_count_batch(codes: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(np.concatenate(codes), return_counts=True)), ["code", "n"]
    )
