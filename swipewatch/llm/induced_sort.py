"""External-memory induced suffix sorting with LCP values, based on eSAIS (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is larger than the next one and *S-type* otherwise; an S suffix that follows an L suffix is
*LMS* (leftmost S, or S-star). Given the sorted LMS suffixes, an ascending scan induces the order of the L suffixes, and
a descending scan that of the S suffixes: each suffix popped from the priority queue pushes its predecessor in the text.
The LMS suffixes are sorted by ranking the substrings between them and recursively suffix-sorting those ranks.

A queue item is a *tuple* of a position and the suffix's longest common prefix (LCP) length with the previous item,
packed into one integer. An LCP of 0 between equal first symbols means it has not been computed yet. Tuples are always
streamed through disk-backed queues, and the per-symbol arrays of a large text are memory-mapped files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

from swipewatch.llm.arrays import COMPARE_WIDTH, common_prefix_lengths, mark_run_starts
from swipewatch.llm.spill import BucketQueue, ScratchSpace

MAX_CAP = 2**15 - 2

Blocks = Iterable[np.ndarray]

_PREFIX_BITS = 16
_PREFIX_MASK = (1 << _PREFIX_BITS) - 1
_POSITION_BITS = 28
_L, _S = 1, 2
_SAMPLES_PER_PRIORITY = 32


def allocate_text(length: int, alphabet_size: int, scratch: ScratchSpace) -> np.ndarray:
    """Allocate a buffer for ``length`` symbols from 1 to ``alphabet_size``, followed by zero sentinels."""
    return scratch.zeros(length + COMPARE_WIDTH, np.min_scalar_type(alphabet_size + 1))


def iter_sorted_suffixes(
    text: np.ndarray, cap: int, scratch: ScratchSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of the suffix array and LCP array for a text created with ``allocate_text``.

    LCP values are capped at ``cap``.
    """
    if len(text) > COMPARE_WIDTH:
        level = _RecursionLevel(text, scratch)
        yield from map(_unpack_suffixes, level.induce(level.sorted_stars(cap), cap))


def with_previous_positions(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (previous positions, positions, LCPs) per block. The very first position is its own predecessor."""
    last_position = None
    for positions, lcp in blocks:
        yield np.concatenate(
            [positions[:1] if last_position is None else last_position, positions[:-1]]
        ), positions, lcp
        last_position = positions[-1:]


class _RecursionLevel:
    """The text at one recursion level. Its alphabet is partitioned into ranges, which serve as queue priorities.

    A range is either a single symbol, whose suffixes are streamed in blocks, or holds less than one block of suffixes.
    """

    def __init__(self, text: np.ndarray, scratch: ScratchSpace):
        self.text = text
        self.scratch = scratch
        self.length = len(text) - COMPARE_WIDTH
        self.kind_before = self._classify()
        self.kind = self.kind_before[1:]
        n_priorities = (
            max(min(self.length // 8192, 64), 2 * self.length // scratch.block_items)
            + 1
        )
        sample = text[
            np.random.default_rng(0).integers(
                self.length, size=n_priorities * _SAMPLES_PER_PRIORITY
            )
        ]
        splits, counts = np.unique(
            np.sort(sample)[_SAMPLES_PER_PRIORITY::_SAMPLES_PER_PRIORITY],
            return_counts=True,
        )
        self.bounds = np.unique(
            np.concatenate(
                [[1], splits, splits[counts > 1] + 1, [text.max() + 1]]
            ).astype(np.int64)
        )
        self.priorities = range(len(self.bounds) - 1)

    def sorted_stars(self, cap: int) -> Blocks:
        """Yield the LMS tuples in suffix order, converting LCPs of the reduced text back to LCPs of this text."""
        starts, reduced_text = self._named_stars()
        for prev_idx, lms_idx, lcp in with_previous_positions(
            iter_sorted_suffixes(reduced_text, cap, self.scratch)
        ):
            lms_positions = starts[lms_idx]
            mismatch_starts = starts[lms_idx + lcp]
            remaining_cap = np.where(
                prev_idx == lms_idx, 0, cap - (mismatch_starts - lms_positions)
            )
            extra_lcp = common_prefix_lengths(
                self.text, starts[prev_idx + lcp], mismatch_starts, remaining_cap
            )
            yield _pack_suffixes(
                lms_positions, mismatch_starts - lms_positions + extra_lcp
            )

    def induce(self, lms_blocks: Blocks, cap: int) -> Blocks:
        """Induce all tuples in ascending order from the LMS tuples. If ``cap`` is 0, yield only the LMS tuples."""
        with self._queue() as result:
            with self._queue() as seeds, self._queue() as l_suffixes:
                for tuples in lms_blocks:
                    order, symbols = _sort_by_symbol(
                        self.text[tuples >> _PREFIX_BITS], np.arange(len(tuples))
                    )
                    self._push(seeds, symbols, tuples[order])
                for priority, tuples in self._scan(_L, seeds.drain, cap):
                    l_suffixes.push(
                        priority,
                        tuples[self._is(_L, tuples >> _PREFIX_BITS, leftmost=not cap)],
                    )
                for priority, tuples in self._scan(
                    _S,
                    lambda priority: _iter_bucket_reversed(l_suffixes, priority),
                    cap,
                ):
                    selector = (
                        slice(None)
                        if cap
                        else self._is(_S, tuples >> _PREFIX_BITS, leftmost=True)
                    )
                    result.push(priority, tuples[selector])
            for priority in self.priorities:
                yield from _iter_bucket_reversed(result, priority)

    def _named_stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions followed by the text length, and the reduced text of LMS substring ranks."""
        count = sum(map(len, self._stars()))
        starts = self.scratch.zeros(count + 1, np.int64)
        position_to_idx = self.scratch.zeros(self.length // 2 + 1, np.int64)
        starts[count], offset = self.length, 0
        for lms_positions in self._stars():
            starts[offset : offset + len(lms_positions)] = lms_positions
            # LMS positions are never adjacent, so ``position // 2`` is unique.
            position_to_idx[lms_positions // 2] = offset + np.arange(len(lms_positions))
            offset += len(lms_positions)

        reduced_text = allocate_text(count, count, self.scratch)
        last_rank = 1
        by_substring = self.induce(map(_pack_suffixes, self._stars()), cap=0)
        for prev_positions, lms_positions, _ in with_previous_positions(
            map(_unpack_suffixes, by_substring)
        ):
            lms_idx = position_to_idx[lms_positions // 2]
            length = starts[lms_idx + 1] - lms_positions + 1
            same_length = (
                length
                == starts[position_to_idx[prev_positions // 2] + 1] - prev_positions + 1
            )
            ranks = last_rank + np.cumsum(
                common_prefix_lengths(
                    self.text, prev_positions, lms_positions, length * same_length
                )
                < length
            )
            reduced_text[lms_idx], last_rank = ranks, ranks[-1]
        return starts, reduced_text

    def _scan(
        self, kind: int, seeds: Callable[[int], Blocks], cap: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the seeds and the suffixes of type ``kind`` that they induce: ascending for L, descending for S."""
        minima = _RunningMinima(self.bounds[-1], cap, self.scratch)
        last_position = self.length
        with self._queue() as queue:
            if kind == _L:
                self._push(
                    queue,
                    self.text[[self.length - 1]],
                    _pack_suffixes(np.array([self.length - 1])),
                )
            for priority in (
                self.priorities if kind == _L else reversed(self.priorities)
            ):
                low, high = self.bounds[priority : priority + 2].tolist()
                pending = queue.drain(priority), seeds(priority)
                for tuples in (
                    chain(*pending)
                    if high == low + 1
                    else self._ordered_range(*pending, kind, low, high)
                ):
                    positions, lcp = _unpack_suffixes(tuples)
                    inducer_idx = np.flatnonzero(self.kind_before[positions] == kind)
                    inducer_idx, symbols = _sort_by_symbol(
                        self.text[positions[inducer_idx] - 1], inducer_idx
                    )
                    if high > low + 1:
                        out_of_range = (symbols < low) | (symbols >= high)
                        inducer_idx, symbols = (
                            inducer_idx[out_of_range],
                            symbols[out_of_range],
                        )
                    induced = _pack_suffixes(positions[inducer_idx] - 1)
                    if cap:
                        self._measure(positions, lcp, last_position, cap)
                        induced |= minima.carry(lcp, inducer_idx, symbols)
                        tuples, last_position = tuples | lcp, positions[-1]
                    self._push(queue, symbols, induced)
                    yield priority, tuples

    def _ordered_range(
        self, queued: Blocks, seeds: Blocks, kind: int, low: int, high: int
    ) -> Blocks:
        """Yield a multi-symbol range as one sorted block, including the suffixes induced within the range.

        For each symbol, these sort between the queued suffixes and the seeds, in the order of their inducers.
        That order is computed by pointer doubling along the induction chains.
        """
        queued, seeds = (
            np.concatenate([np.empty(0, np.int64), *blocks])
            for blocks in (queued, seeds)
        )
        inputs = np.concatenate([queued, seeds])
        frontiers = [inputs >> _PREFIX_BITS]
        inducers = [np.arange(len(inputs))]
        offset = 0
        while len(frontier := frontiers[-1]):
            symbols = self.text[frontier - 1]
            in_range = np.flatnonzero(
                (symbols >= low)
                & (symbols < high)
                & (self.kind_before[frontier] == kind)
            )
            frontiers.append(frontier[in_range] - 1)
            inducers.append(offset + in_range)
            offset += len(frontier)
        positions = np.concatenate(frontiers)
        inducer_idx = np.concatenate(inducers)
        symbols = self.text[positions].astype(np.int64)
        # The sort key is the symbol in scan order, then a rank within it. All induced suffixes start at the same rank.
        symbol_keys = (symbols - low if kind == _L else high - symbols) << 32
        induced_idx = np.arange(len(inputs), len(positions))
        tiebreakers = [
            np.arange(len(queued)),
            len(positions) + np.arange(len(seeds)),
            np.full(len(induced_idx), len(queued)),
        ]
        keys = symbol_keys + np.concatenate(tiebreakers)
        while len(induced_idx):
            induced_idx = induced_idx[
                np.lexsort((keys[inducer_idx[induced_idx]], keys[induced_idx]))
            ]
            distinct = mark_run_starts(
                keys[induced_idx], keys[inducer_idx[induced_idx]]
            )
            keys[induced_idx] = (
                symbol_keys[induced_idx] + len(queued) + np.cumsum(distinct) - 1
            )
            if distinct.all():
                break
            inducer_idx = inducer_idx[inducer_idx]
        if len(positions):
            yield np.concatenate([inputs, _pack_suffixes(positions[len(inputs) :])])[
                np.argsort(keys)
            ]

    def _measure(
        self, positions: np.ndarray, shared: np.ndarray, last_position: int, cap: int
    ) -> None:
        """Fill in the LCPs missing from ``shared``, at boundaries between queued, in-range induced and seed suffixes."""
        missing = np.flatnonzero(shared == 0)
        prev_positions = np.where(missing > 0, positions[missing - 1], last_position)
        same_symbol = self.text[prev_positions] == self.text[positions[missing]]
        shared[missing[same_symbol]] = common_prefix_lengths(
            self.text, prev_positions[same_symbol], positions[missing[same_symbol]], cap
        )

    def _classify(self) -> np.ndarray:
        """Return the type (L or S) of the suffix before each position, or 0 where there is none."""
        kinds = self.scratch.zeros(self.length + 2, np.int8)
        for block in reversed(self.scratch.blocks(self.length)):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            run_ends = np.flatnonzero(symbols != next_symbols)
            run_kinds = np.append(
                np.where(symbols[run_ends] > next_symbols[run_ends], _L, _S),
                kinds[block.stop + 1],
            )
            run_lengths = np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
            kinds[block.start + 1 : block.stop + 1] = np.repeat(run_kinds, run_lengths)
        return kinds

    def _is(
        self, kind: int, positions: np.ndarray | slice, leftmost: bool
    ) -> np.ndarray:
        matches = self.kind[positions] == kind
        return (
            matches & (self.kind_before[positions] == _L + _S - kind)
            if leftmost
            else matches
        )

    def _stars(self) -> Blocks:
        for block in self.scratch.blocks(self.length):
            yield block.start + np.flatnonzero(self._is(_S, block, leftmost=True))

    def _queue(self) -> BucketQueue:
        return BucketQueue(self.scratch, len(self.priorities))

    def _push(
        self, queue: BucketQueue, symbols: np.ndarray, tuples: np.ndarray
    ) -> None:
        """Enqueue tuples, which must already be sorted by their first ``symbols``."""
        offsets = np.searchsorted(symbols, self.bounds)
        for priority in np.flatnonzero(np.diff(offsets)).tolist():
            queue.push(priority, tuples[offsets[priority] : offsets[priority + 1]])


class _RunningMinima:
    """Derives the LCPs of induced suffixes from the LCPs of the inducing scan.

    The LCP of two suffixes pushed consecutively for the same symbol is 1 plus the minimum LCP between their inducers.
    Because LCPs are capped, the only scan history needed is the step at which each LCP value was last seen.
    """

    def __init__(self, alphabet_size: int, cap: int, scratch: ScratchSpace):
        self._cap, self._now = cap, 1
        self._pushed_at = scratch.zeros(alphabet_size if cap else 0, np.int64)
        self._seen_at = np.zeros(cap + 1, np.int64)

    def carry(
        self, shared: np.ndarray, inducer_idx: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume a scan block and return the LCPs of the suffixes induced by ``inducer_idx``, sorted by symbol."""
        is_first = mark_run_starts(symbols)
        min_lcp = _range_minima(
            shared, np.where(is_first, 0, np.roll(inducer_idx, 1) + 1), inducer_idx
        )
        pushed_at = self._pushed_at[symbols[is_first]]
        prev_blocks_min = np.searchsorted(
            np.maximum.accumulate(self._seen_at), pushed_at, "right"
        )
        min_lcp[is_first] = np.where(
            pushed_at > 0, np.minimum(min_lcp[is_first], prev_blocks_min), -1
        )
        is_last = np.roll(is_first, -1)
        self._pushed_at[symbols[is_last]] = self._now + inducer_idx[is_last]
        np.maximum.at(
            self._seen_at, shared, np.arange(self._now, self._now + len(shared))
        )
        self._now += len(shared)
        return np.minimum(min_lcp + 1, self._cap)


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each inclusive range ``[first, last]``, using a sparse table."""
    depth = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    table = np.empty((depth.max(initial=0) + 1, len(values)), np.int16)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << row - 1
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row_offsets = depth * len(values)
    return np.minimum(
        table.take(row_offsets + first),
        table.take(row_offsets + last + 1 - (1 << depth)),
    )


def _pack_suffixes(
    positions: np.ndarray, shared: np.ndarray | None = None
) -> np.ndarray:
    return (
        positions << _PREFIX_BITS
        if shared is None
        else (positions << _PREFIX_BITS) | shared
    )


def _unpack_suffixes(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuples >> _PREFIX_BITS, tuples & _PREFIX_MASK


def _sort_by_symbol(
    symbols: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and their symbols, sorted by symbol and then by index."""
    packed = np.sort((symbols.astype(np.int64) << _POSITION_BITS) | indices)
    return packed & ((1 << _POSITION_BITS) - 1), packed >> _POSITION_BITS


def _iter_bucket_reversed(queue: BucketQueue, priority: int) -> Blocks:
    """Yield a bucket's tuples in reverse, shifting the LCPs by one so that each still refers to the previous tuple."""
    carried_lcp = 0
    for positions, lcp in map(_unpack_suffixes, queue.drain_backwards(priority)):
        yield _pack_suffixes(positions, np.concatenate([[carried_lcp], lcp[:-1]]))
        carried_lcp = lcp[-1]
