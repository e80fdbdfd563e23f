"""Segment filtering and candidate verification for an edit-distance join (PassJoin; Li, Deng, Wang and Feng, 2011).

If a line is split into ``max_edits + 1`` segments, at least one segment is unchanged by the edits, and the line
lengths restrict it to a few possible positions in the other line. Edits are counted in code points.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from swipewatch.llm.arrays import (
    COMPARE_WIDTH,
    HASH_MULTIPLIER,
    common_prefix_lengths,
    mix_hash64,
)

MAX_EDITS = 31


class Probe(NamedTuple):
    """A lookup for one ``segment`` of lines with ``shorter`` fewer characters, offset ``shift`` from its position."""

    shorter: int
    segment: int
    shift: int

    @property
    def is_own_segment(self) -> bool:
        """Whether this probe is also the line's entry in the index."""
        return self.shorter == self.shift == 0


def generate_probes(max_edits: int) -> list[Probe]:
    """Generate multi-match-aware probes: segment ``i`` shifts by at most ``i``, leaving enough edits for the rest."""
    return [
        Probe(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


class EncodedLines:
    """A batch of lines encoded as one padded array of code points."""

    def __init__(self, lines: Sequence[str]):
        padding = "\0" * COMPARE_WIDTH
        self.codes = np.frombuffer(
            "".join([padding, *lines, padding]).encode("utf-32-le"), np.uint32
        )
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self.starts = COMPARE_WIDTH + np.cumsum(self.lengths) - self.lengths

    def keys(
        self,
        max_edits: int,
        resegmented: Sequence[int] = (),
        boundaries: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a join key per line and probe: a hash of the substring, segment number and indexed line length.

        Lines must be longer than twice ``max_edits``. They are split evenly, except for those in ``resegmented``,
        which use their own ``boundaries``. The substrings' polynomial hashes come from a single prefix sum.
        """
        length_diff, segment, shift = np.array(generate_probes(max_edits)).T
        length = self.lengths[:, None] - length_diff
        start, stop = (
            length * boundary // (max_edits + 1) for boundary in (segment, segment + 1)
        )
        if len(resegmented):
            start[resegmented], stop[resegmented] = (
                boundaries[:, segment],
                boundaries[:, segment + 1],
            )
        start, stop = (
            self.starts[:, None] + shift + boundary for boundary in (start, stop)
        )
        powers = np.cumprod(np.full(len(self.codes), HASH_MULTIPLIER))
        prefix_sums = np.cumsum(powers * self.codes)
        # Multiplying by the power ``len - start`` and dividing by the power ``len`` shifts a substring to offset 0.
        hashes = (
            (prefix_sums[stop - 1] - prefix_sums[start - 1])
            * powers[-start - 1]
            * np.uint64(pow(int(powers[-1]), -1, 2**64))
        )
        return mix_hash64(
            mix_hash64(hashes) + (length * (MAX_EDITS + 1) + segment).astype(np.uint64)
        ).view(np.int64)

    def telling_edges(self, max_edits: int) -> list[int] | None:
        """Choose boundaries that balance entropy across segments, given a sample of equal-length lines.

        Return ``None`` if most pairs of lines would still collide on a segment.
        """
        lines = np.random.default_rng(0).permutation(
            self.codes[self.starts[:, None] + np.arange(self.lengths[0])]
        )
        matches = lines == np.roll(lines, 1, axis=0)
        cum_entropy = np.cumsum(np.log((len(lines) + 1) / (matches.sum(axis=0) + 1)))
        splits = [
            np.abs(cum_entropy - target).argmin() + 1
            for target in np.linspace(0, cum_entropy[-1], max_edits + 2)[1:-1]
        ]
        collision_rate = sum(
            segment.all(axis=1).mean() for segment in np.split(matches, splits, axis=1)
        )
        return [0, *map(int, splits), lines.shape[1]] if collision_rate < 0.5 else None

    def parities(self, width: int) -> np.ndarray:
        """Return each line's n-gram count parity in 64 hash buckets. An edit flips at most ``2 * width`` bits."""
        ngram_hashes = np.zeros(len(self.codes), np.uint64)
        for offset in range(width):
            ngram_hashes = mix_hash64(ngram_hashes + np.roll(self.codes, -offset))
        prefix_xor = np.bitwise_xor.accumulate(
            np.uint64(1) << (ngram_hashes >> np.uint64(58))
        )
        return (
            prefix_xor[self.starts + self.lengths - width] ^ prefix_xor[self.starts - 1]
        )

    def distances(
        self, short_idx: np.ndarray, long_idx: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return the edit distance of each pair of lines, capped at ``max_edits + 1``.

        The lines at ``long_idx`` must be 0 to ``max_edits`` characters longer than those at ``short_idx``. Common
        prefixes and suffixes are trimmed first.
        """
        length = self.lengths[short_idx]
        length_diff = self.lengths[long_idx] - self.lengths[short_idx]
        short_starts = self.starts[short_idx]
        long_starts = self.starts[long_idx]
        prefix_len = common_prefix_lengths(
            self.codes, short_starts, long_starts, length
        )
        from_end = len(self.codes) - length
        suffix_len = common_prefix_lengths(
            self.codes[::-1],
            from_end - short_starts,
            from_end - long_starts - length_diff,
            length - prefix_len,
        )
        return _banded_edit_distance(
            self.codes,
            short_starts + prefix_len,
            long_starts + prefix_len,
            length - prefix_len - suffix_len,
            length_diff,
            max_edits,
        )


def _banded_edit_distance(
    codes: np.ndarray,
    short_starts: np.ndarray,
    long_starts: np.ndarray,
    length: np.ndarray,
    length_diff: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Compute the bit-parallel banded edit distance, vectorized over pairs.

    Bit ``max_edits + d`` of ``state[e]`` is set if ``e`` edits reach diagonal ``d`` of the current column. A pair
    leaves the active set at its last column, or as soon as no cell in its band is reachable.
    """
    bits = np.uint64(1) << np.arange(2 * max_edits + 1, dtype=np.uint64)
    band_mask = bits.sum()
    windows = sliding_window_view(codes, len(bits))
    distances = np.full(len(short_starts), max_edits + 1)
    pairs = np.arange(len(short_starts))
    column = 0
    state = np.repeat(np.cumsum(bits[max_edits:])[:, None], len(short_starts), axis=1)
    while len(pairs):
        finished = length[pairs] == column
        distances[pairs[finished]] = (
            state[:, finished] & bits[max_edits + length_diff[pairs[finished]]] == 0
        ).sum(axis=0)
        active = ~finished & (state[-1] != 0)
        pairs = pairs[active]
        prev_state = state[:, active]
        state = (
            prev_state
            & (
                windows[long_starts[pairs] + column - max_edits]
                == codes[short_starts[pairs] + column, None]
            )
            @ bits
        )
        for edits in range(1, max_edits + 1):
            state[edits] |= (
                prev_state[edits - 1]
                | prev_state[edits - 1] >> 1
                | state[edits - 1] << 1
            ) & band_mask
        column += 1
    return distances
