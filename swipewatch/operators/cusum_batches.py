"""The CUSUM recurrence on Arrow batches: the only part of drift detection that runs in Python.

The upper and lower sums never cross their threshold on the same value, so each is an independent one-sided
CUSUM, the lower one over negated deviations. Both are represented as non-negative *levels*. A detector is the
tuple ``(column, mean, slack, threshold)``. This module is serialized by value and sent to executors, so it
imports nothing from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DetectorSettings = tuple[str, float, float, float]

SIGNS = (1.0, -1.0)
MAX_PREFIX_LENGTH = 2048
_CHUNK_SIZE = 512
_VECTORIZE_THRESHOLD = 48
_NO_RESTART = -1.0


def advance(
    level: float, deviations: Iterable[float], slack: float, threshold: float
) -> float:
    """Apply the CUSUM recurrence to the deviations and return the final level."""
    for deviation in deviations:
        level = level + deviation - slack
        if level < 0.0 or level > threshold:
            level = 0.0
    return level


def compute_pre_reset_levels(
    deviations: list[float], restarts: list[float], slack: float, threshold: float
) -> np.ndarray:
    """Return the level after each deviation, before any alert resets it. Each run starts at its ``restarts`` level."""
    pre_reset_levels = []
    level = 0.0
    for deviation, restart in zip(deviations, restarts):
        level = (level if restart == _NO_RESTART else restart) + deviation - slack
        pre_reset_levels.append(level)
        if level < 0.0 or level > threshold:
            level = 0.0
    return np.maximum(pre_reset_levels, 0.0)


def advance_levels(
    levels: np.ndarray, deviations: list[float], slack: float, threshold: float
) -> np.ndarray:
    """Apply ``advance`` to an array of levels, computing each distinct level once and vectorizing if there are many."""
    unique_levels, inverse = np.unique(levels, return_inverse=True)
    if len(unique_levels) <= _VECTORIZE_THRESHOLD:
        return np.array(
            [
                advance(level, deviations, slack, threshold)
                for level in unique_levels.tolist()
            ]
        )[inverse]
    for deviation in deviations:
        _advance_in_place(unique_levels, deviation, slack, threshold)
    return unique_levels[inverse]


def digest(
    deviations: np.ndarray, slack: float, threshold: float, entry_level: float = 0.0
) -> dict:
    """Build a bounded-size summary that maps a slice's entry level to its exit level.

    Once the range of the running sum exceeds the threshold, every possible level has been reset to zero. The
    values up to that point form the ``head``, usually about ten, and ``exits[i]`` is the exit level given a reset
    after ``head[i]``. A short slice with no such point is stored whole as the head. A long one whose deviations
    stay near the slack yields a ``trial`` instead: ``entry_level``, the resulting exit level, and a slope that is
    0 if the exit level appears independent of the entry level, else 1.
    """
    cumsum = np.concatenate([[0.0], np.cumsum(deviations[:MAX_PREFIX_LENGTH] - slack)])
    range_exceeded = np.maximum.accumulate(cumsum) - np.minimum.accumulate(
        cumsum
    ) > threshold + 1e-9 * (threshold + slack)
    if range_exceeded.any():
        head = deviations[: range_exceeded.argmax()].tolist()
        exits = np.zeros(range_exceeded.argmax())
        for i, deviation in enumerate(head):
            _advance_in_place(exits[:i], deviation, slack, threshold)
        for start in range(len(head), len(deviations), _CHUNK_SIZE):
            exits = advance_levels(
                exits,
                deviations[start : start + _CHUNK_SIZE].tolist(),
                slack,
                threshold,
            )
        return {"head": head, "exits": exits.tolist(), "trial": []}
    if len(deviations) <= MAX_PREFIX_LENGTH:
        return {"head": deviations.tolist(), "exits": [], "trial": []}
    trial_exit, probe_exit = advance_levels(
        np.array([entry_level, threshold / 2]), deviations.tolist(), slack, threshold
    ).tolist()
    return {
        "head": [],
        "exits": [],
        "trial": [entry_level, trial_exit, float(trial_exit != probe_exit)],
    }


def compute_exit_level(
    level: float,
    head: list[float],
    exits: list[float],
    trial: list[float],
    slack: float,
    threshold: float,
) -> float:
    """Return a slice's exit level from its digest and entry ``level``.

    The result is an estimate if the digest's trial started at a different level.
    """
    if trial:
        entry_level, exit_level, slope = trial
        estimate = (
            level
            if slope and entry_level == exit_level
            else exit_level + slope * (level - entry_level)
        )
        return estimate if 0.0 <= estimate <= threshold else estimate % threshold
    if not exits:
        return advance(level, head, slack, threshold)
    for deviation, exit_level in zip(head, exits):
        level = advance(level, [deviation], slack, threshold)
        if level == 0.0:
            return exit_level
    raise ValueError("A stored CUSUM sum lies beyond the detector's threshold.")


def summarize_slice(
    rows: pa.Table,
    detectors: Sequence[DetectorSettings],
    order_by: Sequence[str],
    schema: pa.Schema,
) -> pa.Table:
    """Return one digest row per detector for a single key and slice.

    Propagated seeds are used only as trial entry levels.
    """
    rows = rows.sort_by([(name, "ascending") for name in order_by])
    initial_seeds, trial_seeds = (
        dict(zip(*(column.tolist() for column in _extract_seeds(table))))
        for table in (
            rows.filter(
                pc.and_(rows["_seeded"].is_valid(), rows["_untried"].is_null())
            ),
            rows,
        )
    )
    group_keys = {"_key": rows["_key"][0].as_py(), "_slice": rows["_slice"][0].as_py()}
    digests = []
    for detector_idx, (column, mean, slack, threshold) in enumerate(detectors):
        deviations = rows[column].drop_null().to_numpy() - mean
        side_entries = zip(SIGNS, trial_seeds.get(detector_idx, (0.0, 0.0)))
        sides = [
            digest(sign * deviations, slack, threshold, entry_level)
            for sign, entry_level in side_entries
        ]
        digests.append(
            {
                **group_keys,
                "detector": detector_idx,
                "seeded": initial_seeds.get(detector_idx),
                "sides": sides,
            }
        )
    return pa.Table.from_pylist(digests, schema)


def propagate_seeds(
    batches: Iterable[pa.RecordBatch],
    detectors: Sequence[DetectorSettings],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield a seed for every unseeded slice, given digests sorted by key, detector and slice.

    A seed is marked *untried* if its slice has a trial that started at a different level. Subsequent seeds are
    then estimates.
    """
    current_group, levels = None, [0.0, 0.0]
    for batch in batches:
        seeds = []
        for row in batch.to_pylist():
            key, detector_idx = row["_key"], row["detector"]
            if (key, detector_idx) != current_group:
                current_group = (key, detector_idx)
                levels = [0.0, 0.0]
            side_entries = list(zip(row["seeded"] or levels, row["sides"]))
            if row["seeded"] is None:
                is_untried = any(
                    side["trial"][0] != level
                    for level, side in side_entries
                    if side["trial"]
                )
                seeds.append(
                    dict(
                        zip(
                            schema.names,
                            (key, row["_slice"], detector_idx, *levels, is_untried),
                            strict=True,
                        )
                    )
                )
            slack, threshold = detectors[detector_idx][2:]
            levels = [
                compute_exit_level(level, **side, slack=slack, threshold=threshold)
                for level, side in side_entries
            ]
        yield pa.RecordBatch.from_pylist(seeds, schema)


def scan_slice(
    batches: Iterable[pa.RecordBatch],
    detectors: Sequence[DetectorSettings],
    keep: Sequence[str],
    every_value: bool,
) -> Iterator[pa.RecordBatch]:
    """Run the detectors over one slice. Rows must be sorted by key and ordering columns, with each key's seeds first."""
    last_key = None
    carryover_levels = np.zeros((len(detectors), 2))
    for batch in filter(len, batches):
        keys = batch["_key"]
        group_ids = np.concatenate(
            [
                [0],
                np.cumsum(
                    pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
                ),
            ]
        )
        levels = np.zeros((group_ids[-1] + 1, len(detectors), 2))
        if keys[0].as_py() == last_key:
            levels[0] = carryover_levels
        seeded_detectors, seed_levels = _extract_seeds(batch)
        levels[group_ids[_non_null_indices(batch["_seeded"])], seeded_detectors] = (
            seed_levels
        )

        for detector_idx, (column, mean, slack, threshold) in enumerate(detectors):
            row_indices = _non_null_indices(batch[column])
            if not len(row_indices):
                continue
            values = batch[column].drop_null().to_numpy()
            value_group_ids = group_ids[row_indices]
            is_first = np.diff(value_group_ids, prepend=-1) != 0
            is_last = np.diff(value_group_ids, append=-1) != 0
            restarts = np.where(
                is_first[:, None], levels[value_group_ids, detector_idx], _NO_RESTART
            ).T.tolist()
            sides = zip(np.outer(SIGNS, values - mean).tolist(), restarts)
            pre_reset_levels = np.column_stack(
                [
                    compute_pre_reset_levels(deviations, restart, slack, threshold)
                    for deviations, restart in sides
                ]
            )
            levels[value_group_ids[is_last], detector_idx] = np.where(
                pre_reset_levels[is_last] > threshold, 0.0, pre_reset_levels[is_last]
            )
            output_indices = np.flatnonzero(
                is_last | (pre_reset_levels > threshold).any(axis=1) | every_value
            )
            output_columns = {
                "detector": np.full(len(output_indices), detector_idx, np.int32),
                "observations": np.diff(output_indices, prepend=-1),
                "observed_value": values[output_indices],
                "upper": pre_reset_levels[output_indices, 0],
                "lower": pre_reset_levels[output_indices, 1],
            }
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices[output_indices])
                        for name in keep
                    },
                    **output_columns,
                }
            )
        last_key = keys[-1].as_py()
        carryover_levels = levels[-1]


def _advance_in_place(
    levels: np.ndarray, deviation: float, slack: float, threshold: float
) -> None:
    levels += deviation
    levels -= slack
    levels[(levels < 0.0) | (levels > threshold)] = 0.0


def _extract_seeds(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the detector indices and ``(upper, lower)`` levels from the seed rows."""
    detector_indices, upper, lower = (
        rows[name].drop_null().to_numpy() for name in ("_seeded", "_upper", "_lower")
    )
    return detector_indices, np.column_stack([upper, lower])


def _non_null_indices(column: pa.Array) -> np.ndarray:
    return np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
