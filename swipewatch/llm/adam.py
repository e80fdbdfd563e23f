"""The Adam optimizer (Kingma and Ba, 2015) for a flat parameter array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from swipewatch.llm.arrays import aligned_zeros, even_parts, whole_rows

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
# Sized so that a block's arrays stay in the CPU cache across all passes of a step.
_BLOCK_SIZE = 40_000
# First moments with no gradient are flushed to zero before they decay into subnormals, which are very slow on CPUs.
_FLUSH_STEPS, _NEGLIGIBLE_MEAN = 64, 1e-30


class SparseRowGradient(NamedTuple):
    """Gradient for parameters that start with a table, where only ``rows`` (sorted ascending) have nonzero gradients."""

    rows: np.ndarray
    of_rows: np.ndarray
    of_rest: np.ndarray


class Adam:
    def __init__(
        self, parameters: np.ndarray, learning_rate: float, epsilon: float = 1e-8
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._floor, self._mean_share, self._square_share = (
            np.array(value, parameters.dtype)
            for value in (epsilon, 1 - _MEAN_DECAY, 1 - _SQUARE_DECAY)
        )
        self._mean, self._square = (
            aligned_zeros(len(parameters), parameters.dtype) for _ in range(2)
        )
        self._change, self._root = (
            aligned_zeros(_BLOCK_SIZE, parameters.dtype) for _ in range(2)
        )

    def step(self, gradient: np.ndarray | SparseRowGradient) -> None:
        """Update the parameters in place. Dense and sparse forms of ``gradient`` produce the same update."""
        self._steps += 1
        step_size = (
            self._rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        step_size = np.array(step_size, self._parameters.dtype)
        dense_gradient = (
            gradient.of_rest if isinstance(gradient, SparseRowGradient) else gradient
        )
        table_size = len(self._parameters) - len(dense_gradient)
        parameters = self._parameters[table_size:]
        exp_avgs = self._mean[table_size:]
        exp_avg_sqs = self._square[table_size:]
        for block in even_parts(len(dense_gradient), _BLOCK_SIZE):
            exp_avg = exp_avgs[block]
            exp_avg_sq = exp_avg_sqs[block]
            self._follow(exp_avg, exp_avg_sq, dense_gradient[block])
            self._move(parameters[block], exp_avg, exp_avg_sq, step_size)
        if table_size:
            self._move_table(table_size, gradient, step_size)
        if self._steps % _FLUSH_STEPS == 0:
            self._mean[np.abs(self._mean) < _NEGLIGIBLE_MEAN] = 0

    def _move_table(
        self, table_size: int, gradient: SparseRowGradient, step_size: np.ndarray
    ) -> None:
        """Update every table row. For rows without a gradient, the moment estimates only need to decay."""
        rows = gradient.rows
        width = gradient.of_rows.shape[1]
        exp_avgs = self._mean[:table_size].reshape(-1, width)
        exp_avg_sqs = self._square[:table_size].reshape(-1, width)
        new_exp_avgs = exp_avgs.take(rows, 0)
        new_exp_avg_sqs = exp_avg_sqs.take(rows, 0)
        for block in even_parts(new_exp_avgs.size, _BLOCK_SIZE):
            self._follow(
                new_exp_avgs.ravel()[block],
                new_exp_avg_sqs.ravel()[block],
                gradient.of_rows.ravel()[block],
            )
        exp_avgs, exp_avg_sqs, new_exp_avgs, new_exp_avg_sqs = map(
            whole_rows, (exp_avgs, exp_avg_sqs, new_exp_avgs, new_exp_avg_sqs)
        )
        blocks = even_parts(table_size, _BLOCK_SIZE, width)
        boundaries = rows.searchsorted(
            [block.stop // width for block in blocks]
        ).tolist()
        for block, row_slice in zip(blocks, map(slice, [0, *boundaries], boundaries)):
            exp_avg = self._mean[block]
            exp_avg_sq = self._square[block]
            active_rows = rows[row_slice]
            delta = self._change[: len(exp_avg)]
            exp_avg -= np.multiply(exp_avg, self._mean_share, delta)
            exp_avgs[active_rows] = new_exp_avgs[row_slice]
            exp_avg_sq -= np.multiply(exp_avg_sq, self._square_share, delta)
            exp_avg_sqs[active_rows] = new_exp_avg_sqs[row_slice]
            self._move(self._parameters[block], exp_avg, exp_avg_sq, step_size)

    def _follow(
        self, exp_avg: np.ndarray, exp_avg_sq: np.ndarray, gradient: np.ndarray
    ) -> None:
        delta = np.subtract(gradient, exp_avg, self._change[: len(exp_avg)])
        delta *= self._mean_share
        exp_avg += delta
        np.square(gradient, delta)
        delta -= exp_avg_sq
        delta *= self._square_share
        exp_avg_sq += delta

    def _move(
        self,
        parameters: np.ndarray,
        exp_avg: np.ndarray,
        exp_avg_sq: np.ndarray,
        step_size: np.ndarray,
    ) -> None:
        denominator = np.sqrt(exp_avg_sq, self._root[: len(exp_avg)])
        denominator += self._floor
        delta = np.multiply(exp_avg, step_size, self._change[: len(exp_avg)])
        delta /= denominator
        parameters -= delta
