"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class ScratchSpace:
    """A task's spill directory and the memory budget, in bytes, for each of its arrays and queues.

    Spill files are anonymous, so they never outlive the task that opened them. Spilling is disabled if ``folder`` is None.
    """

    folder: str | None = None
    memory_bytes: int = 1 << 24

    @property
    def block_items(self) -> int:
        """Number of items per block, sized so that all working arrays fit in memory together."""
        return max(1, self.memory_bytes // 256)

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block_items, length))
            for start in range(0, length, self.block_items)
        ]

    def must_spill(self, num_bytes: int) -> bool:
        return self.folder is not None and num_bytes > self.memory_bytes

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        if not self.must_spill(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.file() as backing_file:
            return np.asarray(np.memmap(backing_file, dtype, "w+", shape=length))


class BucketQueue:
    """A priority queue of numbers with one FIFO bucket per priority.

    When the buffered items exceed the memory limit, each bucket's buffer is flushed to an extent of a spill file.
    """

    def __init__(
        self, scratch: ScratchSpace, num_priorities: int = 1, dtype: type = np.int64
    ):
        self._scratch, self._dtype = scratch, dtype
        self._extents = [deque() for _ in range(num_priorities)]
        self._buffers = [[] for _ in range(num_priorities)]
        self._buffered, self._file = 0, None

    def __enter__(self) -> BucketQueue:
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, items: np.ndarray) -> None:
        if len(items):
            self._buffers[priority].append(items.astype(self._dtype))
            self._buffered += self._buffers[priority][-1].nbytes
        if self._scratch.must_spill(self._buffered):
            self._spill()

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Pop a bucket's items block by block in FIFO order, including items pushed during iteration."""
        extents = self._extents[priority]
        while extents or self._buffers[priority]:
            items = (
                self._read(*extents.popleft()) if extents else self._unbuffer(priority)
            )
            yield from (items[block] for block in self._scratch.blocks(len(items)))

    def drain_backwards(self, priority: int) -> Iterator[np.ndarray]:
        extents = self._extents[priority]
        while extents or self._buffers[priority]:
            items = (
                self._unbuffer(priority)
                if self._buffers[priority]
                else self._read(*extents.pop())
            )
            yield from (
                items[::-1][block] for block in self._scratch.blocks(len(items))
            )

    def _unbuffer(self, priority: int) -> np.ndarray:
        items = np.concatenate(self._buffers[priority])
        self._buffers[priority] = []
        self._buffered -= items.nbytes
        return items

    def _spill(self) -> None:
        self._file = self._file or self._scratch.file()
        for priority in (
            priority for priority, buffer in enumerate(self._buffers) if buffer
        ):
            offset = self._file.seek(0, os.SEEK_END)
            self._extents[priority].append(
                (offset, self._file.write(self._unbuffer(priority).data))
            )

    def _read(self, offset: int, num_bytes: int) -> np.ndarray:
        self._file.seek(offset)
        return np.frombuffer(self._file.read(num_bytes), self._dtype)
