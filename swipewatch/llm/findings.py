"""Join an operator's results back to the corpus while shuffling as little of the corpus as possible.

Results within the broadcast limit are broadcast. For larger results, only a Bloom filter of the join keys is broadcast,
sized to fit that limit. Rows that pass the filter are shuffled for the join, and all others skip the shuffle. A false
positive only shuffles a row unnecessarily, so the output is the same at every size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from swipewatch.operators.bounded import get_broadcast_limit, fits_broadcast
from swipewatch.session import materialize

_BYTES_PER_BLOCK = 24
_KEYS_PER_BLOCK = 4
# With more keys than bits in a block, nearly every row would pass the filter.
_MAX_KEYS_PER_BLOCK = 64
# Offsets of the three bit indices within a key's hash.
_BIT_INDEX_SHIFTS = (46, 52, 58)


class SparseLookup:
    """A materialized lookup table that covers a subset of a much larger table's rows and joins to it on ``key``."""

    def __init__(self, table: DataFrame, key: str = "doc_id"):
        self.table, self._key = materialize(table), key
        self._filter = (
            None if fits_broadcast(self.table) else KeyBloomFilter(self.table, key)
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Compute ``df.join(table, key, how)``. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``."""
        if self._filter is None:
            return df.join(broadcast(self.table), self._key, how)
        candidates, unmatched = self._filter.split(df)
        joined = candidates.join(self.table.hint("merge"), self._key, how)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )


class KeyBloomFilter:
    """A blocked Bloom filter of a materialized table's ``key``: each key sets three bits in one 64-bit block."""

    def __init__(self, table: DataFrame, key: str):
        self._key = key
        self._type = table.schema[key].dataType
        n_keys = table.count()
        self._n_blocks = min(
            n_keys // _KEYS_PER_BLOCK + 1,
            get_broadcast_limit(table.sparkSession) // _BYTES_PER_BLOCK,
        )
        self._blocks = None
        if n_keys < self._n_blocks * _MAX_KEYS_PER_BLOCK:
            block, mask = self._place(col(key))
            self._blocks = materialize(
                table.groupBy(block.alias("block")).agg(bit_or(mask).alias("bits"))
            )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        if self._blocks is None:
            return df, df.limit(0)
        block, mask = self._place(col(f"tested.{self._key}").cast(self._type))
        might_contain = (block == col("bloom.block")) & (
            col("bloom.bits").bitwiseAND(mask) == mask
        )
        probe_side = df.alias("tested")
        bloom = broadcast(self._blocks.alias("bloom"))
        return probe_side.join(bloom, might_contain, "left_semi"), probe_side.join(
            bloom, might_contain, "left_anti"
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        bit_indices = (
            shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_INDEX_SHIFTS
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), bit_idx)
            for bit_idx in bit_indices
        )
        return pmod(key_hash, lit(self._n_blocks)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )
