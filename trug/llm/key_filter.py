"""A size-bounded Bloom filter that drops most non-matching keys before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from trug.llm.joins import MAX_BROADCAST_BYTES

# A key's upper 32 bits select a 64-bit block. The six bits at each of these offsets select a bit
# within that block.
_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. It has no false negatives; false positives increase as it fills."""

    blocks: np.ndarray
    size: int

    @classmethod
    def of(cls, df: DataFrame, bits_per_key: int) -> BloomFilter:
        """Build a filter from a materialized table whose ``key`` is a well-mixed 64-bit hash."""
        num_keys = df.count()
        blocks = np.zeros(
            min(num_keys * bits_per_key // 64 + 1, MAX_BROADCAST_BYTES // 8), np.int64
        )
        block_index = (
            (shiftrightunsigned("key", 32) % len(blocks)).cast("int").alias("block")
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in _SHIFTS
            )
        )
        block_masks = (
            df.groupBy(block_index).agg(bit_or(bitmask).alias("bits")).toArrow()
        )
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks, num_keys)

    def __len__(self) -> int:
        return self.size

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table."""
        upper_bits = (keys >> 32).astype(np.uint32)
        blocks = self.blocks[upper_bits % np.uint32(len(self.blocks))]
        might_contain = np.ones(len(keys), np.int64)
        for shift in _SHIFTS:
            might_contain &= blocks >> (keys >> shift & 63)
        return might_contain.astype(bool)
