"""Bloom filtering before a join, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Each key sets one bit in each 64-bit word of its block. The bit array is capped at 32 MB.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40
MAX_BLOCKS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and the rest.

    The first DataFrame contains every match, plus false positives that grow as the filter fills.
    """
    if df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        # Equal values of different types hash differently, so no row can be ruled out.
        return df, df.limit(0)
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    key_hash = xxhash64(*keys)
    block = pmod(xxhash64(key_hash), lit(num_blocks))
    words = [
        bit_or(_bit_mask(col("hash"), i)).alias(f"_word{i}")
        for i in range(_WORDS_PER_BLOCK)
    ]
    # Keys in a task rarely share a block, so raw hashes shuffle less data than partial aggregates.
    hashes = keys_df.select(block.alias("_block"), key_hash.alias("hash")).repartition(
        "_block"
    )
    bloom_filter = broadcast(hashes.groupBy("_block").agg(*words))
    bit_checks = [
        col(f"_word{i}").bitwiseAND(_bit_mask(key_hash, i)) != 0
        for i in range(_WORDS_PER_BLOCK)
    ]
    might_match = [block == col("_block"), *bit_checks]
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
