"""Exact corpus-wide counts of 64-bit keys, shuffled as arrays instead of one row per key."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from trug.llm.arrays import (
    KeyIndex,
    hash_combine,
    flatten_lists,
    grouped,
    argsort_hashes,
    list_array,
    run_starts,
    value_counts,
    pair_counts,
)
from trug.llm.workers import Columns, map_text_partitions

# Number of keys a task buffers before emitting or merging their counts.
_KEYS_PER_BATCH = 1 << 21


def count_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    num_shards: int,
    min_count: int = 1,
) -> DataFrame:
    """Return ``key`` and ``count`` for extracted keys that occur at least ``min_count`` times.

    Map-side aggregation means each key is shuffled once per input chunk, regardless of frequency.
    Keys are then hash-partitioned into ``num_shards`` shards, which a task loads one at a time.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(extract_keys(batch["text"]))
            if sum(map(len, buffer)) >= _KEYS_PER_BATCH:
                yield _count_keys_by_shard(np.concatenate(buffer), num_shards)
                buffer = []
        if buffer:
            yield _count_keys_by_shard(np.concatenate(buffer), num_shards)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, flatten_lists(batch["keys"])[0]])
            counts = np.concatenate([counts, flatten_lists(batch["counts"])[0]])
            order = np.argsort(keys)
            starts = run_starts(keys[order])
            keys = keys[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
        is_frequent = counts >= min_count
        yield pa.record_batch({"key": keys[is_frequent], "count": counts[is_frequent]})

    schema = "shard LONG, keys ARRAY<LONG>, counts ARRAY<INT>"
    partial_counts = map_text_partitions(docs.select("text"), count_partition, schema)
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "key LONG, count LONG"
    )


def count_pairs(
    docs: DataFrame,
    extract_pairs: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    num_shards: int,
    min_count: int = 1,
    hot_firsts: Sequence[int] = (),
) -> DataFrame:
    """Count pairs like ``count_keys``, returning ``first``, ``second``, ``key`` and ``count``.

    ``key`` is the combined hash of the pair. Pairs are sharded by their first key, so runs of that
    key compress equally well at any shard count. Pairs whose first key is in ``hot_firsts`` are
    distributed across all shards to avoid skew.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, hot_keys = [], KeyIndex(np.array(hot_firsts, np.int64))
        for batch in batches:
            buffer.append(extract_pairs(batch["text"]))
            if sum(len(first) for first, _ in buffer) >= _KEYS_PER_BATCH:
                yield _count_pairs_by_shard(
                    *map(np.concatenate, zip(*buffer)), num_shards, hot_keys
                )
                buffer = []
        if buffer:
            yield _count_pairs_by_shard(
                *map(np.concatenate, zip(*buffer)), num_shards, hot_keys
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, buffer = [np.empty(0, np.int64)] * 3, []
        for batch in batches:
            buffer.append(
                [
                    flatten_lists(batch[name])[0]
                    for name in ("firsts", "seconds", "counts")
                ]
            )
            if sum(len(first) for first, _, _ in buffer) >= _KEYS_PER_BATCH:
                totals, buffer = _merge_pair_counts([totals, *buffer]), []
        first, second, counts = _merge_pair_counts([totals, *buffer], min_count)
        keys = hash_combine(first, second)
        yield pa.record_batch(
            {"first": first, "second": second, "key": keys, "count": counts}
        )

    schema = "shard INT, firsts ARRAY<LONG>, seconds ARRAY<LONG>, counts ARRAY<INT>"
    partial_counts = map_text_partitions(docs.select("text"), count_partition, schema)
    by_shard = partial_counts.repartitionById(num_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        merge_counts, "first LONG, second LONG, key LONG, count LONG"
    )


def _merge_pair_counts(
    partials: list[list[np.ndarray]], min_count: int = 1
) -> list[np.ndarray]:
    first, second, counts = map(np.concatenate, zip(*partials))
    keys = hash_combine(first, second)
    order = argsort_hashes(keys)
    starts = run_starts(keys[order])
    totals = np.add.reduceat(counts[order], starts)
    frequent_runs = np.flatnonzero(totals >= min_count)
    unique_indices = order[starts[frequent_runs]]
    return [first[unique_indices], second[unique_indices], totals[frequent_runs]]


def _count_pairs_by_shard(
    first: np.ndarray, second: np.ndarray, num_shards: int, hot_keys: KeyIndex
) -> Columns:
    (first, first_keys), (second, second_keys) = pd.factorize(first), pd.factorize(
        second
    )
    # This produces runs of equal first keys, which compress well in the shuffle.
    first, second, counts = pair_counts(first, second)
    shard_ids = (hash_combine(first_keys, 0) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )[first]
    hot_rows = np.flatnonzero((hot_keys.find(first_keys) >= 0)[first])
    shard_ids[hot_rows] = (
        hash_combine(first_keys[first[hot_rows]], second_keys[second[hot_rows]])
        % num_shards
    )
    order, nonempty_shards, lengths = grouped(shard_ids)
    return {
        "shard": nonempty_shards,
        "firsts": list_array(first_keys[first[order]], lengths),
        "seconds": list_array(second_keys[second[order]], lengths),
        "counts": list_array(counts[order], lengths),
    }


def _count_keys_by_shard(occurrences: np.ndarray, num_shards: int) -> Columns:
    keys, counts = value_counts(occurrences)
    shard_ids = (hash_combine(keys, 0) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    nonempty_shards, lengths = value_counts(shard_ids)
    return {
        "shard": nonempty_shards,
        "keys": list_array(keys[order], lengths),
        "counts": list_array(counts[order], lengths),
    }
