"""Distributed key lookup and summation, using arrays of keys instead of one row per key."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, size

from trug.llm.arrays import (
    KeyIndex,
    hash_combine,
    flatten_lists,
    grouped,
    list_array,
    parent_indices,
    concat_ranges,
    run_starts,
    value_counts,
)
from trug.llm.workers import Columns, map_batches
from trug.operators.skew import MAX_HOT_KEYS

# Target number of keys per shard, counting both table keys and lookup keys.
_SHARD_KEYS = 1 << 20


def key_sums(key_lists: DataFrame, table: DataFrame) -> DataFrame:
    """Look up each distinct ``row``'s ``keys`` in ``table`` and sum the matches as ``value``.

    Rows with no match are omitted. Both inputs must be materialized, and the table must have one
    ``value`` per ``key``, a well-mixed 64-bit hash. Both are sharded by key, except for hot keys:
    their lookups are sharded by row and their values are replicated to every shard. The partial
    sums from each shard are then merged by source batch.
    """
    hot_keys = _find_hot_keys(key_lists)
    num_lookups = key_lists.agg(F.sum(size("keys"))).first()[0] or 0
    min_shards = (num_lookups + table.count()) // _SHARD_KEYS + 1
    num_shards = max(key_lists.sparkSession.sparkContext.defaultParallelism, min_shards)

    def shard_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hot_index = KeyIndex(np.array(hot_keys, np.int64))
        for batch in batches:
            keys, lengths = flatten_lists(batch["keys"])
            rows = np.repeat(batch["row"].to_numpy(), lengths)
            shard_ids = (
                np.where(hot_index.find(keys) < 0, keys, hash_combine(rows, 0))
                % num_shards
            )
            order, used_shards, sizes = grouped(
                shard_ids.astype(np.min_scalar_type(num_shards))
            )
            yield {
                "shard": used_shards,
                "batch": np.repeat(rows[:1], len(used_shards)),
                "rows": list_array(rows[order], sizes),
                "keys": list_array(keys[order], sizes),
            }

    entries = _shard_entries(table, num_shards, hot_keys, _SHARD_KEYS)
    schema = "shard INT, batch LONG, rows ARRAY<LONG>, keys ARRAY<LONG>"
    lookups = map_batches(key_lists.select("row", "keys"), shard_lookups, schema)
    left, right = (
        df.repartitionById(num_shards, "shard").groupBy("shard")
        for df in (lookups, entries)
    )
    partial_sums = left.cogroup(right).applyInArrow(
        _shard_sums, "batch LONG, rows ARRAY<LONG>, sums ARRAY<DOUBLE>"
    )
    return partial_sums.groupBy("batch").applyInArrow(
        _batch_sums, "row LONG, value DOUBLE"
    )


def _shard_entries(
    table: DataFrame, num_shards: int, hot_keys: list[int], buffer_size: int
) -> DataFrame:
    """Group the table into ``keys`` and ``values`` arrays by ``shard``.

    Hot keys are replicated to every shard. Each task buffers ``buffer_size`` entries before
    splitting them, so the arrays stay long even when there are many shards.
    """

    def group_by_shard(batches: list[pa.RecordBatch]) -> Columns:
        keys, values = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        is_hot = KeyIndex(np.array(hot_keys, np.int64)).find(keys) >= 0
        replica_counts = np.where(is_hot, num_shards, 1)
        shard_ids = concat_ranges(
            np.where(is_hot, 0, keys % num_shards), replica_counts
        )
        order, used_shards, sizes = grouped(
            shard_ids.astype(np.min_scalar_type(num_shards))
        )
        entry_indices = parent_indices(replica_counts)[order]
        return {
            "shard": used_shards,
            "keys": list_array(keys[entry_indices], sizes),
            "values": list_array(values[entry_indices], sizes),
        }

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_size:
                yield group_by_shard(buffer)
                buffer = []
        if buffer:
            yield group_by_shard(buffer)

    schema = "shard INT, keys ARRAY<LONG>, values ARRAY<DOUBLE>"
    return map_batches(table.select("key", "value"), shard_batches, schema)


def _find_hot_keys(key_lists: DataFrame) -> list[int]:
    """Return the most frequent keys among the per-batch heavy hitters.

    A key with a large share of all lookups has at least that share of some batch.
    """

    def find_heavy_hitters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys, counts = value_counts(flatten_lists(batch["keys"])[0])
            is_heavy_hitter = counts * MAX_HOT_KEYS >= counts.sum()
            yield {"key": keys[is_heavy_hitter], "count": counts[is_heavy_hitter]}

    candidates = map_batches(
        key_lists.select("keys"), find_heavy_hitters, "key LONG, count LONG"
    )
    totals = candidates.groupBy("key").agg(F.sum("count").alias("count"))
    return [row.key for row in totals.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def _shard_sums(dealt: pa.Table, table: pa.Table) -> pa.Table:
    keys, lengths = flatten_lists(dealt["keys"])
    table_keys, values = (flatten_lists(table[name])[0] for name in ("keys", "values"))
    entry_indices = KeyIndex(table_keys).find(keys)
    hits = np.flatnonzero(entry_indices >= 0)
    rows = flatten_lists(dealt["rows"])[0][hits]
    starts = run_starts(rows)
    sums = np.add.reduceat(values[entry_indices[hits]], starts)
    sizes = np.bincount(parent_indices(lengths)[hits[starts]], minlength=len(dealt))
    list_columns = {
        "rows": list_array(rows[starts], sizes),
        "sums": list_array(sums, sizes),
    }
    return pa.table({"batch": dealt["batch"], **list_columns})


def _batch_sums(parts: pa.Table) -> pa.Table:
    rows, sums = (flatten_lists(parts[name])[0] for name in ("rows", "sums"))
    order = np.argsort(rows, kind="stable")
    starts = run_starts(rows[order])
    return pa.table(
        {"row": rows[order[starts]], "value": np.add.reduceat(sums[order], starts)}
    )
