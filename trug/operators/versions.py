"""Deduplication, change detection and upserts for versioned records."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import IntegralType, TimestampNTZType

from trug.operators.relational import is_broadcast
from trug.operators.sieve import split_by_bloom_filter

# Limits for range predicates. Above the key limit, a single min/max range is used instead.
_MAX_LISTED_KEYS = 5000
_MAX_RANGES = 32


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record per key by ``version_cols`` (nulls lowest), plus any ``aggregates``.

    Partial aggregation runs before the shuffle, so keys with many versions do not cause skew.
    Using an aggregate also allows this to run on streaming DataFrames.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("winner")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys).agg(latest, *agg_exprs).select(*keys, "winner.*", *aggregates)
    )


def filter_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key appears in ``incoming``.

    A small key set is broadcast, so the existing table is scanned but not shuffled.
    Otherwise, only the existing rows that pass a Bloom filter of the keys are shuffled.
    """
    if _requires_shuffle(existing, incoming.select(*keys)):
        existing, _ = split_by_bloom_filter(existing, incoming, keys)
    return existing.join(incoming.select(*keys), list(keys), "left_semi")


def build_key_range_predicate(incoming: DataFrame, column: str) -> Column:
    """Build a range predicate that matches every incoming value of ``column`` and few others.

    When pushed down to a table clustered by that column, it lets Parquet statistics skip every
    file and page between the ranges. The predicate is always true unless the column has an
    integral or ``TIMESTAMP_NTZ`` type.
    """
    data_type = incoming.schema[column].dataType
    if not isinstance(data_type, IntegralType | TimestampNTZType):
        return lit(True)
    values = incoming.select(column).dropna()
    keys = sorted(row[0] for row in values.distinct().take(_MAX_LISTED_KEYS + 1))
    if len(keys) > _MAX_LISTED_KEYS:
        bounds = values.agg(F.min(column), F.max(column)).first()
    else:
        widest_gaps = nlargest(
            _MAX_RANGES - 1, pairwise(keys), key=lambda gap: gap[1] - gap[0]
        )
        bounds = [*keys[:1], *chain.from_iterable(sorted(widest_gaps)), *keys[-1:]]
    bounds = [f"CAST('{bound}' AS {data_type.simpleString()})" for bound in bounds]
    ranges = zip(bounds[::2], bounds[1::2])
    predicates = [
        f"(`{column}` >= {low} AND `{column}` <= {high})" for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def with_previous(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the existing row for the same key, or null if there is none.

    A large ``existing`` table is shuffled, so reduce it with ``filter_by_incoming_keys`` first.
    """
    value_cols = [name for name in existing.columns if name not in keys]
    previous = existing.select(*keys, struct(*value_cols).alias("previous"))
    return incoming.join(previous, list(keys), "left")


def filter_new_or_updated(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return incoming rows with a new key or a strictly newer version, adding ``previous``."""
    existing_version = struct(
        *[col("previous")[name].alias(name) for name in version_cols]
    )
    is_new_or_updated = col("previous").isNull() | (
        struct(*version_cols) > existing_version
    )
    return with_previous(incoming, existing, keys).filter(is_new_or_updated)


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``updates`` plus the existing rows whose key is not in ``updates``.

    As in ``filter_by_incoming_keys``, existing rows are shuffled only if they may have changed.
    """
    updated_keys = updates.select(*keys)
    if not _requires_shuffle(existing, updated_keys):
        return existing.join(updated_keys, list(keys), "left_anti").unionByName(updates)
    candidates, unchanged = split_by_bloom_filter(existing, updated_keys, keys)
    return (
        candidates.join(updated_keys, list(keys), "left_anti")
        .unionByName(unchanged)
        .unionByName(updates)
    )


def _requires_shuffle(*dfs: DataFrame) -> bool:
    return not any(df.isStreaming or is_broadcast(df) for df in dfs)
