"""Join and union helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, xxhash64


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join a large DataFrame to a typically small lookup table on string ``keys``.

    ``where`` is an optional extra join condition.

    A broadcast table is several times faster to probe when it has a single numeric key, so the
    join key is a hash of ``keys``. The keys themselves are then compared using ``between`` with
    equal bounds, which the optimizer does not treat as an additional equi-join key.
    """
    right_keys = [f"_table_{name}" for name in keys]
    if rows.select(*keys).dtypes == table.select(*keys).dtypes:
        condition = [col(a).between(col(b), col(b)) for a, b in zip(keys, right_keys)]
        condition.append(xxhash64(*keys) == xxhash64(*right_keys))
    else:
        # Equal values of different types hash differently, so join on the keys directly.
        condition = [col(a) == col(b) for a, b in zip(keys, right_keys)]
    if where is not None:
        condition.append(where)
    right_df = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    return rows.join(right_df, condition, how).drop(*right_keys)


def is_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table fits within Spark's auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def join_group_stats(
    rows: DataFrame, stats: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join ``stats``, which has one row per group, to the rows of each group.

    Without ``group_cols``, the statistics are global and are added as scalar subqueries.
    """
    if group_cols:
        return rows.join(stats, list(group_cols))
    return rows.withColumns(
        {name: stats.select(name).scalar() for name in stats.columns}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected
