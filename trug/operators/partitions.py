"""Size scan and shuffle partitions by row count to keep task memory independent of table size."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trug.operators.sieve import split_by_bloom_filter
from trug.sources.scratch import materialize

ROWS_PER_TASK = 500_000


def estimate_partition_count(*tables: DataFrame) -> int:
    """Estimate partitions from the materialized tables' row counts, with at least one per core."""
    num_partitions = sum(table.count() for table in tables) // ROWS_PER_TASK + 1
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, num_partitions)


@contextmanager
def shuffles_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily size shuffles with ``estimate_partition_count`` and disable AQE coalescing.

    Spark coalesces partitions by compressed size, but narrow rows take many times more memory
    in a sort or hash table. Unlike an explicit repartition, this still allows broadcast joins
    and skew join optimization. The settings apply to the whole session and are restored on exit.
    """
    settings = {
        "spark.sql.shuffle.partitions": estimate_partition_count(*tables),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with _override_conf(tables[0].sparkSession, settings):
        yield


@contextmanager
def scans_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily split file scans into about ``estimate_partition_count(table)`` partitions.

    Spark also splits files by compressed size, so a task that sorts its input could otherwise spill.
    """
    settings = {"spark.sql.files.minPartitionNum": estimate_partition_count(table)}
    with _override_conf(table.sparkSession, settings):
        yield


def deduplicate_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of a materialized DataFrame, range-partitioned by ``keys``.

    Colocating rows with nearby keys improves compression in both shuffles and files.
    """
    return df.repartitionByRange(estimate_partition_count(df), *keys).distinct()


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows from a materialized DataFrame. Keys may be null or non-unique.

    Keys are counted first, so full rows are shuffled only if their key may be duplicated.
    """
    partitioned_keys = df.select(*keys).repartitionByRange(
        estimate_partition_count(df), *keys
    )
    counts = partitioned_keys.groupBy(*keys).agg(count("*").alias("_rows"))
    duplicate_keys = materialize(counts.filter(col("_rows") > 1).select(*keys))
    possible_duplicates, unique_rows = split_by_bloom_filter(df, duplicate_keys, keys)
    return unique_rows.unionByName(deduplicate_by_range(possible_duplicates, keys))


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
