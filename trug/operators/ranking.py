"""Ranking and row numbering without shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from trug.sources.scratch import materialize
from trug.sources.tables import create_local_dataframe


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most
    ``k`` rows per group, regardless of the group's size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_k_distinct(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` distinct rows of each group, assuming tied rows are duplicates.

    Deduplicating first would shuffle every row. Instead, each partition keeps its own top ``k``
    per group, which also avoids skew from heavily duplicated rows.
    """
    partition_window = Window.partitionBy(*group_cols, "_partition").orderBy(*order_by)
    candidates = (
        df.withColumn("_partition", spark_partition_id())
        .withColumn("_rank", dense_rank().over(partition_window))
        .filter(col("_rank") <= k)
        .distinct()
    )
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        candidates.select(*df.columns, rank.alias("place"))
        .filter(col("place") <= k)
        .distinct()
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row index in the given sort order.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is collected to the driver, to compute the offsets for the global index.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(partition_stats, starts)
    ]
    return sorted_df.join(
        create_local_dataframe(df.sparkSession, offsets, "_range INT, _shift BIGINT"),
        "_range",
    ).select(*df.columns, (col("_serial") + col("_shift")).alias(index_col))
