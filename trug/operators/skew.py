"""Salted joins that mitigate key skew, with or without adaptive query execution.

Rows with a hot or null key are salted by a hash of ``salt_by``, and the lookup table's row for that
key is replicated for every salt value. The choice of hot keys never affects the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trug.operators.relational import unique_column_name

# Salt up to this many of the most frequent keys, so no other key has over 1% of the rows.
MAX_HOT_KEYS = 100
MIN_HOT_ROWS = 200


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, salt_by: Column
) -> DataFrame:
    """Left join to a materialized lookup table with one row per key, salting hot keys.

    ``count_col`` is the column of ``lookup_df`` that holds each key's row count in ``df``.
    """
    hot_keys = (
        lookup_df.filter(col(count_col) >= MIN_HOT_ROWS)
        .orderBy(desc(count_col))
        .limit(MAX_HOT_KEYS)
    )
    hot_hashes = [row[0] for row in hot_keys.select(xxhash64(key)).collect()]
    return _salt_and_join(df, lookup_df, key, hot_hashes, salt_by, "left")


def salted_join_with_sketch(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner join a materialized DataFrame to a lookup table with one row per key, salting hot keys.

    Needs no key counts: one extra scan finds the hot keys with a fixed-size frequent-items sketch.
    """
    hashes = df.select(xxhash64(key).alias("hash"))
    hot_hashes = hashes.freqItems(["hash"], 1 / MAX_HOT_KEYS).first()[0]
    return _salt_and_join(df, lookup_df, key, hot_hashes, salt_by, "inner")


def _salt_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_hashes: list[int],
    salt_by: Column,
    how: str,
) -> DataFrame:
    is_hot = col(key).isNull() | xxhash64(key).isin(hot_hashes)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = unique_column_name(df, unique_column_name(lookup_df, "salt"))
    salted_df = df.withColumn(
        salt_col, when(is_hot, pmod(F.hash(salt_by), num_salts)).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)
