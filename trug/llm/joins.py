"""Join helpers that check table size before broadcasting and avoid skew from hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from trug.operators.relational import unique_column_name
from trug.operators.skew import salted_join
from trug.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_VALUE = 16


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi or anti join on ``doc_id``, shuffling texts only if ``ids`` is too big to broadcast."""
    id_col = unique_column_name(docs, "wanted")
    ids = materialize(ids.select(col("doc_id").alias(id_col)).distinct())
    lookup_df = broadcast(ids) if is_broadcastable(ids) else ids
    return docs.join(lookup_df, col("doc_id") == col(id_col), how)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    weight_col: str,
    salt_source: Column,
) -> DataFrame:
    """Left join, broadcasting a small ``lookup_df`` to avoid a shuffle and salting otherwise."""
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")
    return salted_join(df, lookup_df, join_key, weight_col, salt_source)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a stored table is measured to fit ``MAX_BROADCAST_BYTES`` in memory."""
    row_text = concat_ws("", *[col(name).cast("string") for name in df.columns])
    row_bytes = octet_length(row_text) + _BYTES_PER_VALUE * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
