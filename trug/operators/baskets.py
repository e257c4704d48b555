"""Operations on baskets: rows with a key and ``items``, a sorted array of distinct items.

A basket holds distinct products, so its size is bounded by product cardinality rather than by
its line count. Each task deduplicates its lines map-side before the shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    count,
    explode_outer,
    size,
    sort_array,
)

from trug.functions.sets import as_set, sorted_set
from trug.operators.versions import with_previous
from trug.sources.tables import create_local_dataframe


def build_baskets(
    lines: DataFrame, keys: Sequence[str] = ("purchase",), item_col: str = "label"
) -> DataFrame:
    """Collect the distinct non-null values of ``item_col`` into one basket per key.

    List the highest-cardinality key first: Spark sorts fastest when the first key decides the order.
    """
    return lines.groupBy(*keys).agg(sorted_set(item_col).alias("items"))


def filter_larger_than(baskets: DataFrame, size_limit: int) -> DataFrame:
    """Return the baskets with strictly more than ``size_limit`` items."""
    return baskets.filter(size("items") > size_limit)


def merge(baskets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge baskets that share a key by taking the union of their items."""
    return build_baskets(
        baskets.select(*keys, explode_outer("items").alias("item")), keys, "item"
    )


def extend_baskets(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the baskets that ``updates`` create or extend, with previous items as ``before``."""
    previous_items = coalesce("previous.items", array())
    merged_items = sort_array(array_union(previous_items, "items"))
    return (
        with_previous(updates, existing.select(*keys, "items"), keys)
        .select(*keys, merged_items.alias("items"), previous_items.alias("before"))
        .filter(size("items") > size("before"))
    )


def count_baskets(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the ``baskets`` in each group."""
    return baskets.groupBy(*group_cols).agg(count("*").alias("baskets"))


def from_drafts(drafts: DataFrame) -> DataFrame:
    """Convert caller-supplied ``(basket_id, item_labels)`` rows to baskets."""
    return drafts.select("basket_id", as_set("item_labels").alias("items"))


def from_rows(
    spark: SparkSession,
    rows: Iterable[tuple[object, Sequence[str] | None]],
    id_type: str = "BIGINT",
) -> DataFrame:
    """Create baskets from in-memory ``(id, labels)`` pairs."""
    return from_drafts(
        create_local_dataframe(
            spark, rows, f"basket_id {id_type}, item_labels ARRAY<STRING>"
        )
    )
