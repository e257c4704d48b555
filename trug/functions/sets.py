"""Set operations on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_get,
    coalesce,
    collect_set,
    format_string,
    lit,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

MAX_SUBSET_ITEMS = 16


def sorted_set(values: Column | str) -> Column:
    """Aggregate the distinct non-null values into an ascending array."""
    return sort_array(collect_set(values))


def as_set(items: Column | str) -> Column:
    """Drop null elements, deduplicate and sort ascending. A null array becomes empty."""
    return sort_array(array_distinct(array_compact(coalesce(items, array()))))


def subset_masks(items: Column | str, max_items: int = MAX_SUBSET_ITEMS) -> Column:
    """Return one bitmask per non-empty subset. Fails on sets larger than ``max_items``."""
    count = size(items)
    return (
        when(count > max_items, raise_error(_too_many_items_message(count, max_items)))
        .when(count > 0, sequence(lit(1), F.pow(2, count).cast("int") - 1))
        .otherwise(array())
    )


def select_by_mask(items: Column | str, mask: Column | str) -> Column:
    """Select the elements whose corresponding bit is set in ``mask``."""
    return F.filter(items, lambda _, position: bit_get(mask, position) == 1)


def subsets(items: Column | str) -> Column:
    """Return all non-empty subsets of a sorted set, by descending size, then lexicographically."""
    unsorted = transform(subset_masks(items), lambda mask: select_by_mask(items, mask))
    keyed = transform(
        unsorted, lambda subset: struct(-size(subset), subset.alias("subset"))
    )
    return sort_array(keyed)["subset"]


def _too_many_items_message(count: Column, max_items: int) -> Column:
    message = f"cannot list the subsets of %d items; the most is {max_items}"
    return format_string(message, count)
