"""Set containment joins between baskets and itemsets, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    count,
    explode_outer,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from trug.operators.relational import is_broadcast, lookup
from trug.sources.scratch import materialize

# Number of leading pattern items to check individually, which is cheaper than a set difference.
_SINGLE_LOOKUPS = 4

# An index too large to broadcast is replicated per salt bucket to reduce skew from popular items.
_SALT_BUCKETS = 16


class PatternIndex:
    """Materialized inverted index over distinct rows with a non-empty ``pattern`` itemset.

    Each pattern is keyed by its item that occurs in the fewest patterns. An equi-join compares
    each basket only with patterns keyed by its own items, so a popular item found in most
    baskets produces few candidates. The ``by`` columns are additional join keys.
    """

    def __init__(self, patterns: DataFrame, by: Sequence[str] = ()):
        self._by = by
        self._columns = [name for name in patterns.columns if name not in by]
        materialized = materialize(_with_probe_items(patterns, by))
        self._entries = materialized.withColumn("_item", get("_probe", 0))

    def matches(self, baskets: DataFrame, keep_all: bool = False) -> DataFrame:
        """Return one row per basket and pattern contained in its ``items``.

        With ``keep_all``, a left join retains every basket; unmatched rows have null pattern columns.
        """
        explode, how = (explode_outer, "left") if keep_all else (F.explode, "inner")
        basket_items = baskets.withColumn("_item", explode("items"))
        entries = self._entries
        join_keys = [*self._by, "_item"]
        if not is_broadcast(entries):
            basket_items = basket_items.withColumn(
                "_salt", pmod(F.hash(*baskets.columns), _SALT_BUCKETS)
            )
            entries = entries.withColumn(
                "_salt", F.explode(lit(list(range(_SALT_BUCKETS))))
            )
            join_keys.append("_salt")
        matched = lookup(basket_items, entries, join_keys, how, _contains_probe_from(1))
        return matched.select(*baskets.columns, *self._columns)


def count_itemsets(
    baskets: DataFrame,
    itemsets: DataFrame,
    by: Sequence[str] = (),
    known: DataFrame | None = None,
) -> DataFrame:
    """Count the baskets containing each distinct ``(by, items)`` as ``freq``, including zeros.

    Counts are reused from ``known``, a table of itemsets already mined from these baskets.
    """
    keys = [*by, "items"]
    itemsets = itemsets.select(*keys).distinct()
    uncounted = itemsets if known is None else itemsets.join(known, keys, "left_anti")
    counts = (
        PatternIndex(uncounted.withColumnRenamed("items", "pattern"), by)
        .matches(baskets.select(*keys))
        .groupBy(*by, col("pattern").alias("items"))
        .agg(count("*").alias("freq"))
    )
    if known is not None:
        counts = counts.unionByName(known.select(*keys, "freq"))
    return itemsets.join(counts, keys, "left").fillna(0, ["freq"])


def _with_probe_items(patterns: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``_probe``: the pattern's items, sorted by ascending frequency across patterns."""
    pattern_items = patterns.withColumn("_item", F.explode("pattern"))
    item_counts = pattern_items.groupBy(*by, "_item").agg(count("*").alias("_uses"))
    sorted_items = sort_array(collect_set(struct("_uses", "_item")))
    return (
        pattern_items.join(item_counts, [*by, "_item"])
        .groupBy(*patterns.columns)
        .agg(sorted_items["_item"].alias("_probe"))
    )


def _contains_probe_from(position: int) -> Column:
    """Check whether the basket contains every ``_probe`` item from ``position`` onward."""
    if position == _SINGLE_LOOKUPS:
        contains_rest = size(array_except("_probe", "items")) == 0
    else:
        contains_rest = array_contains(
            "items", get("_probe", position)
        ) & _contains_probe_from(position + 1)
    return (size("_probe") <= position) | contains_rest
