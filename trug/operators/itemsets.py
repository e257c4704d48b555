"""Exact frequent itemset mining over multiple groups of baskets at once.

Implements pattern growth with joins and aggregations. Two scans of the baskets count single items
and then pairs of frequent items. Larger itemsets are mined from a projected database whose rows
``(prefix, suffix, freq)`` represent ``freq`` baskets containing both arrays. Each iteration

1. collects the frequent extensions of each prefix, in ascending order of frequency;
2. prunes each suffix to those extensions, and aggregates identical rows;
3. moves each remaining item into the prefix in turn, and counts the items after it.

An itemset is only extended with more frequent items, and few of those co-occur with it often. The
third scan therefore reduces the baskets to a table whose size depends on the number of patterns
rather than the number of baskets. Once every prefix has few enough extensions, the subsets of the
suffixes are counted directly.

The baskets are joined only to model-sized tables and so are not shuffled. Every aggregation is a
sum with map-side partial aggregation, which avoids skew from popular items or dominant groups.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from trug.functions.expressions import prevent_inlining
from trug.functions.measures import share_at_least
from trug.functions.sets import select_by_mask, subset_masks
from trug.operators.baskets import count_baskets
from trug.operators.relational import join_group_stats, lookup, union_all
from trug.sources.scratch import materialize

# Count all suffix subsets directly once no prefix has more than this many extensions.
DIRECT_WIDTH = 12

# A frequent itemset larger than this has billions of subsets, all of which are also frequent.
MAX_ITEMSET_SIZE = 30


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    by: Sequence[str] = (),
    max_size: int | None = None,
    skip_redundant: bool = False,
) -> DataFrame:
    """Mine all non-empty itemsets that meet ``min_support`` within their group.

    Returns the ``by`` columns, ``items`` (sorted), ``freq`` and the group's number of
    ``baskets``. Materialize the input first, since it is scanned more than once. The ``by``
    columns must not be null. ``max_size`` limits the size of the itemsets mined.

    An itemset is free if all its non-empty proper subsets have higher support. ``skip_redundant``
    only guarantees itemsets made of a free itemset plus one item. These give every consequent at
    its highest confidence, and remain few even if a very large basket is itself frequent.
    """
    is_frequent = share_at_least("freq", "baskets", min_support)
    basket_items = baskets.select(
        *by, "items", posexplode("items").alias("position", "item")
    )
    counts = basket_items.groupBy(*by, "item").agg(F.count("*").alias("freq"))
    frequent_items = materialize(
        join_group_stats(counts, count_baskets(baskets, by), by).filter(is_frequent)
    )

    results = [frequent_items.withColumn("items", array("item")).drop("item")]
    if max_size != 1:
        results += _mine_larger_itemsets(
            basket_items, frequent_items, by, is_frequent, max_size, skip_redundant
        )
    itemsets = union_all(results).select(
        *by, sort_array("items").alias("items"), "freq", "baskets"
    )
    if max_size is not None:
        itemsets = itemsets.filter(F.size("items") <= max_size)
    return materialize(itemsets)


def _mine_larger_itemsets(
    basket_items: DataFrame,
    frequent_items: DataFrame,
    by: Sequence[str],
    is_frequent: Column,
    max_size: int | None,
    skip_redundant: bool,
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of two or more items found in each iteration."""
    group_cols = [*by, "baskets"]
    counts = _count_pairs(basket_items, frequent_items, by)
    projected = basket_items.select(
        *by,
        array("item").alias("prefix"),
        col("items").alias("suffix"),
        lit(1).alias("freq"),
    )
    free_itemsets = frequent_items.select(
        *by, array("item").alias("subset"), col("freq").alias("subset_freq")
    )
    for size in count(2):
        frequent = counts.filter(is_frequent)
        if skip_redundant and size > 2:
            frequent = (
                _with_free_subsets(frequent, free_itemsets, by)
                .select(frequent.columns)
                .distinct()
            )
        extensions = materialize(_collect_extensions(frequent, group_cols))
        yield _extend_prefixes(extensions, group_cols)
        max_extensions = extensions.agg(F.max(F.size("extensions"))).first()[0] or 0
        if max_extensions < 2 or size == max_size:
            return
        projected = _prune_suffixes(projected, extensions, by)
        if max_extensions <= DIRECT_WIDTH:
            yield _count_subsets(projected, group_cols).filter(is_frequent)
            return
        projected = materialize(projected)
        if skip_redundant:
            free_itemsets = materialize(
                _find_free_itemsets(extensions, free_itemsets, by)
            )
        elif max_extensions > MAX_ITEMSET_SIZE and max_size is None:
            _check_itemset_size_limit(projected.filter(is_frequent), by)
        projected = _grow_prefixes(projected, group_cols)
        counts = _count_suffix_items(projected, group_cols)


def _count_pairs(
    basket_items: DataFrame, frequent_items: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count pairs of frequent items, with the less frequent as ``prefix`` and the other as ``item``.

    Pairing only frequent items bounds the number of pairs, even for very large baskets.
    """
    first_items = frequent_items.withColumnsRenamed(
        {"item": "first", "freq": "first_freq"}
    )
    second_items = frequent_items.withColumnsRenamed(
        {"item": "second", "freq": "second_freq"}
    ).drop("baskets")
    first_is_rarer = (col("first_freq") < col("second_freq")) | (
        (col("first_freq") == col("second_freq")) & (col("first") < col("second"))
    )
    less_frequent = when(first_is_rarer, col("first")).otherwise(col("second"))
    more_frequent = when(first_is_rarer, col("second")).otherwise(col("first"))
    return (
        basket_items.withColumnRenamed("item", "first")
        .transform(lookup, first_items, [*by, "first"])
        .withColumn("second", explode(_slice_after_position("items")))
        .transform(lookup, second_items, [*by, "second"])
        .groupBy(
            *by, "baskets", less_frequent.alias("rarer"), more_frequent.alias("item")
        )
        .agg(F.count("*").alias("freq"))
        .withColumn("prefix", array("rarer"))
    )


def _count_suffix_items(projected: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``freq`` for each prefix and suffix ``item``."""
    suffix_items = projected.withColumn("item", explode("suffix"))
    return suffix_items.groupBy(*group_cols, "prefix", "item").agg(
        F.sum("freq").alias("freq")
    )


def _collect_extensions(frequent: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each prefix's frequent ``(freq, item)`` extensions, sorted by ascending frequency.

    The array length is bounded by the mean basket size divided by the minimum support.
    """
    sorted_extensions = sort_array(collect_list(struct("freq", "item")))
    return frequent.groupBy(*group_cols, "prefix").agg(
        sorted_extensions.alias("extensions")
    )


def _extend_prefixes(extensions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build one itemset per extension by appending it to its prefix."""
    items = array_append("prefix", col("item")).alias("items")
    return extensions.select("*", inline("extensions")).select(
        *group_cols, items, "freq"
    )


def _with_free_subsets(
    counts: DataFrame, free_itemsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each itemset (``prefix`` plus ``item``) to its free subsets with one item fewer."""
    return (
        counts.withColumn("items", sort_array(array_append("prefix", col("item"))))
        .withColumn("lacking", explode("items"))
        .withColumn("subset", array_remove("items", col("lacking")))
        .transform(lookup, free_itemsets, [*by, "subset"])
    )


def _find_free_itemsets(
    extensions: DataFrame, free_subsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the extended prefixes that are free, given the free itemsets with one item fewer."""
    counts = extensions.select(*by, "prefix", inline("extensions"))
    return (
        _with_free_subsets(counts, free_subsets, by)
        .filter(col("freq") < col("subset_freq"))
        .groupBy(*by, "items", "freq")
        .count()
        .filter(col("count") == F.size("items"))
        .select(*by, col("items").alias("subset"), col("freq").alias("subset_freq"))
    )


def _prune_suffixes(
    projected: DataFrame, extensions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Prune suffixes to their prefix's extensions, in extension order, and aggregate identical rows.

    Suffixes with fewer than two items are dropped because they cannot produce new itemsets.
    """
    join_keys = [*by, "prefix"]
    allowed = extensions.select(
        *join_keys, "baskets", col("extensions.item").alias("allowed")
    )
    return (
        projected.drop("baskets")
        .transform(lookup, allowed.filter(F.size("allowed") > 1), join_keys)
        .withColumn("suffix", prevent_inlining(array_intersect("allowed", "suffix")))
        .filter(F.size("suffix") > 1)
        .groupBy(*join_keys, "baskets", "suffix")
        .agg(F.sum("freq").alias("freq"))
    )


def _grow_prefixes(projected: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode suffixes, appending each item to the prefix and keeping later items as the suffix."""
    return projected.select("*", posexplode("suffix").alias("position", "item")).select(
        *group_cols,
        array_append("prefix", col("item")).alias("prefix"),
        _slice_after_position("suffix").alias("suffix"),
        "freq",
    )


def _slice_after_position(array_col: str) -> Column:
    """Return the array elements after the row's zero-based ``position``."""
    return F.slice(array_col, col("position") + 2, F.size(array_col))


def _count_subsets(projected: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``freq`` for every itemset made of a prefix and two or more suffix items."""
    return (
        projected.withColumn("mask", explode(subset_masks("suffix")))
        .filter(bit_count("mask") > 1)
        .groupBy(
            *group_cols,
            concat("prefix", select_by_mask("suffix", "mask")).alias("items"),
        )
        .agg(F.sum("freq").alias("freq"))
    )


def _check_itemset_size_limit(frequent_rows: DataFrame, by: Sequence[str]) -> None:
    """Fail fast if an oversized basket is itself frequent, as happens in very small groups."""
    oversized = frequent_rows.filter(F.size("suffix") > MAX_ITEMSET_SIZE).first()
    if oversized is not None:
        group = ", ".join(f"{name}={oversized[name]!r}" for name in by) or "the table"
        size = len(oversized.prefix) + len(oversized.suffix)
        raise ValueError(
            f"a set of {size} items is frequent among the {oversized.baskets} baskets of {group}, "
            f"and its 2^{size} subsets cannot be listed; raise the support"
        )
