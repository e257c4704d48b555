"""Counting all association rules without enumerating them.

In a small group, a single large basket can meet minimum support, making each of its 2^n subsets an
antecedent. Taken in ascending order, each item of an antecedent is either a core item, which
narrows the set of supporting baskets, or an optional item, which does not. Antecedents with the
same core have the same supporting baskets, and therefore the same consequents and confidences.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_intersect,
    array_max,
    array_remove,
    array_union,
    col,
    collect_list,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from trug.functions.measures import share_at_least
from trug.operators.baskets import count_baskets
from trug.operators.relational import join_group_stats, lookup, union_all
from trug.settings import Thresholds
from trug.sources.scratch import materialize


def mine_rule_families(
    baskets: DataFrame, thresholds: Thresholds, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Mine rule families from materialized baskets.

    A family represents its core ``antecedent`` combined with any subset of its ``optional`` items.
    Every rule belongs to exactly one family and shares its ``consequent`` and ``confidence``.
    """
    family_cols = [*group_cols, "baskets", "antecedent", "optional"]
    empty_array = F.slice("items", 1, 0)
    with_totals = join_group_stats(
        baskets.select(*group_cols, "items"),
        count_baskets(baskets, group_cols),
        group_cols,
    )
    df = with_totals.withColumns(
        {"antecedent": empty_array, "optional": empty_array, "freq": lit(1)}
    )
    levels = [
        materialize(_find_core_extensions(df, family_cols, thresholds.min_support))
    ]
    while not levels[-1].isEmpty():
        df = _grow_antecedents(
            materialize(_prune_items(df, levels[-1], group_cols)), family_cols
        )
        levels.append(
            materialize(_find_core_extensions(df, family_cols, thresholds.min_support))
        )

    rules = (
        union_all(levels)
        .filter(size("antecedent") > 0)
        .select("*", inline("followers"))
    )
    return rules.filter(
        share_at_least("freq", "held", thresholds.min_confidence)
    ).select(
        *group_cols,
        "antecedent",
        array_remove("optional", col("item")).alias("optional"),
        col("item").alias("consequent"),
        (col("freq") / col("held")).alias("confidence"),
    )


def count_matching_rules(items_col: str) -> Column:
    """Count the rules in a family whose antecedent is a subset of ``items_col``.

    Assumes that ``items_col`` contains the family's core.
    """
    return F.pow(2, size(array_intersect("optional", items_col))).cast("long")


def _find_core_extensions(
    df: DataFrame, family_cols: Sequence[str], min_support: float
) -> DataFrame:
    """Find each core's frequent co-occurring items (``followers``), dropping cores with none.

    Also computes the core's ``optional`` items and the items to extend it with next (``steps``).
    """
    item = col("item")
    max_item = array_max("antecedent")
    frequent_items = (
        df.withColumn("item", explode(array_append("items", None)))
        .groupBy(*family_cols, "item")
        .agg(F.sum("freq").alias("freq"))
        .filter(share_at_least("freq", "baskets", min_support))
    )
    item_counts = collect_list(when(item.isNotNull(), struct("item", "freq")))
    cores = frequent_items.groupBy(*family_cols).agg(
        F.max("freq").alias("held"), item_counts.alias("followers")
    )
    extensions = F.filter(
        "followers", lambda x: max_item.isNull() | (x["item"] > max_item)
    )
    implied = F.filter(
        extensions, lambda x: max_item.isNotNull() & (x["freq"] == col("held"))
    )["item"]
    optional = sort_array(array_union("optional", implied))
    extension_cols = {
        "optional": optional,
        "steps": array_except(extensions["item"], implied),
    }
    return cores.filter(size("followers") > 0).withColumns(extension_cols)


def _prune_items(
    df: DataFrame, cores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Drop items not in the core's ``followers``, then merge duplicate rows by summing ``freq``."""
    join_keys = [*group_cols, "antecedent"]
    allowed_items = cores.select(
        *join_keys, "optional", "steps", col("followers.item").alias("allowed")
    )
    return (
        lookup(df.drop("optional"), allowed_items.filter(size("steps") > 0), join_keys)
        .withColumn("items", array_intersect("allowed", "items"))
        .withColumn("steps", array_intersect("items", "steps"))
        .groupBy(*join_keys, "baskets", "optional", "items", "steps")
        .agg(F.sum("freq").alias("freq"))
    )


def _grow_antecedents(df: DataFrame, family_cols: Sequence[str]) -> DataFrame:
    return (
        df.withColumn("step", explode("steps"))
        .withColumn("antecedent", array_append("antecedent", col("step")))
        .select(*family_cols, array_remove("items", col("step")).alias("items"), "freq")
    )
