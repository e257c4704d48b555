"""Association rules: deriving them from itemsets and applying them to baskets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    asc,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    every,
    explode,
    get,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from trug.functions.measures import share_at_least
from trug.functions.sets import select_by_mask, sorted_set, subset_masks
from trug.operators.containment import PatternIndex
from trug.operators.itemsets import MAX_ITEMSET_SIZE, frequent_itemsets
from trug.operators.ranking import top_k
from trug.settings import Thresholds
from trug.sources.scratch import materialize

MEASURES = ("freq", "support", "confidence", "lift")


def derive_rules(
    itemsets: DataFrame, min_confidence: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive all single-consequent rules that meet ``min_confidence`` from frequent itemsets."""
    consequents = itemsets.filter(size("items") == 1).select(
        *group_cols,
        get("items", 0).alias("consequent"),
        col("freq").alias("consequent_freq"),
    )
    confidence = col("freq") / col("antecedent_freq")
    return (
        _split_itemsets(itemsets, group_cols)
        .filter(share_at_least("freq", "antecedent_freq", min_confidence))
        .join(consequents, [*group_cols, "consequent"])
        .select(
            *group_cols,
            "antecedent",
            "consequent",
            "baskets",
            "freq",
            (col("freq") / col("baskets")).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("consequent_freq") / col("baskets"))).alias("lift"),
        )
    )


def mine_rules(
    baskets: DataFrame,
    thresholds: Thresholds,
    group_cols: Sequence[str] = (),
    max_antecedent_size: int | None = None,
    skip_redundant: bool = False,
) -> DataFrame:
    """Mine association rules per group from materialized baskets already filtered by size.

    Set ``max_antecedent_size`` if the rules will only be applied to baskets up to that size.
    Use ``skip_redundant`` when only each consequent and its highest confidence matter.
    """
    max_size = None if max_antecedent_size is None else max_antecedent_size + 1
    itemsets = frequent_itemsets(
        baskets, thresholds.min_support, group_cols, max_size, skip_redundant
    )
    return derive_rules(itemsets, thresholds.min_confidence, group_cols)


def mine_productive_rules(
    baskets: DataFrame, thresholds: Thresholds, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Mine rules with strictly higher confidence than all of their sub-rules.

    A sub-rule has the same consequent and a proper subset of the antecedent.
    ``shorter_confidence`` is the highest sub-rule confidence, or null for single-item antecedents.
    """
    itemsets = frequent_itemsets(
        baskets, thresholds.min_support, group_cols, skip_redundant=True
    )
    candidates = materialize(_split_itemsets(itemsets, group_cols))
    rule_keys = [*group_cols, "antecedent", "consequent"]
    count_cols = ["freq", "antecedent_freq"]
    subrules = candidates.select(*rule_keys, *count_cols).toDF(
        *group_cols, "part", "consequent", "part_hits", "part_freq"
    )
    rule_freq, subrule_freq = (
        col(name).cast("decimal(17,0)") for name in ("freq", "part_hits")
    )
    is_improvement = rule_freq * col("part_freq") > subrule_freq * col(
        "antecedent_freq"
    )
    is_proper_subset = size("part") < size("antecedent")
    return (
        candidates.filter(share_at_least(*count_cols, thresholds.min_confidence))
        .withColumn("mask", explode(subset_masks("antecedent", MAX_ITEMSET_SIZE)))
        .withColumn("part", select_by_mask("antecedent", "mask"))
        # A subset is unmatched only if it is redundant, in which case the full antecedent is too.
        .join(subrules, [*group_cols, "part", "consequent"], "left")
        .groupBy(
            *rule_keys,
            "freq",
            (col("freq") / col("antecedent_freq")).alias("confidence"),
        )
        .agg(
            every(~is_proper_subset | is_improvement.eqNullSafe(True)).alias(
                "improves"
            ),
            F.max(when(is_proper_subset, col("part_hits") / col("part_freq"))).alias(
                "shorter"
            ),
        )
        .filter("improves")
        .select(
            *rule_keys, "freq", "confidence", col("shorter").alias("shorter_confidence")
        )
    )


def _split_itemsets(itemsets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode itemsets into all ``antecedent``/``consequent`` pairs, with ``antecedent_freq``."""
    antecedents = itemsets.select(
        *group_cols,
        col("items").alias("antecedent"),
        col("freq").alias("antecedent_freq"),
    )
    return (
        itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(antecedents, [*group_cols, "antecedent"])
    )


def prune_redundant_rules(
    rules: DataFrame, group_cols: Sequence[str] = (), flags: str | None = None
) -> DataFrame:
    """Drop rules whose consequent is already predicted by a sub-rule with one item fewer.

    The remaining rules make the same predictions from far fewer antecedents. If ``flags`` names
    a bitmask column, a rule is dropped only if those sub-rules together cover all of its bits.
    """
    rule_keys = [*group_cols, "antecedent", "consequent"]
    rule_flags = col(flags) if flags else lit(1)
    rules = rules.select(*rule_keys, rule_flags.alias("_flags"))
    subrules = rules.toDF(*group_cols, "_simpler", "consequent", "_simpler_flags")
    covered_flags = zeroifnull(bit_or("_simpler_flags"))
    non_redundant = (
        rules.withColumn("_item", explode("antecedent"))
        .withColumn("_simpler", array_remove("antecedent", col("_item")))
        .join(subrules, [*group_cols, "_simpler", "consequent"], "left")
        .groupBy(*rule_keys, "_flags")
        .agg(covered_flags.alias("_covered"))
        .filter(col("_flags").bitwiseAND(col("_covered")) != col("_flags"))
    )
    return (
        non_redundant.select(*rule_keys, col("_flags").alias(flags))
        if flags
        else non_redundant.select(rule_keys)
    )


class RuleIndex:
    """Materialized rules, indexed once by antecedent for repeated matching against baskets.

    A rule applies only to baskets with the same values in ``group_cols``.
    """

    def __init__(
        self,
        rules: DataFrame,
        group_cols: Sequence[str] = (),
        carry: Sequence[str] = (),
    ):
        consequents = sort_array(collect_set(struct("consequent", *carry))).alias(
            "_outcomes"
        )
        antecedents = rules.groupBy(
            *group_cols, col("antecedent").alias("pattern")
        ).agg(consequents)
        self._antecedents = PatternIndex(antecedents, group_cols)

    def firing(self, baskets: DataFrame, keep_all: bool = False) -> DataFrame:
        """Return one row per basket and rule whose antecedent the basket contains.

        Adds the rule's ``consequent``, its ``carry`` columns, and ``held``, which is true if the
        basket also contains the consequent. With ``keep_all``, every basket is retained and the
        result includes rows with a null consequent.
        """
        return (
            self._antecedents.matches(baskets, keep_all)
            .select(*baskets.columns, inline_outer("_outcomes"))
            .withColumn("held", array_contains("items", col("consequent")))
        )


def predict(baskets: DataFrame, rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each basket's sorted ``prediction`` of new items, with basket and prediction sizes."""
    new_item = when(~col("held"), col("consequent"))
    return (
        RuleIndex(prune_redundant_rules(rules))
        .firing(baskets, keep_all=True)
        .groupBy(*keys, size("items").alias("item_size"))
        .agg(sorted_set(new_item).alias("prediction"))
        .withColumn("prediction_size", size("prediction"))
    )


def predict_per_group(
    baskets: DataFrame, rules: RuleIndex, keys: Sequence[str]
) -> DataFrame:
    """Return non-empty predictions per ``keys``, which may include the rules' ``carry`` columns."""
    new_items = rules.firing(baskets).filter(~col("held"))
    return new_items.groupBy(*keys).agg(sorted_set("consequent").alias("prediction"))


def prediction_order() -> list[Column]:
    """Return the sort order: basket size ascending, then prediction descending (element-wise)."""
    return [asc("item_size"), desc("prediction")]


def recommend_top_items(
    baskets: DataFrame,
    rules: DataFrame,
    keys: Sequence[str],
    k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Recommend the top ``k`` new labels per basket by confidence, with their rank in ``place``."""
    candidates = (
        RuleIndex(rules, group_cols, carry=["confidence"])
        .firing(baskets)
        .filter(~col("held"))
        .groupBy(*keys, col("consequent").alias("label"))
        .agg(F.max("confidence").alias("confidence"))
    )
    top_items = top_k(candidates, keys, [desc("confidence"), "label"], k)
    return top_items.select(*keys, "place", "label", "confidence")


def count_holdout_hits(
    baskets: DataFrame, rules: RuleIndex, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count actual (``held``), ``predicted`` and true (``hits``) positives per group and label.

    This is a leave-one-out evaluation: each label is predicted from the basket's other labels.
    No rule has its consequent in its antecedent, so each basket only needs to be matched once.
    """
    predictions = (
        rules.firing(baskets)
        .select(*group_cols, "purchase", col("consequent").alias("label"), "held")
        .distinct()
        .groupBy(*group_cols, "label")
        .agg(count("*").alias("predicted"), count_if("held").alias("hits"))
    )
    actuals = (
        baskets.select(*group_cols, explode("items").alias("label"))
        .groupBy(*group_cols, "label")
        .agg(count("*").alias("held"))
    )
    counts = actuals.join(predictions, [*group_cols, "label"], "full")
    return counts.fillna(0, ["held", "predicted", "hits"])


def with_hit_rates(counts: DataFrame) -> DataFrame:
    """Add recall (``hit_rate``) and precision (``hit_precision``) columns."""
    return counts.withColumns(
        {
            "hit_rate": try_divide("hits", "held"),
            "hit_precision": try_divide("hits", "predicted"),
        }
    )
