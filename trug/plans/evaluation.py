"""Rule evaluation jobs: threshold tuning, holdout testing and drift detection."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_get,
    bit_or,
    col,
    count,
    explode,
    format_string,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from trug.concurrency import run_concurrently
from trug.functions.measures import charge_year, share_at_least
from trug.functions.text import join_labels
from trug.operators import lines
from trug.operators.baskets import count_baskets
from trug.operators.clustering import fit_balanced_segmentation
from trug.operators.containment import count_itemsets
from trug.operators.itemsets import frequent_itemsets
from trug.operators.profiles import Profiles, build_product_sets
from trug.operators.relational import union_all
from trug.operators.rules import (
    RuleIndex,
    derive_rules,
    prune_redundant_rules,
    count_holdout_hits,
    mine_rules,
    with_hit_rates,
)
from trug.plans.inputs import (
    BoxHistory,
    get_labelled_lines,
    build_large_baskets,
    rules_from_lines,
)
from trug.registry import job
from trug.settings import (
    PROFILE_SIZE_THRESHOLD,
    BROAD_RULES,
    PROFILE_CUTOFF,
    RECENT_CUTOFF,
    SEGMENT_COUNT,
    Thresholds,
)
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource, create_local_dataframe

# Each (support, confidence) pair in a sweep uses one bit of a 64-bit mask.
MAX_SETTINGS = 63


@job
def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    size_limits: Sequence[int] = (4, 6),
    support_pcts: Sequence[int] = (1, 2, 5, 10),
    confidence_pcts: Sequence[int] = (30, 60),
) -> DataFrame:
    """Count baskets, itemsets, rules and baskets with a prediction per threshold combination.

    The baskets are mined once, at the lowest thresholds. Each rule is then tagged with a bitmask
    of the combinations it satisfies, so one pass computes basket coverage for all of them.
    """
    threshold_pairs = list(product(support_pcts, confidence_pcts))
    if len(threshold_pairs) > MAX_SETTINGS:
        raise ValueError(
            f"at most {MAX_SETTINGS} pairs of support and confidence fit one sweep"
        )
    group_cols = ["size_limit"]
    baskets = (
        build_large_baskets(
            get_labelled_lines(ShopDataSource(spark, data_dir)), min(size_limits)
        )
        .withColumn("size_limit", explode(lit(sorted(set(size_limits)))))
        .filter(size("items") > col("size_limit"))
    )
    itemsets = frequent_itemsets(baskets, min(support_pcts) / 100, group_cols)
    meets_support = [
        share_at_least("freq", "baskets", support / 100)
        for support, _ in threshold_pairs
    ]
    meets_confidence = [
        col("confidence") >= confidence / 100 for _, confidence in threshold_pairs
    ]
    rules = derive_rules(itemsets, min(confidence_pcts) / 100, group_cols)
    rules = materialize(
        rules.withColumn(
            "met",
            _build_bitmask(meets_support).bitwiseAND(_build_bitmask(meets_confidence)),
        )
    )
    served_baskets = (
        RuleIndex(
            prune_redundant_rules(rules, group_cols, flags="met"),
            group_cols,
            carry=["met"],
        )
        .firing(baskets)
        .filter(~col("held"))
        .groupBy("size_limit", "purchase")
        .agg(bit_or("met").alias("met"))
    )

    grid = [
        (limit, bit, *pair)
        for limit in size_limits
        for bit, pair in enumerate(threshold_pairs)
    ]
    sweep = create_local_dataframe(
        spark, grid, "size_limit INT, bit INT, support_pct INT, confidence_pct INT"
    )
    sweep = sweep.join(count_baskets(baskets, group_cols), group_cols, "left")
    metric_dfs = {
        "itemsets": itemsets.withColumn("met", _build_bitmask(meets_support)),
        "rules": rules,
        "served_baskets": served_baskets,
    }
    for name, df in metric_dfs.items():
        sweep = sweep.join(
            _count_per_bit(df, len(threshold_pairs), name), [*group_cols, "bit"], "left"
        )
    return sweep.drop("bit").fillna(0)


@job
def rule_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2023,
    second_year: int = 2024,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Compare two years' rules and classify each as ``gone``, ``new`` or ``kept``.

    Support and confidence are reported for both years, even when they are below the thresholds.
    """
    source = ShopDataSource(spark, data_dir)
    group_cols = ["year"]
    years = [first_year, second_year]
    boxes = lines.filter_isin(
        source.boxes.withColumn("year", charge_year()), "year", years
    )
    baskets = build_large_baskets(
        get_labelled_lines(source, boxes), thresholds.size_limit, group_cols
    )
    itemsets = frequent_itemsets(baskets, thresholds.min_support, group_cols)
    status = (
        when(count("*") == 2, "kept")
        .when(F.min("year") == first_year, "gone")
        .otherwise("new")
    )
    rule_statuses = materialize(
        derive_rules(itemsets, thresholds.min_confidence, group_cols)
        .groupBy("antecedent", "consequent")
        .agg(status.alias("status"))
        .withColumn("whole", sort_array(array_append("antecedent", col("consequent"))))
        .withColumn("year", explode(lit(years)))
    )
    rule_itemsets = rule_statuses.select(
        "year", explode(array("antecedent", "whole")).alias("items")
    )
    counts = materialize(
        count_itemsets(baskets, rule_itemsets, group_cols, known=itemsets)
    )
    measures = {
        "support": try_divide("freq", "baskets"),
        "confidence": try_divide("freq", "antecedent_freq"),
    }
    return (
        rule_statuses.join(counts.toDF("year", "whole", "freq"), ["year", "whole"])
        .join(
            counts.toDF("year", "antecedent", "antecedent_freq"), ["year", "antecedent"]
        )
        .join(count_baskets(baskets, group_cols), group_cols, "left")
        .groupBy(join_labels("antecedent").alias("antecedent"), "consequent", "status")
        .agg(
            *[
                F.max(when(col("year") == year, measure)).alias(f"{name}_{year}")
                for year in years
                for name, measure in measures.items()
            ]
        )
    )


@job
def rule_holdout_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    test_after: int = RECENT_CUTOFF,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Evaluate rules on a time-based train/test split, reporting recall and precision per label."""
    source = ShopDataSource(spark, data_dir)
    dated_boxes = source.boxes.dropna(subset="charge_date")
    boxes = dated_boxes.withColumn("is_test", col("charge_date") > test_after)
    baskets = build_large_baskets(
        get_labelled_lines(source, boxes), thresholds.size_limit, ["is_test"]
    )
    rules = prune_redundant_rules(
        mine_rules(baskets.filter(~col("is_test")), thresholds)
    )
    return with_hit_rates(
        count_holdout_hits(baskets.filter("is_test"), RuleIndex(rules))
    )


@job
def segmented_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    test_after: int = RECENT_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Backtest per-segment rules against a shop-wide baseline on later purchases.

    Segments and rules are trained only on boxes charged up to ``test_after``. Three strategies
    are then evaluated leave-one-out on the same test set, the later baskets of segmented
    customers: ``shop_wide`` rules, the rules of the buyer's ``own_segment``, and those of
    ``all_segments`` combined, as used by the suggestion job.

    Returns one row per strategy and ``scope`` (a segment or ``all``). ``f1_gain`` is positive
    where the strategy outperforms the shop-wide rules.
    """
    group_cols = ["segment"]
    history = BoxHistory(ShopDataSource(spark, data_dir))
    is_train = col("charge_date") <= test_after
    train_grouped = history.grouped().filter(is_train)
    train_lines = history.labelled().filter(is_train)

    def fit_segments() -> DataFrame:
        profiles = Profiles.of(
            build_product_sets(train_grouped, cutoff), PROFILE_SIZE_THRESHOLD
        ).rows
        model = fit_balanced_segmentation(profiles, segment_count)
        return materialize(model.assign(profiles).select("customer", "segment"))

    segments, shop_wide_rules = run_concurrently(
        spark,
        fit_segments,
        lambda: RuleIndex(
            prune_redundant_rules(rules_from_lines(train_lines, thresholds))
        ),
    )
    segmented_lines = history.labelled(segments)
    segment_rules, test_baskets = run_concurrently(
        spark,
        lambda: materialize(
            rules_from_lines(segmented_lines.filter(is_train), thresholds, group_cols)
        ),
        lambda: build_large_baskets(
            segmented_lines.filter(~is_train), thresholds.size_limit, group_cols
        ),
    )
    strategies = {
        "shop_wide": shop_wide_rules,
        "own_segment": RuleIndex(
            prune_redundant_rules(segment_rules, group_cols), group_cols
        ),
        "all_segments": RuleIndex(prune_redundant_rules(segment_rules)),
    }
    count_cols = ["held", "predicted", "hits"]
    label_counts = union_all(
        count_holdout_hits(test_baskets, rules, group_cols).withColumn(
            "strategy", lit(name)
        )
        for name, rules in strategies.items()
    )
    scopes = array(format_string("segment %d", "segment"), lit("all"))
    scores = materialize(
        label_counts.groupBy("strategy", "segment")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .join(count_baskets(test_baskets, group_cols), group_cols)
        .withColumn("scope", explode(scopes))
        .groupBy("scope", "strategy")
        .agg(*[F.sum(name).alias(name) for name in ["baskets", *count_cols]])
        .transform(with_hit_rates)
        .withColumn("f1", try_divide(2 * col("hits"), col("held") + col("predicted")))
    )
    baseline = scores.filter(col("strategy") == "shop_wide")
    comparison = scores.join(
        baseline.select("scope", col("f1").alias("baseline")), "scope"
    )
    return comparison.select(
        *scores.columns, (col("f1") - col("baseline")).alias("f1_gain")
    )


def _build_bitmask(conditions: Sequence[Column]) -> Column:
    """Build a bitmask in which bit ``i`` is set if ``conditions[i]`` is true."""
    return sum(
        condition.cast("long") * (1 << bit) for bit, condition in enumerate(conditions)
    )


def _count_per_bit(df: DataFrame, num_bits: int, count_col: str) -> DataFrame:
    """Count the rows that have each bit set in the ``met`` bitmask, per size limit."""
    return (
        df.groupBy("size_limit", "met")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(num_bits - 1))))
        .filter(bit_get("met", "bit") == 1)
        .groupBy("size_limit", "bit")
        .agg(F.sum("count").alias(count_col))
    )
