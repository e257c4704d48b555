"""Frequent itemset and association rule mining, shop-wide and per customer list."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, to_timestamp_ntz, try_divide

from trug.concurrency import run_concurrently
from trug.functions.text import folder_name, join_labels
from trug.operators import itemsets, lines
from trug.operators.baskets import (
    count_baskets,
    extend_baskets,
    build_baskets,
    filter_larger_than,
)
from trug.operators.containment import count_itemsets
from trug.operators.relational import join_group_stats
from trug.operators.rules import mine_productive_rules, mine_rules
from trug.plans.inputs import (
    get_labelled_lines,
    build_large_baskets,
    get_customer_list_lines,
    rules_from_lines,
)
from trug.plans.reports import itemset_report, rule_report
from trug.registry import job
from trug.settings import BROAD_RULES, STRONG_RULES, Thresholds
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize, scratch_scope
from trug.sources.tables import ShopDataSource

FIRST_LOAD_END = datetime(2024, 7, 1)


@job
@scratch_scope()
def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = STRONG_RULES,
) -> DataFrame:
    """Mine frequent itemsets of labels from baskets that exceed the size limit.

    Writes ``itemsets``, sorted by descending frequency.
    """
    baskets = build_large_baskets(
        get_labelled_lines(ShopDataSource(spark, data_dir)), thresholds.size_limit
    )
    mined_itemsets = itemsets.frequent_itemsets(baskets, thresholds.min_support)
    sorted_itemsets = mined_itemsets.orderBy(desc("freq"), "items")
    outputs = Outputs.of_job(spark, "frequent_itemsets", out_dir)
    return itemset_report(outputs.publish("itemsets", sorted_itemsets), "freq")


@job
@scratch_scope()
def association_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Mine association rules between labels, with support, confidence and lift.

    Writes ``rules``, sorted by ascending confidence.
    """
    rules = rules_from_lines(
        get_labelled_lines(ShopDataSource(spark, data_dir)), thresholds
    )
    sorted_rules = rules.orderBy("confidence", "antecedent", "consequent")
    outputs = Outputs.of_job(spark, "association_rules", out_dir)
    return rule_report(outputs.publish("rules", sorted_rules))


@job
def variety_rules(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = BROAD_RULES
) -> DataFrame:
    """Mine rules by variety instead of label, including varieties missing from the catalogue."""
    shop = ShopDataSource(spark, data_dir)
    purchased_lines = lines.with_box(shop.lines, lines.keep_purchased(shop.boxes))
    baskets = build_large_baskets(
        purchased_lines, thresholds.size_limit, item="variety"
    )
    return rule_report(mine_rules(baskets, thresholds))


@job
@scratch_scope()
def list_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Mine an independent rule set per customer list, processing all lists in the same passes.

    Writes ``rules``, partitioned by list.
    """
    rules = rules_from_lines(
        get_customer_list_lines(ShopDataSource(spark, data_dir)),
        thresholds,
        ["list_name"],
    )
    rules_by_list = rules.withColumn("list", folder_name("list_name"))
    outputs = Outputs.of_job(spark, "list_rules", out_dir)
    return rule_report(
        outputs.publish("rules", rules_by_list, partition_by=["list"]), ["list_name"]
    )


@job
@scratch_scope()
def nonredundant_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Publish each list's productive rules: those with higher confidence than all their sub-rules.

    These rules recommend the same labels with the same maximum confidence as the full rule set,
    and the model stays small even for a tiny list with a very large basket. Writes ``rules``,
    partitioned by list, for the recommendation jobs to load through ``model_dir``.
    """
    group_cols = ["list_name"]
    baskets = build_large_baskets(
        get_customer_list_lines(ShopDataSource(spark, data_dir)),
        thresholds.size_limit,
        group_cols,
    )
    rules_by_list = mine_productive_rules(baskets, thresholds, group_cols).withColumn(
        "list", folder_name("list_name")
    )
    outputs = Outputs.of_job(spark, "nonredundant_rules", out_dir)
    rules = outputs.publish("rules", rules_by_list, partition_by=["list"])
    return rule_report(rules, group_cols, ["freq", "confidence", "shorter_confidence"])


@job
def list_itemsets(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = BROAD_RULES
) -> DataFrame:
    """Mine frequent itemsets per customer list and compute their shop-wide support."""
    shop = ShopDataSource(spark, data_dir)
    group_cols = ["list_name"]
    # Treat the whole shop as a group with a null list_name so the lines are joined only once.
    list_boxes = lines.join_memberships(shop.boxes, shop.customer_lists)
    boxes = list_boxes.unionByName(shop.boxes, allowMissingColumns=True)
    baskets = build_large_baskets(
        get_labelled_lines(shop, boxes), thresholds.size_limit, group_cols
    )
    is_shop_wide = col("list_name").isNull()
    shop_baskets = baskets.filter(is_shop_wide)
    mined_itemsets = itemsets.frequent_itemsets(
        baskets.filter(~is_shop_wide), thresholds.min_support, group_cols
    )
    support = try_divide("freq", "baskets")
    shop_counts = join_group_stats(
        count_itemsets(shop_baskets, mined_itemsets), count_baskets(shop_baskets)
    )
    return mined_itemsets.join(
        shop_counts.select("items", support.alias("shop_support")), "items"
    ).select(
        "list_name",
        join_labels("items").alias("itemset"),
        "freq",
        support.alias("support"),
        "shop_support",
    )


def merge_purchased_lines(
    outputs: Outputs, purchased_lines: DataFrame, thresholds: Thresholds
) -> None:
    """Merge labelled purchased lines into the stored ``baskets`` and recompute ``itemsets``.

    Baskets of all sizes are stored because a late-arriving line can push one over the size limit.
    Only new or extended baskets are written, and previously processed lines are not reread.
    """
    key_cols = ["purchase"]
    changed_baskets = build_baskets(purchased_lines)
    if "baskets" in outputs:
        incoming_baskets = materialize(changed_baskets)
        changed_baskets = extend_baskets(
            incoming_baskets, outputs.read("baskets", incoming_baskets), key_cols
        ).drop("before")
    with outputs.commit() as commit:
        commit.upsert("baskets", changed_baskets, key_cols)
        baskets = materialize(
            filter_larger_than(commit.read("baskets"), thresholds.size_limit)
        )
        commit.replace(
            "itemsets", itemsets.frequent_itemsets(baskets, thresholds.min_support)
        )


@job
def refresh_itemsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_since: datetime = FIRST_LOAD_END,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Update ``baskets`` and ``itemsets`` with the lines stored at or after ``new_since``.

    An empty output directory is first backfilled with the earlier lines. Returns every itemset
    that is frequent before or after the refresh, with its frequency in both snapshots.
    """
    shop = ShopDataSource(spark, data_dir)
    outputs = Outputs.of_job(spark, "refresh_itemsets", out_dir)
    purchased_lines = get_labelled_lines(shop)
    is_new = col("stored_at") >= to_timestamp_ntz(lit(new_since.isoformat()))

    def read_snapshot() -> tuple[DataFrame, DataFrame]:
        return filter_larger_than(
            outputs.read("baskets"), thresholds.size_limit
        ), outputs.read("itemsets")

    if "itemsets" not in outputs:
        merge_purchased_lines(outputs, purchased_lines.filter(~is_new), thresholds)
    baskets_before, itemsets_before = read_snapshot()
    merge_purchased_lines(outputs, purchased_lines.filter(is_new), thresholds)
    baskets_after, itemsets_after = read_snapshot()

    candidates = itemsets_before.unionByName(itemsets_after)
    status_before, status_after = run_concurrently(
        spark,
        lambda: _compute_itemset_status(
            "before", candidates, baskets_before, itemsets_before
        ),
        lambda: _compute_itemset_status(
            "after", candidates, baskets_after, itemsets_after
        ),
    )
    return status_before.join(status_after, "items").select(
        join_labels("items").alias("itemset"),
        "freq_before",
        "freq_after",
        "frequent_before",
        "frequent_after",
    )


def _compute_itemset_status(
    suffix: str, candidates: DataFrame, baskets: DataFrame, mined_itemsets: DataFrame
) -> DataFrame:
    """Count the baskets containing each candidate itemset and flag whether it is frequent."""
    counts = count_itemsets(baskets, candidates, known=mined_itemsets)
    return counts.join(
        mined_itemsets.select("items", "baskets"), "items", "left"
    ).select(
        "items",
        col("freq").alias(f"freq_{suffix}"),
        col("baskets").isNotNull().alias(f"frequent_{suffix}"),
    )
