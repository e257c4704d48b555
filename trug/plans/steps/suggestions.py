"""Pipeline steps that generate suggestions from baskets and requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode

from trug.functions.text import first_word, join_labels
from trug.operators import lines, seeds
from trug.operators.baskets import from_drafts
from trug.operators.catalogue import get_incident_edges
from trug.operators.itemsets import frequent_itemsets
from trug.operators.ranking import with_row_index
from trug.operators.rules import (
    RuleIndex,
    mine_rules,
    predict,
    predict_per_group,
    prediction_order,
)
from trug.plans.inputs import (
    get_labelled_lines,
    build_large_baskets,
    get_customer_list_lines,
    rules_from_lines,
)
from trug.plans.reports import prediction_report, rule_report
from trug.registry import job
from trug.settings import BROAD_RULES, SEED_LINES, STRONG_RULES, Thresholds
from trug.sources.tables import ShopDataSource


@job
def itemsets_by_freq(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = STRONG_RULES
) -> DataFrame:
    """Rank frequent itemsets by descending frequency."""
    baskets = build_large_baskets(
        get_labelled_lines(ShopDataSource(spark, data_dir)), thresholds.size_limit
    )
    ranked_itemsets = _with_rank(
        frequent_itemsets(baskets, thresholds.min_support), [desc("freq"), "items"]
    )
    return ranked_itemsets.select(
        "place", join_labels("items").alias("itemset"), "freq"
    )


@job
def rules_by_confidence(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = STRONG_RULES
) -> DataFrame:
    """Rank association rules by ascending confidence."""
    rules = rules_from_lines(
        get_labelled_lines(ShopDataSource(spark, data_dir)), thresholds
    )
    return rule_report(
        _with_rank(rules, ["confidence", "antecedent", "consequent"]), ["place"]
    )


@job
def suggestions_ranked(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = STRONG_RULES
) -> DataFrame:
    """Rank predictions for large baskets by basket size ascending, then prediction descending."""
    baskets = build_large_baskets(
        get_labelled_lines(ShopDataSource(spark, data_dir)), thresholds.size_limit
    )
    predictions = predict(baskets, mine_rules(baskets, thresholds), ["purchase"])
    return prediction_report(_with_rank(predictions, [*prediction_order(), "purchase"]))


@job
def limit_rows(
    spark: SparkSession, data_dir: str, *, seed_lines: int = SEED_LINES
) -> DataFrame:
    """Return each customer's latest purchased lines, which are used to seed their suggestions."""
    return seeds.latest_lines(
        get_labelled_lines(ShopDataSource(spark, data_dir)), seed_lines
    )


@job
def union_segment_predictions(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = BROAD_RULES
) -> DataFrame:
    """Return the non-empty predictions from each list's rules for each customer's seed subsets."""
    shop = ShopDataSource(spark, data_dir)
    group_cols = ["list_name"]
    rules = RuleIndex(
        rules_from_lines(
            get_customer_list_lines(shop), thresholds, group_cols, SEED_LINES
        ),
        carry=group_cols,
    )
    subsets = seeds.explode_subsets(seeds.customer_seeds(get_labelled_lines(shop)))
    return prediction_report(
        predict_per_group(subsets, rules, ["customer", "subset_id", *group_cols])
    )


@job
def split_seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct, untrimmed variety keys in each request."""
    return seeds.requested_keys(ShopDataSource(spark, data_dir).requests)


@job
def filter_variety_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalogue varieties referenced by any request."""
    shop = ShopDataSource(spark, data_dir)
    return lines.filter_isin(
        shop.catalogue, "variety_id", seeds.requested_keys(shop.requests)
    )


@job
def filter_replacement_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the replacement edges whose source or target is a requested variety."""
    shop = ShopDataSource(spark, data_dir)
    return get_incident_edges(shop.replacements, seeds.requested_keys(shop.requests))


@job
def label_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first word of each draft basket label, which is usually its product group."""
    labels = from_drafts(ShopDataSource(spark, data_dir).drafts).select(
        explode("items").alias("label")
    )
    return labels.distinct().withColumn("product_group", first_word("label"))


@job
def filter_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the catalogue varieties whose group is the first word of a draft basket's label."""
    product_groups = label_product_group(spark, data_dir)
    return lines.filter_isin(
        ShopDataSource(spark, data_dir).catalogue, "product_group", product_groups
    )


def _with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return with_row_index(df, order_by, "place").withColumn("place", col("place") + 1)
