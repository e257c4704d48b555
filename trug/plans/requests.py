"""Jobs that expose intermediate recommendation results: seeds, subsets and matching rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    struct,
)

from trug.concurrency import run_concurrently
from trug.functions.text import join_labels
from trug.operators import seeds
from trug.operators.relational import join_group_stats
from trug.operators.rule_families import mine_rule_families, count_matching_rules
from trug.operators.rules import (
    RuleIndex,
    mine_rules,
    predict_per_group,
    prediction_order,
)
from trug.plans.inputs import (
    BoxHistory,
    get_labelled_lines,
    build_large_baskets,
    get_customer_list_lines,
)
from trug.plans.reports import basket_report, prediction_report
from trug.registry import job
from trug.settings import BROAD_RULES, SEED_LINES, Thresholds
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize, scratch_scope
from trug.sources.tables import ShopDataSource


@job
def seed_from_customer(
    spark: SparkSession, data_dir: str, *, seed_lines: int = SEED_LINES
) -> DataFrame:
    """Build each customer's seed from the distinct labels of their latest purchased lines."""
    customer_seeds = seeds.customer_seeds(
        get_labelled_lines(ShopDataSource(spark, data_dir)), seed_lines
    )
    return customer_seeds.select(
        "customer", join_labels("items").alias("seed"), size("items").alias("seed_size")
    )


@job
def seed_from_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's variety keys to seed labels and count the unresolved keys."""
    shop = ShopDataSource(spark, data_dir)
    return (
        seeds.resolve_variety_keys(shop.requests, shop.catalogue)
        .groupBy("request_id")
        .agg(
            count("*").cast("int").alias("key_count"),
            count_if(col("reason") == "unknown").cast("int").alias("unknown_keys"),
            count_if(col("reason") == "unlabelled")
            .cast("int")
            .alias("unlabelled_keys"),
            join_labels(collect_set("label")).alias("seed"),
            size(collect_set("label")).alias("seed_size"),
        )
    )


@job
def seed_subsets(
    spark: SparkSession, data_dir: str, *, seed_lines: int = SEED_LINES
) -> DataFrame:
    """Explode each customer's seed into subsets (candidate baskets), numbered largest first."""
    customer_seeds = seeds.customer_seeds(
        get_labelled_lines(ShopDataSource(spark, data_dir)), seed_lines
    )
    return basket_report(
        seeds.explode_subsets(customer_seeds), ["customer", "subset_id"]
    )


@job
@scratch_scope()
def subset_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Apply each customer list's rules to every subset of a customer request's seed.

    Deduplicates predictions per request, including empty ones, keeping the smallest subset that
    produces each. Writes ``predictions``, sorted by request and then by ascending subset size.
    """
    shop = ShopDataSource(spark, data_dir)
    group_cols = ["list_name"]
    history = BoxHistory(shop)
    member_lines = history.labelled(shop.customer_lists)

    def build_request_subsets() -> DataFrame:
        customer_seeds = history.seeds(shop.requests)
        return materialize(
            seeds.explode_subsets(
                seeds.join_customer_seeds(shop.requests, customer_seeds)
            )
        )

    candidates, baskets = run_concurrently(
        spark,
        build_request_subsets,
        lambda: build_large_baskets(member_lines, thresholds.size_limit, group_cols),
    )
    rules = mine_rules(baskets, thresholds, group_cols, SEED_LINES, skip_redundant=True)
    rule_index = RuleIndex(rules, carry=group_cols)
    list_count = baskets.agg(count_distinct("list_name").alias("lists"))
    subset = struct(
        size("items").alias("item_size"), join_labels("items").alias("item_labels")
    )
    distinct_predictions = (
        candidates.join(
            _predict_for_subsets(
                candidates.select("items").distinct(), rule_index, list_count
            ),
            "items",
        )
        .groupBy("request_id", "prediction")
        .agg(F.min(subset).alias("smallest"))
        .select(
            "request_id",
            "prediction",
            size("prediction").alias("prediction_size"),
            "smallest.item_labels",
            "smallest.item_size",
        )
        .orderBy("request_id", *prediction_order())
    )
    outputs = Outputs.of_job(spark, "subset_predictions", out_dir)
    return prediction_report(outputs.publish("predictions", distinct_predictions))


@job
def suggested_labels(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = BROAD_RULES
) -> DataFrame:
    """Report rule count, list count and max confidence per variety request and suggested label."""
    shop = ShopDataSource(spark, data_dir)
    group_cols = ["list_name"]
    baskets = build_large_baskets(
        get_customer_list_lines(shop), thresholds.size_limit, group_cols
    )
    return (
        RuleIndex(
            mine_rule_families(baskets, thresholds, group_cols),
            carry=[*group_cols, "confidence", "optional"],
        )
        .firing(
            seeds.variety_seeds(
                seeds.get_variety_requests(shop.requests), shop.catalogue
            )
        )
        .groupBy("request_id", col("consequent").alias("label"))
        .agg(
            F.sum(count_matching_rules("items")).alias("rule_count"),
            count_distinct("list_name").cast("int").alias("list_count"),
            F.max("confidence").alias("best_confidence"),
            bool_or("held").alias("in_seed"),
        )
    )


def _predict_for_subsets(
    subsets: DataFrame, rule_index: RuleIndex, list_count: DataFrame
) -> DataFrame:
    """Return distinct predictions per subset, plus an empty one if any list predicts nothing."""
    list_predictions = predict_per_group(subsets, rule_index, ["items", "list_name"])
    prediction_counts = list_predictions.groupBy("items").count()
    covered_by_all_lists = join_group_stats(prediction_counts, list_count).filter(
        col("count") == col("lists")
    )
    empty_predictions = (
        join_group_stats(subsets, list_count)
        .filter(col("lists") > 0)
        .join(covered_by_all_lists, "items", "left_anti")
        .select("items", F.slice("items", 1, 0).alias("prediction"))
    )
    return (
        list_predictions.select("items", "prediction")
        .distinct()
        .unionByName(empty_predictions)
    )
