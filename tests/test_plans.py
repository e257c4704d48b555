"""Physical plans use the optimisations needed at scale, and results do not depend on the plan."""

import re

import pytest
from pyspark.sql.functions import size

from tests.sql import assert_matches, connect, rows, load_sql_statements
from trug.operators import lines, seeds
from trug.operators.baskets import build_baskets
from trug.operators.rules import RuleIndex
from trug.plans.inputs import (
    BoxHistory,
    build_customer_product_sets,
    get_labelled_lines,
    build_large_baskets,
    rules_from_lines,
)
from trug.registry import all_jobs
from trug.settings import STRONG_RULES
from trug.sources import pages
from trug.sources.tables import ShopDataSource, create_local_dataframe


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_shop, plan_of):
    plan = plan_of(
        build_customer_product_sets(ShopDataSource(spark, small_shop), 20230101)
    )
    assert "GreaterThan(charge_date,20230101)" in plan and "IsNotNull(purchase)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "cart_box:bigint,product_group:string",
        "box_id:bigint,purchase:bigint,customer:bigint,charge_date:int",
    }


def test_page_json_is_parsed_only_once(spark, small_shop, plan_of):
    valid_df = pages.parse_line_pages(ShopDataSource(spark, small_shop).pages).filter(
        "status = 'ok'"
    )
    plan = plan_of(lines.keep_purchased(pages.extract_line_records(valid_df)))
    assert plan.count("from_json") == 1 and "EqualTo(model_name,cart_box_item)" in plan


def test_customer_seeds_apply_window_group_limit_before_each_shuffle(
    spark, small_shop, plan_of
):
    plan = plan_of(
        seeds.customer_seeds(get_labelled_lines(ShopDataSource(spark, small_shop)))
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert all(
        "WindowGroupLimit" in node and "Partial" in node for node in shuffle_inputs
    )


def test_customers_are_joined_to_boxes_not_lines(spark, small_shop, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    shop = ShopDataSource(spark, small_shop)
    labelled_df = BoxHistory(shop).labelled(shop.customer_lists)
    above_join, below_join = plan_of(labelled_df).split("SortMergeJoin [customer")
    assert "Generate" in above_join and not re.search(
        "Generate|cart_box_item", below_join
    )
    scratch_files = [
        path for path in labelled_df.inputFiles() if "trug-scratch" in path
    ]
    boxes = spark.read.parquet(*scratch_files).select("cart_box")
    assert boxes.count() == boxes.distinct().count()


def test_rule_matching_uses_broadcast_or_sort_merge_equi_join(
    spark, small_shop, plan_of, configure
):
    labelled_df = get_labelled_lines(ShopDataSource(spark, small_shop))
    index = RuleIndex(rules_from_lines(labelled_df, STRONG_RULES))
    baskets = build_large_baskets(labelled_df, 0)
    broadcast_plan = plan_of(index.firing(baskets))
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    matches = rows(index.firing(baskets))
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    assert re.search(
        r"SortMergeJoin \[xxhash64\(_item#\d+, _salt", plan_of(index.firing(baskets))
    )
    assert rows(index.firing(baskets)) == matches != []


def test_skewed_box_key_triggers_adaptive_skew_join(spark, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", "64")
    order_lines = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS cart_box",
        "'v' AS variety",
        "string(pmod(hash(id), 500)) AS product_group",
    )
    boxes = spark.range(90_000).selectExpr("id AS box_id", "id AS purchase")
    catalogue = create_local_dataframe(
        spark, [("v", "red")], "variety_id STRING, color STRING"
    )
    baskets = build_baskets(lines.label_purchased_lines(order_lines, boxes, catalogue))
    size_counts = baskets.groupBy(size("items")).count()
    assert rows(size_counts) == [(1, 60_000), (500, 1)]
    assert "skew=true" in plan_of(size_counts)


@pytest.mark.parametrize(
    "name",
    ["recommend_for_varieties", "list_members", "page_audit", "stream_trending_words"],
)
def test_results_are_independent_of_session_config(spark, odd_shop, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches(
        all_jobs()[name](spark, odd_shop),
        connect(odd_shop).sql(load_sql_statements()[name]),
    )
