"""Tests against hand-computed results for a dataset of six purchases."""

import pytest

from tests.shops import worked_example, write_shop
from tests.sql import rows
from trug.plans import (
    mining,
    orders,
    profiling,
    recommendation,
    requests,
    scoring,
    special_box,
)
from trug.settings import Thresholds
from trug.sources.outputs import Outputs

FERN = "fern green"
LILY = "lily white"
ROSE = "rose red"
TULIP = "tulip yellow"
THRESHOLDS = Thresholds(size_limit=1, min_support=0.4, min_confidence=0.75)


def text(*labels: str) -> str:
    return "|".join(labels)


def read_suggestions(spark, out_dir) -> tuple[list[str], list[str]]:
    (response,) = Outputs(spark, out_dir).read("answers").collect()
    return response.suggested, response.replacements


def test_every_line_is_accepted_rejected_or_out_of_scope(spark, example_shop, out_dir):
    rejected_df = orders.rejected_records(spark, example_shop, out_dir)
    assert rows(rejected_df.select("variety", "reason")) == [
        ("v1", "unknown_box"),
        ("v7", "null_group"),
        ("v8", "null_color"),
        ("v99", "unknown_variety"),
    ]
    totals = Outputs(spark, out_dir).read("totals").first()
    assert totals.asDict() == {"accepted": 15, "rejected": 4, "out_of_scope": 1}


def test_boxes_are_grouped_into_one_basket_per_purchase(spark, example_shop):
    assert rows(orders.purchase_baskets(spark, example_shop, size_limit=1)) == [
        (1, text(FERN, LILY, ROSE), 3),
        (2, text(LILY, ROSE), 2),
        (3, text(FERN, ROSE), 2),
        (4, text(FERN, LILY, ROSE, TULIP), 4),
        (5, text(LILY, TULIP), 2),
    ]


@pytest.mark.parametrize(("customers", "purchases"), [([2, 4], [3, 4, 6]), ([], [])])
def test_filters_baskets_by_customer(spark, example_shop, customers, purchases):
    baskets_df = orders.purchase_baskets(
        spark, example_shop, size_limit=0, customers=customers
    )
    assert sorted(row.purchase for row in baskets_df.collect()) == purchases


def test_support_and_confidence_thresholds_are_inclusive(spark, example_shop):
    rules_df = mining.association_rules(spark, example_shop, thresholds=THRESHOLDS)
    assert set(
        rows(rules_df.select("antecedent", "consequent", "support", "confidence"))
    ) == {
        (FERN, ROSE, 0.6, 1.0),
        (text(FERN, LILY), ROSE, 0.4, 1.0),
        (TULIP, LILY, 0.4, 1.0),
        (LILY, ROSE, 0.6, 0.75),
        (ROSE, FERN, 0.6, 0.75),
        (ROSE, LILY, 0.6, 0.75),
    }


def test_saved_rules_score_caller_supplied_rows(
    spark, example_shop, empty_shop, out_dir
):
    mining.association_rules(spark, example_shop, out_dir, thresholds=THRESHOLDS)
    input_rows = [
        (1, [ROSE, LILY, ROSE]),
        (2, [ROSE, None]),
        (3, [TULIP]),
        (4, []),
        (5, None),
    ]
    assert rows(
        scoring.apply_rules(spark, empty_shop, model_dir=out_dir, rows=input_rows)
    ) == [
        (1, 2, FERN, 1),
        (2, 1, text(FERN, LILY), 2),
        (3, 1, LILY, 1),
        (4, 0, "", 0),
        (5, 0, "", 0),
    ]


def test_seed_subsets_are_numbered_longest_first(spark, example_shop):
    subsets_df = requests.seed_subsets(spark, example_shop).filter("customer = 1")
    assert rows(subsets_df.select("subset_id", "item_labels")) == [
        ("0", text(LILY, ROSE)),
        ("1", LILY),
        ("2", ROSE),
    ]


def test_suggestions_can_include_seed_labels_and_replacements_are_not_transitive(
    spark, example_shop, out_dir
):
    recommendation.recommend_for_customer(
        spark, example_shop, out_dir, customer=1, thresholds=THRESHOLDS
    )
    assert read_suggestions(spark, out_dir) == (["v1", "v2", "v4", "v6"], ["v3", "v7"])
    assert Outputs(spark, out_dir).read("skipped_lines").count() == 4


def test_suggestions_use_rules_from_other_customer_lists(spark, tmp_path, out_dir):
    memberships = [("first", 1), ("first", 2), ("second", 3), ("without baskets", 4)]
    shop = write_shop(
        tmp_path / "shop", {**worked_example(), "customer_list": memberships}
    )
    recommendation.recommend_for_customer(
        spark, shop, out_dir, customer=1, thresholds=THRESHOLDS
    )
    assert read_suggestions(spark, out_dir) == (
        ["v1", "v2", "v4", "v5", "v6"],
        ["v3", "v7"],
    )


def test_variety_request_returns_suggestions_and_reports_invalid_keys(
    spark, example_shop, out_dir
):
    recommendation.recommend_for_varieties(
        spark, example_shop, out_dir, varieties="v5,v8, v1", thresholds=THRESHOLDS
    )
    assert read_suggestions(spark, out_dir) == (["v4"], ["v7"])
    skipped_df = Outputs(spark, out_dir).read("skipped_keys")
    assert rows(skipped_df) == [(0, " v1", "unknown"), (0, "v8", "unlabelled")]


def test_profiles_use_exclusive_cutoff_and_include_lines_rejected_from_baskets(
    spark, example_shop, out_dir
):
    profiles_df = profiling.purchase_profiles(
        spark, example_shop, out_dir, cutoff=20180101, breadth_limit=0
    )
    assert rows(profiles_df) == [(1, 3, "1110"), (2, 4, "1111"), (3, 4, "1111")]
    outputs = Outputs(spark, out_dir)
    assert rows(outputs.read("vocabulary")) == [
        ("fern", 0),
        ("lily", 1),
        ("rose", 2),
        ("tulip", 3),
    ]
    assert list(outputs.read("profiles").filter("customer = 1").first().features) == [
        1,
        1,
        1,
        0,
    ]


def test_special_box_features_are_fill_count_and_size(spark, example_shop, out_dir):
    special_box.special_box_profiles(spark, example_shop, out_dir, special_box="SB")
    saved_profiles = Outputs(spark, out_dir).read("profiles").collect()
    assert {row.customer: list(row.features) for row in saved_profiles} == {
        1: [-1, 1, -1],
        2: [1, 0, 0],
        3: [0, -1, 1],
    }
