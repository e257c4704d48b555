"""Tests for suggestions when a small customer list makes every subset of a wide basket frequent."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.shops import START, tables_from_boxes, write_shop
from tests.sql import (
    assert_matches,
    assert_same_rows,
    connect,
    rows,
    load_sql_statements,
)
from trug.plans import mining, recommendation, requests, scoring
from trug.registry import all_jobs


def shop_with_a_wide_purchase(
    data_dir, keys: list[str], other_baskets: list[list[str]]
) -> str:
    """Write a single-list dataset: customer 1 buys the given baskets and customer 2 buys one label."""
    boxes = [(n, 1, None, basket) for n, basket in enumerate([keys, *other_baskets], 1)]
    request_rows = [
        (1, None, keys[0], START),
        (2, None, ",".join(keys[: len(keys) // 2]), START),
    ]
    tables = tables_from_boxes([*boxes, (0, 2, None, keys[-1:])])
    members = [("tiny", 1), ("tiny", 2)]
    return write_shop(
        data_dir,
        tables | {"customer_list": members, "suggestion_request": request_rows},
    )


def test_handles_list_with_single_76_label_basket(spark, tmp_path):
    keys = [f"v{n:02}" for n in range(76)]
    shop = shop_with_a_wide_purchase(tmp_path, keys, [])
    assert rows(recommendation.recommend_for_varieties(spark, shop)) == [
        *[(1, key, "suggested") for key in keys[1:]],
        *[(2, key, "suggested") for key in keys],
    ]
    assert rows(scoring.top_suggestions_per_customer(spark, shop)) == [
        ("tiny", 2, rank, f"{key} x", 1.0) for rank, key in enumerate(keys[:5], 1)
    ]
    assert rows(requests.suggested_labels(spark, shop)) == [
        *[(1, f"{key} x", 1, 1, 1.0, False) for key in keys[1:]],
        *[(2, f"{key} x", 2**37 - 1, 1, 1.0, True) for key in keys[:38]],
        *[(2, f"{key} x", 2**38 - 1, 1, 1.0, False) for key in keys[38:]],
    ]
    assert mining.nonredundant_rules(spark, shop).count() == 76 * 75


OVERLAPPING = ["abcdefghijkl", "abcdem", "acegikm", "bcfgjk", "defghm"]


@pytest.fixture
def overlapping_shop(tmp_path, monkeypatch) -> str:
    """Force the wide-basket code path on baskets small enough to enumerate."""
    monkeypatch.setattr("trug.operators.itemsets.DIRECT_WIDTH", 3)
    return shop_with_a_wide_purchase(
        tmp_path / "shop", list(OVERLAPPING[0]), OVERLAPPING[1:]
    )


@pytest.mark.parametrize(
    "name",
    ["recommend_for_varieties", "top_suggestions_per_customer", "suggested_labels"],
)
def test_suggestions_match_exhaustive_rule_mining(spark, overlapping_shop, name):
    expected = connect(overlapping_shop).sql(load_sql_statements()[name])
    assert assert_matches(all_jobs()[name](spark, overlapping_shop), expected) > 0


def test_nonredundant_rules_exceed_confidence_of_all_subrules(spark, overlapping_shop):
    def get_subsets(keys):
        return [
            subset
            for size in range(1, len(keys) + 1)
            for subset in combinations(keys, size)
        ]

    def compute_confidence(antecedent, consequent):
        return Fraction(
            counts[tuple(sorted((*antecedent, consequent)))], counts[antecedent]
        )

    counts = Counter(subset for basket in OVERLAPPING for subset in get_subsets(basket))
    expected = []
    # With five baskets, any five-label antecedent has a redundant label that filters out no basket.
    for itemset in (candidate for candidate in counts if 1 < len(candidate) <= 5):
        for consequent in itemset:
            antecedent = tuple(key for key in itemset if key != consequent)
            *subrule_confidences, confidence = (
                compute_confidence(subset, consequent)
                for subset in get_subsets(antecedent)
            )
            if confidence >= Fraction(3, 10) and confidence > max(
                subrule_confidences, default=0
            ):
                labels = "|".join(f"{key} x" for key in antecedent), f"{consequent} x"
                max_subrule_confidence = (
                    float(max(subrule_confidences)) if subrule_confidences else None
                )
                expected.append(
                    (
                        "tiny",
                        *labels,
                        counts[itemset],
                        float(confidence),
                        max_subrule_confidence,
                    )
                )
    assert_same_rows(
        mining.nonredundant_rules(spark, overlapping_shop).collect(), expected
    )


@pytest.mark.parametrize(
    ("trainer", "name"),
    [
        (recommendation.recommend_for_customer, "recommend_for_customer"),
        (recommendation.recommend_for_varieties, "recommend_for_varieties"),
        (mining.nonredundant_rules, "recommend_for_customer"),
    ],
)
def test_saved_rules_serve_requests_without_retraining(
    spark, odd_shop, out_dir, monkeypatch, trainer, name
):
    trainer(spark, odd_shop, out_dir)
    monkeypatch.delattr(recommendation, "rules_from_lines")
    monkeypatch.delattr(recommendation, "BoxHistory")
    result = all_jobs()[name](spark, odd_shop, model_dir=out_dir)
    assert (
        assert_matches(result, connect(odd_shop).sql(load_sql_statements()[name])) > 0
    )
