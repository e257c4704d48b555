"""Check frequent itemsets and association rules against brute-force enumeration and MLlib."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from tests.sql import assert_same_rows
from trug.operators import seeds
from trug.operators.containment import count_itemsets
from trug.operators.itemsets import frequent_itemsets
from trug.operators.rules import RuleIndex, recommend_top_items, mine_rules, predict
from trug.settings import Thresholds
from trug.sources.tables import create_local_dataframe

BASKETS = "shop STRING, purchase INT, items ARRAY<INT>"


def subsets(items):
    return chain.from_iterable(
        combinations(items, size) for size in range(1, len(items) + 1)
    )


def random_baskets(
    seed: int, shop: str, count: int, num_items: int, density: float
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            shop,
            purchase,
            [item for item in range(num_items) if rng.random() < density - item / 60],
        )
        for purchase in range(count)
    ]


def brute_force_itemsets(baskets: list[tuple], support: str) -> dict[tuple, int]:
    totals = Counter(shop for shop, _, _ in baskets)
    counts = Counter(
        (shop, itemset) for shop, _, items in baskets for itemset in subsets(items)
    )
    return {
        key: n
        for key, n in counts.items()
        if Fraction(n, totals[key[0]]) >= Fraction(support)
    }


def mine_itemset_counts(
    spark, baskets: list[tuple], support: str, **options
) -> dict[tuple, int]:
    baskets_df = create_local_dataframe(spark, baskets, BASKETS)
    itemsets = frequent_itemsets(
        baskets_df, float(support), ["shop"], **options
    ).collect()
    counts = {(row.shop, tuple(row["items"])): row.freq for row in itemsets}
    assert len(counts) == len(itemsets)
    return counts


@pytest.mark.parametrize(
    ("width", "density", "support"), [(6, 0.5, "0.1"), (15, 0.8, "0.05")]
)
def test_groups_of_any_size_are_mined_independently(spark, width, density, support):
    baskets = [
        *random_baskets(1, "large", 200, width, density),
        *random_baskets(2, "", 9, width, density),
        ("only empty baskets", 0, []),
    ]
    assert mine_itemset_counts(spark, baskets, support) == brute_force_itemsets(
        baskets, support
    )


@pytest.mark.parametrize("max_size", [1, 2, 4])
def test_max_size_excludes_only_larger_itemsets(spark, max_size):
    baskets = random_baskets(3, "shop", 60, 13, 0.8)
    expected = {
        key: n
        for key, n in brute_force_itemsets(baskets, "0.1").items()
        if len(key[1]) <= max_size
    }
    assert mine_itemset_counts(spark, baskets, "0.1", max_size=max_size) == expected


def test_handles_more_than_64_frequent_items(spark):
    baskets = [
        ("shop", n, sorted({n % 150, (n + 1) % 150, 150 + n % 2})) for n in range(300)
    ]
    assert mine_itemset_counts(spark, baskets, "0.005") == brute_force_itemsets(
        baskets, "0.005"
    )


def test_includes_itemsets_exactly_at_min_support(spark):
    baskets = [
        ("shop", n, [item for item in (6, 7, 8) if n < item]) for n in range(100)
    ]
    assert mine_itemset_counts(spark, baskets, "0.07") == {
        ("shop", (7,)): 7,
        ("shop", (8,)): 8,
        ("shop", (7, 8)): 7,
    }


def test_large_basket_is_not_truncated(spark):
    pairs = [("shop", n, [n % 40 * 2, n % 40 * 2 + 1]) for n in range(120)]
    actual = mine_itemset_counts(
        spark, [*pairs, ("shop", 120, list(range(500)))], "0.03"
    )
    assert actual == {key: 4 for key in brute_force_itemsets(pairs, "0.02")}


def test_too_many_itemsets_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="shop='tiny'.*raise the support"):
        mine_itemset_counts(
            spark, [("tiny", 0, list(range(60))), ("tiny", 1, [1, 2])], "0.02"
        )


def test_count_itemsets_includes_infrequent_candidates(spark):
    baskets = random_baskets(4, "shop", 80, 8, 0.7)
    candidates = [*subsets(range(8)), (99,), (0, 99)]
    counts = count_itemsets(
        create_local_dataframe(spark, baskets, BASKETS),
        create_local_dataframe(
            spark, [(items,) for items in candidates * 2], "items ARRAY<INT>"
        ),
    )
    expected = [
        (list(items), sum(set(items) <= set(row[2]) for row in baskets))
        for items in candidates
    ]
    assert_same_rows(counts.collect(), expected)


@pytest.fixture(scope="module")
def baskets(spark):
    return create_local_dataframe(
        spark, random_baskets(5, "shop", 128, 10, 0.55), BASKETS
    )


@pytest.fixture(scope="module")
def rules(baskets):
    return mine_rules(baskets, Thresholds(0, 0.03125, 0.55))


def test_rules_and_predictions_match_fp_growth(baskets, rules):
    model = FPGrowth(minSupport=0.03125, minConfidence=0.55).fit(baskets)
    expected = [
        (sorted(row[0]), row[1][0], *row[2:])
        for row in model.associationRules.collect()
    ]
    assert_same_rows(rules.select(model.associationRules.columns).collect(), expected)
    predictions = predict(baskets, rules, ["purchase"]).select("purchase", "prediction")
    expected_predictions = [
        (row.purchase, sorted(row.prediction))
        for row in model.transform(baskets).collect()
    ]
    assert_same_rows(predictions.collect(), expected_predictions)


def test_recommendations_are_ranked_by_max_confidence(baskets, rules):
    rules_by_confidence = sorted(rules.collect(), key=lambda rule: rule.confidence)
    expected = []
    for _, purchase, items in baskets.collect():
        max_confidence = {
            rule.consequent: rule.confidence
            for rule in rules_by_confidence
            if set(rule.antecedent) <= set(items) and rule.consequent not in items
        }
        top_items = sorted(
            max_confidence.items(), key=lambda entry: (-entry[1], entry[0])
        )[:2]
        expected += [
            (purchase, rank, *entry) for rank, entry in enumerate(top_items, 1)
        ]
    assert_same_rows(
        recommend_top_items(baskets, rules, ["purchase"], 2).collect(), expected
    )


def test_suggestions_match_predictions_for_all_seed_subsets(baskets, rules):
    requests = baskets.selectExpr("purchase AS request_id", "items")
    predictions = predict(
        seeds.explode_subsets(requests), rules, ["request_id", "subset_id"]
    )
    expected = {
        (row.request_id, label)
        for row in predictions.collect()
        for label in row.prediction
    }
    actual = seeds.suggestions(requests, RuleIndex(rules)).collect()
    assert {
        (row.request_id, label) for row in actual for label in row.labels
    } == expected


@pytest.mark.parametrize(
    "values", [(-1, 0.1, 0.5), (4, 0, 0.5), (4, 1.5, 0.5), (4, 0.1, 2)]
)
def test_invalid_thresholds_are_rejected(values):
    with pytest.raises(ValueError):
        Thresholds(*values)
