"""Approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from tests.sql import connect, rows
from tests.vectors import profile_matrix
from trug.operators import neighbours
from trug.plans import estimates, profiling
from trug.plans.inputs_sql import LABELLED_LINES, SHOP_ITEMS, rule_mining_ctes
from trug.sources.tables import create_local_dataframe
from trug.streaming.words_sql import WORDS


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def true_supports(shop: str) -> dict[str, float]:
    query = f"""
        WITH RECURSIVE {LABELLED_LINES}, {rule_mining_ctes(SHOP_ITEMS, support_pct=1)}
        SELECT array_to_string(items, '|'), freq / total FROM itemsets"""
    return dict(connect(shop).sql(query).fetchall())


def test_label_buyer_counts_are_within_five_percent(spark, shop):
    exact = connect(shop).sql(f"""
        WITH {LABELLED_LINES}
        SELECT label, period, count(DISTINCT customer), count(DISTINCT purchase)
        FROM (SELECT *, unnest(['all', coalesce(year::VARCHAR, 'none')]) AS period FROM purchased)
        GROUP BY ALL""")
    exact_counts = {row[:2]: row[2:] for row in exact.fetchall()}
    estimated = rows(estimates.approx_label_buyers(spark, shop))
    assert len(estimated) == len(exact_counts)
    for row in estimated:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_box_quantile_rank_error_is_within_half_a_percentile(spark, shop):
    exact = connect(shop).sql("""
        SELECT variety, measure, list(value)
        FROM cart_box UNPIVOT (value FOR measure IN (total_items, current_percentage))
        WHERE purchase IS NOT NULL AND variety IS NOT NULL GROUP BY ALL""")
    values_by_group = {row[:2]: np.array(row[2]) for row in exact.fetchall()}
    estimated = estimates.approx_box_quantiles(spark, shop).collect()
    assert len(estimated) == 5 * len(values_by_group)
    for row in estimated:
        group_values = values_by_group[row.variety, row.measure]
        assert row.value_count == len(group_values) and row.estimate in group_values
        assert 100 * np.mean(group_values < row.estimate) <= row.pct + 0.5
        assert 100 * np.mean(group_values <= row.estimate) >= row.pct - 0.5


def test_frequent_words_match_exact_counts(spark, shop):
    exact = connect(shop).sql(f"""
        WITH {WORDS} SELECT word, count(*) AS n, sum(n) OVER () AS total FROM words
        GROUP BY word QUALIFY 1000 * n >= total""")
    assert set(rows(estimates.approx_frequent_words(spark, shop))) == set(
        exact.fetchall()
    )


def test_approx_itemsets_match_exact_supports(spark, shop):
    estimated = estimates.approx_frequent_itemsets(spark, shop).select(
        "itemset", "support"
    )
    expected = {
        name: support
        for name, support in true_supports(shop).items()
        if support >= 0.02
    }
    assert dict(rows(estimated)) == expected


def test_lookalikes_approximate_exact_nearest_neighbours(spark, shop):
    profiles = profile_matrix(shop)
    overlap = (profiles @ profiles.T).to_numpy()
    sizes = profiles.sum(axis=1).to_numpy()
    similarity = overlap / (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(similarity, -1)

    result = profiling.lookalike_customers(spark, shop).toArrow().to_pandas()
    result = result.sort_values(
        ["customer", "similarity", "lookalike"], ascending=[True, False, True]
    )
    assert list(result.place) == [1, 2, 3, 4, 5] * len(profiles)
    assert not result.duplicated(["customer", "lookalike"]).any()
    pairs = tuple(
        profiles.index.get_indexer(result[name]) for name in ("customer", "lookalike")
    )
    assert np.allclose(result.similarity, similarity[pairs])
    optimal_scores = np.sort(similarity)[:, -5:].sum(axis=1)
    assert (
        np.mean(result.groupby("customer").similarity.sum() >= 0.9 * optimal_scores)
        >= 0.9
    )


def test_lookalikes_with_fewer_candidates_than_requested(spark):
    profiles = create_local_dataframe(
        spark, [(1, [0, 1]), (2, [0, 1]), (3, [5])], "customer INT, slots ARRAY<INT>"
    )
    assert rows(neighbours.find_nearest_customers(profiles, 5)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_lookalikes_among_identical_profiles_use_lowest_customer_ids(spark):
    profiles = [(customer, [0, 1, 2]) for customer in range(3000)] + [
        (3000, [0, 1, 2, 3])
    ]
    lookalikes = neighbours.find_nearest_customers(
        create_local_dataframe(spark, profiles, "customer INT, slots ARRAY<INT>"), 2
    )
    assert rows(lookalikes.groupBy("lookalike", "similarity").count()) == [
        (0, 0.75, 1),
        (0, 1.0, 2999),
        (1, 0.75, 1),
        (1, 1.0, 2999),
        (2, 1.0, 2),
    ]
