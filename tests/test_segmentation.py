"""Tests for customer segmentation, using invariants and NumPy reference results."""

import numpy as np
import pandas as pd
import pytest

from tests.shops import START, write_shop
from tests.sql import connect, rows
from tests.vectors import (
    assert_clustered,
    assert_principal_components,
    to_pandas_by_customer,
    distance_to_own_mean,
    indicator_matrix,
    profile_matrix,
    squared_distances,
)
from trug.functions.vectors import dense_vector
from trug.operators.clustering import (
    Points,
    Segmentation,
    fit_bisecting,
    fit_kmeans,
    select_most_balanced,
)
from trug.operators.mixture import SparseIndicators, fit_mixture
from trug.plans import profiling, segment_checks, segmentation
from trug.plans.inputs_sql import BOXED_LINES
from trug.plans.profiling_sql import GROUP_PROFILES, VARIETY_PROFILES
from trug.plans.steps import customers as steps
from trug.sources.outputs import Outputs
from trug.sources.tables import create_local_dataframe

NEAREST_SHARE = {"bisecting": 0.8, "kmeans": 0.95}


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def profiles(shop) -> pd.DataFrame:
    return profile_matrix(shop)


def shop_with_profiles(data_dir, profiles: list[str]) -> str:
    """Write a dataset where customer n buys one product group per character of profiles[n]."""
    boxes = [(n, n, n, 20230601, None, None, None, START) for n in range(len(profiles))]
    box_groups = [(n, group) for n, groups in enumerate(profiles) for group in groups]
    lines = [
        (item_id, box_id, None, group, START)
        for item_id, (box_id, group) in enumerate(box_groups)
    ]
    return write_shop(data_dir, {"cart_box": boxes, "cart_box_item": lines})


def assert_sized_and_scored(assignments: pd.DataFrame) -> None:
    sizes = assignments.segment.value_counts()
    assert (assignments.segment_size == assignments.segment.map(sizes)).all()
    assert np.allclose(assignments.balance_score, sizes.std())


def test_kmeans_segments(spark, shop, profiles):
    result = to_pandas_by_customer(segmentation.kmeans_segments(spark, shop))
    assert set(result.segment) == {0, 1, 2}
    assert_clustered(profiles, result.segment, 0.95)
    assert np.allclose(result.distance, distance_to_own_mean(profiles, result.segment))
    assert (result.product_count == profiles.sum(axis=1)).all()


def test_seeded_clustering_is_independent_of_partitioning(spark, odd_shop, configure):
    baseline = rows(segmentation.clustering_comparison(spark, odd_shop))
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.enabled", "false")
    assert rows(segmentation.clustering_comparison(spark, odd_shop)) == baseline


def test_variety_segments(spark, shop):
    variety_profiles = profile_matrix(shop, VARIETY_PROFILES)
    result = to_pandas_by_customer(segmentation.variety_segments(spark, shop))
    assert set(result.segment) == {0, 1, 2}
    assert_clustered(variety_profiles, result.segment, 0.95)
    assert np.allclose(
        result.distance, distance_to_own_mean(variety_profiles, result.segment)
    )


def test_bisecting_splits_larger_branch(spark, shop, profiles):
    result = to_pandas_by_customer(segmentation.bisecting_segments(spark, shop))
    assert_clustered(profiles, result.branch, 0.95)
    assert result.groupby("segment").branch.nunique().max() == 1
    split_mask = result.branch == result.groupby("branch").segment.nunique().idxmax()
    assert result.segment[split_mask].nunique() == 2 and split_mask.mean() >= 0.5
    assert_clustered(profiles[split_mask], result.segment[split_mask], 0.95)
    assert np.allclose(result.distance, distance_to_own_mean(profiles, result.segment))


def test_selects_and_writes_most_balanced_candidate(spark, shop, profiles, out_dir):
    comparison = to_pandas_by_customer(segmentation.clustering_comparison(spark, shop))
    for algorithm, assignments in comparison.groupby("algorithm"):
        assert_clustered(profiles, assignments.segment, NEAREST_SHARE[algorithm])
        assert_sized_and_scored(assignments)
    selected = comparison[comparison.chosen]
    assert set(selected.balance_score) == {comparison.balance_score.min()}

    result = to_pandas_by_customer(segmentation.segment_customers(spark, shop, out_dir))
    assert result.equals(selected[result.columns])
    assert result.groupby("segment").size().is_monotonic_decreasing
    score_cols = ["algorithm", "balance_score", "chosen"]
    expected = set(comparison[score_cols].itertuples(index=False))
    assert (
        set(rows(Outputs(spark, out_dir).read("candidates").select(score_cols)))
        == expected
    )


def test_step_outputs_match_clustering_comparison(spark, odd_shop):
    comparison = to_pandas_by_customer(
        segmentation.clustering_comparison(spark, odd_shop)
    )
    for step in (steps.cluster_sizes, steps.select_balanced_clustering):
        step_df = step(spark, odd_shop).drop("segments")
        assert set(rows(step_df)) == set(
            comparison[step_df.columns].itertuples(index=False)
        )
    projection = to_pandas_by_customer(steps.pca_projection(spark, odd_shop))
    assert projection.segment.equals(comparison.segment[comparison.chosen])
    assert_principal_components(profile_matrix(odd_shop), projection)


def test_centroids_equal_segment_means(spark, shop, profiles):
    segments = to_pandas_by_customer(segmentation.kmeans_segments(spark, shop)).segment
    result = segmentation.segment_centers(spark, shop).toPandas()
    centroids = result.pivot(index="segment", columns="product_group", values="center")
    assert np.allclose(centroids, profiles.groupby(segments).mean().sort_index(axis=1))
    assert (result.segment_size == result.segment.map(segments.value_counts())).all()


def test_segment_count_sweep(spark, shop, profiles, out_dir):
    result = to_pandas_by_customer(
        segment_checks.segment_count_sweep(spark, shop, out_dir)
    )
    for k, assignments in result.groupby("k"):
        assert set(assignments.segment) == set(range(k))
        assert_clustered(profiles, assignments.segment, 0.95)
        assert np.allclose(
            assignments.cost, distance_to_own_mean(profiles, assignments.segment).sum()
        )
        assert np.allclose(
            assignments.balance_score, assignments.segment.value_counts().std()
        )
    summary_df = Outputs(spark, out_dir).read("summary")
    assert (
        sorted(row.k for row in summary_df.collect())
        == sorted(set(result.k))
        == list(range(2, 9))
    )


def test_profile_projection(spark, shop, profiles):
    assert_principal_components(
        profiles, to_pandas_by_customer(profiling.profile_projection(spark, shop))
    )


def test_refine_lists_matches_kmeans_initialized_from_list_centroids(
    spark, shop, profiles
):
    memberships = set(
        connect(shop).sql("SELECT list_name, customer FROM customer_list").fetchall()
    )
    members = pd.DataFrame([pair for pair in memberships if pair[1] in profiles.index])
    centroids = profiles.loc[members[1]].groupby(members[0].to_numpy()).mean()
    for _ in range(21):
        distances = squared_distances(profiles, centroids)
        nearest = distances.le(distances.min(axis=1) + 1e-9, axis=0).idxmax(axis=1)
        centroids.update(profiles.groupby(nearest).mean())

    result = to_pandas_by_customer(segmentation.refine_lists(spark, shop))
    assert result.list_name.to_dict() == nearest.to_dict()
    assert np.allclose(result.distance, distances.min(axis=1))
    assert list(result.was_listed) == [
        (name, customer) in memberships for customer, name in nearest.items()
    ]


def test_migration_assigns_both_years_to_first_year_centroids(spark, shop, out_dir):
    def load_profiles(year: int) -> pd.DataFrame:
        query = f"""
            WITH {BOXED_LINES}
            SELECT customer, list_distinct(list(product_group)) AS items FROM boxed
            WHERE year = {year} AND purchase IS NOT NULL AND customer IS NOT NULL
            GROUP BY customer HAVING len(items) > 3"""
        return indicator_matrix(connect(shop).sql(query).fetchall())

    result = to_pandas_by_customer(
        segment_checks.segment_migration(spark, shop, out_dir)
    )
    model = Outputs(spark, out_dir)
    vocabulary = [
        row.product for row in model.read("vocabulary").orderBy("slot").collect()
    ]
    centroids = pd.DataFrame.from_dict(
        dict(rows(model.read("centres"))), "index", columns=vocabulary
    )
    assert_clustered(load_profiles(2023), result.segment_2023.dropna(), 0.95)
    for year in (2023, 2024):
        aligned_profiles = load_profiles(year).reindex(columns=vocabulary, fill_value=0)
        nearest = squared_distances(aligned_profiles, centroids).round(9).idxmin(axis=1)
        assert result[f"segment_{year}"].dropna().to_dict() == nearest.to_dict()


def test_saved_model_assigns_every_buyer_to_nearest_centroid(spark, shop, out_dir):
    centroids_long = steps.cluster_centers(spark, shop, out_dir).toPandas()
    centroids = centroids_long.pivot(
        index="segment", columns="product", values="center"
    )
    query = f"WITH {GROUP_PROFILES} SELECT customer, list(product) FROM bought GROUP BY customer"
    buyer_profiles = indicator_matrix(connect(shop).sql(query).fetchall())
    nearest = squared_distances(buyer_profiles[centroids.columns], centroids).idxmin(
        axis=1
    )

    result = to_pandas_by_customer(
        steps.assign_clusters(spark, shop, model_dir=out_dir)
    )
    assert result.segment.to_dict() == nearest.to_dict()
    assert_clustered(
        profile_matrix(shop), result.segment[result.product_count > 3], 0.95
    )
    assert to_pandas_by_customer(steps.assign_clusters(spark, shop)).equals(result)


def test_stability_measures_assignment_agreement_across_refits(spark, odd_shop):
    baseline, *refits = (
        to_pandas_by_customer(
            segmentation.kmeans_segments(spark, odd_shop, seed=seed)
        ).segment
        for seed in (1, 2, 3)
    )
    agreement_counts = sum(
        refit == baseline.map(pd.crosstab(baseline, refit).idxmax(axis=1))
        for refit in refits
    )
    overlap_counts = sum(
        baseline.groupby([baseline, refit]).transform("size") for refit in refits
    )

    result = to_pandas_by_customer(
        segment_checks.segment_stability(spark, odd_shop, refits=2)
    )
    assert result.segment.equals(baseline)
    assert list(result.agreeing_refits) == list(agreement_counts)
    assert np.allclose(result.stability, agreement_counts / 2)
    assert np.allclose(
        result.companionship, overlap_counts / 2 / baseline.map(baseline.value_counts())
    )


def test_profile_mixture_is_included_in_selection_by_balance_score(
    spark, shop, profiles
):
    result = to_pandas_by_customer(segmentation.mixture_profile_segments(spark, shop))
    assert set(result.algorithm) == {"bisecting", "kmeans", "mixture"}
    for _, assignments in result.groupby("algorithm"):
        assert_clustered(profiles, assignments.segment, 0.6)
        assert_sized_and_scored(assignments)
    assert set(result.balance_score[result.chosen]) == {result.balance_score.min()}
    assert result.membership.between(1 / 3, 1).all()


def test_sparse_mixture_matches_dense_reference(spark):
    rng = np.random.default_rng(1)
    true_labels = np.arange(300) % 2
    vectors = (rng.random((300, 12)) < rng.random((2, 12))[true_labels]) | (
        np.arange(12) == 5
    )
    initial_labels = np.where(np.arange(300) < 90, 1 - true_labels, true_labels)
    profiles = [
        (n, int(initial_labels[n]), np.flatnonzero(row).tolist())
        for n, row in enumerate(vectors)
    ]
    feature_space = SparseIndicators(12)
    df = feature_space.prepared(
        create_local_dataframe(
            spark, profiles, "customer INT, band INT, slots ARRAY<INT>"
        )
    )
    result = to_pandas_by_customer(
        fit_mixture(df, feature_space, 2, df.band, iterations=3).predict(df)
    )

    responsibilities = np.eye(2)[initial_labels].T
    for _ in range(4):
        densities = []
        for weights in responsibilities:
            centred = vectors - np.average(vectors, axis=0, weights=weights)
            variances, eigenvectors = np.linalg.eigh(
                np.cov(vectors.T, aweights=weights, bias=True)
            )
            variances = np.maximum(variances, feature_space.min_variance)
            exponent = (
                (centred @ eigenvectors) ** 2 / variances + np.log(variances)
            ).sum(axis=1)
            densities.append(weights.mean() * np.exp(-exponent / 2))
        responsibilities = densities / np.sum(densities, axis=0)
    assert np.allclose(np.stack(result.probabilities), responsibilities.T, atol=1e-6)
    assert (result.prediction == true_labels).mean() > (
        initial_labels == true_labels
    ).mean()


def test_all_algorithms_recover_synthetic_clusters(spark, tmp_path):
    base_profiles = ["abcdefgh", "ijklmnopq", "rstuvwxyz0"]
    synthetic_profiles = [
        base.replace(omitted, "") for base in base_profiles for omitted in base[:8]
    ]
    shop = shop_with_profiles(tmp_path, synthetic_profiles)
    result = to_pandas_by_customer(segmentation.mixture_profile_segments(spark, shop))
    for _, assignments in result.groupby("algorithm"):
        assert list(assignments.segment) == [0] * 8 + [1] * 8 + [2] * 8


@pytest.mark.parametrize(
    ("planted", "segments"),
    [
        (["abcd"], [0]),
        (["abcd"] * 6, [0] * 6),
        (["abcd", "abce", "abce"], [1, 0, 0]),
        (["abcd"] * 200 + ["abcde", "efghijklmnop"], [0] * 200 + [1, 2]),
    ],
)
def test_segment_count_is_capped_by_distinct_profiles(
    spark, tmp_path, planted, segments
):
    shop = shop_with_profiles(tmp_path, planted)
    selected = to_pandas_by_customer(segmentation.segment_customers(spark, shop))
    assert list(selected.segment) == segments
    assert set(selected.algorithm) == {"bisecting"}
    assert (
        list(to_pandas_by_customer(segmentation.kmeans_segments(spark, shop)).segment)
        == segments
    )
    comparison_df = segmentation.mixture_profile_segments(spark, shop)
    assert comparison_df.where("chosen").count() == len(planted)


@pytest.mark.parametrize("crowd", ["abcde", "abcdefg", "abcdefgh"])
def test_bisecting_skips_branch_with_identical_profiles(spark, tmp_path, crowd):
    shop = shop_with_profiles(tmp_path, [crowd] * 5 + ["stuvwx", "uvwxyz"])
    result = to_pandas_by_customer(segmentation.bisecting_segments(spark, shop))
    assert list(result.branch) == [0] * 5 + [1, 1]
    assert list(result.segment) == [0] * 5 + [1, 2]


def test_migration_returns_null_segments_without_first_year_profiles(spark, tmp_path):
    shop = shop_with_profiles(tmp_path, ["abcd", "abc"])
    result = segment_checks.segment_migration(
        spark, shop, first_year=2022, second_year=2023
    )
    assert rows(result) == [(0, None, None)]


def test_single_profile_projects_to_origin(spark, tmp_path):
    shop = shop_with_profiles(tmp_path, ["abcd"])
    assert rows(profiling.profile_projection(spark, shop)) == [(0, 4, 0.0, 0.0)]


@pytest.mark.parametrize("fit", [fit_kmeans, fit_bisecting])
def test_fit_recovers_centroids_of_three_square_clusters(spark, fit):
    origins = [(0, 0), (20, 0), (100, 100)]
    corners = [(x + dx, y + dy) for x, y in origins for dx in (0, 1) for dy in (0, 1)]
    records = [(f"c{n:02d}", *corner) for n, corner in enumerate(corners)]
    points_df = create_local_dataframe(spark, records, "customer STRING, x INT, y INT")
    model = fit(
        Points.of(points_df.withColumn("features", dense_vector(["x", "y"]))), 3
    )
    assert model.centres.tolist() == [[0.5, 0.5], [20.5, 0.5], [100.5, 100.5]]


@pytest.mark.parametrize(
    ("sizes", "winner"),
    [
        ([[6, 4, 2], [4, 4, 4]], 1),
        ([[7, 3, 2], [7, 3, 2]], 0),
        ([[11, 1], [12]], 0),
        ([[12], [11, 1]], 1),
    ],
)
def test_selects_lowest_size_stddev_and_breaks_ties_by_order(sizes, winner):
    candidates = [
        Segmentation(str(n), counts, [], lambda df: df)
        for n, counts in enumerate(sizes)
    ]
    assert select_most_balanced(candidates) is candidates[winner]
