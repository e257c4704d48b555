"""Tests for clustering and Gaussian mixture segmentation of special box buyers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.shops import START, write_shop
from tests.sql import connect
from tests.vectors import (
    assert_clustered,
    assert_principal_components,
    to_pandas_by_customer,
)
from trug.operators.mixture import DenseColumns, fit_mixture
from trug.plans import special_box
from trug.plans.special_box_sql import SPECIAL_BOX_PROFILES_SQL
from trug.sources.tables import create_local_dataframe

SCORES = ["acurrent_percentage", "acount", "atotal_items"]


@pytest.fixture(scope="module", params=["small_shop", "sample_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(shop) -> pd.DataFrame:
    profiles = connect(shop).sql(SPECIAL_BOX_PROFILES_SQL).to_arrow_table().to_pandas()
    return profiles.set_index("customer").sort_index()[SCORES]


def weighted_log_density(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a Gaussian to the weighted points and return log(mixing weight * density) per point."""
    centred = points - np.average(points, axis=0, weights=weights)
    covariance = np.cov(points.T, aweights=weights, bias=True)
    mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
    return (
        np.log(weights.mean())
        - (mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
    )


def shop_with_fills(data_dir, fills: list[list[float | None]]) -> str:
    """Write a dataset where customer n buys one special box per fill percentage in fills[n]."""
    purchases = [
        (customer, fill)
        for customer, customer_fills in enumerate(fills)
        for fill in customer_fills
    ]
    boxes = [
        (n, n, customer, None, "box-assorted", None, fill, START)
        for n, (customer, fill) in enumerate(purchases)
    ]
    return write_shop(data_dir, {"cart_box": boxes})


def test_special_box_segments(spark, shop, scores):
    result = to_pandas_by_customer(special_box.special_box_segments(spark, shop))
    assert np.allclose(result[SCORES], scores)
    assert set(result.segment) == {0, 1, 2}
    assert_clustered(scores, result.segment, 0.95)
    assert_principal_components(scores, result)


def test_mixture_converges_with_higher_likelihood_than_single_gaussian(
    spark, shop, scores
):
    result = to_pandas_by_customer(special_box.mixture_segments(spark, shop))
    responsibilities = result[["probability_0", "probability_1"]].to_numpy()
    points = scores.to_numpy()
    assert (
        np.allclose(responsibilities.sum(axis=1), 1) and (responsibilities >= 0).all()
    )
    assert (result.segment == responsibilities.argmax(axis=1)).all()

    log_densities = np.stack(
        [weighted_log_density(points, weights) for weights in responsibilities.T]
    )
    log_likelihood = np.logaddexp(*log_densities)
    assert (
        log_likelihood.sum() > weighted_log_density(points, np.ones(len(points))).sum()
    )
    assert (
        np.abs(np.exp(log_densities - log_likelihood).T - responsibilities).mean()
        < 0.02
    )


def test_mixture_recovers_synthetic_clusters_with_extreme_outlier(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.normal(0, 0.1, (300, 2)), rng.normal(5, 1, (100, 2)), [[60, 60]]]
    )
    points_df = create_local_dataframe(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "customer INT, x DOUBLE, y DOUBLE",
    )
    mixture = fit_mixture(points_df, DenseColumns(["x", "y"]), 2, start=col("x"))
    result = to_pandas_by_customer(mixture.predict(points_df))
    assert list(result.prediction) == [0] * 300 + [1] * 101
    assert result.probabilities.iloc[-1].tolist() == [0, 1]


@pytest.mark.parametrize(
    "fills",
    [[[50.0]], [[None], [None]], [[10.0]] * 5, [[10.0], [90.0]], [[1e308, 1e308]] * 2],
)
def test_segmentation_handles_degenerate_inputs(spark, tmp_path, fills):
    shop = shop_with_fills(tmp_path, fills)
    distinct_count = len({tuple(customer_fills) for customer_fills in fills})
    hard_result = to_pandas_by_customer(special_box.special_box_segments(spark, shop))
    assert hard_result.segment.nunique() == distinct_count and np.isfinite(
        hard_result[["pc1", "pc2"]]
    ).all(axis=None)
    soft_result = to_pandas_by_customer(special_box.mixture_segments(spark, shop))
    assert len(soft_result) == len(fills) and np.allclose(
        soft_result.probability_0 + soft_result.probability_1, 1
    )


def test_standardization_ignores_floating_point_summation_error(spark, tmp_path):
    shop = shop_with_fills(tmp_path, [[0.1] * count for count in (1, 3, 6, 7)])
    profiles = to_pandas_by_customer(special_box.special_box_profiles(spark, shop))
    assert set(profiles.acurrent_percentage) == {0}
