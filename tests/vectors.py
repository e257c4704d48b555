"""NumPy profile matrices and assertions for clustering and PCA results."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.sql import connect
from trug.plans.profiling_sql import GROUP_PROFILES


def indicator_matrix(item_sets: list[tuple[int, list[str]]]) -> pd.DataFrame:
    """Build a binary matrix with one row per customer, sorted by customer ID."""
    indicators = {customer: dict.fromkeys(items, 1.0) for customer, items in item_sets}
    return pd.DataFrame.from_dict(indicators, orient="index").fillna(0).sort_index()


def profile_matrix(data_dir: str, profiles_cte: str = GROUP_PROFILES) -> pd.DataFrame:
    query = f"WITH {profiles_cte} SELECT customer, items FROM profiles"
    return indicator_matrix(connect(data_dir).sql(query).fetchall())


def to_pandas_by_customer(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("customer").sort_index()


def squared_distances(points: pd.DataFrame, centroids: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {name: ((points - row) ** 2).sum(axis=1) for name, row in centroids.iterrows()}
    )


def distance_to_own_mean(points: pd.DataFrame, segments: pd.Series) -> pd.Series:
    return ((points - points.groupby(segments).transform("mean")) ** 2).sum(axis=1)


def assert_clustered(
    points: pd.DataFrame, segments: pd.Series, min_fraction: float
) -> None:
    """Assert that the segments are a valid clustering of the points.

    Each point must be assigned once, identical points must share a segment, and at least
    ``min_fraction`` of the points must be closest to their own centroid.
    """
    assert list(segments.index) == list(points.index)
    assert segments.groupby(points.apply(tuple, axis=1)).nunique().max() == 1
    min_distances = squared_distances(points, points.groupby(segments).mean()).min(
        axis=1
    )
    assert (
        distance_to_own_mean(points, segments) <= min_distances + 1e-9
    ).mean() >= min_fraction


def assert_principal_components(points: pd.DataFrame, result: pd.DataFrame) -> None:
    eigenvectors = np.linalg.eigh(np.cov(points.T)).eigenvectors
    for name, axis in (("pc1", eigenvectors[:, -1]), ("pc2", eigenvectors[:, -2])):
        errors = [np.abs(result[name] - sign * points @ axis).max() for sign in (1, -1)]
        assert min(errors) < 1e-6
