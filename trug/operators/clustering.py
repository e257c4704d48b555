"""Fit customer segmentation models with MLlib and select among the candidates."""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    get,
    lit,
    nullif,
    size,
    stddev_samp,
)

from trug.concurrency import run_concurrently
from trug.functions.expressions import nested_literal
from trug.settings import CLUSTER_ITERATIONS, RANDOM_SEED
from trug.sources.tables import create_local_dataframe

BISECTING = "bisecting"
KMEANS = "kmeans"

POINTS_PER_PARTITION = 100_000
MIN_PARTITIONS = 4

# k-means|| initialization steps: MLlib's default, then a higher value for the retry.
_INIT_STEPS = (2, 10)


@dataclass(frozen=True)
class Points:
    """The ``customer`` and ``features`` columns of materialized profiles, with their row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, profiles: DataFrame) -> Points:
        return cls(profiles.select("customer", "features"), profiles.count())

    @property
    def laid_out(self) -> DataFrame:
        """The rows with deterministic partitioning and sort order.

        MLlib samples per partition, so without a fixed layout the same seed would produce
        different segments on Spark clusters of different sizes.
        """
        num_partitions = max(
            MIN_PARTITIONS, math.ceil(self.count / POINTS_PER_PARTITION)
        )
        return self.rows.repartition(num_partitions, "customer").sortWithinPartitions(
            "customer"
        )


@dataclass(frozen=True)
class Segmentation:
    """A fitted clustering, with segments numbered from 0 by descending size, then lowest customer."""

    algorithm: str
    sizes: list[int]
    clusters: list[int]
    predict: Callable[[DataFrame], DataFrame]
    centres: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        algorithm: str,
        df: DataFrame,
        predict: Callable[[DataFrame], DataFrame],
        centres: Sequence[np.ndarray] | None = None,
    ) -> Segmentation:
        """Build a segmentation from the non-empty ``prediction`` clusters of ``predict(df)``."""
        summary = predict(df).groupBy("prediction").agg(F.count("*"), F.min("customer"))
        ranked = sorted(summary.collect(), key=lambda row: (-row[1], row[2]))
        clusters = [row[0] for row in ranked]
        ordered_centres = (
            None
            if centres is None
            else np.array([centres[cluster] for cluster in clusters])
        )
        return cls(
            algorithm, [row[1] for row in ranked], clusters, predict, ordered_centres
        )

    @property
    def balance_score(self) -> float | None:
        """The sample standard deviation of the segment sizes. Lower is more balanced."""
        return statistics.stdev(self.sizes) if len(self.sizes) > 1 else None

    @property
    def segment_size(self) -> Column:
        """The number of customers in a row's ``segment``."""
        return get(nested_literal(self.sizes, "ARRAY<BIGINT>"), "segment")

    def assign(self, profiles: DataFrame, output_col: str = "segment") -> DataFrame:
        """Assign a segment to each profile, including those not in the training data."""
        position = array_position(
            nested_literal(self.clusters, "ARRAY<INT>"), col("prediction")
        )
        segment = (nullif(position, lit(0)) - 1).cast("int")
        return self.predict(profiles).select(
            *profiles.columns, segment.alias(output_col)
        )


def fit_kmeans(points: Points, k: int, seed: int = RANDOM_SEED) -> Segmentation:
    """Fit Euclidean k-means. Fewer than ``k`` distinct vectors produce fewer segments."""
    if _is_trivial(points, k):
        return _single_segment(KMEANS, points)
    # The default block solver fails when it finds fewer than k distinct initial centres.
    estimator = KMeans(k=k, seed=seed, maxIter=CLUSTER_ITERATIONS, solver="row")
    for init_steps in _INIT_STEPS:
        model = estimator.setInitSteps(init_steps).fit(points.laid_out)
        segmentation = Segmentation.of(
            KMEANS, points.rows, model.transform, model.clusterCenters()
        )
        if _is_complete(segmentation, points, k):
            break
    return segmentation


def fit_bisecting(points: Points, k: int, seed: int = RANDOM_SEED) -> Segmentation:
    """Fit bisecting k-means, larger clusters first. The first split is independent of ``k``."""
    if _is_trivial(points, k):
        return _single_segment(BISECTING, points)
    # Floating-point error can make MLlib waste a split on a cluster of identical vectors. Each
    # extra cluster requested compensates for one such split.
    estimator = BisectingKMeans(seed=seed, maxIter=CLUSTER_ITERATIONS)
    for requested_k in range(k, 2 * k):
        model = estimator.setK(requested_k).fit(points.laid_out)
        segmentation = Segmentation.of(
            BISECTING, points.rows, model.transform, model.clusterCenters()
        )
        if _is_complete(segmentation, points, k):
            break
    return segmentation


def fit_candidates(
    points: Points, k: int, seed: int = RANDOM_SEED
) -> list[Segmentation]:
    """Fit bisecting k-means and, if it finds multiple segments, k-means with the same count.

    Bisecting nearly always finds ``k`` segments, so k-means is fitted concurrently with that value.
    """
    bisecting, kmeans = run_concurrently(
        points.rows.sparkSession,
        lambda: fit_bisecting(points, k, seed),
        lambda: fit_kmeans(points, k, seed),
    )
    num_segments = len(bisecting.sizes)
    if num_segments < 2:
        return [bisecting]
    return [
        bisecting,
        kmeans if num_segments == k else fit_kmeans(points, num_segments, seed),
    ]


def select_most_balanced(candidates: Sequence[Segmentation]) -> Segmentation:
    """Return the first candidate with the lowest balance score. Single-segment fits rank last."""
    return min(
        candidates, key=lambda fit: (fit.balance_score is None, fit.balance_score or 0)
    )


def fit_balanced_segmentation(profiles: DataFrame, k: int) -> Segmentation:
    """Fit the candidates on materialized profiles and return the most balanced."""
    return select_most_balanced(fit_candidates(Points.of(profiles), k))


def summarize_candidates(
    spark: SparkSession, candidates: Sequence[Segmentation]
) -> DataFrame:
    """Return one row per candidate with its segment ``sizes``, balance score and ``chosen`` flag."""
    chosen = select_most_balanced(candidates)
    rows = [
        (fit.algorithm, fit.sizes, fit.balance_score, fit is chosen)
        for fit in candidates
    ]
    schema = (
        "algorithm STRING, sizes ARRAY<BIGINT>, balance_score DOUBLE, chosen BOOLEAN"
    )
    return create_local_dataframe(spark, rows, schema).filter(size("sizes") > 0)


def count_group_members(members: DataFrame, group_col: str) -> DataFrame:
    """Count the distinct customers in each group of any segmentation, as ``members``."""
    return members.groupBy(group_col).agg(count_distinct("customer").alias("members"))


def compute_balance_score(group_sizes: DataFrame) -> DataFrame:
    """Aggregate a table of group sizes into a single ``balance_score`` row."""
    return group_sizes.agg(stddev_samp("members").alias("balance_score"))


def _is_trivial(points: Points, k: int) -> bool:
    if k < 1:
        raise ValueError(f"the segment count must be at least 1, got {k}")
    return k == 1 or points.count == 0


def _is_complete(segmentation: Segmentation, points: Points, k: int) -> bool:
    """Check whether there are at least ``k`` segments, or else one per distinct vector."""
    num_segments = len(segmentation.sizes)
    return (
        num_segments >= k
        or len(points.rows.select("features").distinct().take(num_segments + 1))
        == num_segments
    )


def _single_segment(algorithm: str, points: Points) -> Segmentation:
    return Segmentation.of(
        algorithm, points.rows, lambda df: df.withColumn("prediction", lit(0))
    )
