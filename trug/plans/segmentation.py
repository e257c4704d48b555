"""Customer segmentation based on purchase profiles."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from trug.concurrency import run_concurrently
from trug.functions.expressions import nested_literal
from trug.operators import centres, lines
from trug.operators.clustering import (
    Points,
    Segmentation,
    fit_bisecting,
    fit_candidates,
    fit_kmeans,
    select_most_balanced,
    summarize_candidates,
)
from trug.operators.mixture import SparseIndicators, fit_mixture
from trug.operators.profiles import VARIETY, Profiles
from trug.operators.projection import with_principal_components
from trug.operators.relational import union_all
from trug.plans.inputs import build_customer_profiles
from trug.registry import job
from trug.settings import CLUSTER_ITERATIONS, PROFILE_CUTOFF, RANDOM_SEED, SEGMENT_COUNT
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource, create_local_dataframe

log = logging.getLogger(__name__)


def write_segments(commit: Commit, profiles: Profiles, segment_count: int) -> DataFrame:
    """Fit both candidate models, then write their scores and the more balanced one's ``segments``."""
    candidates = fit_candidates(Points.of(profiles.rows), segment_count)
    best_model = select_most_balanced(candidates)
    for model in candidates:
        log.info(
            "%s: sizes %s, balance score %s",
            model.algorithm,
            model.sizes,
            model.balance_score,
        )
    commit.replace(
        "candidates", summarize_candidates(profiles.rows.sparkSession, candidates)
    )
    assignments = best_model.assign(profiles.rows).select(
        "customer",
        "segment",
        best_model.segment_size.alias("segment_size"),
        lit(best_model.algorithm).alias("algorithm"),
    )
    return commit.replace("segments", assignments, partition_by=["segment"])


@job
def segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
) -> DataFrame:
    """Segment customers by purchased product groups, using the more balanced of two clusterings.

    Writes ``segments``, partitioned by segment and numbered by descending size (0 is the
    largest), and ``candidates``, with the scores of both clusterings.
    """
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff)
    with Outputs.of_job(spark, "segment_customers", out_dir).commit() as commit:
        return write_segments(commit, profiles, segment_count)


@job
def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Cluster profiles with k-means; ``distance`` is the squared distance to the segment mean."""
    return _assign_kmeans_segments(
        build_customer_profiles(ShopDataSource(spark, data_dir), cutoff),
        segment_count,
        seed,
    )


@job
def variety_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Cluster customers with k-means on wide, sparse profiles with one dimension per variety."""
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff, VARIETY)
    return _assign_kmeans_segments(profiles, segment_count, seed)


@job
def bisecting_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Cluster profiles with bisecting k-means; ``branch`` is the cluster after the first split."""
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff)
    points = Points.of(profiles.rows)
    # MLlib does not expose its cluster tree, but fitting with k=2 reproduces the first split.
    first_split, model = run_concurrently(
        spark,
        lambda: fit_bisecting(points, min(2, segment_count), seed),
        lambda: fit_bisecting(points, segment_count, seed),
    )
    assignments = model.assign(first_split.assign(profiles.rows, "branch"))
    return centres.with_distance_to_mean(assignments, profiles.vocabulary.width).select(
        "customer", "product_count", "branch", "segment", "distance"
    )


@job
def segment_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Return the k-means centres: the fraction of each segment that bought each product group."""
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff).rows
    model = fit_kmeans(Points.of(profiles), segment_count, seed)
    buyer_counts = [
        count_if(col("segment") == segment) for segment in range(segment_count)
    ]
    return (
        model.assign(profiles)
        .select("segment", explode("items").alias("product_group"))
        .groupBy("product_group")
        .agg(F.slice(array(*buyer_counts), 1, len(model.sizes)).alias("buyers"))
        .select("product_group", posexplode("buyers").alias("segment", "buyers"))
        .select(
            "segment",
            "product_group",
            model.segment_size.alias("segment_size"),
            (col("buyers") / model.segment_size).alias("center"),
        )
    )


@job
def clustering_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
) -> DataFrame:
    """Return both candidate clusterings with their balance scores, flagging the selected one."""
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff).rows
    return _union_candidate_assignments(
        profiles, fit_candidates(Points.of(profiles), segment_count)
    )


@job
def mixture_profile_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
) -> DataFrame:
    """Segment profiles with a Gaussian mixture and compare its balance with the other candidates.

    The mixture uses full covariance matrices over all profile features and is initialized by
    binning the first principal component. Returns one row per algorithm and customer;
    ``membership`` is the mixture's probability for the segment, and 1 for the other two algorithms.
    """
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff)
    feature_space = SparseIndicators(profiles.vocabulary.width)

    def fit_predict_mixture() -> DataFrame:
        vectors = profiles.rows.select("customer", "features", "slots")
        projected = materialize(
            feature_space.prepared(with_principal_components(vectors, 1))
        )
        mixture = fit_mixture(projected, feature_space, segment_count, start=col("pc1"))
        return mixture.predict(projected).withColumnRenamed("prediction", "component")

    predictions, other_candidates = run_concurrently(
        spark,
        fit_predict_mixture,
        lambda: fit_candidates(Points.of(profiles.rows), segment_count),
    )
    mixture_candidate = Segmentation.of(
        "mixture", predictions, lambda df: df.withColumn("prediction", col("component"))
    )
    membership = when(
        col("algorithm") == mixture_candidate.algorithm, array_max("probabilities")
    )
    assignments = _union_candidate_assignments(
        predictions, [*other_candidates, mixture_candidate], carry=["probabilities"]
    )
    return assignments.withColumn("membership", membership.otherwise(1.0)).drop(
        "probabilities"
    )


@job
def refine_lists(
    spark: SparkSession, data_dir: str, *, cutoff: int = PROFILE_CUTOFF
) -> DataFrame:
    """Refine manually curated customer lists into behavioural segments with k-means.

    The centres are initialized to each list's mean profile. Every profiled customer is assigned
    to the list with the nearest final centre, whether or not they were originally on it.
    """
    shop = ShopDataSource(spark, data_dir)
    profiles = build_customer_profiles(shop, cutoff)
    points = materialize(profiles.rows.select("customer", "slots"))
    memberships = lines.deduplicate_memberships(shop.customer_lists)
    member_points = points.join(memberships, "customer")
    means = centres.compute_group_means(
        member_points, "list_name", profiles.vocabulary.width
    )
    if not means:
        schema = (
            "customer BIGINT, list_name STRING, distance DOUBLE, was_listed BOOLEAN"
        )
        return create_local_dataframe(spark, [], schema)
    final_centres = centres.refine_centres(
        points, np.array(list(means.values())), CLUSTER_ITERATIONS
    )
    return (
        centres.with_nearest_centre(points, final_centres)
        .withColumn(
            "list_name", get(nested_literal(list(means), "ARRAY<STRING>"), "segment")
        )
        .join(
            memberships.withColumn("was_listed", lit(True)),
            ["customer", "list_name"],
            "left",
        )
        .select("customer", "list_name", "distance", "was_listed")
        .fillna(False)
    )


def _assign_kmeans_segments(
    profiles: Profiles, segment_count: int, seed: int
) -> DataFrame:
    assignments = fit_kmeans(Points.of(profiles.rows), segment_count, seed).assign(
        profiles.rows
    )
    return centres.with_distance_to_mean(assignments, profiles.vocabulary.width).select(
        "customer", "product_count", "segment", "distance"
    )


def _union_candidate_assignments(
    profiles: DataFrame, candidates: Sequence[Segmentation], carry: Sequence[str] = ()
) -> DataFrame:
    best_model = select_most_balanced(candidates)
    return union_all(
        model.assign(profiles).select(
            lit(model.algorithm).alias("algorithm"),
            "customer",
            "segment",
            model.segment_size.alias("segment_size"),
            lit(model.balance_score).cast("double").alias("balance_score"),
            lit(model is best_model).alias("chosen"),
            *carry,
        )
        for model in candidates
    )
