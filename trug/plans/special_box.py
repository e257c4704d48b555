"""Profiling and segmentation of special-box buyers by fill, purchase frequency and box size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from trug.concurrency import run_concurrently
from trug.operators.box_measures import (
    Z_SCORE_COLUMNS,
    aggregate_buyer_measures,
    build_buyer_profiles,
    moments,
)
from trug.operators.clustering import Points, fit_kmeans
from trug.operators.mixture import DenseColumns, fit_mixture
from trug.operators.projection import with_principal_components
from trug.registry import job
from trug.settings import MIXTURE_COMPONENTS, RANDOM_SEED, SEGMENT_COUNT, SPECIAL_BOX
from trug.sources.outputs import Outputs
from trug.sources.tables import ShopDataSource


@job
def special_box_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    special_box: str = SPECIAL_BOX,
) -> DataFrame:
    """Compute three measures for each special-box buyer, both raw and standardized.

    Writes ``profiles``, with the z-scores of fill, box count and size as a feature vector.
    """
    profiles = build_buyer_profiles(ShopDataSource(spark, data_dir).boxes, special_box)
    outputs = Outputs.of_job(spark, "special_box_profiles", out_dir)
    return outputs.publish("profiles", profiles).drop("features")


@job
def special_box_moments(
    spark: SparkSession, data_dir: str, *, special_box: str = SPECIAL_BOX
) -> DataFrame:
    """Return each measure's mean and standard deviation, to standardize new buyers consistently."""
    return moments(
        aggregate_buyer_measures(ShopDataSource(spark, data_dir).boxes, special_box)
    )


@job
def special_box_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    special_box: str = SPECIAL_BOX,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Segment special-box buyers with k-means and add two principal components for plotting.

    Writes ``segments``.
    """
    profiles = build_buyer_profiles(ShopDataSource(spark, data_dir).boxes, special_box)
    model, projected = run_concurrently(
        spark,
        lambda: fit_kmeans(Points.of(profiles), segment_count, seed),
        lambda: with_principal_components(profiles),
    )
    segments = model.assign(projected).select(
        "customer", *Z_SCORE_COLUMNS.values(), "segment", "pc1", "pc2"
    )
    return Outputs.of_job(spark, "special_box_segments", out_dir).publish(
        "segments", segments
    )


@job
def mixture_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    special_box: str = SPECIAL_BOX,
    components: int = MIXTURE_COMPONENTS,
) -> DataFrame:
    """Segment special-box buyers with a Gaussian mixture and return membership probabilities."""
    profiles = build_buyer_profiles(ShopDataSource(spark, data_dir).boxes, special_box)
    z_score_cols = list(Z_SCORE_COLUMNS.values())
    # Initialize by squared distance from the mean, separating typical buyers from outliers.
    outlier_score = sum(col(col_name) ** 2 for col_name in z_score_cols)
    mixture = fit_mixture(
        profiles, DenseColumns(z_score_cols), components, start=outlier_score
    )
    return mixture.predict(profiles).select(
        "customer",
        "box_count",
        col("prediction").alias("segment"),
        *[get("probabilities", n).alias(f"probability_{n}") for n in range(components)],
    )
