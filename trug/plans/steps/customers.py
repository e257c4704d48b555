"""Pipeline steps that build customer profiles and segments from lines and boxes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, posexplode, size

from trug.concurrency import run_concurrently
from trug.functions.vectors import vector_columns
from trug.operators.baskets import build_baskets, filter_larger_than
from trug.operators.box_measures import (
    Z_SCORE_COLUMNS,
    aggregate_buyer_measures,
    build_buyer_profiles,
    is_purchased_box,
    moments,
    standardize_measures,
)
from trug.operators.clustering import (
    Points,
    fit_balanced_segmentation,
    fit_candidates,
    summarize_candidates,
)
from trug.operators.profiles import GROUP, VARIETY
from trug.operators.projection import with_principal_components
from trug.operators.versions import get_latest_records
from trug.plans.inputs import (
    build_customer_profiles,
    build_customer_product_sets,
    get_labelled_lines,
)
from trug.plans.merges import BOX_VERSION_ORDER, to_box_versions
from trug.plans.reports import basket_report
from trug.plans.segment_model import SegmentModel
from trug.registry import job
from trug.settings import (
    PROFILE_SIZE_THRESHOLD,
    BROAD_RULES,
    PROFILE_CUTOFF,
    RANDOM_SEED,
    SEGMENT_COUNT,
    SPECIAL_BOX,
)
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource


@job
def customer_product_sets(
    spark: SparkSession, data_dir: str, *, cutoff: int = PROFILE_CUTOFF
) -> DataFrame:
    """List the product groups each customer bought after the cutoff, with no minimum count."""
    return basket_report(
        build_customer_product_sets(ShopDataSource(spark, data_dir), cutoff, GROUP),
        ["customer"],
    )


@job
def customer_variety_sets(
    spark: SparkSession, data_dir: str, *, cutoff: int = PROFILE_CUTOFF
) -> DataFrame:
    """List the varieties each customer bought after the cutoff, with no minimum count."""
    return basket_report(
        build_customer_product_sets(ShopDataSource(spark, data_dir), cutoff, VARIETY),
        ["customer"],
    )


@job
def filter_customer_breadth(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    breadth_limit: int = PROFILE_SIZE_THRESHOLD,
) -> DataFrame:
    """Keep the customers who bought enough product groups to be profiled."""
    eligible_customers = filter_larger_than(
        build_customer_product_sets(ShopDataSource(spark, data_dir), cutoff),
        breadth_limit,
    )
    return basket_report(eligible_customers, ["customer"])


@job
def profile_count(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    breadth_limit: int = PROFILE_SIZE_THRESHOLD,
) -> DataFrame:
    """Count the customers eligible for profiling."""
    eligible_customers = filter_larger_than(
        build_customer_product_sets(ShopDataSource(spark, data_dir), cutoff),
        breadth_limit,
    )
    return eligible_customers.agg(count("*").alias("profiled"))


@job
def project_columns(
    spark: SparkSession, data_dir: str, *, special_box: str = SPECIAL_BOX
) -> DataFrame:
    """Select the input columns for the buyer measures from each purchased special box."""
    purchased_boxes = ShopDataSource(spark, data_dir).boxes.filter(
        is_purchased_box(special_box)
    )
    box_count = lit(1).alias("box_count")
    return purchased_boxes.select(
        "box_id", "customer", "current_percentage", box_count, "total_items"
    )


@job
def special_box_stats(
    spark: SparkSession, data_dir: str, *, special_box: str = SPECIAL_BOX
) -> DataFrame:
    """Compute each special-box buyer's mean fill, box count and mean size, before standardizing."""
    return aggregate_buyer_measures(ShopDataSource(spark, data_dir).boxes, special_box)


@job
def zscore(
    spark: SparkSession, data_dir: str, *, special_box: str = SPECIAL_BOX
) -> DataFrame:
    """Standardize buyer measures after applying all box updates, using pre-update statistics."""
    shop = ShopDataSource(spark, data_dir)
    versions = to_box_versions(shop.boxes).unionByName(
        shop.box_updates.drop("received_at")
    )
    current_measures = aggregate_buyer_measures(
        get_latest_records(versions, ["box_id"], BOX_VERSION_ORDER), special_box
    )
    return standardize_measures(
        current_measures, moments(aggregate_buyer_measures(shop.boxes, special_box))
    ).drop("features")


@job
def vector_to_columns(
    spark: SparkSession, data_dir: str, *, special_box: str = SPECIAL_BOX
) -> DataFrame:
    """Expand each special-box buyer's feature vector into one column per feature."""
    profiles = build_buyer_profiles(ShopDataSource(spark, data_dir).boxes, special_box)
    feature_cols = [f"feature_{i}" for i in range(len(Z_SCORE_COLUMNS))]
    return profiles.select("customer", *vector_columns("features", feature_cols))


@job
def select_balanced_clustering(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
) -> DataFrame:
    """Score each candidate clustering on segment size balance and flag the selected one."""
    scores = _score_candidates(ShopDataSource(spark, data_dir), cutoff, segment_count)
    return scores.select(
        "algorithm", size("sizes").alias("segments"), "balance_score", "chosen"
    )


@job
def cluster_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
) -> DataFrame:
    """Count the customers in each segment of each candidate clustering; segment 0 is the largest."""
    scores = _score_candidates(ShopDataSource(spark, data_dir), cutoff, segment_count)
    return scores.select(
        "algorithm", posexplode("sizes").alias("segment", "segment_size")
    )


@job
def cluster_centers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Fit k-means on the profiles and list its centres, one row per segment and product.

    Writes the model as ``centres`` and ``vocabulary``.
    """
    product_sets = materialize(
        build_customer_product_sets(ShopDataSource(spark, data_dir), cutoff)
    )
    outputs = Outputs.of_job(spark, "cluster_centers", out_dir)
    with outputs.commit() as commit:
        SegmentModel.fit(
            filter_larger_than(product_sets, PROFILE_SIZE_THRESHOLD),
            segment_count,
            seed,
        ).write(commit)
    return (
        outputs.read("centres")
        .select("segment", posexplode("centre").alias("slot", "center"))
        .join(outputs.read("vocabulary"), "slot")
        .select("segment", "slot", "product", "center")
    )


@job
def assign_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign every buyer to the nearest segment, including those with too few products to profile.

    Loads the model saved in ``model_dir`` if given; otherwise fits one with the default settings.
    """
    product_sets = materialize(
        build_customer_product_sets(ShopDataSource(spark, data_dir), cutoff)
    )
    if model_dir is None:
        model = SegmentModel.fit(
            filter_larger_than(product_sets, PROFILE_SIZE_THRESHOLD),
            SEGMENT_COUNT,
            RANDOM_SEED,
        )
    else:
        model = SegmentModel.read(Outputs(spark, model_dir))
    return model.assign(product_sets).select(
        "customer", size("items").alias("product_count"), "segment"
    )


@job
def segment_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    size_limit: int = BROAD_RULES.size_limit,
) -> DataFrame:
    """Build each segment's rule-mining input: baskets larger than ``size_limit``, from all dates."""
    shop = ShopDataSource(spark, data_dir)
    profiles = build_customer_profiles(shop, cutoff).rows
    assignments = fit_balanced_segmentation(profiles, segment_count).assign(profiles)
    boxes = shop.boxes.join(assignments.select("customer", "segment"), "customer")
    baskets = build_baskets(get_labelled_lines(shop, boxes), ["purchase", "segment"])
    return basket_report(
        filter_larger_than(baskets, size_limit), ["segment", "purchase"]
    )


@job
def pca_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
) -> DataFrame:
    """Return each profiled customer's segment and two principal components for a scatter plot."""
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff).rows
    model, projected = run_concurrently(
        spark,
        lambda: fit_balanced_segmentation(profiles, segment_count),
        lambda: with_principal_components(profiles),
    )
    return model.assign(projected).select("customer", "segment", "pc1", "pc2")


def _score_candidates(
    shop: ShopDataSource, cutoff: int, segment_count: int
) -> DataFrame:
    points = Points.of(build_customer_profiles(shop, cutoff).rows)
    return summarize_candidates(shop.spark, fit_candidates(points, segment_count))
