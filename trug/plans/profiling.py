"""Jobs that profile customers and customer lists by the products they buy."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    size,
    unwrap_udt,
    when,
)

from trug.operators import lines
from trug.operators.baskets import filter_larger_than
from trug.operators.clustering import compute_balance_score, count_group_members
from trug.operators.neighbours import NUM_ORDERINGS, find_nearest_customers
from trug.operators.profiles import (
    GROUP,
    VARIETY,
    Profiles,
    filter_customer_purchases,
    product,
)
from trug.operators.projection import with_principal_components
from trug.operators.ranking import with_row_index
from trug.operators.relational import join_group_stats
from trug.plans.inputs import build_customer_profiles, build_customer_product_sets
from trug.plans.reports import profile_report
from trug.registry import job
from trug.settings import PROFILE_SIZE_THRESHOLD, PROFILE_CUTOFF
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource, create_local_dataframe


def write_profiles(commit: Commit, profiles: Profiles) -> DataFrame:
    """Write ``profiles`` as feature vectors and the ``vocabulary`` mapping indices to products."""
    commit.replace("vocabulary", profiles.vocabulary.table)
    return commit.replace(
        "profiles", profiles.rows.select("customer", "product_count", "features")
    )


@job
def purchase_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    breadth_limit: int = PROFILE_SIZE_THRESHOLD,
) -> DataFrame:
    """Encode the product groups each customer bought after the cutoff as a binary vector.

    Writes ``profiles`` and ``vocabulary``.
    """
    profiles = build_customer_profiles(
        ShopDataSource(spark, data_dir), cutoff, GROUP, breadth_limit
    )
    with Outputs.of_job(spark, "purchase_profiles", out_dir).commit() as commit:
        return profile_report(write_profiles(commit, profiles))


@job
def variety_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    breadth_limit: int = PROFILE_SIZE_THRESHOLD,
) -> DataFrame:
    """Encode the varieties each customer bought as a high-dimensional, sparse binary vector.

    Writes ``profiles`` and ``vocabulary``.
    """
    profiles = build_customer_profiles(
        ShopDataSource(spark, data_dir), cutoff, VARIETY, breadth_limit
    )
    with Outputs.of_job(spark, "variety_profiles", out_dir).commit() as commit:
        saved_profiles = write_profiles(commit, profiles)
    feature_indices = unwrap_udt("features")["indices"].cast("array<string>")
    return saved_profiles.select(
        "customer",
        lit(profiles.vocabulary.width).alias("width"),
        "product_count",
        array_join(feature_indices, ",").alias("slots"),
    )


@job
def product_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    breadth_limit: int = PROFILE_SIZE_THRESHOLD,
) -> DataFrame:
    """Return each product's feature index and buyer counts, at both group and variety grain."""
    shop = ShopDataSource(spark, data_dir)
    boxes = lines.keep_charged_after(shop.boxes, cutoff)
    buyer_counts = (
        filter_customer_purchases(lines.with_box(shop.lines, boxes))
        .groupBy("customer")
        .agg(*[collect_set(product(grain)).alias(grain) for grain in (GROUP, VARIETY)])
        .unpivot([], [GROUP, VARIETY], "grain", "items")
        .select(
            "grain", size("items").alias("breadth"), explode("items").alias("product")
        )
        .groupBy("grain", "product")
        .agg(
            count("*").alias("buyers"),
            count_if(col("breadth") > breadth_limit).alias("profiled_buyers"),
        )
    )
    indexed = with_row_index(buyer_counts, ["grain", "product"], "position")
    grain_offsets = indexed.groupBy("grain").agg(F.min("position").alias("start"))
    feature_index = (col("position") - col("start")).cast("int").alias("slot")
    return indexed.join(grain_offsets, "grain").select(
        "grain", "product", feature_index, "buyers", "profiled_buyers"
    )


@job
def profile_counts_by_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[int] = (20220101, 20230101, 20240101),
    breadth_limits: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Count the customers eligible for clustering at each cutoff and breadth limit.

    Only the latest purchase date per customer and group matters, so one pass covers all cutoffs.
    """
    shop = ShopDataSource(spark, data_dir)
    boxes = lines.keep_charged_after(shop.boxes, min(cutoffs))
    latest_purchases = materialize(
        filter_customer_purchases(lines.with_box(shop.lines, boxes))
        .groupBy("customer", "product")
        .agg(F.max("charge_date").alias("charge_date"))
    )
    eligible = latest_purchases.withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
    eligible = eligible.filter(col("charge_date") > col("cutoff"))
    widths = eligible.groupBy("cutoff").agg(
        count_distinct("product").cast("int").alias("width")
    )
    breadth_histogram = (
        eligible.groupBy("cutoff", "customer")
        .agg(count("*").alias("breadth"))
        .groupBy("cutoff", "breadth")
        .agg(count("*").alias("customers"))
    )
    profiled_count = when(col("breadth") > col("breadth_limit"), col("customers"))
    param_grid = itertools.product(set(cutoffs), set(breadth_limits))
    return (
        create_local_dataframe(spark, param_grid, "cutoff INT, breadth_limit INT")
        .join(breadth_histogram, "cutoff", "left")
        .groupBy("cutoff", "breadth_limit")
        .agg(
            F.sum("customers").alias("buyers"), F.sum(profiled_count).alias("profiled")
        )
        .join(widths, "cutoff", "left")
        .fillna(0)
    )


@job
def list_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
) -> DataFrame:
    """Rank customer lists by profiled member count and score how balanced their sizes are.

    Writes ``members``, one row per list and member, sorted by descending list size.
    """
    shop = ShopDataSource(spark, data_dir)
    profiled = _build_broad_product_sets(shop, cutoff).select("customer")
    members = lines.join_memberships(profiled, shop.customer_lists)
    list_sizes = count_group_members(members, "list_name")
    ranked = with_row_index(list_sizes, [desc("members"), "list_name"], "size_rank")
    ranked = ranked.withColumn("size_rank", (col("size_rank") + 1).cast("int"))
    sorted_members = ranked.join(members, "list_name").orderBy("size_rank", "customer")
    Outputs.of_job(spark, "list_members", out_dir).publish("members", sorted_members)
    return join_group_stats(
        join_group_stats(ranked, profiled.agg(count("*").alias("profiled"))),
        compute_balance_score(ranked),
    )


@job
def list_signatures(
    spark: SparkSession, data_dir: str, *, cutoff: int = PROFILE_CUTOFF
) -> DataFrame:
    """Compute each product group's buyer share per list and lift over all profiled customers."""
    shop = ShopDataSource(spark, data_dir)
    profiles = _build_broad_product_sets(shop, cutoff)
    list_shares = _compute_buyer_shares(
        lines.join_memberships(profiles, shop.customer_lists), ["list_name"]
    )
    overall_shares = _compute_buyer_shares(profiles).select(
        "product_group", col("buyer_share").alias("overall")
    )
    lift = (col("buyer_share") / col("overall")).alias("lift")
    return list_shares.join(overall_shares, "product_group").select(
        *list_shares.columns, lift
    )


@job
def profile_projection(
    spark: SparkSession, data_dir: str, *, cutoff: int = PROFILE_CUTOFF
) -> DataFrame:
    """Project purchase profiles onto the first two principal components for plotting."""
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff)
    return with_principal_components(profiles.rows).select(
        "customer", "product_count", "pc1", "pc2"
    )


@job
def lookalike_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    places: int = 5,
    orderings: int = NUM_ORDERINGS,
) -> DataFrame:
    """Find up to ``places`` nearest neighbours per customer by purchase profile.

    The search is approximate; increasing ``orderings`` improves recall.
    """
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff)
    return find_nearest_customers(profiles.rows, places, orderings)


def _build_broad_product_sets(shop: ShopDataSource, cutoff: int) -> DataFrame:
    return materialize(
        filter_larger_than(
            build_customer_product_sets(shop, cutoff), PROFILE_SIZE_THRESHOLD
        )
    )


def _compute_buyer_shares(
    profiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each product group's ``buyers`` and their share of customers per ``group_cols``."""
    buyer_counts = (
        profiles.select(*group_cols, explode("items").alias("product_group"))
        .groupBy(*group_cols, "product_group")
        .agg(count("*").alias("buyers"))
    )
    share = (col("buyers") / col("count")).alias("buyer_share")
    return join_group_stats(
        buyer_counts, profiles.groupBy(*group_cols).count(), group_cols
    ).select(*buyer_counts.columns, share)
