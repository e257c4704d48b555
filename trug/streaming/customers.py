"""Incremental updates to customer profiles and segments from a stream of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    size,
    sort_array,
    struct,
)

from trug.functions.text import join_labels
from trug.operators import lines
from trug.operators.baskets import extend_baskets, filter_larger_than
from trug.operators.profiles import filter_customer_purchases, build_product_sets
from trug.plans.segment_model import SegmentModel
from trug.registry import job
from trug.settings import (
    PROFILE_SIZE_THRESHOLD,
    PROFILE_CUTOFF,
    RANDOM_SEED,
    SEGMENT_COUNT,
)
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource
from trug.streaming.history import purchased_lines, stored
from trug.streaming.runner import CATCH_UP, StreamOptions, run_stream
from trug.streaming.segments import SegmentRefresh


@job
def stream_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    breadth_limit: int = PROFILE_SIZE_THRESHOLD,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain purchase profiles and record when each qualified for segmentation.

    Each micro-batch upserts its customers' ``profiles``. A profile stores the first purchase time
    of every product group, since late data can move it earlier. ``qualified_at`` is null until
    the profile has more than ``breadth_limit`` product groups.
    """
    shop = ShopDataSource(spark, data_dir)
    keys = ["customer"]
    outputs = Outputs.of_job(spark, "stream_profiles", out_dir)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        recent_boxes = lines.keep_charged_after(shop.boxes, cutoff)
        first_purchases = _get_first_purchase_times(
            filter_customer_purchases(purchased_lines(batch, recent_boxes))
        )
        if "profiles" in commit:
            first_purchases = materialize(first_purchases)
            existing_profiles = commit.read("profiles", keys_of=first_purchases)
            existing_purchases = existing_profiles.select(
                "customer", inline("first_times")
            )
            first_purchases = _get_first_purchase_times(
                first_purchases.unionByName(existing_purchases)
            )
        sorted_purchases = sort_array(collect_list(struct("stored_at", "product")))
        profiles = first_purchases.groupBy("customer").agg(
            sorted_purchases.alias("first_times")
        )
        qualified_at = get("first_times", breadth_limit)["stored_at"]
        commit.upsert(
            "profiles", profiles.withColumn("qualified_at", qualified_at), keys
        )

    line_stream = shop.stream("cart_box_item", pace.files_per_batch).drop(
        "item_id", "variety"
    )
    run_stream(line_stream, outputs, process_batch, pace)
    return (
        outputs.read("profiles")
        .filter(col("qualified_at").isNotNull())
        .select(
            "customer",
            join_labels("first_times.product").alias("product_groups"),
            size("first_times").alias("product_count"),
            "qualified_at",
        )
    )


@job
def stream_segment_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    steps_per_batch: int = 3,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Incrementally update centroids and customer segment assignments.

    The k-means model is refitted only until there are enough distinct profiles for all segments.
    After that, each micro-batch runs a few iterations from the stored centroids, which keeps
    segment IDs stable. Customers are always assigned to the nearest centroid, and ``moves`` counts
    their reassignments. A batch reads only its own customers and those near a shifting cluster
    boundary. Writes ``profiles``, ``segments``, ``centres`` and ``vocabulary``, plus the internal
    state tables ``segment_sums``, ``drift`` and ``rechecks``.
    """
    shop = ShopDataSource(spark, data_dir)
    keys = ["customer"]
    outputs = Outputs.of_job(spark, "stream_segment_refresh", out_dir)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        batch_profiles = materialize(
            build_product_sets(purchased_lines(batch, shop.boxes), cutoff)
        )
        updated_profiles = extend_baskets(
            batch_profiles, stored(commit, "profiles", batch_profiles), keys
        )
        updated_profiles = materialize(updated_profiles.drop("before"))
        commit.upsert("profiles", updated_profiles, keys)

        model = SegmentModel.read(outputs) if "centres" in outputs else None
        if model is None or len(model.centres) < segment_count:
            eligible_profiles = materialize(
                filter_larger_than(commit.read("profiles"), PROFILE_SIZE_THRESHOLD)
            )
            model = SegmentModel.fit(eligible_profiles, segment_count, RANDOM_SEED)
            refresh = SegmentRefresh.refitted(outputs, model, eligible_profiles)
        else:
            refresh = SegmentRefresh.resumed(
                outputs,
                model,
                filter_larger_than(updated_profiles, PROFILE_SIZE_THRESHOLD),
            )
            for _ in range(steps_per_batch):
                refresh = refresh.stepped()
        refresh.write(commit)

    line_stream = shop.stream("cart_box_item", pace.files_per_batch)
    run_stream(
        line_stream.select("cart_box", "product_group"), outputs, process_batch, pace
    )
    profile_sizes = outputs.read("profiles").select(
        "customer", size("items").alias("product_count")
    )
    return profile_sizes.join(outputs.read("segments"), keys)


def _get_first_purchase_times(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer", "product").agg(
        F.min("stored_at").alias("stored_at")
    )
