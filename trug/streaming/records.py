"""Streaming upserts of versioned records: fetched order lines and box updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trug.concurrency import run_concurrently
from trug.operators.box_measures import aggregate_buyer_measures, is_purchased_box
from trug.operators.versions import (
    get_latest_records,
    upsert_rows,
    filter_new_or_updated,
)
from trug.plans.merges import BOX_VERSION_ORDER, get_latest_updates, to_box_versions
from trug.registry import job
from trug.settings import SPECIAL_BOX
from trug.sources import pages
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource
from trug.streaming.runner import CATCH_UP, StreamOptions, run_stream


@job
def stream_page_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest response pages as they arrive, keeping the latest version of each order line.

    An older page that arrives late increments a line's ``sightings`` but never overwrites a newer
    version. Each micro-batch upserts ``lines`` and appends invalid pages to ``quarantine``.
    """
    keys = ["item_id"]
    outputs = Outputs.of_job(spark, "stream_page_lines", out_dir)
    columns = ["item_id", "cart_box", "variety", "product_group", "purchase"]

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        parsed = materialize(batch)
        records = (
            pages.extract_line_records(parsed)
            .select(*columns, *pages.RECORD_ORDER)
            .dropna(subset=keys)
        )
        latest = get_latest_records(
            records, keys, pages.RECORD_ORDER, sightings=count("*")
        )
        if "lines" in commit:
            latest = materialize(latest)
            versions = latest.unionByName(commit.read("lines", keys_of=latest))
            latest = get_latest_records(
                versions, keys, pages.RECORD_ORDER, sightings=F.sum("sightings")
            )
        run_concurrently(
            spark,
            lambda: commit.upsert("lines", latest, keys),
            lambda: commit.append("quarantine", pages.get_invalid_pages(parsed)),
        )

    page_stream = ShopDataSource(spark, data_dir).stream(
        "result_page", pace.files_per_batch
    )
    run_stream(pages.parse_line_pages(page_stream), outputs, process_batch, pace)
    return outputs.read("lines").select(*columns, "page_id", "sightings")


@job
def stream_special_box_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    special_box: str = SPECIAL_BOX,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain ``measures`` for special-box buyers as boxes are purchased, updated or cancelled.

    Measures for each affected customer are recomputed from their current boxes, because
    subtracting a very large value from a running sum would leave floating-point error. To limit
    reads to affected keys, the first run writes ``boxes`` keyed by ID and ``counting_boxes`` keyed
    by customer, and each micro-batch updates both.
    """
    shop = ShopDataSource(spark, data_dir)
    box_keys = ["box_id"]
    customer_box_keys = ["customer", "box_id"]
    outputs = Outputs.of_job(spark, "stream_special_box_stats", out_dir)
    snapshot = to_box_versions(shop.boxes)
    is_eligible = is_purchased_box(special_box)
    if "measures" not in outputs:
        measures = aggregate_buyer_measures(snapshot, special_box)
        with outputs.commit() as initial_commit:
            run_concurrently(
                spark,
                lambda: initial_commit.upsert("boxes", snapshot, box_keys),
                lambda: initial_commit.upsert(
                    "counting_boxes", snapshot.filter(is_eligible), customer_box_keys
                ),
                lambda: initial_commit.upsert("measures", measures, ["customer"]),
            )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        updates = materialize(get_latest_updates(batch))
        changes = materialize(
            filter_new_or_updated(
                updates, commit.read("boxes", updates), box_keys, BOX_VERSION_ORDER
            )
        )
        new_versions = changes.select(snapshot.columns)
        old_versions = changes.select(*box_keys, "previous.*")
        commit.upsert("boxes", new_versions, box_keys)

        tombstones = old_versions.filter(is_eligible).withColumn(
            "purchase", lit(None).cast("bigint")
        )
        affected_boxes = upsert_rows(
            tombstones, new_versions.filter(is_eligible), customer_box_keys
        ).select(snapshot.columns)
        affected_boxes = materialize(affected_boxes)
        commit.upsert(
            "counting_boxes", affected_boxes, customer_box_keys, remove_if=~is_eligible
        )
        affected_buyers = affected_boxes.select("customer").distinct()
        current_measures = aggregate_buyer_measures(
            commit.read("counting_boxes", affected_buyers), special_box
        )
        measure_updates = affected_buyers.join(current_measures, "customer", "left")
        commit.upsert(
            "measures",
            measure_updates,
            ["customer"],
            remove_if=col("box_count").isNull(),
        )

    run_stream(
        shop.stream("box_update", pace.files_per_batch), outputs, process_batch, pace
    )
    measures = outputs.read("measures")
    return measures.select("customer", "box_count", "current_percentage", "total_items")
