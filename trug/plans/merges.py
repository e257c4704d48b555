"""Incremental merges into the stored lines, boxes and catalogue tables.

The first run copies the input table to the output directory. Each run then upserts only rows that
are new or supersede their stored version, so a merge costs a scan rather than a full rewrite.
Merges are idempotent and produce the same table regardless of how the input is batched.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, when

from trug.concurrency import run_concurrently
from trug.functions.text import join_labels
from trug.operators.baskets import build_baskets, filter_larger_than
from trug.operators.codes import DictionaryEncoder
from trug.operators.lines import labelled, label_purchased_lines
from trug.operators.partitions import (
    scans_sized_for,
    shuffles_sized_for,
    deduplicate_rows,
)
from trug.operators.versions import (
    get_latest_records,
    upsert_rows,
    filter_new_or_updated,
)
from trug.plans.ingestion import quarantine_invalid_pages
from trug.registry import job
from trug.settings import BROAD_RULES
from trug.sources import pages
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize, scratch_scope
from trug.sources.tables import ShopDataSource

# Sort columns for box versions; higher values indicate a newer version.
BOX_VERSION_ORDER = ("updated_at", "update_id")


def to_box_versions(boxes: DataFrame) -> DataFrame:
    """Add a null ``update_id`` so any update with the same ``updated_at`` takes precedence."""
    return boxes.withColumn("update_id", lit(None).cast("bigint"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each box, regardless of arrival order."""
    return get_latest_records(
        updates.drop("received_at"), ["box_id"], BOX_VERSION_ORDER
    )


@job
def upsert_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert updates into ``boxes``, handling late, duplicate and out-of-order records."""
    shop = ShopDataSource(spark, data_dir)
    key_cols = ["box_id"]
    outputs = Outputs.of_job(spark, "upsert_boxes", out_dir)
    stored_boxes, updates = run_concurrently(
        spark,
        lambda: _write_table_copy(
            outputs, "boxes", lambda: to_box_versions(shop.boxes), key_cols
        ),
        lambda: materialize(get_latest_updates(shop.box_updates)),
    )
    upserts = filter_new_or_updated(
        updates, outputs.read("boxes", keys_of=updates), key_cols, BOX_VERSION_ORDER
    )
    with outputs.commit() as commit:
        commit.upsert("boxes", upserts.select(stored_boxes.columns), key_cols)
    return outputs.read("boxes")


@job
def merge_page_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest fetched version of each order line into ``lines``.

    A record replaces a line only if it was fetched after the line was stored. ``origin`` reports
    this run's action for each line: ``inserted``, ``replaced`` or ``stored`` (left as is). Also
    writes ``quarantine``.
    """
    shop = ShopDataSource(spark, data_dir)
    key_cols = ["item_id"]
    outputs = Outputs.of_job(spark, "merge_page_lines", out_dir)
    # Input table lines sort after page records with the same timestamp, so they take precedence.
    tiebreaker_cols = {"original": lit(True), "page_id": lit(None).cast("bigint")}
    with scans_sized_for(shop.lines):
        stored_lines = _write_table_copy(
            outputs,
            "lines",
            lambda: deduplicate_rows(shop.lines, key_cols).withColumns(tiebreaker_cols),
            key_cols,
        )
    with outputs.commit() as commit:
        records = (
            pages.extract_line_records(
                quarantine_invalid_pages(commit, pages.parse_line_pages(shop.pages))
            )
            .filter(col("item_id").isNotNull())
            .withColumns({"stored_at": col("fetched_at"), "original": lit(False)})
            .select(*stored_lines.columns, "fetched_at", "record_index")
        )
        latest_records = materialize(
            get_latest_records(records, key_cols, pages.RECORD_ORDER)
        )
        origin = when(col("previous").isNull(), "inserted").otherwise("replaced")
        existing_versions = outputs.read("lines", keys_of=latest_records)
        upserts = filter_new_or_updated(
            latest_records,
            existing_versions,
            key_cols,
            ["stored_at", "original", "page_id"],
        )
        changes = materialize(
            upserts.select(*stored_lines.columns, origin.alias("origin"))
        )
        commit.upsert("lines", changes.drop("origin"), key_cols)
    merged = upsert_rows(
        stored_lines.withColumn("origin", lit("stored")), changes, key_cols
    )
    return merged.select("item_id", "cart_box", "variety", "product_group", "origin")


@job
def refresh_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert side-loaded varieties from response pages into ``catalogue``.

    ``outcome`` reports this run's action for each variety: ``added``, ``changed`` or ``kept``.
    """
    shop = ShopDataSource(spark, data_dir)
    key_cols = ["variety_id"]
    outputs = Outputs.of_job(spark, "refresh_catalogue", out_dir)
    initial_catalogue = shop.catalogue.withColumns(
        {
            "fetched_at": lit(None).cast("timestamp_ntz"),
            "page_id": lit(None).cast("bigint"),
        }
    )
    records = pages.extract_side_loaded_records(
        pages.parse_line_pages(shop.pages), "variety"
    )
    records = records.withColumnRenamed("key", "variety_id")
    stored_catalogue, latest_records = run_concurrently(
        spark,
        lambda: _write_table_copy(
            outputs, "catalogue", lambda: initial_catalogue, key_cols
        ),
        lambda: materialize(get_latest_records(records, key_cols, pages.PAGE_ORDER)),
    )
    is_same_group = equal_null("product_group", "previous.product_group")
    outcome = (
        when(col("previous").isNull(), "added")
        .when(is_same_group & equal_null("color", "previous.color"), "kept")
        .otherwise("changed")
    )
    upserts = filter_new_or_updated(
        latest_records, stored_catalogue, key_cols, pages.PAGE_ORDER
    )
    changes = upserts.select(*stored_catalogue.columns, outcome.alias("outcome"))
    with outputs.commit() as commit:
        commit.upsert("catalogue", changes.drop("outcome"), key_cols)
    merged = upsert_rows(
        stored_catalogue.withColumn("outcome", lit("kept")), changes, key_cols
    )
    return merged.drop(*pages.PAGE_ORDER)


@job
def sync_baskets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size_limit: int = BROAD_RULES.size_limit,
) -> DataFrame:
    """Propagate box updates, refetched lines and catalogue changes to ``baskets``.

    Runs the three merges in the same output directory, then upserts only new or changed baskets
    and deletes those that were cancelled or no longer exceed the size limit. ``outcome`` reports
    this run's action for each basket: ``added``, ``removed``, ``changed`` or ``unchanged``.
    """
    shop = ShopDataSource(spark, data_dir)
    key_cols = ["purchase"]
    outputs = Outputs.of_job(spark, "sync_baskets", out_dir)

    def compute_baskets(
        lines: DataFrame, boxes: DataFrame, catalogue: DataFrame
    ) -> DataFrame:
        encoder = DictionaryEncoder.of(labelled(lines, catalogue), "label")
        purchased_lines = label_purchased_lines(
            lines, boxes, catalogue, per_box=True, codes=encoder
        )
        return encoder.decode(
            filter_larger_than(build_baskets(purchased_lines), size_limit)
        )

    with scans_sized_for(shop.lines), shuffles_sized_for(shop.boxes):
        baskets_before = _write_table_copy(
            outputs,
            "baskets",
            lambda: compute_baskets(shop.lines, shop.boxes, shop.catalogue),
            key_cols,
        ).withColumnRenamed("items", "before")
    for merge_job in (merge_page_lines, upsert_boxes, refresh_catalogue):
        with scratch_scope():
            merge_job(spark, data_dir, outputs.path)

    merged_outputs = Outputs(spark, outputs.path)
    lines, boxes, catalogue = map(merged_outputs.read, ["lines", "boxes", "catalogue"])
    outcome = (
        when(col("before").isNull(), "added")
        .when(col("items").isNull(), "removed")
        .when(col("items") == col("before"), "unchanged")
        .otherwise("changed")
    )
    with scans_sized_for(shop.lines), shuffles_sized_for(boxes):
        baskets_after = compute_baskets(lines, boxes, catalogue)
        basket_diff = materialize(
            baskets_before.join(baskets_after, key_cols, "full").withColumn(
                "outcome", outcome
            )
        )
    changes = basket_diff.filter(col("outcome") != "unchanged").select(
        "purchase", "items"
    )
    with merged_outputs.commit() as commit:
        commit.upsert("baskets", changes, key_cols, remove_if=col("items").isNull())
    label_cols = join_labels("before").alias("labels_before"), join_labels(
        "items"
    ).alias("labels_after")
    return basket_diff.select("purchase", *label_cols, "outcome")


def _write_table_copy(
    outputs: Outputs,
    table_name: str,
    load_source: Callable[[], DataFrame],
    key_cols: Sequence[str],
) -> DataFrame:
    if table_name not in outputs:
        with outputs.commit() as commit:
            commit.upsert(table_name, load_source(), key_cols)
    return outputs.read(table_name)
