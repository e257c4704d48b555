"""Jobs that clean order lines and aggregate them into baskets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from trug.functions.measures import charge_year
from trug.functions.text import first_word
from trug.operators import lines
from trug.operators.baskets import build_baskets, filter_larger_than
from trug.operators.catalogue import get_variety_labels
from trug.operators.relational import lookup
from trug.plans.inputs import get_labelled_lines, get_customer_list_lines
from trug.plans.reports import basket_report
from trug.registry import job
from trug.settings import BROAD_RULES, STRONG_RULES
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource

log = logging.getLogger(__name__)


@job
def purchased_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated, labelled purchase lines with their purchase, customer and date.

    Writes ``lines``, partitioned by ``charge_year`` so downstream jobs can prune partitions.
    """
    shop = ShopDataSource(spark, data_dir)
    deduplicated = shop.lines.drop("stored_at").distinct()
    cleaned = lines.label_purchased_lines(
        deduplicated, shop.boxes, shop.catalogue
    ).select(
        "item_id",
        "box_id",
        "purchase",
        "customer",
        "charge_date",
        "variety_id",
        "label",
        charge_year().alias("charge_year"),
    )
    outputs = Outputs.of_job(spark, "purchased_lines", out_dir)
    return outputs.publish("lines", cleaned, partition_by=["charge_year"])


@job
def rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return invalid order lines with their rejection reason and occurrence count.

    Writes ``quarantine``, partitioned by reason, and ``totals``: the accepted, rejected and
    out-of-scope line counts, which sum to the number of distinct lines.
    """
    shop = ShopDataSource(spark, data_dir)
    line_cols = ["item_id", "cart_box", "variety", "product_group"]
    deduplicated = shop.lines.groupBy(*line_cols).agg(count("*").alias("copies"))
    is_rejected = col("outcome") == lines.REJECTED
    # Compute both tables in one pass: keep a row per rejected line and aggregate the rest.
    outcome_counts = materialize(
        lines.classify_lines(deduplicated, shop.boxes, shop.catalogue)
        .groupBy(
            "outcome", "reason", when(is_rejected, struct(*line_cols)).alias("line")
        )
        .agg(count("*").alias("lines"), F.sum("copies").alias("copies"))
    )
    totals = outcome_counts.agg(
        *[
            zeroifnull(F.sum(when(col("outcome") == outcome, col("lines")))).alias(
                outcome
            )
            for outcome in lines.OUTCOMES
        ]
    )
    rejected = outcome_counts.filter(is_rejected).select("line.*", "reason", "copies")
    with Outputs.of_job(spark, "rejected_records", out_dir).commit() as commit:
        log.info("order lines: %s", commit.replace("totals", totals).first().asDict())
        return commit.replace("quarantine", rejected, partition_by=["reason"])


@job
def unresolvable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchased labels that match no catalogue variety and so cannot resolve to a product.

    To help diagnose the mismatch, ``group_varieties`` counts the varieties whose product group
    equals the label's first word.
    """
    shop = ShopDataSource(spark, data_dir)
    labelled = lines.labelled(shop.lines, shop.catalogue)
    unmatched_lines = lookup(
        labelled, get_variety_labels(shop.catalogue), ["label"], "left_anti"
    )
    label_counts = (
        lines.with_box(unmatched_lines, lines.keep_purchased(shop.boxes))
        .groupBy("label")
        .agg(
            count_distinct("item_id").alias("line_count"),
            count_distinct("purchase").alias("purchase_count"),
        )
        .withColumn("first_word", first_word("label"))
    )
    group_counts = shop.catalogue.groupBy(
        col("product_group").alias("first_word")
    ).count()
    return label_counts.join(group_counts, "first_word", "left").select(
        *label_counts.columns, coalesce("count", lit(0)).alias("group_varieties")
    )


@job
def purchase_baskets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size_limit: int = STRONG_RULES.size_limit,
    customers: Sequence[int] | None = None,
) -> DataFrame:
    """Build a basket of distinct labels per purchase, keeping those larger than ``size_limit``.

    If ``customers`` is set, only their boxes are used. Writes ``baskets``, with labels as arrays.
    """
    shop = ShopDataSource(spark, data_dir)
    boxes = lines.filter_isin(shop.boxes, "customer", customers)
    baskets = filter_larger_than(
        build_baskets(get_labelled_lines(shop, boxes)), size_limit
    )
    outputs = Outputs.of_job(spark, "purchase_baskets", out_dir)
    return basket_report(outputs.publish("baskets", baskets), ["purchase"])


@job
def list_baskets(
    spark: SparkSession, data_dir: str, *, size_limit: int = BROAD_RULES.size_limit
) -> DataFrame:
    """Build each customer list's large baskets from its members' boxes, with no date filter."""
    baskets = build_baskets(
        get_customer_list_lines(ShopDataSource(spark, data_dir)),
        ["purchase", "list_name"],
    )
    return basket_report(
        filter_larger_than(baskets, size_limit), ["list_name", "purchase"]
    )
