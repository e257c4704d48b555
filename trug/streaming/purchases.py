"""Incremental updates to baskets and pairwise association rules from a stream of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    posexplode_outer,
    size,
    sort_array,
    stack,
    zeroifnull,
)

from trug.concurrency import run_concurrently
from trug.functions.measures import share_at_least
from trug.functions.sets import sorted_set
from trug.functions.text import join_labels
from trug.operators import lines
from trug.operators.baskets import extend_baskets, build_baskets, filter_larger_than
from trug.operators.relational import join_group_stats
from trug.operators.rules import derive_rules
from trug.operators.versions import with_previous
from trug.plans.reports import rule_report
from trug.registry import job
from trug.settings import BROAD_RULES, Thresholds
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource
from trug.streaming.history import deduplicate_across_batches, purchased_lines, stored
from trug.streaming.runner import CATCH_UP, StreamOptions, run_stream

# Pairs are counted only for labels that reach this fraction of the minimum support.
TRACKING_MARGIN = 0.5


@job
def stream_baskets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain one basket per purchase, handling late and duplicate order lines.

    Each micro-batch upserts the affected ``baskets``, using ``seen_lines`` for deduplication.
    """
    shop = ShopDataSource(spark, data_dir)
    keys = ["purchase"]
    outputs = Outputs.of_job(spark, "stream_baskets", out_dir)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        labelled = lines.labelled(purchased_lines(batch, shop.boxes), shop.catalogue)
        distinct_lines = labelled.select(
            "item_id", "purchase", "label", "stored_at"
        ).distinct()
        new_lines = deduplicate_across_batches(
            commit, "seen_lines", distinct_lines, ["item_id"]
        )
        baskets = new_lines.groupBy("purchase").agg(
            sorted_set("label").alias("items"),
            count("*").alias("line_count"),
            F.max("stored_at").alias("last_stored_at"),
        )
        if "baskets" in commit:
            batch_baskets = materialize(baskets)
            items = array_union("items", coalesce("previous.items", array()))
            baskets = with_previous(
                batch_baskets, commit.read("baskets", batch_baskets), keys
            ).select(
                "purchase",
                sort_array(items).alias("items"),
                (col("line_count") + zeroifnull("previous.line_count")).alias(
                    "line_count"
                ),
                greatest("last_stored_at", "previous.last_stored_at").alias(
                    "last_stored_at"
                ),
            )
        commit.upsert("baskets", baskets, keys)

    run_stream(
        shop.stream("cart_box_item", pace.files_per_batch), outputs, process_batch, pace
    )
    return outputs.read("baskets").select(
        "purchase",
        join_labels("items").alias("item_labels"),
        size("items").alias("item_size"),
        "line_count",
        "last_stored_at",
    )


@job
def stream_pair_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = BROAD_RULES,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain association ``rules`` between pairs of labels as order lines arrive.

    When a basket grows, its previous items are retracted from ``label_counts`` and
    ``pair_counts`` and its current items are added. Rules are then recomputed from the counts,
    dropping any that no longer meet the thresholds.
    """
    shop = ShopDataSource(spark, data_dir)
    keys = ["purchase"]
    outputs = Outputs.of_job(spark, "stream_pair_rules", out_dir)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        labelled = lines.labelled(purchased_lines(batch, shop.boxes), shop.catalogue)
        batch_baskets = materialize(build_baskets(labelled))
        updated_baskets = materialize(
            extend_baskets(
                batch_baskets, stored(commit, "baskets", batch_baskets), keys
            )
        )
        signed_items = stack(lit(2), "items", lit(1), "before", lit(-1)).alias(
            "items", "freq"
        )
        deltas = filter_larger_than(
            updated_baskets.select(signed_items), thresholds.size_limit
        )
        _, label_counts = run_concurrently(
            spark,
            lambda: commit.upsert("baskets", updated_baskets.drop("before"), keys),
            lambda: _update_label_counts(commit, deltas),
        )
        pair_counts = _update_pair_counts(commit, deltas, label_counts, thresholds)
        itemset_counts = (
            label_counts.dropna()
            .select(array("label").alias("items"), "freq")
            .unionByName(pair_counts)
        )
        frequent_itemsets = _filter_by_min_support(
            itemset_counts, label_counts, thresholds.min_support
        )
        commit.replace(
            "rules", derive_rules(frequent_itemsets, thresholds.min_confidence)
        )

    line_stream = shop.stream("cart_box_item", pace.files_per_batch).drop(
        "item_id", "stored_at"
    )
    run_stream(line_stream, outputs, process_batch, pace)
    return rule_report(outputs.read("rules"))


def _update_label_counts(commit: Commit, deltas: DataFrame) -> DataFrame:
    """Update the basket count per label. The null label holds the total basket count."""
    counts = deltas.select(explode(array_append("items", None)).alias("label"), "freq")
    if "label_counts" in commit:
        counts = counts.unionByName(commit.read("label_counts"))
    return commit.replace(
        "label_counts", counts.groupBy("label").agg(F.sum("freq").alias("freq"))
    )


def _update_pair_counts(
    commit: Commit, deltas: DataFrame, label_counts: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Update the basket count for each pair of tracked labels.

    Tracking only common labels bounds the number of pairs, even for very large baskets. If an
    untracked label becomes frequent, which is rare once support has stabilized, the tracked set
    is rebuilt and pair counts are recomputed from the stored baskets.
    """
    frequent_labels = _filter_by_min_support(
        label_counts.dropna(), label_counts, thresholds.min_support
    )
    if "tracked_labels" in commit and (
        frequent_labels.join(
            commit.read("tracked_labels"), "label", "left_anti"
        ).isEmpty()
    ):
        pair_deltas = _generate_label_pairs(deltas, commit.read("tracked_labels"))
        counts = pair_deltas.unionByName(commit.read("pair_counts"))
    else:
        common_labels = _filter_by_min_support(
            label_counts.dropna(),
            label_counts,
            thresholds.min_support * TRACKING_MARGIN,
        )
        baskets = filter_larger_than(commit.read("baskets"), thresholds.size_limit)
        tracked_labels = commit.replace("tracked_labels", common_labels.select("label"))
        counts = _generate_label_pairs(
            baskets.withColumn("freq", lit(1)), tracked_labels
        )
    return commit.replace(
        "pair_counts", counts.groupBy("items").agg(F.sum("freq").alias("freq"))
    )


def _generate_label_pairs(baskets: DataFrame, tracked_labels: DataFrame) -> DataFrame:
    """Explode each basket into sorted pairs of its tracked labels, keeping its ``freq``."""
    remaining_items = F.slice("items", col("position") + 2, size("items"))
    return (
        join_group_stats(
            baskets, tracked_labels.agg(collect_set("label").alias("tracked"))
        )
        .withColumn("items", array_intersect("items", "tracked"))
        .select("items", "freq", posexplode_outer("items").alias("position", "first"))
        .select("freq", "first", explode(remaining_items).alias("second"))
        .select(array("first", "second").alias("items"), "freq")
    )


def _filter_by_min_support(
    counts: DataFrame, label_counts: DataFrame, min_support: float
) -> DataFrame:
    total = label_counts.filter(col("label").isNull()).select(
        col("freq").alias("baskets")
    )
    return join_group_stats(counts, total).filter(
        share_at_least("freq", "baskets", min_support)
    )
