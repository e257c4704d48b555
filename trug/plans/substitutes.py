"""Jobs that resolve labels to varieties and find substitute varieties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
)

from trug.operators import catalogue, graph, lines, seeds
from trug.operators.baskets import from_drafts
from trug.operators.partitions import shuffles_sized_for
from trug.operators.relational import lookup
from trug.registry import job
from trug.settings import RECENT_CUTOFF
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource


@job
def varieties_for_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the labels of each draft basket to all matching catalogue varieties."""
    shop = ShopDataSource(spark, data_dir)
    labels = from_drafts(shop.drafts).select(
        "basket_id", explode_outer("items").alias("label")
    )
    resolved = catalogue.with_varieties(labels, shop.catalogue)
    return resolved.select("basket_id", "variety_id", "label")


@job
def replacement_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct substitutes for the varieties in each request."""
    shop = ShopDataSource(spark, data_dir)
    return catalogue.find_direct_replacements(
        seeds.parse_key_sets(shop.requests), shop.replacements
    )


@job
def replacement_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group varieties into families and count the distinct purchases of each family.

    A family is a connected component of the replacement graph.
    """
    shop = ShopDataSource(spark, data_dir)
    endpoints = shop.replacements.select(explode(array("variety", "replace_with")))
    variety_ids = (
        shop.catalogue.select("variety_id").union(endpoints).dropna().distinct()
    )
    components = graph.components(catalogue.links(shop.replacements)).toDF(
        "variety_id", "family"
    )
    family = coalesce("family", "variety_id")
    families = materialize(
        variety_ids.join(components, "variety_id", "left").withColumn("family", family)
    )
    family_sizes = families.groupBy("family").agg(count("*").alias("family_size"))
    purchase_counts = (
        lines.with_box(shop.lines, lines.keep_purchased(shop.boxes))
        .transform(lookup, families.toDF("variety", "family"), ["variety"])
        .groupBy("family")
        .agg(count_distinct("purchase").alias("family_purchases"))
    )
    with shuffles_sized_for(shop.lines, shop.boxes):
        purchase_counts = materialize(purchase_counts)
    return (
        families.join(family_sizes.join(purchase_counts, "family", "left"), "family")
        .fillna(0, ["family_purchases"])
        .select("variety_id", "family", "family_size", "family_purchases")
    )


@job
def nearest_selling_replacement(
    spark: SparkSession, data_dir: str, *, sold_after: int = RECENT_CUTOFF
) -> DataFrame:
    """For each variety without recent sales, find the nearest replacement that still sells.

    Distance is the number of hops in the replacement graph. Ties go to the variety with the
    highest count of recent order lines.
    """
    shop = ShopDataSource(spark, data_dir)
    recent_boxes = lines.keep_charged_after(
        lines.keep_purchased(shop.boxes), sold_after
    )
    varieties = shop.catalogue.select(col("variety_id").alias("node"))
    recent_sales = (
        lines.with_box(shop.lines, recent_boxes)
        .groupBy(col("variety").alias("node"))
        .agg(count_distinct("item_id").alias("weight"))
        .join(varieties, "node", "left_semi")
    )
    with shuffles_sized_for(shop.lines, shop.boxes):
        recent_sales = materialize(recent_sales)
    nearest = graph.find_nearest_sources(
        catalogue.links(shop.replacements), recent_sales
    )
    return (
        varieties.join(recent_sales, "node", "left_anti")
        .join(nearest, "node", "left")
        .select("node", "source", "hops", "weight")
        .toDF("variety_id", "substitute", "hops", "recent_lines")
    )
