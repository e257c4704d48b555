"""Map labels to catalogue varieties, and varieties to their replacements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    count,
    create_map,
    explode,
    flatten,
    lit,
    sort_array,
)

from trug.functions.sets import sorted_set
from trug.functions.text import label

SUGGESTED = "suggested"
REPLACEMENT = "replacement"


def get_variety_labels(catalogue: DataFrame) -> DataFrame:
    """Return each ``variety_id`` with a nullable ``label`` built from its group and color."""
    return catalogue.select(
        "variety_id", label("product_group", "color").alias("label")
    )


def with_varieties(labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join to the catalogue on the exact ``label``, producing one row per matching variety."""
    return labels.join(get_variety_labels(catalogue), "label")


def links(replacements: DataFrame) -> DataFrame:
    """Return distinct ``(node, neighbour)`` edges in both directions, excluding self-loops."""
    edges = replacements.select("variety", "replace_with")
    edges = edges.filter(col("variety") != col("replace_with"))
    symmetric_edges = edges.union(edges.select("replace_with", "variety"))
    return symmetric_edges.toDF("node", "neighbour").distinct()


def get_incident_edges(replacements: DataFrame, varieties: DataFrame) -> DataFrame:
    """Return the edges, as stored, where either endpoint is a ``variety_id`` in ``varieties``."""
    variety_ids = varieties.select("variety_id").distinct()
    return replacements.filter(
        col("variety").isin(variety_ids) | col("replace_with").isin(variety_ids)
    )


def find_direct_replacements(key_sets: DataFrame, replacements: DataFrame) -> DataFrame:
    """For each ``request_id``, find varieties one hop from its ``keys``, excluding those keys.

    ``replaces`` is the number of keys that a variety can replace.
    """
    return (
        key_sets.withColumn("node", explode("keys"))
        .join(links(replacements), "node")
        .filter(~array_contains("keys", col("neighbour")))
        .groupBy("request_id", col("neighbour").alias("variety_id"))
        .agg(count("*").cast("int").alias("replaces"))
    )


def build_label_lookup(catalogue: DataFrame, replacements: DataFrame) -> DataFrame:
    """Build a lookup from each label to its ``varieties`` and their one-hop ``neighbours``."""
    return (
        get_variety_labels(catalogue)
        .filter(col("label").isNotNull())
        .join(links(replacements), col("variety_id") == col("node"), "left")
        .groupBy("label")
        .agg(
            sorted_set("variety_id").alias("varieties"),
            sorted_set("neighbour").alias("neighbours"),
        )
    )


def build_recommendation_lists(
    suggestions: DataFrame, label_lookup: DataFrame
) -> DataFrame:
    """Resolve each request's suggested ``labels`` to ``suggested`` and ``replacements`` lists.

    List sizes are bounded by the number of keys in the catalogue and the replacement edges.
    """
    return (
        suggestions.select("request_id", explode("labels").alias("label"))
        .join(label_lookup, "label")
        .groupBy("request_id")
        .agg(
            flatten(collect_list("varieties")).alias("varieties"),
            flatten(collect_list("neighbours")).alias("neighbours"),
        )
        .select(
            "request_id",
            sort_array("varieties").alias("suggested"),
            sort_array(array_except("neighbours", "varieties")).alias("replacements"),
        )
    )


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode each request's two lists into one row per ``variety_id``, tagged with its ``kind``."""
    by_kind = create_map(lit(SUGGESTED), "suggested", lit(REPLACEMENT), "replacements")
    variety_lists = recommendations.select(
        "request_id", explode(by_kind).alias("kind", "varieties")
    )
    return variety_lists.select(
        "request_id", explode("varieties").alias("variety_id"), "kind"
    )
