"""Filter order lines and enrich them with box and label columns.

Join keys may be of any type, as long as the types match on both sides.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, when

from trug.functions.text import label
from trug.operators.codes import DictionaryEncoder
from trug.operators.relational import lookup
from trug.sources.scratch import materialize

ACCEPTED = "accepted"
REJECTED = "rejected"
OUT_OF_SCOPE = "out_of_scope"
OUTCOMES = (ACCEPTED, REJECTED, OUT_OF_SCOPE)

# Box-level columns that do not apply to individual lines.
_BOX_ONLY_COLUMNS = ("variety", "total_items", "current_percentage", "updated_at")


def keep_purchased(df: DataFrame) -> DataFrame:
    """Keep boxes, or lines joined to boxes, that belong to a purchase."""
    return df.filter(col("purchase").isNotNull())


def keep_charged_after(df: DataFrame, cutoff: object) -> DataFrame:
    """Keep boxes, or lines joined to boxes, charged strictly after the cutoff."""
    return df.filter(col("charge_date") > lit(cutoff))


def filter_isin(
    df: DataFrame, column: str, values: DataFrame | Collection | None
) -> DataFrame:
    """Keep rows whose ``column`` value is in a collection or a DataFrame column of the same name.

    ``None`` keeps every row, and an empty collection keeps none.
    """
    if values is None:
        return df
    if isinstance(values, DataFrame):
        # Spark splits a skewed join key only if the other side is not a direct aggregation result.
        distinct_values = materialize(values.select(column).distinct())
        return df.join(distinct_values, column, "left_semi").select(df.columns)
    return df.filter(col(column).isin(list(values)))


def deduplicate_memberships(memberships: DataFrame) -> DataFrame:
    """Drop duplicates and null customers from a ``(customer, group)`` table."""
    return memberships.filter(col("customer").isNotNull()).distinct()


def join_memberships(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each box or line once per group its customer is in, dropping unmatched customers."""
    return df.join(deduplicate_memberships(memberships), "customer")


def with_box(lines: DataFrame, boxes: DataFrame, how: str = "inner") -> DataFrame:
    """Add each line's ``box_id``, ``purchase``, ``customer`` and ``charge_date``.

    Any extra columns the caller added to ``boxes`` are also included.
    """
    return lines.join(
        boxes.drop(*_BOX_ONLY_COLUMNS), col("cart_box") == col("box_id"), how
    )


def with_label(lines: DataFrame, catalogue: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``variety_id``, ``color`` and a ``label`` combining the line's product group and color."""
    colors = catalogue.select(col("variety_id").alias("variety"), "variety_id", "color")
    enriched = lookup(lines, colors, ["variety"], how)
    return enriched.withColumn("label", label("product_group", "color"))


def labelled(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add labels and drop lines whose label is null."""
    return with_label(lines, catalogue).filter(col("label").isNotNull())


def label_purchased_lines(
    lines: DataFrame,
    boxes: DataFrame,
    catalogue: DataFrame,
    *,
    per_box: bool = False,
    codes: DictionaryEncoder | None = None,
) -> DataFrame:
    """Return purchased lines with non-null labels, used to build baskets and seeds.

    ``per_box`` deduplicates labels within each box, shuffling one row per box instead of per line.
    If ``codes``, an encoder built from the lines' labels, is given, ``label`` is dictionary-encoded.
    """
    lines = labelled(lines, catalogue)
    if codes is not None:
        lines = codes.encode(lines)
    if not per_box:
        return with_box(lines, keep_purchased(boxes))
    box_labels = lines.groupBy("cart_box").agg(collect_set("label").alias("label"))
    return with_box(box_labels, keep_purchased(boxes)).withColumn(
        "label", explode("label")
    )


def classify_lines(
    lines: DataFrame, boxes: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Left join lines to boxes and the catalogue, then add ``outcome`` and any rejection ``reason``."""
    return with_outcome(with_label(with_box(lines, boxes, "left"), catalogue, "left"))


def with_outcome(enriched: DataFrame) -> DataFrame:
    """Classify enriched lines, where a null ``box_id`` or ``variety_id`` marks a failed lookup.

    Lines in a known but unpurchased box are out of scope. Other lines are rejected with the
    first failed check as their reason, or accepted if all checks pass.
    """
    in_open_box = col("box_id").isNotNull() & col("purchase").isNull()
    reason = (
        when(col("box_id").isNull(), "unknown_box")
        .when(col("variety_id").isNull(), "unknown_variety")
        .when(col("color").isNull(), "null_color")
        .when(col("product_group").isNull(), "null_group")
    )
    outcome = (
        when(in_open_box, OUT_OF_SCOPE)
        .when(reason.isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return enriched.withColumns(
        {"outcome": outcome, "reason": when(~in_open_box, reason)}
    )
