"""Input preparation shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc_nulls_last,
    equal_null,
    explode,
    lit,
    when,
)

from trug.operators import lines
from trug.operators.baskets import build_baskets, filter_larger_than
from trug.operators.profiles import GROUP, Profiles, build_product_sets
from trug.operators.ranking import top_k
from trug.operators.rules import mine_rules
from trug.operators.seeds import customer_seeds
from trug.settings import PROFILE_SIZE_THRESHOLD, SEED_LINES, Thresholds
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource


def get_labelled_lines(
    shop: ShopDataSource, boxes: DataFrame | None = None
) -> DataFrame:
    """Return labelled purchased lines for the given boxes, or for all boxes by default."""
    boxes = shop.boxes if boxes is None else boxes
    return lines.label_purchased_lines(shop.lines, boxes, shop.catalogue)


def get_customer_list_lines(shop: ShopDataSource) -> DataFrame:
    """Return labelled purchased lines, repeated for each ``list_name`` the customer belongs to.

    Lists are joined at the box level because there are far fewer boxes than lines.
    """
    return get_labelled_lines(
        shop, lines.join_memberships(shop.boxes, shop.customer_lists)
    )


class BoxHistory:
    """Contents of purchased and unknown boxes, materialized with one row per box.

    Lines are pre-aggregated into per-box sets before the shuffle. Customers, lists and segments
    are then joined to this much smaller table.
    """

    def __init__(self, shop: ShopDataSource):
        self._lines = lines.with_label(shop.lines, shop.catalogue, "left")
        box_contents = self._lines.groupBy("cart_box").agg(
            collect_set("label").alias("labels"),
            collect_set("product_group").alias("groups"),
            F.min(when(col("label").isNotNull(), col("item_id"))).alias("first_item"),
        )
        boxes = lines.with_box(box_contents, shop.boxes, "left")
        is_open = col("box_id").isNotNull() & col("purchase").isNull()
        self._rows = materialize(boxes.filter(~is_open))

    def labelled(self, memberships: DataFrame | None = None) -> DataFrame:
        """Return one row per purchased box, ``label`` and, with ``memberships``, customer group."""
        boxes = lines.keep_purchased(self._rows)
        boxes = (
            boxes if memberships is None else lines.join_memberships(boxes, memberships)
        )
        return boxes.withColumn("label", explode("labels"))

    def grouped(self) -> DataFrame:
        """Return one row per purchased box and ``product_group``, used to build profiles."""
        return lines.keep_purchased(self._rows).withColumn(
            "product_group", explode("groups")
        )

    def seeds(self, customers: DataFrame) -> DataFrame:
        """Return materialized recommendation seeds for the given customers.

        Only each customer's latest boxes are needed, since they contain the latest lines.
        """
        boxes = lines.filter_isin(
            self._rows.dropna(subset="first_item"), "customer", customers
        )
        order_by = [desc_nulls_last("charge_date"), "first_item"]
        latest_boxes = top_k(boxes, ["customer"], order_by, SEED_LINES)
        latest_boxes = materialize(
            latest_boxes.select("cart_box", "customer", "charge_date")
        )
        labelled_lines = self._lines.dropna(subset="label")
        return materialize(
            customer_seeds(labelled_lines.join(latest_boxes, "cart_box"))
        )

    def skipped(self) -> DataFrame:
        """Return distinct rejected lines with their ``reason`` and row count (``copies``)."""
        unknown_boxes = self._rows.filter(col("box_id").isNull())
        unknown_box_flags = materialize(
            unknown_boxes.select("cart_box", lit(True).alias("in_unknown_box"))
        )
        is_invalid = (
            col("in_unknown_box") | col("cart_box").isNull() | col("label").isNull()
        )
        invalid_lines = self._lines.join(unknown_box_flags, "cart_box", "left").filter(
            is_invalid
        )
        boxes = self._rows.select(
            col("cart_box").alias("box_key"), "box_id", "purchase"
        )
        rejected_lines = lines.with_outcome(
            invalid_lines.join(boxes, equal_null("cart_box", "box_key"))
        )
        group_cols = "item_id", "cart_box", "variety", "product_group", "reason"
        return rejected_lines.groupBy(*group_cols).agg(count("*").alias("copies"))


def build_large_baskets(
    purchased_lines: DataFrame,
    size_limit: int,
    group_cols: Sequence[str] = (),
    item: str = "label",
) -> DataFrame:
    """Materialize baskets larger than ``size_limit`` for mining, per purchase and group."""
    return materialize(
        filter_larger_than(
            build_baskets(purchased_lines, ["purchase", *group_cols], item), size_limit
        )
    )


def rules_from_lines(
    purchased_lines: DataFrame,
    thresholds: Thresholds,
    group_cols: Sequence[str] = (),
    max_antecedent: int | None = None,
    skip_redundant: bool = False,
) -> DataFrame:
    """Mine association rules for each group from its labelled purchased lines."""
    baskets = build_large_baskets(purchased_lines, thresholds.size_limit, group_cols)
    return mine_rules(baskets, thresholds, group_cols, max_antecedent, skip_redundant)


def build_customer_product_sets(
    shop: ShopDataSource, cutoff: int, grain: str = GROUP
) -> DataFrame:
    """Collect the products each customer purchased after the cutoff into ``items``."""
    return build_product_sets(lines.with_box(shop.lines, shop.boxes), cutoff, grain)


def build_customer_profiles(
    shop: ShopDataSource,
    cutoff: int,
    grain: str = GROUP,
    size_threshold: int = PROFILE_SIZE_THRESHOLD,
) -> Profiles:
    """Build customer profiles from purchases made after the cutoff."""
    return Profiles.of(build_customer_product_sets(shop, cutoff, grain), size_threshold)
