"""Pipeline steps that build baskets from the input tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_json
from pyspark.sql.types import AtomicType

from trug.operators import baskets, lines
from trug.operators.versions import get_latest_records
from trug.plans.inputs import get_labelled_lines
from trug.plans.reports import basket_report
from trug.registry import job
from trug.settings import BROAD_RULES, PROFILE_CUTOFF, SPECIAL_BOX
from trug.sources import pages
from trug.sources.discovery import RawRecords, read_json_records
from trug.sources.exports import export
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource

_LINE_COLUMNS = ("item_id", "cart_box", "variety", "product_group")


@job
def scan_table(
    spark: SparkSession, data_dir: str, *, table: str = "cart_box"
) -> DataFrame:
    """Read all rows of an input table using its declared schema."""
    return ShopDataSource(spark, data_dir).table(table)


@job
def scan_json_inferred(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = pages.BOX_MODEL,
    records_dir: str | None = None,
) -> DataFrame:
    """Load a model's page records, or the JSON files in ``records_dir``, with an inferred schema.

    Nested values are serialized as JSON strings.
    """
    if records_dir is None:
        model_pages = ShopDataSource(spark, data_dir).pages.filter(
            col("model_name") == model_name
        )
        raw_records = RawRecords(pages.extract_raw_records(model_pages))
        typed_records = raw_records.typed(model_name, raw_records.shape(model_name))
    else:
        typed_records = read_json_records(spark, records_dir)
    renamed_records = typed_records.toDF(
        *[f"c{i}" for i in range(len(typed_records.columns))]
    )
    scalar_cols = [
        (
            col(field.name)
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name)
        )
        for field in renamed_records.schema
    ]
    return renamed_records.select(scalar_cols).toDF(*typed_records.columns)


@job
def extract_fetched_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each box and variety side-loaded in the fetched pages."""
    parsed_pages = materialize(
        pages.parse_line_pages(ShopDataSource(spark, data_dir).pages)
    )
    boxes, varieties = (
        get_latest_records(
            pages.extract_side_loaded_records(parsed_pages, model_name),
            ["key"],
            pages.PAGE_ORDER,
        )
        .select(lit(model_name).alias("model_name"), "*")
        .drop("fetched_at")
        for model_name in ("cart_box", "variety")
    )
    return boxes.unionByName(varieties, allowMissingColumns=True)


@job
def write_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_format: str = "json",
) -> DataFrame:
    """Export every purchase's basket as plain files in a new directory and read them back."""
    export_dir = f"{Outputs.of_job(spark, 'write_results', out_dir).path}/baskets-{uuid4().hex[:8]}"
    purchase_baskets = baskets.build_baskets(
        get_labelled_lines(ShopDataSource(spark, data_dir))
    )
    return basket_report(
        export(purchase_baskets, export_dir, file_format), ["purchase"]
    )


@job
def filter_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the boxes that belong to a purchase."""
    return lines.keep_purchased(ShopDataSource(spark, data_dir).boxes)


@job
def filter_customers(
    spark: SparkSession, data_dir: str, *, customers: Sequence[int] | None = None
) -> DataFrame:
    """Filter boxes to the given customers, defaulting to those on any customer list."""
    shop = ShopDataSource(spark, data_dir)
    selected_customers = shop.customer_lists if customers is None else customers
    return lines.filter_isin(shop.boxes, "customer", selected_customers)


@job
def filter_charged_after(
    spark: SparkSession, data_dir: str, *, cutoff: int = PROFILE_CUTOFF
) -> DataFrame:
    """Keep the boxes charged strictly after the cutoff."""
    return lines.keep_charged_after(ShopDataSource(spark, data_dir).boxes, cutoff)


@job
def filter_special_box(
    spark: SparkSession, data_dir: str, *, special_box: str = SPECIAL_BOX
) -> DataFrame:
    """Filter boxes to the special-box variety, whether purchased or not."""
    return lines.filter_isin(
        ShopDataSource(spark, data_dir).boxes, "variety", [special_box]
    )


@job
def join_item_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join lines to boxes to add the purchase, customer and charge date."""
    shop = ShopDataSource(spark, data_dir)
    lines_with_box = lines.with_box(shop.lines, shop.boxes)
    return lines_with_box.select(*_LINE_COLUMNS, "purchase", "customer", "charge_date")


@job
def join_item_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join lines to the variety catalogue to add the color and a nullable label."""
    shop = ShopDataSource(spark, data_dir)
    return lines.with_label(shop.lines, shop.catalogue).select(
        *_LINE_COLUMNS, "color", "label"
    )


@job
def item_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by product group, color and the label derived from them."""
    shop = ShopDataSource(spark, data_dir)
    labelled_lines = lines.with_label(shop.lines, shop.catalogue)
    return labelled_lines.groupBy("product_group", "color", "label").agg(
        count("*").alias("line_rows")
    )


@job
def filter_basket_size(
    spark: SparkSession, data_dir: str, *, size_limit: int = BROAD_RULES.size_limit
) -> DataFrame:
    """Keep the baskets that are large enough for mining suggestion rules."""
    purchase_baskets = baskets.build_baskets(
        get_labelled_lines(ShopDataSource(spark, data_dir))
    )
    return basket_report(
        baskets.filter_larger_than(purchase_baskets, size_limit), ["purchase"]
    )


@job
def merge_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's baskets into a single set of all their purchased labels."""
    purchased_lines = get_labelled_lines(ShopDataSource(spark, data_dir)).dropna(
        subset="customer"
    )
    purchase_baskets = baskets.build_baskets(purchased_lines, ["customer", "purchase"])
    return basket_report(baskets.merge(purchase_baskets, ["customer"]), ["customer"])


@job
def baskets_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baskets from caller-supplied label lists, dropping null and duplicate labels."""
    return basket_report(
        baskets.from_drafts(ShopDataSource(spark, data_dir).drafts), ["basket_id"]
    )
