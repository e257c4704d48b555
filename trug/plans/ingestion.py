"""Ingestion jobs that read directly from the record service's saved response pages."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from trug.concurrency import run_concurrently
from trug.operators import lines
from trug.operators.baskets import build_baskets, filter_larger_than
from trug.operators.box_measures import build_buyer_profiles
from trug.operators.profiles import Profiles, build_product_sets
from trug.operators.relational import collect_at_most, union_all
from trug.operators.versions import get_latest_records
from trug.plans.profiling import write_profiles
from trug.plans.reports import basket_report, profile_report
from trug.registry import job
from trug.settings import (
    PROFILE_SIZE_THRESHOLD,
    PROFILE_CUTOFF,
    SPECIAL_BOX,
    STRONG_RULES,
)
from trug.sources import pages
from trug.sources.discovery import RawRecords, SchemaNode, flatten_leaf_values
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource

# Cap the number of source models, since each is written to a separate table.
MAX_MODELS = 1000


def quarantine_invalid_pages(commit: Commit, parsed_pages: DataFrame) -> DataFrame:
    """Materialize parsed pages, write invalid ones to ``quarantine`` and return the valid ones."""
    parsed_pages = materialize(parsed_pages)
    commit.replace("quarantine", pages.get_invalid_pages(parsed_pages))
    return parsed_pages.filter(col("status") == pages.OK)


@job
def page_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each page and count its failed lookups to identify pages to refetch.

    Writes invalid pages to ``quarantine`` with their status and raw body.
    """
    raw_pages = ShopDataSource(spark, data_dir).pages
    failed_lookup_counts = {
        "missing_boxes": pages.count_failed_lookups("cart_box"),
        "missing_varieties": pages.count_failed_lookups("variety"),
    }
    record_count = coalesce(array_size("page.results"), lit(0))
    line_pages = pages.parse_line_pages(raw_pages).withColumns(
        {"records": record_count, **failed_lookup_counts}
    )
    other_pages = pages.parse_pages(
        raw_pages.filter(col("model_name") != pages.LINE_MODEL), pages.RAW_PAGE_SCHEMA
    ).withColumns(
        {"records": record_count, **dict.fromkeys(failed_lookup_counts, lit(0))}
    )
    audit = materialize(line_pages.drop("page").unionByName(other_pages.drop("page")))
    Outputs.of_job(spark, "page_audit", out_dir).publish(
        "quarantine", pages.get_invalid_pages(audit)
    )
    return audit.select("page_id", "status", "records", *failed_lookup_counts)


@job
def flatten_result_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pages_dir: str | None = None,
) -> DataFrame:
    """Flatten pages into typed order lines with their side-loaded purchase, customer and color.

    Reads the page table, or the JSON files in ``pages_dir``. Writes ``lines`` and ``quarantine``.
    """
    raw_pages = (
        pages.read_page_files(spark, pages_dir)
        if pages_dir
        else ShopDataSource(spark, data_dir).pages
    )
    with Outputs.of_job(spark, "flatten_result_pages", out_dir).commit() as commit:
        order_lines = pages.extract_line_records(
            quarantine_invalid_pages(commit, pages.parse_line_pages(raw_pages))
        ).select(
            "page_id",
            "record_index",
            "item_id",
            "cart_box",
            "variety",
            "product_group",
            "purchase",
            "customer",
            "color",
        )
        return commit.replace("lines", order_lines)


@job
def extract_fetched_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract side-loaded boxes from pages and deduplicate them, keeping the latest version.

    ``page_count`` is the number of pages that contain the box. Writes ``boxes``.
    """
    box_versions = (
        pages.extract_side_loaded_records(
            pages.parse_line_pages(ShopDataSource(spark, data_dir).pages), "cart_box"
        )
        .withColumn("box_id", col("key").try_cast("bigint"))
        .filter(col("box_id").isNotNull())
        .drop("key")
    )
    boxes = get_latest_records(
        box_versions, ["box_id"], pages.PAGE_ORDER, page_count=count("*")
    )
    outputs = Outputs.of_job(spark, "extract_fetched_boxes", out_dir)
    return outputs.publish("boxes", boxes.drop(*pages.PAGE_ORDER))


@job
def infer_record_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each source model's schema and load its records with that schema.

    Writes ``fields`` and one ``records_of_<model>`` table per model. Returns ``fields``.
    """
    records = RawRecords(
        pages.extract_raw_records(ShopDataSource(spark, data_dir).pages)
    )
    with Outputs.of_job(spark, "infer_record_schema", out_dir).commit() as commit:
        _write_models(commit, records)
        return commit.replace("fields", records.fields)


@job
def load_nested_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each model's records, inferring nested array and struct types to any depth.

    Writes ``quarantine`` and one ``records_of_<model>`` table per model. Returns one row per
    leaf value in those tables, identified by its JSON Pointer within the record.
    """
    parsed_pages = pages.parse_pages(
        ShopDataSource(spark, data_dir).pages, pages.RAW_PAGE_SCHEMA
    )
    with Outputs.of_job(spark, "load_nested_records", out_dir).commit() as commit:
        records = RawRecords(
            pages.records(quarantine_invalid_pages(commit, parsed_pages), "model_name")
        )
        tables = _write_models(commit, records)
    empty_schema = SchemaNode("struct")
    return union_all(
        flatten_leaf_values(table, schema).select(lit(model).alias("model_name"), "*")
        for model, schema, table in tables
        or [("", empty_schema, records.typed("", empty_schema))]
    )


def _write_models(
    commit: Commit, records: RawRecords
) -> list[tuple[str, SchemaNode, DataFrame]]:
    """Write a typed table per model and return each model's name, schema and table."""
    tables = []
    for model, _ in collect_at_most(records.models, MAX_MODELS, "source models"):
        schema = records.shape(model)
        table = commit.replace(
            f"records_of_{quote(model, safe='')}", records.typed(model, schema)
        )
        tables.append((model, schema, table))
    return tables


@job
def baskets_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size_limit: int = STRONG_RULES.size_limit,
) -> DataFrame:
    """Build large baskets from pages, looking up each line's box and color in its own page.

    Includes all versions of each line. Writes ``baskets``, ``skipped_records`` and ``quarantine``.
    """
    parsed_pages = pages.parse_line_pages(ShopDataSource(spark, data_dir).pages)
    with Outputs.of_job(spark, "baskets_from_pages", out_dir).commit() as commit:
        classified_lines = lines.with_outcome(
            pages.extract_line_records(quarantine_invalid_pages(commit, parsed_pages))
        )
        rejected_lines = classified_lines.filter(
            col("outcome") == lines.REJECTED
        ).select("page_id", "record_index", "item_id", "reason")
        accepted_lines = classified_lines.filter(col("outcome") == lines.ACCEPTED)
        baskets = filter_larger_than(build_baskets(accepted_lines), size_limit)
        stored_baskets, _ = run_concurrently(
            spark,
            lambda: commit.replace("baskets", baskets),
            lambda: commit.replace("skipped_records", rejected_lines),
        )
    return basket_report(stored_baskets, ["purchase"])


@job
def profiles_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    breadth_limit: int = PROFILE_SIZE_THRESHOLD,
) -> DataFrame:
    """Build binary customer purchase profiles, looking up each line's box in its own page.

    Writes ``profiles``, ``vocabulary`` and ``quarantine``.
    """
    parsed_pages = pages.parse_line_pages(ShopDataSource(spark, data_dir).pages)
    with Outputs.of_job(spark, "profiles_from_pages", out_dir).commit() as commit:
        product_sets = build_product_sets(
            pages.extract_line_records(quarantine_invalid_pages(commit, parsed_pages)),
            cutoff,
        )
        return profile_report(
            write_profiles(commit, Profiles.of(product_sets, breadth_limit))
        )


@job
def special_box_profiles_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    special_box: str = SPECIAL_BOX,
) -> DataFrame:
    """Build standardized special-box profiles from the latest version of each box in the pages.

    Writes ``profiles``, with feature vectors, and ``quarantine``.
    """
    parsed_pages = pages.parse_box_pages(ShopDataSource(spark, data_dir).pages)
    with Outputs.of_job(
        spark, "special_box_profiles_from_pages", out_dir
    ).commit() as commit:
        box_versions = pages.extract_box_records(
            quarantine_invalid_pages(commit, parsed_pages)
        ).filter(col("box_id").isNotNull())
        boxes = get_latest_records(box_versions, ["box_id"], pages.RECORD_ORDER)
        return commit.replace(
            "profiles", build_buyer_profiles(boxes, special_box)
        ).drop("features")
