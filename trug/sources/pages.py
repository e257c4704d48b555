"""Parse saved response pages from the shop's record service using explicit schemas.

A page's body is a JSON object with a ``results`` array of records. Pages of order lines also
side-load the boxes and varieties that those lines refer to, under ``fetched_results``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    posexplode,
    regexp_extract,
    size,
    try_element_at,
    when,
    xxhash64,
)

from trug.functions.expressions import prevent_inlining
from trug.functions.measures import utc_time
from trug.functions.text import label
from trug.sources.tables import BOX_FIELDS, LINE_FIELDS, VARIETY_FIELDS

LINE_MODEL = "cart_box_item"
BOX_MODEL = "cart_box"

OK = "ok"

# Sort keys for record versions; higher values are newer.
PAGE_ORDER = ("fetched_at", "page_id")
RECORD_ORDER = (*PAGE_ORDER, "record_index")

LINE_PAGE_SCHEMA = f"""
    results ARRAY<STRUCT<_KEY BIGINT, {LINE_FIELDS}>>,
    fetched_results STRUCT<
        variety MAP<STRING, STRUCT<{VARIETY_FIELDS}>>,
        cart_box MAP<STRING, STRUCT<{BOX_FIELDS}>>
    >"""
BOX_PAGE_SCHEMA = f"results ARRAY<STRUCT<_KEY BIGINT, {BOX_FIELDS}>>"
# Schema for any model, keeping each record as a raw JSON string.
RAW_PAGE_SCHEMA = "results ARRAY<STRING>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_page_files(
    spark: SparkSession, folder: str, model_name: str = LINE_MODEL
) -> DataFrame:
    """Read a directory with one response per JSON file into the page table schema.

    ``page_id`` is the file stem if it is numeric, and otherwise a hash of the file name.
    ``fetched_at`` is the file's modification time in UTC.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    file_name = col("_metadata.file_name")
    numeric_id = regexp_extract(file_name, r"^(\d+)\.json$", 1).try_cast("bigint")
    return files.select(
        coalesce(numeric_id, xxhash64(file_name)).alias("page_id"),
        lit(model_name).alias("model_name"),
        utc_time("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_pages(pages: DataFrame, page_schema: str) -> DataFrame:
    """Parse each page and set its ``status``: ``empty``, ``malformed``, ``failed`` or ``ok``.

    Valid pages have their parsed content in ``page``; all others keep their raw ``body``.
    """
    # Spark's parser stops after the first JSON value and ignores trailing text. To detect this,
    # wrap the body in an array, followed by a sentinel element holding the body's hash. The body
    # is a single complete value only if the parser reaches that sentinel.
    body_hash = xxhash64("body")
    wrapped_body = concat(
        lit("["), "body", lit(',{"_seal":'), body_hash.cast("string"), lit("}]")
    )
    values = from_json(
        wrapped_body,
        f"ARRAY<STRUCT<{page_schema}, _seal BIGINT>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = (
        col("body").rlike(r"\A[ \t\r\n]*\{")
        & (size("_values") == 2)
        & (get("_values", 1)["_seal"] == body_hash)
    )
    page = get("_values", 0).dropFields("_seal")
    status = (
        when(col("body").isNull() | (col("body") == ""), "empty")
        .when(~is_single_object.eqNullSafe(True), "malformed")
        .when(page["results"].isNull(), "failed")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    return (
        pages.withColumn("_values", prevent_inlining(values))
        .withColumn("status", status)
        .withColumns({"page": when(is_ok, page), "body": when(~is_ok, col("body"))})
        .drop("_values")
    )


def parse_line_pages(pages: DataFrame) -> DataFrame:
    """Select and parse the order line pages."""
    return parse_pages(pages.filter(col("model_name") == LINE_MODEL), LINE_PAGE_SCHEMA)


def parse_box_pages(pages: DataFrame) -> DataFrame:
    """Select and parse the box pages, ignoring fields that are not in the schema."""
    return parse_pages(pages.filter(col("model_name") == BOX_MODEL), BOX_PAGE_SCHEMA)


def get_invalid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that need to be refetched, with their status and raw body."""
    invalid_pages = parsed_pages.filter(col("status") != OK)
    return invalid_pages.select("page_id", "model_name", "fetched_at", "status", "body")


def records(parsed_pages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode valid pages into one row per ``record``, with a zero-based ``record_index``."""
    elements = posexplode("page.results").alias("record_index", "record")
    return parsed_pages.select(*PAGE_ORDER, *extra_columns, elements)


def extract_raw_records(pages: DataFrame) -> DataFrame:
    """Extract each ``record`` as a JSON string from valid pages of any model."""
    return records(parse_pages(pages, RAW_PAGE_SCHEMA), "model_name")


def extract_line_records(parsed_pages: DataFrame) -> DataFrame:
    """Extract order lines, enriched with the box and color side-loaded on the same page.

    As in a left join with the tables, ``box_id`` or ``variety_id`` is null if its lookup fails.
    """
    lines = records(parsed_pages, col("page.fetched_results").alias("fetched")).select(
        *RECORD_ORDER,
        "record.*",
        try_element_at("fetched.cart_box", col("record.cart_box").cast("string")).alias(
            "box"
        ),
        try_element_at("fetched.variety", col("record.variety")).alias("entry"),
    )
    return lines.select(
        *RECORD_ORDER,
        col("_KEY").alias("item_id"),
        "cart_box",
        "variety",
        "product_group",
        when(col("box").isNotNull(), col("cart_box")).alias("box_id"),
        "box.purchase",
        "box.customer",
        "box.charge_date",
        when(col("entry").isNotNull(), col("variety")).alias("variety_id"),
        "entry.color",
        label("product_group", "entry.color").alias("label"),
    )


def extract_box_records(parsed_pages: DataFrame) -> DataFrame:
    """Extract box records from valid box pages."""
    return (
        records(parsed_pages)
        .select(*RECORD_ORDER, "record.*")
        .withColumnRenamed("_KEY", "box_id")
    )


def extract_side_loaded_records(parsed_pages: DataFrame, model_name: str) -> DataFrame:
    """Extract a model's side-loaded records, one row per page and string ``key``."""
    entries = explode(f"page.fetched_results.{model_name}").alias("key", "entry")
    return parsed_pages.select(*PAGE_ORDER, entries).select(
        *PAGE_ORDER, "key", "entry.*"
    )


def count_failed_lookups(model_name: str) -> Column:
    """Count the lines on a parsed page that have no matching side-loaded record of the model."""
    keys = map_keys(f"page.fetched_results.{model_name}")

    def is_missing(line: Column) -> Column:
        return ~array_contains(keys, line[model_name].cast("string")).eqNullSafe(True)

    return coalesce(array_size(F.filter("page.results", is_missing)), lit(0))
