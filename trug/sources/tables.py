"""The shop's input tables and their declared schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trug.sources.files import Location

BOX_FIELDS = (
    "purchase BIGINT, customer BIGINT, charge_date INT, variety STRING, "
    "total_items DOUBLE, current_percentage DOUBLE"
)
LINE_FIELDS = "cart_box BIGINT, variety STRING, product_group STRING"
VARIETY_FIELDS = "product_group STRING, color STRING"

SCHEMAS = {
    "cart_box_item": f"item_id BIGINT, {LINE_FIELDS}, stored_at TIMESTAMP_NTZ",
    "cart_box": f"box_id BIGINT, {BOX_FIELDS}, updated_at TIMESTAMP_NTZ",
    "variety": f"variety_id STRING, {VARIETY_FIELDS}",
    "replacement": "variety STRING, replace_with STRING",
    "result_page": "page_id BIGINT, model_name STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "box_update": (
        f"update_id BIGINT, box_id BIGINT, {BOX_FIELDS}, "
        "updated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "customer_list": "list_name STRING, customer BIGINT",
    "suggestion_request": (
        "request_id BIGINT, customer BIGINT, varieties STRING, requested_at TIMESTAMP_NTZ"
    ),
    "draft_basket": "basket_id BIGINT, item_labels ARRAY<STRING>",
    "topic_message": (
        "message_id BIGINT, msg_key STRING, msg_value STRING, "
        "sent_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"
    ),
}

FORMATS = ("parquet", "orc", "json")
CATALOG_PREFIX = "catalog:"

# Approximate micro-batch size limit, so a backlog is processed and committed incrementally.
MAX_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class ShopDataSource:
    """Batch and streaming access to the shop's input tables.

    ``data_dir`` is either a directory with one file or subdirectory per table, named
    ``<table>.<format>``, or ``catalog:<database>`` for tables in the Spark catalog.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a full table using its declared schema."""
        schema = _get_declared_schema(name)
        if self._database:
            return self.spark.table(f"{self._database}.{name}").to(
                StructType.fromDDL(schema)
            )
        file_format = self._format(name)
        return self.spark.read.load(
            f"{self.data_dir}/{name}.{file_format}", file_format, schema
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        schema = _get_declared_schema(name)
        if files_per_batch is None:
            reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        else:
            reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if self._database:
            return reader.table(f"{self._database}.{name}").to(
                StructType.fromDDL(schema)
            )
        file_format = self._format(name)
        relative_path = f"{name}.{file_format}"
        if Location(self.spark, f"{self.data_dir}/{relative_path}").is_file():
            # The streaming file source accepts a directory or a glob, but not a plain file path.
            relative_path = f"{{{relative_path}}}"
        return reader.load(f"{self.data_dir}/{relative_path}", file_format, schema)

    @property
    def lines(self) -> DataFrame:
        return self.table("cart_box_item")

    @property
    def boxes(self) -> DataFrame:
        return self.table("cart_box")

    @property
    def catalogue(self) -> DataFrame:
        return self.table("variety")

    @property
    def replacements(self) -> DataFrame:
        return self.table("replacement")

    @property
    def pages(self) -> DataFrame:
        return self.table("result_page")

    @property
    def box_updates(self) -> DataFrame:
        return self.table("box_update")

    @property
    def customer_lists(self) -> DataFrame:
        return self.table("customer_list")

    @property
    def requests(self) -> DataFrame:
        return self.table("suggestion_request")

    @property
    def drafts(self) -> DataFrame:
        return self.table("draft_basket")

    @property
    def messages(self) -> DataFrame:
        return self.table("topic_message")

    @property
    def _database(self) -> str | None:
        source = str(self.data_dir)
        return (
            source.removeprefix(CATALOG_PREFIX)
            if source.startswith(CATALOG_PREFIX)
            else None
        )

    def _format(self, name: str) -> str:
        for file_format in FORMATS:
            if Location(self.spark, f"{self.data_dir}/{name}.{file_format}").exists():
                return file_format
        raise FileNotFoundError(
            f"{self.data_dir} has no {name} table in any of {FORMATS}"
        )


def _get_declared_schema(name: str) -> str:
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}")
    return SCHEMAS[name]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. a request or model) via Arrow, avoiding Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
