"""Schema inference for JSON records whose fields are not known in advance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    concat,
    every,
    flatten,
    format_string,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from trug.sources.scratch import materialize

LINEAGE_COLUMNS = ("page_id", "record_index")

# Spark type for each scalar type. Mixed types fall back to strings, with nested values as JSON.
LEAF_TYPES = {
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

# Output columns for leaf values: column name -> (column type, value types stored in it).
_VALUE_COLUMNS = {
    "bigint_value": ("bigint", {"bigint"}),
    "double_value": ("double", {"double"}),
    "boolean_value": ("boolean", {"boolean"}),
    "text_value": ("string", {"string", "decimal"}),
}


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files that each hold a record or an array of records, inferring the schema."""
    return spark.read.json(path, multiLine=True)


@dataclass
class SchemaNode:
    """The inferred type of all values at one field path.

    ``parts`` maps field names to child nodes. An array's element node has the key None.
    """

    value_type: str
    parts: dict[str | None, SchemaNode] = field(default_factory=dict)

    def data_type(self, storable: bool) -> DataType:
        """Return the Spark type. If ``storable``, convert field names to valid column names."""
        child_types = [child.data_type(storable) for child in self.parts.values()]
        if self.value_type in LEAF_TYPES:
            return LEAF_TYPES[self.value_type]
        if self.value_type == "array":
            return ArrayType(child_types[0] if child_types else StringType())
        if not child_types:
            # Parquet does not support empty structs.
            return MapType(StringType(), StringType())
        names = _disambiguate_column_names(self.parts) if storable else self.parts
        return StructType(
            [StructField(*field_spec) for field_spec in zip(names, child_types)]
        )

    def leaves(self, value: Column, path: Column) -> Column:
        """Flatten a parsed value into an array of leaf values, each with its JSON Pointer."""
        if self.value_type in LEAF_TYPES or not self.parts:
            value_columns = [
                (value if self.value_type in types else lit(None))
                .cast(column_type)
                .alias(name)
                for name, (column_type, types) in _VALUE_COLUMNS.items()
            ]
            value_type = lit(self.value_type).alias("value_type")
            return array(struct(path.alias("path"), value_type, *value_columns))
        if self.value_type == "struct":
            return self.field_leaves(
                [value[name] for name in _disambiguate_column_names(self.parts)], path
            )

        def flatten_element(element: Column, index: Column) -> Column:
            return self.parts[None].leaves(element, format_string("%s/%d", path, index))

        return coalesce(flatten(transform(value, flatten_element)), array())

    def field_leaves(self, values: Iterable[Column], path: Column) -> Column:
        """Flatten a struct passed as one column per field, in the same format as ``leaves``."""
        segments = [
            "/" + name.replace("~", "~0").replace("/", "~1") for name in self.parts
        ]
        fields = zip(self.parts.values(), values, segments, strict=True)
        leaves = [
            child.leaves(value, concat(path, lit(segment)))
            for child, value, segment in fields
        ]
        return concat(*leaves) if leaves else self.leaves(lit(None), path)


class RawRecords:
    """Raw JSON ``record`` strings, partitioned so each ``model_name`` can be read separately."""

    def __init__(self, records: DataFrame):
        with_partition_key = records.withColumn("model", xxhash64("model_name"))
        self._records = materialize(with_partition_key, partition_by=["model"])
        self._types = materialize(_discover_types(self._records))

    @property
    def models(self) -> DataFrame:
        """One row per ``model_name``, with its record count in ``records``."""
        roots = self._types.filter(size("place") == 0)
        return roots.select("model_name", col("filled").alias("records"))

    @property
    def fields(self) -> DataFrame:
        """The type and non-null count of each top-level field, excluding all-null fields."""
        name = get("place", 0).alias("field_name")
        field_type = col("value_type").alias("field_type")
        top_level = self._types.filter(size("place") == 1).select(
            "model_name", name, field_type, "filled"
        )
        return top_level.join(self.models, "model_name")

    def shape(self, model_name: str) -> SchemaNode:
        """Return the inferred schema tree of a model, including all nested fields."""
        path_types = self._types.filter(col("model_name") == model_name).orderBy(
            "place"
        )
        nodes = {(): SchemaNode("struct")}
        for path, value_type in path_types.select("place", "value_type").collect()[1:]:
            parent = nodes.get(tuple(path[:-1]))
            if parent and parent.value_type not in LEAF_TYPES:
                nodes[tuple(path)] = parent.parts[path[-1]] = SchemaNode(value_type)
        return nodes[()]

    def typed(self, model_name: str, schema: SchemaNode) -> DataFrame:
        """Parse a model's records into one typed column per field, plus ``LINEAGE_COLUMNS``."""
        partition_filter = col("model") == xxhash64(lit(model_name))
        raw_df = self._records.filter(
            partition_filter & (col("model_name") == model_name)
        )
        if not schema.parts:
            return raw_df.select(*LINEAGE_COLUMNS)
        source_type = schema.data_type(storable=False)
        storage_type = schema.data_type(storable=True)
        fields = inline(array(from_json("record", source_type).cast(storage_type)))
        return raw_df.select(*LINEAGE_COLUMNS, fields).toDF(
            *_disambiguate_column_names([*LINEAGE_COLUMNS, *schema.parts])
        )


def flatten_leaf_values(typed_df: DataFrame, schema: SchemaNode) -> DataFrame:
    """Flatten typed records to one row per non-null leaf value, with its ``path`` and type."""
    renamed_df = typed_df.toDF(
        *LINEAGE_COLUMNS, *[f"field{index}" for index in range(len(schema.parts))]
    )
    leaves = schema.field_leaves(
        map(col, renamed_df.columns[len(LINEAGE_COLUMNS) :]), lit("")
    )
    return renamed_df.select(*LINEAGE_COLUMNS, inline(leaves)).dropna(
        "all", subset=list(_VALUE_COLUMNS)
    )


def _discover_types(records: DataFrame) -> DataFrame:
    """Compute the ``value_type`` and non-null count (``filled``) per model and field path.

    The path, ``place``, is a list of field names in which null stands for any array index. Each
    iteration explodes the objects and arrays found by the previous one.
    """
    level = records.select(
        "model_name",
        array().cast("ARRAY<STRING>").alias("place"),
        lit("struct").alias("kind"),
        col("record").alias("text"),
        lit(1).cast("long").alias("filled"),
    )
    all_levels = level
    while not level.isEmpty():
        children = materialize(_opened(level))
        all_levels = all_levels.unionByName(children)
        level = children.filter(col("text").isNotNull())

    value_type = (
        when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(every(col("kind").isin("bigint", "decimal")), "decimal")
        .when(every(col("kind").isin("bigint", "decimal", "double")), "double")
        .otherwise("string")
    )
    by_path = all_levels.dropna(subset="kind").groupBy("model_name", "place")
    return by_path.agg(value_type.alias("value_type"), F.sum("filled").alias("filled"))


def _opened(containers: DataFrame) -> DataFrame:
    """Explode objects and arrays by one level and count their child values.

    Only children that are themselves objects or arrays keep their JSON text.
    """
    raw_fields = from_json("text", "MAP<STRING, STRING>")
    variants = map_values(from_json("text", "MAP<STRING, VARIANT>"))
    fields = arrays_zip(map_keys(raw_fields), map_values(raw_fields), variants)
    elements = arrays_zip(
        array().cast("ARRAY<STRING>"),
        from_json("text", "ARRAY<STRING>"),
        from_json("text", "ARRAY<VARIANT>"),
    )
    children = inline(when(col("kind") == "struct", fields).otherwise(elements))
    return (
        containers.select(
            "model_name", "place", "filled", children.alias("name", "text", "value")
        )
        .withColumn("variant_type", schema_of_variant("value"))
        .withColumn("kind", _infer_value_type(col("variant_type")))
        .groupBy(
            "model_name",
            array_append("place", col("name")).alias("place"),
            "kind",
            when(col("kind").isin("struct", "array"), col("text")).alias("text"),
        )
        .agg(F.sum("filled").alias("filled"))
    )


def _infer_value_type(variant_type: Column) -> Column:
    """Infer a value's type from its variant type and, for numbers, the literal in ``text``."""
    is_number = variant_type.rlike("^(DECIMAL|DOUBLE)")
    return (
        when(variant_type == "BIGINT", "bigint")
        .when(is_number & col("text").rlike(r"^-?\d{1,38}$"), "decimal")
        .when(is_number, "double")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type != "VOID", "string")
    )


def _disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to make names valid columns: non-empty and unique ignoring case."""
    unique_names: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
