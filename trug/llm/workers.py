"""Run vectorized text functions on the executors in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trug.llm.arrays import lengths_to_offsets, run_starts
from trug.operators.relational import unique_column_name
from trug.sources.files import Location
from trug.sources.scratch import create_scratch_dir

# Approximate text size per call, so arrays stay in CPU cache. A single longer text is not split.
SLICE_BYTES = 1 << 20
ROWS_PER_CHUNK = 256

# Arrow batch size, unless the session sets one. Both the JVM and Python buffer each batch.
BATCH_BYTES = 8 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Coerce a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` derives from ``text``, replacing any with the same names.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    _prepare_session(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        for texts in batches:
            output_batches = [
                _to_record_batch(func(texts[span]), arrow_schema)
                for span in _slice_by_bytes(texts)
            ]
            yield pa.Table.from_batches(
                output_batches, arrow_schema
            ).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it twice.
    text_udf = arrow_udf(compute_partition, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    computed = docs.withColumn(result_col, text_udf(sanitize_text()))
    return computed.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def filter_by_text(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns that ``annotate`` derives from ``text``, returning the rows unchanged."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    return annotate(wrapped).where(condition).select("row.*")


def map_text_partitions(
    docs: DataFrame,
    func: PartitionFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, with batches sliced by the byte size of ``text``."""

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[span]
            for batch in batches
            for span in _slice_by_bytes(batch["text"], slice_bytes)
        )

    return map_batches(docs.withColumn("text", sanitize_text()), compute_slices, schema)


def map_batches(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Output columns it omits are null."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(compute_partition, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            yield from batch.slice(start, ROWS_PER_CHUNK).to_pylist()


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            name = module.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, module.read_bytes())
    scratch_dir = create_scratch_dir(spark)
    zip_location = Location(
        spark, f"{scratch_dir.path}/{package_dir.name}-{scratch_dir.name}.zip"
    )
    zip_location.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.path)
    _contexts_with_package.add(spark.sparkContext)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, so reused workers do not retain each pool's peak allocation."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def _slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = run_starts(byte_offsets // slice_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))

    def build_array(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        if values is None:
            return pa.nulls(num_rows, field.type)
        if isinstance(values, np.ndarray):
            values = pa.array(values)
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    return pa.RecordBatch.from_arrays(
        [build_array(field) for field in schema], schema=schema
    )
