"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a reused result truncates its lineage, protects it against executor loss and
gives the optimizer accurate size statistics. Spark then broadcasts the table if it is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise, so the library needs no
broadcast hints.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trug.sources.files import OwnedPath

_scoped_folders: ContextVar[list[OwnedPath] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trug-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> OwnedPath:
    """Create an empty directory shared by all executors and deleted on application exit."""
    scratch_dir = OwnedPath(
        spark, f"{get_checkpoint_dir(spark)}/trug-scratch", uuid4().hex
    )
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    return scratch_dir


def materialize(
    rows: DataFrame, schema: StructType | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so they are computed only once.

    The table is read with ``schema``, which defaults to the input schema. It is deleted when the
    enclosing ``scratch_scope`` ends, or otherwise on application exit.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.partitionBy(*partition_by).parquet(scratch_dir.path, mode="append")
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(scratch_dir)
    return spark.read.schema(schema or rows.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits.

    Used around each streaming micro-batch, and to decorate jobs that return only published data.
    """
    scoped_dirs: list[OwnedPath] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()
