"""Job output tables, stored as Parquet directories and published atomically by a commit file.

Nothing is overwritten in place. Every write goes to a new directory ``<table>/<commit>-<token>``,
and ``_commits/<commit>.json`` then lists the directories that make up each table. An interrupted
run therefore leaves the previous results readable, and tables written in one commit are always
consistent with each other. Only one job at a time may write to an output directory.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from trug.operators.versions import (
    build_key_range_predicate,
    get_latest_records,
    upsert_rows,
    filter_by_incoming_keys,
)
from trug.sources.files import Location, OwnedPath
from trug.sources.scratch import get_checkpoint_dir

log = logging.getLogger(__name__)

# Compact a table's newest directories once it has more than this many.
MAX_FOLDERS = 16

# Maximum rows per Parquet page. Lookups in a sorted table read whole pages.
PAGE_ROWS = 2000


@dataclass(frozen=True)
class Table:
    """A table's schema and directories, oldest first. With ``keys``, later rows are upserts."""

    schema: dict
    folders: list[str]
    keys: list[str] = field(default_factory=list)

    def rows(self, outputs: Outputs, keys_of: DataFrame | None = None) -> DataFrame:
        entries = self.entries(outputs, keys_of)
        active_rows = entries.filter(~col("_removed")) if self.keys else entries
        return active_rows.to(StructType.fromJson(self.schema))

    def entries(self, outputs: Outputs, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the stored rows. Keyed tables return the latest per key, including tombstones."""
        schema = StructType.fromJson(self.schema)
        base_dir, *delta_dirs = [f"{outputs.path}/{folder}" for folder in self.folders]
        if not self.keys:
            return outputs.spark.read.schema(schema).parquet(base_dir, *delta_dirs)
        schema = schema.add("_commit", "long").add("_removed", "boolean")
        lookup_keys = (
            []
            if keys_of is None
            else [key for key in self.keys if key in keys_of.columns]
        )
        in_key_range = (
            None
            if keys_of is None
            else build_key_range_predicate(keys_of, self.keys[0])
        )

        def load(*paths: str) -> DataFrame:
            rows = outputs.spark.read.schema(schema).parquet(*paths)
            return (
                filter_by_incoming_keys(rows.filter(in_key_range), keys_of, lookup_keys)
                if lookup_keys
                else rows
            )

        if not delta_dirs:
            return load(base_dir)
        changes = (
            get_latest_records(load(*delta_dirs), self.keys, ["_commit"])
            if len(delta_dirs) > 1
            else load(*delta_dirs)
        )
        return upsert_rows(load(base_dir), changes, self.keys)


class Outputs:
    """The tables in a job's output directory, as of its latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        latest_file = Location(spark, f"{self.path}/_commits/*.json").last_match()
        self.commit_count = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.batch_id: int | None = None
        self.tables: dict[str, Table] = {}
        # Maps each path written by this instance to the last commit that references it.
        self._last_needed: dict[OwnedPath, int] = {}
        if self.commit_count:
            manifest = json.loads(
                Location(spark, f"{self.path}/_commits/{latest_file}").read_text()
            )
            self.batch_id = manifest["batch_id"]
            self.tables = {
                name: Table(**table) for name, table in manifest["tables"].items()
            }

    @classmethod
    def of_job(cls, spark: SparkSession, job_name: str, out_dir: str | None) -> Outputs:
        """Open the outputs in ``out_dir``, or at a new path in the shared checkpoint directory."""
        path = (
            out_dir
            or f"{get_checkpoint_dir(spark)}/trug-output/{job_name}-{uuid4().hex}"
        )
        log.info("%s writes to %s", job_name, path)
        return cls(spark, path)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not change the DataFrame.

        ``keys_of`` filters a keyed table to the keys, or leading key columns, of the given rows.
        Data that cannot contain those keys is skipped.
        """
        if name not in self.tables:
            raise KeyError(f"{self.path} has no table {name!r}")
        return self.tables[name].rows(self, keys_of)

    def folder(self, name: str) -> str:
        """Return the current directory of a full-refresh table, readable as plain Parquet."""
        table = self.tables[name]
        if table.keys or len(table.folders) > 1:
            raise ValueError(f"the table {name!r} is built up from changes; use read()")
        return f"{self.path}/{table.folders[0]}"

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Atomically publish all writes in the block, or none if the block fails.

        Streaming jobs pass their ``batch_id`` so they can detect replayed micro-batches.
        """
        commit = Commit(self)
        yield commit
        batch_id = self.batch_id if batch_id is None else batch_id
        tables = {name: asdict(table) for name, table in commit.tables.items()}
        manifest_json = json.dumps({"batch_id": batch_id, "tables": tables})
        commit_file = OwnedPath(
            self.spark, self.path, f"_commits/{commit.number:08d}.json"
        )
        commit_file.create(manifest_json.encode())
        self.commit_count, self.batch_id, self.tables = (
            commit.number,
            batch_id,
            commit.tables,
        )
        active_dirs = {
            folder for table in self.tables.values() for folder in table.folders
        }
        referenced = [path for path in self._last_needed if path.name in active_dirs]
        self._last_needed |= dict.fromkeys(
            [commit_file, *referenced, *commit.written], commit.number
        )

    def discard_superseded(self, keep_commits: int) -> None:
        """Delete paths written by this instance that the last ``keep_commits`` commits do not use.

        Files from earlier runs are never deleted.
        """
        if keep_commits < 1:
            raise ValueError("at least 1 commit must be kept")
        for path, last_commit in list(self._last_needed.items()):
            if last_commit <= self.commit_count - keep_commits:
                path.remove()
                del self._last_needed[path]

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one table in its own commit and read it back."""
        with self.commit() as commit:
            return commit.replace(name, rows, partition_by)


class Commit:
    """Staged writes that have not been published yet."""

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.number = outputs.commit_count + 1
        self.tables = dict(outputs.tables)
        self.written: list[OwnedPath] = []

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, keys_of: DataFrame | None = None) -> DataFrame:
        """Read a table, including the changes staged in this commit."""
        return self.tables[name].rows(self.outputs, keys_of)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table with ``rows`` and return it. Sort order is preserved across files."""
        self.tables[name] = Table(
            _normalize_schema(rows), [self._write(name, rows, partition_by)]
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Append rows to the table, keeping each file sorted by ``order``."""
        self._extend(
            name,
            Table(_normalize_schema(rows), [self._write(name, rows, order=order)]),
            order,
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        remove_if: Column | None = None,
    ) -> None:
        """Upsert rows by their unique, non-null keys, writing only the incoming rows.

        Rows matching ``remove_if`` become tombstones that delete their keys from the table.
        """
        metadata_columns = {
            "_commit": lit(self.number).cast("long"),
            "_removed": lit(False) if remove_if is None else remove_if.eqNullSafe(True),
        }
        delta_dir = self._write(name, rows.withColumns(metadata_columns), order=keys)
        self._extend(
            name, Table(_normalize_schema(rows), [delta_dir], list(keys)), keys
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> str:
        relative_path = f"{name}/{self.number:08d}-{uuid4().hex[:8]}"
        target_dir = OwnedPath(self.outputs.spark, self.outputs.path, relative_path)
        writer = (rows.sortWithinPartitions(*order) if order else rows).write
        writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.partitionBy(*partition_by).parquet(target_dir.path)
        self.written.append(target_dir)
        return target_dir.name

    def _extend(self, name: str, incoming: Table, order: Sequence[str]) -> None:
        current = self.tables.get(name, replace(incoming, folders=[]))
        if (current.schema, current.keys) != (incoming.schema, incoming.keys):
            raise ValueError(
                f"the rows do not have the columns and keys of the table {name!r}"
            )
        table = replace(current, folders=current.folders + incoming.folders)
        needs_compaction = len(table.folders) > MAX_FOLDERS
        self.tables[name] = (
            self._merged(name, table, order) if needs_compaction else table
        )

    def _merged(self, name: str, table: Table, order: Sequence[str]) -> Table:
        """Compact the newer half of the directories, plus small preceding ones, into one.

        An older directory is included only if it is no larger than all newer ones combined.
        This keeps write amplification low for long-running streams.
        """
        spark = self.outputs.spark
        path = self.outputs.path
        sizes = [Location(spark, f"{path}/{folder}").size() for folder in table.folders]
        start = len(sizes) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        rows = replace(table, folders=table.folders[start:]).entries(self.outputs)
        compacted_dir = self._write(name, rows.hint("rebalance"), order=order)
        return replace(table, folders=[*table.folders[:start], compacted_dir])


def _normalize_schema(rows: DataFrame) -> dict:
    """Return the schema with all fields nullable and no metadata, as both vary between plans."""
    fields = [StructField(column.name, column.dataType) for column in rows.schema]
    return StructType(fields).toNullable().jsonValue()
