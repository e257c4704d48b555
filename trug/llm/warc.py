"""Write pages to WARC archives and read archives back, tolerating partial corruption.

Each task streams its own files through PyArrow's file systems, so a directory can be on a shared
mount, HDFS, S3 or GCS, and an archive can be far larger than executor memory.
"""

import gzip
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, when

from trug.llm.joins import broadcast_or_salted_join
from trug.llm.warc_records import (
    CorruptRange,
    Record,
    encode_head,
    encode_record,
    recover_records,
)
from trug.llm.workers import (
    ROWS_PER_CHUNK,
    SLICE_BYTES,
    Columns,
    map_batches,
    iter_rows,
    sanitize_text,
)
from trug.sources.files import Location
from trug.sources.scratch import materialize

log = logging.getLogger(__name__)

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

# The WARC standard's profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMPRESSION_LEVEL = 3

# Characters that could end a header line or make it look like another record's version line.
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]|(?<=WARC)/(?=1\.[01]\Z)")

_ENTRY_COLUMNS = {
    "file": "STRING",
    "offset": "LONG",
    "length": "LONG",
    "reason": "STRING",
    "record_type": "STRING",
    "url": "STRING",
    "headers": "MAP<STRING, STRING>",
    "http_headers": "MAP<STRING, STRING>",
    "payload": "BINARY",
}


@dataclass(frozen=True)
class ArchiveReadResult:
    """Records and corrupt ranges. If using both, persist ``entries`` first to read only once."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records, with their location, type, URL, lowercased headers and payload."""
        return self.entries.filter(col("reason").isNull()).drop("reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantined byte ranges: ``file``, ``offset``, ``length`` and ``reason``."""
        corrupt_ranges = self.entries.filter(col("reason").isNotNull())
        return corrupt_ranges.select("file", "offset", "length", "reason")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` to a new directory. Return one row per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response record and the rest become revisit records. Rows tied for that ID are all
    responses, and null IDs sort last. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and other columns are ignored. IDs go in ``Page-ID`` and ``Refers-To-Page-ID``.

    Each task commits a single file by renaming it, so a retry overwrites its own earlier output.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already")
    output_dir = target.make_folder()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.warc{'.gz' if compress else ''}"
        file_system, path = _resolve_file_system(output_dir)
        temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as archive:
            for count, page in enumerate(chain([first_row], rows), 1):
                record = _encode_page(page, date)
                if compress:
                    record = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
                archive.write(record)
        file_system.move(temp_path, f"{path}/{name}")
        yield {"file": [f"{output_dir}/{name}"], "records": [count]}

    pages_with_originals = _with_originals(pages, min_revisit_bytes)
    return materialize(
        map_batches(pages_with_originals, write_partition, "file STRING, records LONG")
    )


def read_archives(spark: SparkSession, path: str) -> ArchiveReadResult:
    """Read all valid records from the plain or gzipped archives in a directory or glob pattern.

    Corruption never fails the read: each corrupt byte range is logged and reported in ``gaps``.
    An empty directory or file produces no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_rows, buffered_bytes = [], 0
        for file_uri in (row["path"] for row in iter_rows(batches)):
            file_system, file_path = _resolve_file_system(file_uri)
            with file_system.open_input_file(file_path) as archive:
                for entry in recover_records(archive):
                    buffered_rows.append(_entry_to_row(file_uri, entry))
                    buffered_bytes += (
                        len(entry.block) if isinstance(entry, Record) else 0
                    )
                    if (
                        buffered_bytes >= SLICE_BYTES
                        or len(buffered_rows) >= ROWS_PER_CHUNK
                    ):
                        yield _entries_to_columns(buffered_rows)
                        buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield _entries_to_columns(buffered_rows)

    # Spark lists the files and partitions them by size without loading their content.
    file_paths = spark.read.format("binaryFile").load(path).select("path")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENTRY_COLUMNS.items()
    )
    return ArchiveReadResult(map_batches(file_paths, read_partition, schema))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload ``digest`` and, for duplicate payloads, the ``original`` page."""
    pages = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    is_revisit_eligible = col("page_id").isNotNull() & (
        length("payload") >= min_revisit_bytes
    )
    original = F.min(when(is_revisit_eligible, struct("page_id", "url"))).alias(
        "original"
    )
    originals = (
        pages.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return broadcast_or_salted_join(
        pages, materialize(originals), "digest", "copies", col("page_id")
    )


def _encode_page(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = encode_head("HTTP/1.1 200 OK", http_fields)
    if not is_revisit:
        return encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["digest"], date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers | revisit_headers, http_head)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic ID, so a revisit can reference its response without reading it."""
    capture_key = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str:
    return (
        _UNSAFE_IN_URL.sub(lambda match: quote(match[0], safe=""), page["url"])
        or "about:blank"
    )


def _entry_to_row(file_uri: str, entry: Record | CorruptRange) -> dict:
    location = {"file": file_uri, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, CorruptRange):
        log.warning(
            "%s: %d bytes from %d: %s",
            file_uri,
            entry.length,
            entry.offset,
            entry.reason,
        )
        return location | {"reason": entry.reason}
    http_headers, payload = entry.content()
    return location | {
        "record_type": entry.headers["warc-type"],
        "url": entry.headers.get("warc-target-uri"),
        "headers": entry.headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _entries_to_columns(entries: list[dict]) -> Columns:
    return {name: [entry.get(name) for entry in entries] for name in _ENTRY_COLUMNS}


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop path to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
