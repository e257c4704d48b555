"""Tests for WARC round trips and recovery of intact records from corrupt archives."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trug.llm.warc import read_archives, write_archives
from trug.llm.warc_records import (
    CorruptRange,
    Record,
    encode_head,
    encode_record,
    recover_records,
)
from trug.sources.tables import create_local_dataframe

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}

# These blocks and all corruption applied to them below are synthetic.
BLOCKS = [
    b"first",
    b"",
    b"WARC/1.1\r\nnot: a record\r\n\r\n\x1f\x8b\x08",
    b"x" * 20_000,
    b"last",
]


def read_entries(content):
    return list(recover_records(pa.BufferReader(content)))


def encoded_records(compress):
    records = [encode_record(FIELDS, block) for block in BLOCKS]
    return (
        [gzip.compress(record, mtime=0) for record in records] if compress else records
    )


@settings(max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=9),
)
def test_corruption_is_isolated_to_one_record(
    compress, index, offset_ratio, num_removed, inserted
):
    records = encoded_records(compress)
    offset = int(offset_ratio * len(records[index]))
    records[index] = (
        records[index][:offset] + inserted + records[index][offset + num_removed :]
    )
    entries = read_entries(b"".join(records))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    assert blocks in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [entry.offset for entry in entries] + [sum(map(len, records))] == [
        0,
        *end_offsets,
    ]


@pytest.mark.parametrize(
    ("compress", "damage", "reason"),
    [
        (False, lambda data: data.replace(b"first", b"fir5t"), "block digest mismatch"),
        (
            False,
            lambda data: data.replace(b"h: 5", b"h: 9"),
            "block does not end where its",
        ),
        (False, lambda data: data.replace(b"h: 5", b"h: -5"), "invalid content length"),
        (
            False,
            lambda data: data.replace(b"WARC-Date", b"Date"),
            "missing mandatory field",
        ),
        (False, lambda data: data[:40], "unterminated header"),
        (False, lambda data: b"\0" * 8189, "no version line"),
        (True, lambda data: data[:-8] + b"\0" * 8, "corrupt gzip member"),
    ],
)
def test_corrupt_range_reports_offset_length_and_reason(compress, damage, reason):
    first, *rest = encoded_records(compress)
    corrupt, *records = read_entries(b"".join([damage(first), *rest]))
    assert (corrupt.offset, corrupt.length) == (
        0,
        len(damage(first)),
    ) and corrupt.reason.startswith(reason)
    assert [record.block for record in records] == BLOCKS[1:]


def test_reads_format_variants_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    fields = {
        "note": "a\r\n b",
        "warc-block-digest": f"sha1:{digest}",
        "content-length": 4,
    }
    record = encode_head("WARC/1.0", FIELDS | fields) + b"body\r\n\r\n"
    entries = read_entries(gzip.compress(record * 2))
    assert [(entry.headers["note"], entry.block) for entry in entries] == [
        ("a b", b"body")
    ] * 2
    assert isinstance(read_entries(record.replace(b"body", b"b0dy"))[0], CorruptRange)


@pytest.mark.parametrize(
    ("compress", "broadcast_bytes"), [(True, 1 << 20), (False, -1)]
)
def test_pages_round_trip_with_revisits(
    spark, tmp_path, monkeypatch, compress, broadcast_bytes
):
    monkeypatch.setattr("trug.llm.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("trug.operators.skew.MIN_HOT_ROWS", 2)
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = "\r\n\r\nWARC/1.1\r\n" * 400_000
    cases = [
        (5, "http://a/", large_html, "revisit", "3"),
        (3, "http://b/\r\nWARC-Type: forged", large_html, "response", None),
        (3, "http://b/WARC/1.1", large_html, "response", None),
        (None, "http://c/", large_html, "revisit", "3"),
        (6, None, small_html, "response", None),
        (7, "", small_html, "response", None),
        (8, "http://d/ü", None, "response", None),
        (9, "http://e/", huge_html, "response", None),
    ]
    schema = "page_id LONG, url STRING, html STRING, digest STRING, original STRING"
    pages_df = create_local_dataframe(spark, cases, schema).coalesce(2)
    warc_dir = str(tmp_path / "100% new")
    assert (
        sum(
            row.records
            for row in write_archives(pages_df, warc_dir, compress).collect()
        )
        == 8
    )

    actual = Counter(
        (
            row.headers.get("page-id"),
            row.payload,
            row.record_type,
            row.headers.get(refers_to_key),
        )
        for row in read_archives(spark, warc_dir).entries.collect()
        for refers_to_key in ["refers-to-page-id"]
    )
    assert actual == Counter(
        (
            page_id and str(page_id),
            (html or "").encode() * (record_type == "response"),
            record_type,
            original_id,
        )
        for page_id, _, html, record_type, original_id in cases
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, warc_dir)


def test_read_archives_recovers_later_records_and_reports_corrupt_ranges(
    spark, tmp_path
):
    first, second, *rest = encoded_records(compress=True)
    (tmp_path / "cut.warc.gz").write_bytes(b"".join([first, second[:30], *rest]))
    (tmp_path / "empty.warc").write_bytes(b"")
    archives = read_archives(spark, str(tmp_path))
    assert [row.payload for row in archives.records.collect()] == BLOCKS[:1] + BLOCKS[
        2:
    ]
    [corrupt] = archives.gaps.collect()
    assert (corrupt.file.rpartition("/")[2], corrupt.offset, corrupt.length) == (
        "cut.warc.gz",
        len(first),
        30,
    )
