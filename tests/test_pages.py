"""Tests for response page parsing. All bodies are synthetic; some are deliberately malformed."""

import json
import os
from datetime import datetime

import pytest

from tests.shops import START, write_shop
from tests.sql import assert_same_rows, connect, rows
from trug.plans import ingestion, merges
from trug.plans.ingestion_sql import PAGE_LINES
from trug.plans.steps.orders import scan_json_inferred
from trug.sources import pages
from trug.sources.discovery import RawRecords
from trug.sources.outputs import Outputs
from trug.sources.tables import ShopDataSource
from trug.streaming.records import stream_page_lines

STATUSES = {
    None: "empty",
    "": "empty",
    " ": "malformed",
    "null": "malformed",
    "42": "malformed",
    '[{"results": []}]': "malformed",
    '{"results": [{"_KEY": 1}]': "malformed",
    '{"results": []} and more': "malformed",
    '{"results": []}]': "malformed",
    '{"results": []},{"results": []}': "malformed",
    '{"results": []},{"_seal": 0}]': "malformed",
    "{'results': []}": "malformed",
    '{"results": [],}': "malformed",
    '{"results": [], "x": NaN}': "malformed",
    "{}": "failed",
    '{"results": "[]"}': "failed",
    '{"results": {"0": {}}}': "failed",
    '{"Results": []}': "failed",
    '\n {"results": []}\r\n': "ok",
    '{"success": false, "res\\u0075lts": [], "_seal": "x"}': "ok",
    '{"results": [], "fetched_results": []}': "ok",
}


def shop_with_bodies(folder, bodies, model="cart_box_item") -> str:
    page_rows = [(page_id, model, START, body) for page_id, body in enumerate(bodies)]
    return write_shop(folder, {"result_page": page_rows})


@pytest.mark.parametrize("model", ["cart_box_item", "cart_box", "something new"])
def test_valid_page_requires_single_object_with_results_array(
    spark, tmp_path, out_dir, model
):
    shop = shop_with_bodies(tmp_path / "shop", STATUSES, model)
    audit = ingestion.page_audit(spark, shop, out_dir).orderBy("page_id").collect()
    assert dict(zip(STATUSES, (row.status for row in audit))) == STATUSES
    quarantine = Outputs(spark, out_dir).read("quarantine").select("body", "status")
    assert dict(rows(quarantine)) == {
        body: s for body, s in STATUSES.items() if s != "ok"
    }


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (ingestion.flatten_result_pages, "cart_box_item"),
        (ingestion.baskets_from_pages, "cart_box_item"),
        (ingestion.profiles_from_pages, "cart_box_item"),
        (ingestion.special_box_profiles_from_pages, "cart_box"),
        (merges.merge_page_lines, "cart_box_item"),
        (stream_page_lines, "cart_box_item"),
    ],
)
def test_invalid_pages_are_quarantined_with_raw_bodies(
    spark, odd_shop, out_dir, job, model
):
    job(spark, odd_shop, out_dir)
    expected = connect(odd_shop).sql(f"""
        WITH {PAGE_LINES} SELECT page_id, model_name, fetched_at, status, body FROM checked
        WHERE status <> 'ok' AND model_name = '{model}'""")
    assert_same_rows(
        Outputs(spark, out_dir).read("quarantine").collect(), expected.fetchall()
    )


def test_lookups_are_page_scoped_and_failures_are_reported(spark, tmp_path, out_dir):
    line = {"cart_box": 1, "variety": "v", "product_group": "rose"}
    boxes = {"1": {"purchase": 7}, "2": {}}
    lookups = {"cart_box": boxes, "variety": {"v": {"color": "red"}, "plain": {}}}
    changes = [
        {},
        {"cart_box": 2},
        {"variety": "V"},
        {"variety": "plain"},
        {"product_group": None},
    ]
    bodies = [
        json.dumps(
            {
                "results": [line | change for change in changes],
                "fetched_results": lookups,
            }
        ),
        json.dumps({"results": [line | {"product_group": "lily"}]}),
    ]
    shop = shop_with_bodies(tmp_path / "shop", bodies)
    baskets = ingestion.baskets_from_pages(spark, shop, out_dir, size_limit=0)
    assert rows(baskets) == [(7, "rose red", 1)]
    assert rows(Outputs(spark, out_dir).read("skipped_records").drop("item_id")) == [
        (0, 2, "unknown_variety"),
        (0, 3, "null_color"),
        (0, 4, "null_group"),
        (1, 0, "unknown_box"),
    ]


def test_reads_pages_from_directory(
    spark, odd_shop, odd_tables, empty_shop, tmp_path, out_dir
):
    folder = tmp_path / "pages"
    folder.mkdir()
    for page_id, model, _, body in odd_tables["result_page"]:
        if model == "cart_box_item":
            (folder / f"{page_id}.json").write_text(body or "?", encoding="utf-8")
            os.utime(folder / f"{page_id}.json", (86_400, 86_400))
    actual = ingestion.flatten_result_pages(
        spark, empty_shop, out_dir, pages_dir=str(folder)
    )
    assert rows(actual) == rows(ingestion.flatten_result_pages(spark, odd_shop))
    assert Outputs(spark, out_dir).read("quarantine").first().fetched_at == datetime(
        1970, 1, 2
    )


VARIED_RECORDS = """{"results": [
    {"n": 1, "x": 1, "big": 123456789012345678901, "text": "7", "on": true, "N": [1, {"a": 2}]},
    {"n": -2, "x": 1.0, "text": 8, "on": null, "meta.info": {"a": 1}, "never": null},
    {}
]}"""


def test_records_are_loaded_with_inferred_schema(spark, tmp_path, out_dir):
    shop = shop_with_bodies(tmp_path / "shop", [VARIED_RECORDS], "../odd model")
    assert rows(
        ingestion.infer_record_schema(spark, shop, out_dir).drop("model_name")
    ) == [
        ("N", "array", 1, 3),
        ("big", "decimal", 1, 3),
        ("meta.info", "struct", 1, 3),
        ("n", "bigint", 2, 3),
        ("on", "boolean", 1, 3),
        ("text", "string", 2, 3),
        ("x", "double", 2, 3),
    ]
    records = (
        Outputs(spark, out_dir).read("records_of_..%2Fodd%20model").drop("page_id")
    )
    assert records.columns == [
        "record_index",
        "N",
        "big",
        "meta.info",
        "n_",
        "on",
        "text",
        "x",
    ]
    assert rows(records) == [
        (0, ["1", '{"a":2}'], 123456789012345678901, None, 1, True, "7", 1.0),
        (1, None, None, (1,), -2, None, "8", 1.0),
        (2, None, None, None, None, None, None, None),
    ]


def test_numeric_types_are_inferred_from_json_literals(spark, tmp_path, out_dir):
    columns = {
        "a": ("bigint", [2**63 - 1, -(2**63)]),
        "b": ("decimal", [2**64 - 1, 1]),
        "c": ("decimal", [10**38 - 1, 1 - 10**38]),
        "d": ("double", [2**130, 1]),
        "e": ("double", [1e19, 2.0]),
    }
    records = [
        {name: values[n] for name, (_, values) in columns.items()} for n in (0, 1)
    ]
    shop = shop_with_bodies(tmp_path / "shop", [json.dumps({"results": records})], "m")
    fields = (
        ingestion.infer_record_schema(spark, shop, out_dir)
        .orderBy("field_name")
        .collect()
    )
    assert [row.field_type for row in fields] == [
        data_type for data_type, _ in columns.values()
    ]
    actual = (
        Outputs(spark, out_dir)
        .read("records_of_m")
        .orderBy("record_index")
        .select(*columns)
    )
    assert [row.asDict() for row in actual.collect()] == records


def test_wide_records_get_one_typed_column_per_field(spark, tmp_path, out_dir):
    record = {f"field{i}": i for i in range(2002)}
    shop = shop_with_bodies(tmp_path / "shop", [json.dumps({"results": [record]})], "m")
    assert ingestion.infer_record_schema(spark, shop, out_dir).count() == 2002
    actual = Outputs(spark, out_dir).read("records_of_m").first()
    assert actual.asDict() == {"page_id": 0, "record_index": 0, **record}


NESTED_RECORDS = r"""{"results": [
    {"tags": [1, null, 2.5], "a/b~": {"": [[true], []], "k": {"K": 1, "k": "\u00e9\n"}}, "no": {}},
    {"tags": [], "mixed": {"x": [1, null]}, "rows": [{"n": 18446744073709551616}, null, {"n": 1}]},
    {"mixed": "text", "no": {"never": null}, "none": [null], "page_id": 9}
]}"""


def test_nested_types_are_inferred_at_any_depth(spark, tmp_path, out_dir):
    shop = shop_with_bodies(tmp_path / "shop", [NESTED_RECORDS, "<html>"], "m")
    values = ingestion.load_nested_records(spark, shop, out_dir).drop(
        "model_name", "page_id"
    )
    assert rows(values) == [
        (0, "/a~1b~0//0/0", "boolean", None, None, True, None),
        (0, "/a~1b~0/k/K", "bigint", 1, None, None, None),
        (0, "/a~1b~0/k/k", "string", None, None, None, "é\n"),
        (0, "/tags/0", "double", None, 1.0, None, None),
        (0, "/tags/2", "double", None, 2.5, None, None),
        (1, "/mixed", "string", None, None, None, '{"x":[1,null]}'),
        (1, "/rows/0/n", "decimal", None, None, None, "18446744073709551616"),
        (1, "/rows/2/n", "decimal", None, None, None, "1"),
        (2, "/mixed", "string", None, None, None, "text"),
        (2, "/page_id", "bigint", 9, None, None, None),
    ]
    reader = Outputs(spark, out_dir)
    types = dict(reader.read("records_of_m").dtypes)
    assert (types["tags"], types["rows"]) == (
        "array<double>",
        "array<struct<n:decimal(38,0)>>",
    )
    assert rows(reader.read("quarantine").select("page_id", "status")) == [
        (1, "malformed")
    ]


def test_loading_model_scans_only_its_own_records(spark, small_shop, rows_read):
    records = RawRecords(
        pages.extract_raw_records(ShopDataSource(spark, small_shop).pages)
    )
    counts = dict(rows(records.models))
    typed_df = records.typed("cart_box", records.shape("cart_box"))
    assert rows_read(typed_df.collect) == counts["cart_box"] < sum(counts.values())


def test_inferred_box_records_match_parsed_json(spark, sample_shop):
    raw_records = connect(sample_shop).sql(
        f"""
        WITH {PAGE_LINES}
        SELECT page_id, record_index, record FROM page_records WHERE model_name = 'cart_box'"""
    )
    expected = {
        (page, index): json.loads(text) for page, index, text in raw_records.fetchall()
    }
    actual = scan_json_inferred(spark, sample_shop).collect()
    assert len(actual) == len(expected)
    for row in actual:
        record = expected[row.page_id, row.record_index]
        for name in row.__fields__[2:]:
            if isinstance(record.get(name), dict | list):
                assert len(json.loads(row[name])) == len(record[name])
            else:
                assert row[name] == record.get(name)


def test_multiline_json_files_are_loaded_with_inferred_schema(
    spark, empty_shop, tmp_path
):
    (tmp_path / "boxes.json").write_text(
        json.dumps([{"a": 1, "b": [2]}, {"a": 2.5}], indent=2)
    )
    records = scan_json_inferred(spark, empty_shop, records_dir=str(tmp_path))
    assert set(rows(records)) == {(1.0, "[2]"), (2.5, None)}
