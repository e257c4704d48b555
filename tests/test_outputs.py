"""Tests for output tables: atomic commits, upserts, partitioning and sort order."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.shops import tables_from_boxes, write_shop
from tests.sql import rows
from trug.plans import mining, orders, profiling, requests, scoring
from trug.sources import outputs
from trug.sources.outputs import Outputs
from trug.sources.scratch import get_checkpoint_dir
from trug.sources.tables import create_local_dataframe


def entries(spark, pairs):
    return create_local_dataframe(spark, pairs, "key INT, value INT")


def output_folder(spark, out_dir: str, table: str) -> Path:
    return Path(Outputs(spark, out_dir).folder(table))


def read_rows_in_file_order(spark, out_dir: str, table: str) -> list[dict]:
    files = sorted(output_folder(spark, out_dir, table).glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_failed_commit_leaves_tables_unchanged(spark, out_dir):
    writer = Outputs(spark, out_dir)
    writer.publish("first", entries(spark, [(1, 1)]))
    with pytest.raises(InterruptedError), writer.commit() as commit:
        commit.replace("first", entries(spark, [(1, 2)]))
        commit.append("second", entries(spark, [(2, 2)]))
        raise InterruptedError
    for reader in (writer, Outputs(spark, out_dir)):
        assert rows(reader.read("first")) == [(1, 1)]
        with pytest.raises(KeyError, match="second"):
            reader.read("second")


def test_publish_preserves_reader_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    old_df = Outputs(spark, str(tmp_path)).publish("table", entries(spark, [(1, 1)]))
    new_df = Outputs(spark, str(tmp_path)).publish("table", entries(spark, [(2, 2)]))
    assert (rows(old_df), rows(new_df)) == ([(1, 1)], [(2, 2)])
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_table_is_readable_without_superseded_commits_and_data(spark, tmp_path):
    for value in range(3):
        Outputs(spark, tmp_path / "all").publish("table", entries(spark, [(1, value)]))
    ignore_superseded = shutil.ignore_patterns("*00000001*", "*00000002*")
    shutil.copytree(tmp_path / "all", tmp_path / "latest", ignore=ignore_superseded)
    assert rows(Outputs(spark, tmp_path / "latest").read("table")) == [(1, 2)]


def test_stale_writer_fails_on_commit_conflict(spark, out_dir):
    writer = Outputs(spark, out_dir)
    stale_writer = Outputs(spark, out_dir)
    writer.publish("table", entries(spark, [(1, 1)]))
    with pytest.raises(FileExistsError):
        stale_writer.publish("table", entries(spark, [(2, 2)]))
    assert rows(Outputs(spark, out_dir).read("table")) == [(1, 1)]


def test_writes_with_mismatched_schema_or_keys_are_rejected(spark, out_dir):
    with Outputs(spark, out_dir).commit() as commit:
        commit.upsert("table", entries(spark, [(1, 1)]), ["key"])
        with pytest.raises(ValueError, match="columns and keys"):
            commit.append("table", entries(spark, [(1, 2)]))
        with pytest.raises(ValueError, match="columns and keys"):
            commit.upsert("table", entries(spark, [(1, 2)]).drop("value"), ["key"])


def test_compaction_preserves_upserts_and_appends(spark, out_dir, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_FOLDERS", 3)
    rng, current, history = random.Random(1), {}, []
    # The first batch is large so that compaction skips it and must retain later tombstones.
    batches = [{key: rng.randrange(10**9) for key in range(5000)}]
    batches += [
        {rng.randrange(12): rng.choice([None, n]) for _ in range(4)} for n in range(10)
    ]
    for batch in batches:
        changes = entries(spark, batch.items())
        with Outputs(spark, out_dir).commit() as commit:
            commit.upsert("current", changes, ["key"], remove_if=col("value").isNull())
            commit.append("history", changes)
        current |= batch
        history += batch.items()

    reader = Outputs(spark, out_dir)
    assert reader.commit_count == len(batches)
    assert sorted(rows(reader.read("current"))) == [
        p for p in current.items() if p[1] is not None
    ]
    assert sorted(rows(reader.read("history")), key=repr) == sorted(history, key=repr)
    matched_df = reader.read(
        "current", keys_of=entries(spark, [(key, 0) for key in range(12)])
    )
    assert rows(matched_df) == rows(reader.read("current").filter("key < 12"))
    assert all(len(table.folders) <= 3 for table in reader.tables.values())
    assert reader.tables["current"].folders[0].startswith("current/00000001-")


def test_rerun_overwrites_lines_partitioned_by_year(spark, odd_shop, out_dir):
    first_run = rows(orders.purchased_lines(spark, odd_shop, out_dir))
    orders.purchased_lines(spark, odd_shop, out_dir)
    assert rows(Outputs(spark, out_dir).read("lines")) == first_run
    assert spark.read.parquet(Outputs(spark, out_dir).folder("lines")).count() == len(
        first_run
    )
    years = {
        path.name.split("=")[1]
        for path in output_folder(spark, out_dir, "lines").glob("*=*")
    }
    assert years == {"0", "23", "2022", "2023", "2024", "__HIVE_DEFAULT_PARTITION__"}


def test_edge_case_list_names_get_separate_partitions(spark, odd_shop, out_dir):
    mining.list_rules(spark, odd_shop, out_dir)
    assert len(list(output_folder(spark, out_dir, "rules").glob("list=*"))) == 4


def test_long_list_names_with_common_prefix_get_separate_partitions(
    spark, tmp_path, out_dir
):
    lists = {"customer_list": [("n" * 300 + suffix, 1) for suffix in "ab"]}
    shop = write_shop(
        tmp_path / "shop", tables_from_boxes([(1, 1, None, "abcde")]) | lists
    )
    scratch_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"), "trug-scratch")
    paths_before = set(scratch_dir.glob("*"))
    mining.list_rules(spark, shop, out_dir)
    assert len(list(output_folder(spark, out_dir, "rules").glob("list=*"))) == 2
    assert set(scratch_dir.glob("*")) == paths_before


def test_retention_cleans_up_only_files_from_current_run(spark, out_dir, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_FOLDERS", 6)
    previous_run_df = Outputs(spark, out_dir).publish("last", entries(spark, [(0, 0)]))
    writer = Outputs(spark, out_dir)
    writer.publish("last", entries(spark, [(1, 1)]))
    for batch_id in range(50):
        with writer.commit(batch_id) as commit:
            commit.upsert(
                "current", entries(spark, [(batch_id % 5, batch_id)]), ["key"]
            )
        writer.discard_superseded(keep_commits=2)
        assert len(list(Path(out_dir).glob("current/*"))) <= 8
    assert len(list(Path(out_dir).glob("_commits/*.json"))) == 3
    assert rows(Outputs(spark, out_dir).read("current")) == [
        (key, 45 + key) for key in range(5)
    ]
    assert rows(previous_run_df) == [(0, 0)]


@pytest.mark.parametrize(
    ("job", "table", "column", "descending"),
    [
        (mining.frequent_itemsets, "itemsets", "freq", True),
        (mining.association_rules, "rules", "confidence", False),
        (profiling.list_members, "members", "members", True),
    ],
)
def test_output_tables_are_sorted(
    spark, small_shop, out_dir, job, table, column, descending
):
    job(spark, small_shop, out_dir)
    values = [row[column] for row in read_rows_in_file_order(spark, out_dir, table)]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (scoring.basket_suggestions, "suggestions"),
        (scoring.apply_rules, "predictions"),
        (requests.subset_predictions, "predictions"),
    ],
)
def test_output_is_sorted_by_size_then_prediction_desc(
    spark, small_shop, out_dir, job, table
):
    job(spark, small_shop, out_dir)
    actual = read_rows_in_file_order(spark, out_dir, table)
    expected = sorted(actual, key=lambda row: row["prediction"], reverse=True)
    expected.sort(key=lambda row: (row.get("request_id", 0), row["item_size"]))
    assert actual and actual == expected
