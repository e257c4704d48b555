"""Tests that streams match batch results across micro-batch boundaries, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tests.shops import START, add_file, at, tables_from_boxes, write_shop
from tests.sql import assert_matches, connect, rows, load_sql_statements
from tests.vectors import (
    assert_clustered,
    to_pandas_by_customer,
    profile_matrix,
    squared_distances,
)
from trug.registry import all_jobs
from trug.settings import Thresholds
from trug.sources.files import Location
from trug.sources.messages import decode_kafka_records
from trug.sources.outputs import Outputs
from trug.sources.tables import create_local_dataframe
from trug.streaming import customers, purchases, records, words
from trug.streaming.runner import StreamOptions

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1, keep_commits=1)

SOURCES = {
    "stream_word_counts": "topic_message",
    "stream_word_totals": "topic_message",
    "stream_trending_words": "topic_message",
    "stream_baskets": "cart_box_item",
    "stream_pair_rules": "cart_box_item",
    "stream_profiles": "cart_box_item",
    "stream_page_lines": "result_page",
    "stream_special_box_stats": "box_update",
    "stream_request_answers": "suggestion_request",
}


def fail_at_batch(patch, batch_id: int, after_commit: bool) -> None:
    """Inject a failure immediately before or after the given micro-batch is committed."""
    original_create = Location.create

    def create_with_failure(location, content):
        is_target = f'"batch_id": {batch_id},' in content.decode()
        if after_commit or not is_target:
            original_create(location, content)
        if is_target:
            raise InterruptedError

    patch.setattr(Location, "create", create_with_failure)


@pytest.mark.parametrize("name", SOURCES)
def test_exactly_once_output_across_failures_and_replays(
    spark, odd_tables, tmp_path, out_dir, monkeypatch, name
):
    job, source = all_jobs()[name], SOURCES[name]
    shop = write_shop(
        tmp_path / "shop", {**odd_tables, source: odd_tables[source][0::3]}
    )
    job(spark, shop, out_dir)
    for start in (1, 2):
        add_file(shop, source, odd_tables[source][start::3])
    for after_commit in (False, True):
        expect_failure = pytest.raises(StreamingQueryException, match="Interrupted")
        with monkeypatch.context() as patch, expect_failure:
            fail_at_batch(patch, 1, after_commit)
            job(spark, shop, out_dir, pace=ONE_FILE_PER_BATCH)
        assert Outputs(spark, out_dir).batch_id == int(after_commit)

    result = job(spark, shop, out_dir, pace=ONE_FILE_PER_BATCH)
    assert Outputs(spark, out_dir).batch_id == 2
    assert_matches(result, connect(shop).sql(load_sql_statements()[name]))


def test_follow_mode_writes_output_while_running(spark, tmp_path, out_dir):
    def make_message(message_id: int, text: str, offset_seconds: float) -> tuple:
        return message_id, None, text, None, at(seconds=offset_seconds)

    def wait_for_counts(batch_id: int) -> set[tuple]:
        deadline = time.monotonic() + 120
        while Outputs(spark, out_dir).batch_id != batch_id:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)
        return set(rows(Outputs(spark, out_dir).read("word_counts")))

    initial_messages = [make_message(1, "a b a", 0), make_message(2, "b  c", 1.999)]
    shop = write_shop(tmp_path / "shop", {"topic_message": initial_messages})
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            words.stream_word_counts,
            spark,
            shop,
            out_dir,
            pace=StreamOptions(follow=True),
        )
        try:
            initial_counts = wait_for_counts(0)
            add_file(
                shop,
                "topic_message",
                [make_message(3, "a A", 2), make_message(4, "", 3)],
            )
            new_counts = wait_for_counts(1) - initial_counts
        finally:
            for query in spark.streams.active:
                query.stop()
    assert initial_counts == {
        (START, "a", 2),
        (START, "b", 2),
        (START, "c", 1),
        (START, "", 1),
    }
    assert new_counts == {(at(seconds=2), word, 1) for word in ("a", "A", "")}


def test_output_tables_exist_before_first_batch(spark, tmp_path, out_dir):
    (tmp_path / "topic_message.parquet").mkdir()
    assert words.stream_word_totals(spark, str(tmp_path), out_dir).collect() == []
    add_file(tmp_path, "topic_message", [(1, None, "a a", None, START)])
    assert rows(words.stream_word_totals(spark, str(tmp_path), out_dir)) == [
        ("a", 2, 1, START)
    ]


def test_pair_rules_are_added_and_removed_as_support_changes(spark, tmp_path, out_dir):
    def make_lines(box_ids: range, groups: str) -> list[tuple]:
        return [
            (box_id * 1000 + ord(group), box_id, "v", group, START)
            for box_id in box_ids
            for group in groups
        ]

    def refresh_rules() -> set[tuple]:
        rules_df = purchases.stream_pair_rules(
            spark, shop, out_dir, thresholds=Thresholds(1, 0.5, 1)
        )
        return set(rows(rules_df.select("antecedent", "consequent", "freq")))

    initial_lines = (
        make_lines(range(9), "ab")
        + make_lines(range(9, 30), "x")
        + make_lines(range(9, 10), "y")
    )
    shop = write_shop(
        tmp_path / "shop",
        {
            "variety": [("v", None, "red")],
            "cart_box": [
                (n, n, None, None, None, None, None, START) for n in range(30)
            ],
            "cart_box_item": initial_lines,
        },
    )
    assert refresh_rules() == {("a red", "b red", 9), ("b red", "a red", 9)}
    add_file(shop, "cart_box_item", make_lines(range(9, 30), "y"))
    assert refresh_rules() == {("x red", "y red", 21), ("y red", "x red", 21)}

    # Baskets that gain already-tracked labels are counted once, without a full recount.
    tracked_before = Outputs(spark, out_dir).tables["tracked_labels"]
    add_file(shop, "cart_box_item", make_lines(range(9, 30), "a"))
    assert refresh_rules() == {
        (f"{a} red", f"{b} red", 21) for a, b in ("xy", "yx", "xa", "ya")
    }
    assert Outputs(spark, out_dir).tables["tracked_labels"] == tracked_before


def test_reassigned_and_cancelled_boxes_are_retracted_from_stats(
    spark, tmp_path, out_dir
):
    def make_box(purchase, customer, size) -> tuple:
        return purchase, customer, None, "box-assorted", size, None

    boxes = [
        (1, *make_box(1, 10, 0.1), START),
        (2, *make_box(2, 10, 1e30), START),
        (3, *make_box(3, 20, 5.0), START),
    ]
    shop = write_shop(tmp_path / "shop", {"cart_box": boxes})
    add_file(shop, "box_update", [(1, 2, *make_box(2, 30, 7.0), START, START)])
    add_file(shop, "box_update", [(2, 3, *make_box(None, 20, 5.0), at(days=2), START)])
    add_file(shop, "box_update", [(3, 3, *make_box(3, 20, 6.0), at(days=1), START)])
    result = records.stream_special_box_stats(
        spark, shop, out_dir, pace=ONE_FILE_PER_BATCH
    )
    assert rows(result) == [(10, 1, None, 0.1), (30, 1, None, 7.0)]


@pytest.mark.parametrize("source", ["sample_shop", "odd_shop"])
def test_segment_refresh_updates_assignments_without_refitting(
    spark, request, tmp_path, out_dir, monkeypatch, source
):
    conn = connect(request.getfixturevalue(source))
    lines = conn.sql("FROM cart_box_item ORDER BY stored_at, item_id").fetchall()
    # Exclude one common product group so that later batches must extend the vocabulary.
    initial_lines = [
        line for line in lines[: len(lines) // 2] if line[3] != "spray rose"
    ]
    tables = {
        "cart_box": conn.sql("FROM cart_box").fetchall(),
        "cart_box_item": initial_lines,
    }
    shop = write_shop(tmp_path / "shop", tables)
    before = to_pandas_by_customer(
        customers.stream_segment_refresh(spark, shop, out_dir)
    )

    monkeypatch.delattr(customers.SegmentModel, "fit")
    for start in (0, 1):
        add_file(shop, "cart_box_item", lines[start::2])
    after = to_pandas_by_customer(
        customers.stream_segment_refresh(spark, shop, out_dir, pace=ONE_FILE_PER_BATCH)
    )

    profiles = profile_matrix(shop)
    model = Outputs(spark, out_dir)
    vocabulary = [
        row.product for row in model.read("vocabulary").orderBy("slot").collect()
    ]
    centroids = pd.DataFrame.from_dict(
        dict(rows(model.read("centres"))), "index", columns=vocabulary
    )
    assert_clustered(profiles, after.segment, 0.9)
    assert (
        after.segment.to_dict()
        == squared_distances(profiles, centroids).idxmin(axis=1).to_dict()
    )
    reassigned = before.segment != after.segment[before.index]
    assert reassigned.any() and (after.moves[before.index][reassigned] > 0).all()


def test_window_spanning_micro_batches_has_no_duplicate_rows(spark, tmp_path, out_dir):
    for n, text in enumerate(["a b", "a", "a"]):
        add_file(tmp_path, "topic_message", [(n, None, text, None, at(seconds=n))])
    words.stream_word_counts(spark, str(tmp_path), out_dir, pace=ONE_FILE_PER_BATCH)
    counts = sorted(rows(Outputs(spark, out_dir).read("word_counts")))
    assert counts == [(START, "a", 2), (START, "b", 1), (at(seconds=2), "a", 1)]


@pytest.mark.parametrize(
    "name", ["stream_special_box_stats", "stream_segment_refresh", "stream_baskets"]
)
def test_small_batch_avoids_full_history_scan(
    spark, tmp_path, out_dir, monkeypatch, rows_read, name
):
    monkeypatch.setattr("trug.sources.outputs.PAGE_ROWS", 100)
    history_size, job = 20_000, all_jobs()[name]
    base_profiles = ["abcd", "efgh", "ijkl"]
    tables = tables_from_boxes(
        [(n, n, 20240101, base_profiles[n % 3]) for n in range(1, history_size + 1)]
    )
    shop = str(tmp_path / "shop")
    for table in ("variety", "cart_box_item", "box_update"):
        add_file(shop, table, tables.get(table, []))
    boxes = [(*box[:4], "box-assorted", 1.0, 1.0, START) for box in tables["cart_box"]]
    for start in range(0, history_size, 500):
        add_file(shop, "cart_box", boxes[start : start + 500])
    before_df = job(spark, shop, out_dir)

    boundary_boxes = (boxes[0], boxes[-1])
    add_file(
        shop,
        "cart_box_item",
        [(-box[0], box[0], "a", "new", START) for box in boundary_boxes],
    )
    add_file(
        shop,
        "box_update",
        [(box[0], *box[:5], 9.0, 9.0, START, START) for box in boundary_boxes],
    )
    assert rows_read(lambda: job(spark, shop, out_dir)) < history_size / 4
    assert job(spark, shop, out_dir).exceptAll(before_df).count() == 2


def test_decodes_kafka_records_into_messages(spark):
    record = (
        None,
        "crème a".encode(),
        datetime(2025, 1, 15, 9, 0, 1, 7, tzinfo=timezone.utc),
    )
    messages_df = decode_kafka_records(
        create_local_dataframe(
            spark, [record], "key BINARY, value BINARY, timestamp TIMESTAMP"
        )
    )
    timestamp = datetime(2025, 1, 15, 9, 0, 1, 7)
    assert rows(messages_df) == [(None, "crème a", timestamp, timestamp)]
