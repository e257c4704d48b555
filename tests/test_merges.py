"""Merges produce the same tables when loads are replayed, split into batches or interrupted."""

import random

import pytest

from tests.shops import at, write_shop
from tests.sql import assert_matches, connect, rows, load_sql_statements
from trug.operators.versions import upsert_rows, filter_by_incoming_keys
from trug.plans import merges, mining
from trug.settings import BROAD_RULES
from trug.sources.files import Location
from trug.sources.outputs import Outputs

MERGES = [
    (merges.upsert_boxes, "box_update", "boxes"),
    (merges.merge_page_lines, "result_page", "lines"),
    (merges.refresh_catalogue, "result_page", "catalogue"),
]


def stored(spark, folder, table):
    return rows(Outputs(spark, str(folder)).read(table))


@pytest.mark.parametrize(("job", "source", "table"), MERGES)
def test_out_of_order_incremental_loads_match_full_load(
    spark, odd_shop, odd_tables, tmp_path, job, source, table
):
    job(spark, odd_shop, str(tmp_path / "at_once"))
    for batch_id, offset in enumerate([1, 0, 1]):
        batch_dir = write_shop(
            tmp_path / f"load{batch_id}",
            {**odd_tables, source: odd_tables[source][offset::2]},
        )
        job(spark, batch_dir, str(tmp_path / "in_loads"))
    assert stored(spark, tmp_path / "in_loads", table) == stored(
        spark, tmp_path / "at_once", table
    )


@pytest.mark.parametrize(
    ("job", "unchanged"),
    [(merges.merge_page_lines, "stored"), (merges.refresh_catalogue, "kept")],
)
def test_repeated_merge_reports_no_changes(spark, odd_shop, out_dir, job, unchanged):
    first, second = (rows(job(spark, odd_shop, out_dir)) for _ in range(2))
    assert len({row[-1] for row in first}) == 3
    assert second == [(*row[:-1], unchanged) for row in first]


def test_sync_baskets_is_idempotent(spark, odd_shop, out_dir):
    first, second = (
        rows(merges.sync_baskets(spark, odd_shop, out_dir)) for _ in range(2)
    )
    assert {row[-1] for row in first} == {"added", "removed", "changed", "unchanged"}
    assert second == [
        (key, after, after, "unchanged") for key, _, after, _ in first if after
    ]


def test_merge_above_broadcast_threshold_does_not_shuffle_unchanged_rows(
    spark, out_dir, configure, shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    outputs = Outputs(spark, out_dir)
    changes = spark.range(0, 20_000, 50).selectExpr("id", "1 AS v")
    for batch_df in spark.range(20_000).selectExpr("id", "0 AS v"), changes:
        with outputs.commit() as commit:
            commit.upsert("table", batch_df, ["id"])
    full_df = outputs.read("table")
    changed_df = outputs.read("table", keys_of=changes)
    assert shuffled(full_df.collect) < 5000 and shuffled(changed_df.collect) < 5000
    assert sorted(full_df.collect()) == [
        (key, int(key % 50 == 0)) for key in range(20_000)
    ]
    assert rows(changed_df) == rows(changes)


@pytest.mark.parametrize(
    ("blocks", "key_type"), [(1, "long"), (100, "long"), (100, "int")]
)
def test_prefiltered_joins_are_exact_with_null_keys_duplicate_keys_and_saturated_filter(
    spark, configure, monkeypatch, blocks, key_type
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr("trug.operators.sieve.MAX_BLOCKS", blocks)
    base = spark.range(3000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    changes = spark.range(0, 1200, 8).selectExpr(
        "id", f"cast(nullif(id, 0) AS {key_type}) AS key"
    )
    unmatched, matched = (
        base.join(changes, "key", how) for how in ("left_anti", "left_semi")
    )
    assert rows(filter_by_incoming_keys(base, changes, ["key"])) == rows(matched)
    assert rows(upsert_rows(base, changes, ["key"])) == rows(
        unmatched.unionByName(changes)
    )


def test_sync_baskets_matches_sql_above_broadcast_threshold(spark, odd_shop, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    expected = connect(odd_shop).sql(load_sql_statements()["sync_baskets"])
    assert_matches(merges.sync_baskets(spark, odd_shop), expected)


@pytest.mark.parametrize(
    ("job", "times"), [(merges.merge_page_lines, 0.5), (merges.sync_baskets, 2)]
)
def test_shuffle_bytes_are_bounded_for_long_strings(
    spark, tmp_path, shuffled, job, times
):
    # Synthetic product groups, long and random so shuffle compression cannot hide their size.
    groups = [random.Random(seed).randbytes(250).hex() for seed in range(499)]
    lines = [(item, item // 5, "v", groups[item % 499], at()) for item in range(20_000)]
    tables = {
        "cart_box_item": lines + lines[::100],
        "cart_box": [
            (box, box, 1, 20240101, None, 1.0, 1.0, at()) for box in range(4000)
        ],
        "variety": [("v", "rose", "red")],
    }
    shop = write_shop(tmp_path / "shop", tables)
    results = []
    shuffle_bytes = shuffled(lambda: results.append(job(spark, shop)), "Bytes")
    assert shuffle_bytes < times * len(lines) * len(groups[0])
    assert (
        assert_matches(
            results[0], connect(shop).sql(load_sql_statements()[job.__name__])
        )
        >= 4000
    )


def test_sync_baskets_matches_sql_above_dictionary_size_limit(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr("trug.operators.codes.MAX_CODES", 3)
    expected = connect(odd_shop).sql(load_sql_statements()["sync_baskets"])
    assert_matches(merges.sync_baskets(spark, odd_shop), expected)


def test_interrupted_merge_leaves_table_readable(
    spark, odd_shop, odd_tables, out_dir, monkeypatch
):
    original_create = Location.create

    def fail_on_second_commit(location, text):
        if location.path.endswith("2.json"):
            raise InterruptedError
        original_create(location, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create", fail_on_second_commit)
        merges.upsert_boxes(spark, odd_shop, out_dir)
    assert set(stored(spark, out_dir, "boxes")) == {
        (*box, None) for box in odd_tables["cart_box"]
    }
    resumed = merges.upsert_boxes(spark, odd_shop, out_dir)
    assert rows(resumed) == rows(merges.upsert_boxes(spark, odd_shop))


def test_itemset_refresh_matches_full_run_and_is_idempotent(
    spark, odd_shop, tmp_path, out_dir
):
    mining.frequent_itemsets(
        spark, odd_shop, str(tmp_path / "at_once"), thresholds=BROAD_RULES
    )
    mining.refresh_itemsets(spark, odd_shop, out_dir)
    baskets = stored(spark, out_dir, "baskets")
    rerun_df = mining.refresh_itemsets(spark, odd_shop, out_dir)
    has_changed = "freq_before != freq_after OR frequent_before != frequent_after"
    assert rerun_df.filter(has_changed).isEmpty()
    assert stored(spark, out_dir, "baskets") == baskets
    assert stored(spark, out_dir, "itemsets") == stored(
        spark, tmp_path / "at_once", "itemsets"
    )
