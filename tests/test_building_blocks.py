"""Tests for column functions, table readers, scratch tables and utility operators."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, explode, lit, timestamp_micros

from tests.sql import rows
from trug.concurrency import run_concurrently
from trug.functions.measures import period_start, utc_time
from trug.functions.sets import subsets
from trug.operators import lines, seeds
from trug.operators.baskets import build_baskets
from trug.operators.profiles import VARIETY, Vocabulary
from trug.operators.ranking import with_row_index
from trug.operators.relational import collect_at_most, lookup
from trug.plans.inputs import build_customer_product_sets
from trug.sources.exports import FORMAT_OPTIONS, export
from trug.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from trug.sources.tables import ShopDataSource, create_local_dataframe
from trug.streaming.steps import stream_source


def test_subsets_are_ordered_by_descending_size_then_lexicographically(spark):
    sets_df = create_local_dataframe(
        spark, [(1, ["a", "b", "c"]), (2, [])], "id INT, items ARRAY<STRING>"
    )
    actual = {
        key: ["".join(subset) for subset in item_subsets]
        for key, item_subsets in rows(sets_df.select("id", subsets("items")))
    }
    assert actual == {1: ["abc", "ab", "ac", "bc", "a", "b", "c"], 2: []}


def test_subsets_raises_on_oversized_input_instead_of_truncating(spark):
    oversized_df = create_local_dataframe(
        spark, [(list(range(40)),)], "items ARRAY<INT>"
    )
    with pytest.raises(PySparkException, match="subsets of 40 items"):
        oversized_df.select(subsets("items")).collect()


def test_time_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    # The first timestamp falls in New York's daylight saving time gap.
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 3, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    df = create_local_dataframe(
        spark, [(ts,) for ts in timestamps], "moment TIMESTAMP_NTZ"
    )
    period_starts = [row[0] for row in df.select(period_start("moment", 2)).collect()]
    assert period_starts == [
        datetime(2025, 3, 9, 2, 30, 2),
        datetime(1969, 12, 31, 23, 59, 58),
    ]
    instant_df = spark.range(1).select(
        timestamp_micros(lit(1_741_487_403_000_005)).alias("instant")
    )
    assert instant_df.select(utc_time("instant")).first()[0] == timestamps[0]


def test_row_index_is_contiguous_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = with_row_index(spark.range(1000), [desc("id")], "position")
    assert dict(rows(result_df)) == {value: 999 - value for value in range(1000)}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("key_type", ["INT", "BIGINT"])
def test_lookup_matches_standard_join(spark, how, key_type):
    # Hashing skips nulls, so the last two join keys collide.
    join_keys = [(1, 1), (1, 2), (None, None), (1, None), (None, 1)]
    fact_df = create_local_dataframe(spark, [*join_keys, (2, 1)], "a INT, b INT")
    dim_df = create_local_dataframe(
        spark, [(*key, 7) for key in join_keys * 2], f"a {key_type}, b INT, c INT"
    )
    assert rows(lookup(fact_df, dim_df, ["a", "b"], how)) == rows(
        fact_df.join(dim_df, ["a", "b"], how)
    )


def test_collect_at_most_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "centres")) == 3
    with pytest.raises(ValueError, match="more than 2 centres"):
        collect_at_most(spark.range(3), 2, "centres")


def test_large_vocabulary_join_fallback_produces_same_vectors(spark, odd_shop):
    sets_df = materialize(
        build_customer_product_sets(ShopDataSource(spark, odd_shop), 0, VARIETY)
    )
    products_df = sets_df.select(explode("items").alias("product")).filter(
        "product NOT LIKE '%v2%'"
    )
    shared_vocab = Vocabulary.of(products_df)
    join_vocab = Vocabulary.of(products_df, max_shared=5)
    assert shared_vocab.shared and join_vocab.shared is None
    assert rows(join_vocab.table) == rows(shared_vocab.table)
    assert rows(join_vocab.encode(sets_df)) == rows(shared_vocab.encode(sets_df))


def test_operators_support_other_key_types(spark):
    order_lines_df = create_local_dataframe(
        spark,
        [("l1", "b1", 7, "rose"), ("l2", "b1", 8, "lily"), ("l3", "b2", 7, "rose")],
        "item_id STRING, cart_box STRING, variety BIGINT, product_group STRING",
    )
    boxes_df = create_local_dataframe(
        spark,
        [("b1", "p1", "ann", "2024-01-02"), ("b2", None, "ann", "2024-01-03")],
        "box_id STRING, purchase STRING, customer STRING, charge_date STRING",
    )
    catalogue_df = create_local_dataframe(
        spark,
        [(7, "rose", "red"), (8, "lily", "white")],
        "variety_id BIGINT, product_group STRING, color STRING",
    )
    purchased_df = lines.label_purchased_lines(
        order_lines_df, lines.keep_charged_after(boxes_df, "2024-01-01"), catalogue_df
    )
    assert rows(build_baskets(purchased_df)) == [("p1", ["lily white", "rose red"])]
    requests_df = create_local_dataframe(
        spark,
        [("r1", "ann", None), ("r2", None, "8,x")],
        "request_id STRING, customer STRING, varieties STRING",
    )
    seeds_df = seeds.build_request_seeds(
        requests_df, seeds.customer_seeds(purchased_df, 1), catalogue_df
    )
    assert rows(seeds_df) == [("r1", ["rose red"]), ("r2", ["lily white"])]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
@pytest.mark.parametrize("table", ["topic_message", "draft_basket", "cart_box"])
def test_tables_round_trip_in_every_format(
    spark, odd_shop, tmp_path, table, file_format
):
    source_df = ShopDataSource(spark, odd_shop).table(table)
    exported_df = export(
        source_df, str(tmp_path / f"{table}.{file_format}"), file_format
    )
    assert (
        rows(ShopDataSource(spark, str(tmp_path)).table(table))
        == rows(exported_df)
        == rows(source_df)
    )


def test_reads_tables_from_catalog(spark, odd_shop, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path / 'database'}'")
    try:
        spark.catalog.createTable(
            "shop.topic_message", f"{odd_shop}/topic_message.parquet"
        )
        expected = rows(ShopDataSource(spark, odd_shop).messages)
        assert rows(ShopDataSource(spark, "catalog:shop").messages) == expected
        assert rows(stream_source(spark, "catalog:shop")) == expected
    finally:
        spark.sql("DROP DATABASE shop CASCADE")


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(PySparkException, match="already exists"):
        export(spark.range(1), str(tmp_path))


def test_missing_and_unknown_table_errors_include_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no cart_box table"):
        ShopDataSource(spark, str(tmp_path)).table("cart_box")
    with pytest.raises(ValueError, match="unknown table 'boxes'"):
        ShopDataSource(spark, str(tmp_path)).table("boxes")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        (scoped_paths,) = run_concurrently(
            spark, lambda: get_input_paths(materialize(spark.range(3)))
        )
        assert scoped_paths and all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)
    assert unscoped_paths[0].is_relative_to(urlparse(get_checkpoint_dir(spark)).path)


def test_cluster_session_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {}
    cluster_session = SimpleNamespace(sparkContext=context, conf=conf)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_local_session_creates_and_reuses_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()
