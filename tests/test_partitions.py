"""Jobs that compute distinct counts over all order lines limit the number of rows per task."""

import pytest

from tests.sql import rows
from trug.operators.partitions import scans_sized_for, deduplicate_rows
from trug.plans.substitutes import nearest_selling_replacement, replacement_families
from trug.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def one_family_shop(spark, tmp_path_factory) -> str:
    shop_dir = tmp_path_factory.mktemp("one_family")
    ids_df = spark.range(20_000)
    tables = {
        "cart_box_item": ids_df.selectExpr(
            "id AS item_id", "id AS cart_box", "'a' AS variety"
        ),
        "cart_box": ids_df.selectExpr(
            "id AS box_id", "id DIV 2 AS purchase", "20241231 AS charge_date"
        ),
        "variety": create_local_dataframe(spark, [("a",), ("b",)], "variety_id STRING"),
        "replacement": create_local_dataframe(
            spark, [("a", "b")], "variety STRING, replace_with STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{shop_dir}/{name}.parquet")
    return str(shop_dir)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (replacement_families, [("a", "a", 2, 10_000), ("b", "a", 2, 10_000)]),
        (nearest_selling_replacement, [("b", "a", 1, 20_000)]),
    ],
)
def test_rows_per_task_are_bounded_with_too_few_shuffle_partitions(
    spark, one_family_shop, configure, monkeypatch, task_metrics, job, expected
):
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    monkeypatch.setattr("trug.operators.partitions.ROWS_PER_TASK", 2000)
    actual = []
    tasks = task_metrics(lambda: actual.extend(rows(job(spark, one_family_shop))))
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2500
    )
    assert actual == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_scan_partitions_are_sized_by_row_count_only_within_context(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trug.operators.partitions.ROWS_PER_TASK", 100)
    path = str(tmp_path / "table")
    cores = spark.sparkContext.defaultParallelism
    spark.range(400 * cores, numPartitions=4 * cores).write.parquet(path)
    with scans_sized_for(spark.read.parquet(path)):
        assert spark.read.parquet(path).rdd.getNumPartitions() == 4 * cores
    assert spark.read.parquet(path).rdd.getNumPartitions() == cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize("blocks", [1, 100])
def test_deduplicate_keeps_distinct_rows_with_duplicate_or_null_keys(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr("trug.operators.sieve.MAX_BLOCKS", blocks)
    distinct = [(key, "a") for key in [*range(1000), None]] + [
        (1, "b"),
        (2, None),
        (None, None),
    ]
    duplicates = [*distinct[::5], (None, "a"), (None, None), (2, None)]
    df = create_local_dataframe(
        spark, distinct + duplicates, "key BIGINT, value STRING"
    )
    assert rows(deduplicate_rows(df, ["key"])) == rows(df.distinct())
