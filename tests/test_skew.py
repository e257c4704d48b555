"""Tests that hot keys are spread across partitions without AQE and without changing results."""

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.sql import rows
from trug.operators.neighbours import find_nearest_customers
from trug.operators.skew import salted_join, salted_join_with_sketch
from trug.sources.tables import create_local_dataframe


@pytest.fixture(autouse=True)
def plain_shuffles(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def max_partition_rows(df) -> int:
    return max(row[1] for row in df.groupBy(spark_partition_id()).count().collect())


def test_salted_join_distributes_known_hot_key_and_null_keys(spark):
    join_key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END")
    fact_df = spark.range(3000).withColumn("key", join_key)
    dim_df = create_local_dataframe(
        spark, [(-1, 1000), (1, 1)], "key LONG, weight LONG"
    )
    joined_df = salted_join(fact_df, dim_df, "key", "weight", col("id"))
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key", "left"))
    assert max_partition_rows(joined_df) < 1000


def test_sketch_detects_hot_key_among_rare_keys(spark):
    join_key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END")
    fact_df = spark.range(3000).withColumns({"key": join_key, "salt": lit("kept")})
    dim_df = spark.range(2500).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join_with_sketch(fact_df, dim_df, "key", col("id"))
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key"))
    assert max_partition_rows(joined_df) < 1000
    assert (
        rows(salted_join_with_sketch(fact_df.limit(0), dim_df, "key", col("id"))) == []
    )


def test_nearest_customers_distributes_skewed_profile_across_partitions(spark):
    profiles_df = spark.range(3000).selectExpr(
        "id AS customer", "array(0, int(if(id % 3 = 0, 1, id % 200 + 2))) AS slots"
    )
    assert max_partition_rows(find_nearest_customers(profiles_df, 1)) < 1000
