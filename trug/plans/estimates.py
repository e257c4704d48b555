"""Cheap approximations with documented error, for exploring data before running the exact jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
)

from trug.functions.measures import charge_year, share_at_least
from trug.functions.text import words
from trug.operators import lines
from trug.operators.itemsets import frequent_itemsets
from trug.operators.relational import join_group_stats
from trug.plans.inputs import get_labelled_lines, build_large_baskets
from trug.plans.reports import itemset_report
from trug.registry import job
from trug.settings import BROAD_RULES, Thresholds
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource

# 2^15 registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15

# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# The first word-count pass uses 2^15 hash buckets.
BUCKET_BITS = 15


@job
def approx_label_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's distinct customers and purchases, per year and overall (``all``).

    The overall counts merge the yearly HyperLogLog sketches, so lines are read only once.
    """
    metric_cols = {"buyers": "customer", "purchases": "purchase"}
    year = coalesce(col("year").cast("string"), lit("none"))
    return (
        get_labelled_lines(ShopDataSource(spark, data_dir))
        .groupBy("label", charge_year().alias("year"))
        .agg(
            *[
                hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in metric_cols.items()
            ]
        )
        .withColumn("charge_period", explode(array(year, lit("all"))))
        .groupBy("label", "charge_period")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_cols
            ]
        )
    )


@job
def approx_box_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of item count and fill level per box product, to detect outliers."""
    quantiles = [pct / 100 for pct in percentiles]
    return (
        lines.keep_purchased(ShopDataSource(spark, data_dir).boxes)
        .unpivot("variety", ["total_items", "current_percentage"], "measure", "value")
        .dropna()
        .groupBy("variety", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimates"),
        )
        .withColumn("by_pct", map_from_arrays(lit(list(percentiles)), "estimates"))
        .select("*", explode("by_pct").alias("pct", "estimate"))
        .select("variety", "measure", "pct", "value_count", "estimate")
    )


@job
def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = BROAD_RULES
) -> DataFrame:
    """Preview the frequent itemsets and their support, without deriving or writing rules.

    Building baskets already requires a full scan of the lines, and counting them adds little
    cost. Baskets are therefore not sampled, and the support values are exact.
    """
    baskets = build_large_baskets(
        get_labelled_lines(ShopDataSource(spark, data_dir)), thresholds.size_limit
    )
    itemsets = frequent_itemsets(baskets, thresholds.min_support)
    return itemset_report(
        itemsets.withColumn("support", col("freq") / col("baskets")), "support"
    )


@job
def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the words that account for at least ``min_share`` of all words in the topic.

    The first pass counts words in a fixed number of hash buckets. A frequent word's bucket is
    also frequent, so the second pass counts only the words in those few buckets, and most of the
    long tail is never shuffled or held in memory. The returned counts are exact.
    """
    tokens = (
        ShopDataSource(spark, data_dir)
        .messages.select(explode(words("msg_value")).alias("word"))
        .withColumn("bucket", shiftrightunsigned(F.hash("word"), 32 - BUCKET_BITS))
    )
    word_count = count("*").alias("word_count")
    is_frequent = share_at_least("word_count", "total_words", min_share)
    bucket_counts = materialize(tokens.groupBy("bucket").agg(word_count))
    total = bucket_counts.agg(F.sum("word_count").alias("total_words"))
    frequent_buckets = (
        join_group_stats(bucket_counts, total)
        .filter(is_frequent)
        .select("bucket", "total_words")
    )
    counts = (
        tokens.join(frequent_buckets, "bucket")
        .groupBy("word", "total_words")
        .agg(word_count)
    )
    return counts.filter(is_frequent).select("word", "word_count", "total_words")
