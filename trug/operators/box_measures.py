"""Per-buyer fill measures for a single box product: raw values and their z-scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
)

from trug.functions.measures import zscore
from trug.functions.vectors import dense_vector
from trug.sources.scratch import materialize

# Maps each measure to its z-score column, in feature vector order.
Z_SCORE_COLUMNS = {
    "current_percentage": "acurrent_percentage",
    "box_count": "acount",
    "total_items": "atotal_items",
}


def is_purchased_box(variety: object) -> Column:
    """Return a predicate matching boxes of this variety that a known customer purchased."""
    is_purchased = col("purchase").isNotNull() & col("customer").isNotNull()
    return col("variety").eqNullSafe(variety) & is_purchased


def aggregate_buyer_measures(boxes: DataFrame, variety: object) -> DataFrame:
    """Compute mean fill, box count and mean size per buyer of the variety, ignoring nulls."""
    return (
        boxes.filter(is_purchased_box(variety))
        .groupBy("customer")
        .agg(
            avg("current_percentage").alias("current_percentage"),
            count("*").alias("box_count"),
            avg("total_items").alias("total_items"),
        )
    )


def moments(measures: DataFrame) -> DataFrame:
    """Return one row per measure with its count, mean and sample stddev, even for empty input."""
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("customers"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("deviation"),
        )
        for name in Z_SCORE_COLUMNS
    ]
    return measures.agg(array(*summaries).alias("moments")).select(inline("moments"))


def standardize_measures(measures: DataFrame, stats: DataFrame) -> DataFrame:
    """Add z-scores and their ``features`` vector, using the three rows returned by ``moments``."""
    stats_by_measure = {
        row.measure: (row.mean_value, row.deviation)
        for row in stats.take(len(Z_SCORE_COLUMNS))
    }
    z_scores = {
        score_col: zscore(name, *stats_by_measure[name])
        for name, score_col in Z_SCORE_COLUMNS.items()
    }
    return measures.withColumns(z_scores).withColumn(
        "features", dense_vector(list(z_scores))
    )


def build_buyer_profiles(boxes: DataFrame, variety: object) -> DataFrame:
    """Compute each buyer's measures and standardize them across all buyers of the variety."""
    measures = materialize(aggregate_buyer_measures(boxes, variety))
    return standardize_measures(measures, moments(measures))
