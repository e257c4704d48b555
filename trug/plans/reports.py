"""Flatten job results into scalar columns. Output tables keep their arrays and vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.functions.text import join_labels
from trug.functions.vectors import indicator_text
from trug.operators.rules import MEASURES


def basket_report(baskets: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    labels = join_labels("items").alias("item_labels")
    size = F.size("items").alias("item_size")
    return baskets.select(*key_cols, labels, size)


def itemset_report(itemsets: DataFrame, measure_col: str) -> DataFrame:
    labels = join_labels("items").alias("itemset")
    size = F.size("items").alias("item_size")
    return itemsets.select(labels, size, measure_col)


def rule_report(
    rules: DataFrame,
    group_cols: Sequence[str] = (),
    measure_cols: Sequence[str] = MEASURES,
) -> DataFrame:
    return rules.select(
        *group_cols,
        join_labels("antecedent").alias("antecedent"),
        "consequent",
        *measure_cols
    )


def prediction_report(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("prediction", join_labels("prediction"))


def profile_report(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "customer", "product_count", indicator_text("features").alias("products")
    )
