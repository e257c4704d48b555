"""Purchase profiles: each customer's purchased products, encoded as a sparse binary vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    explode_outer,
    lit,
    size,
    struct,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from trug.functions.sets import sorted_set
from trug.functions.text import label
from trug.operators.baskets import build_baskets, filter_larger_than
from trug.operators.lines import keep_charged_after, keep_purchased
from trug.operators.ranking import with_row_index
from trug.sources.scratch import materialize
from trug.sources.tables import create_local_dataframe

GROUP = "group"
VARIETY = "variety"

# A vocabulary of up to this many products is broadcast; a larger one is joined.
MAX_SHARED_VOCABULARY = 20_000


def product(grain: str) -> Column:
    """Return a line's product key: its group, or its group and variety. Null if any part is null."""
    if grain == GROUP:
        return col("product_group")
    if grain == VARIETY:
        return label("product_group", "variety")
    raise ValueError(f"grain must be {GROUP!r} or {VARIETY!r}, got {grain!r}")


def filter_customer_purchases(lines: DataFrame, grain: str = GROUP) -> DataFrame:
    """Filter lines joined to boxes to purchases with a non-null customer and ``product``."""
    purchases = keep_purchased(lines).withColumn("product", product(grain))
    return purchases.filter(col("customer").isNotNull() & col("product").isNotNull())


def build_product_sets(
    lines: DataFrame, cutoff: object, grain: str = GROUP
) -> DataFrame:
    """Collect each customer's distinct products purchased after the cutoff into ``items``."""
    return build_baskets(
        filter_customer_purchases(keep_charged_after(lines, cutoff), grain),
        ["customer"],
        "product",
    )


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from products to feature vector indices, assigned in code point order."""

    table: DataFrame
    width: int
    shared: list[str] | None

    @classmethod
    def of(
        cls, products: DataFrame, max_shared: int = MAX_SHARED_VOCABULARY
    ) -> Vocabulary:
        """Assign a vector index, ``slot``, to each distinct ``product``."""
        distinct_products = products.select("product").distinct()
        names = sorted(row.product for row in distinct_products.take(max_shared + 1))
        if len(names) <= max_shared:
            slots = [(name, slot) for slot, name in enumerate(names)]
            table = create_local_dataframe(
                products.sparkSession, slots, "product STRING, slot INT"
            )
            return cls(table, len(names), names)
        table = with_row_index(distinct_products, ["product"], "slot")
        return cls(
            table.withColumn("slot", col("slot").cast("int")), table.count(), None
        )

    def encode(self, product_sets: DataFrame) -> DataFrame:
        """Encode ``items`` as ``features`` and sorted ``slots``, ignoring unknown products."""
        if self.shared:
            encoder = CountVectorizerModel.from_vocabulary(
                self.shared, "items", "features"
            )
            encoded = (
                encoder.setBinary(True)
                .transform(product_sets)
                .withMetadata("features", {})
            )
        else:
            encoded = self._encode_by_join(product_sets)
        return encoded.withColumn("slots", unwrap_udt("features")["indices"])

    def _encode_by_join(self, product_sets: DataFrame) -> DataFrame:
        """Join the vocabulary, write sparse vectors as structs and read them back as ``VectorUDT``."""
        slots = sorted_set("slot")
        vector_struct = struct(
            lit(0).cast("tinyint").alias("type"),
            lit(self.width).alias("size"),
            slots.alias("indices"),
            array_repeat(lit(1.0), size(slots)).alias("values"),
        )
        encoded = (
            product_sets.withColumn("product", explode_outer("items"))
            .join(self.table, "product", "left")
            .groupBy(*product_sets.columns)
            .agg(vector_struct.alias("features"))
        )
        schema = StructType(
            [*product_sets.schema, StructField("features", VectorUDT())]
        )
        return materialize(encoded, schema=schema)


@dataclass(frozen=True)
class Profiles:
    """Rows of ``customer``, ``items``, ``product_count``, ``features`` and ``slots``."""

    rows: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def of(cls, product_sets: DataFrame, size_threshold: int) -> Profiles:
        """Build profiles for customers with more than ``size_threshold`` products.

        The vocabulary covers all product sets, including those of customers who are filtered out.
        """
        product_sets = materialize(product_sets)
        vocabulary = Vocabulary.of(
            product_sets.select(explode("items").alias("product"))
        )
        eligible = filter_larger_than(product_sets, size_threshold).withColumn(
            "product_count", size("items")
        )
        return cls(vocabulary.encode(eligible), vocabulary)
