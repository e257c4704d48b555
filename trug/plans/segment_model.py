"""A segmentation model that can be saved and applied later without MLlib."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from trug.operators.centres import (
    MAX_CENTRE_ENTRIES,
    compute_group_means,
    with_nearest_centre,
)
from trug.operators.clustering import Points, fit_kmeans
from trug.operators.profiles import Vocabulary
from trug.operators.relational import collect_at_most
from trug.sources.outputs import Commit, Outputs
from trug.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class SegmentModel:
    """One cluster centre per segment, and the vocabulary mapping products to feature indices."""

    vocabulary: Vocabulary
    centres: np.ndarray

    @classmethod
    def fit(
        cls, product_sets: DataFrame, segment_count: int, seed: int
    ) -> SegmentModel:
        """Fit k-means on materialized ``(customer, items)`` rows."""
        vocabulary = Vocabulary.of(
            product_sets.select(explode("items").alias("product"))
        )
        profiles = vocabulary.encode(product_sets)
        model = fit_kmeans(Points.of(profiles), segment_count, seed)
        if model.centres is not None:
            return cls(vocabulary, model.centres)
        means = compute_group_means(model.assign(profiles), "segment", vocabulary.width)
        return cls(vocabulary, np.array(list(means.values())))

    @classmethod
    def read(cls, outputs: Outputs) -> SegmentModel:
        vocabulary = Vocabulary.of(outputs.read("vocabulary"))
        max_centres = MAX_CENTRE_ENTRIES // max(1, vocabulary.width)
        rows = sorted(
            collect_at_most(outputs.read("centres"), max_centres, "stored centres")
        )
        return cls(vocabulary, np.array([row.centre for row in rows]))

    def widened(self, product_sets: DataFrame) -> SegmentModel:
        """Return a model whose vocabulary also covers the products in materialized ``items``.

        The centres are reindexed to the new vocabulary, with zeros for the added products.
        """
        products = product_sets.select(explode("items").alias("product"))
        vocabulary = Vocabulary.of(
            products.union(self.vocabulary.table.select("product"))
        )
        slot_mapping = self.vocabulary.table.join(vocabulary.table, "product").drop(
            "product"
        )
        centres = np.zeros((len(self.centres), vocabulary.width))
        for old_slot, new_slot in collect_at_most(
            slot_mapping, self.vocabulary.width, "known products"
        ):
            centres[:, new_slot] = self.centres[:, old_slot]
        return SegmentModel(vocabulary, centres)

    def write(self, commit: Commit) -> None:
        spark = self.vocabulary.table.sparkSession
        rows = enumerate(self.centres.tolist())
        commit.replace(
            "centres",
            create_local_dataframe(spark, rows, "segment INT, centre ARRAY<DOUBLE>"),
        )
        commit.replace("vocabulary", self.vocabulary.table)

    def assign(self, product_sets: DataFrame) -> DataFrame:
        """Add the ``segment`` whose centre is nearest to ``items``; null if there are no centres."""
        if not len(self.centres):
            return product_sets.withColumn("segment", lit(None).cast("int"))
        assignments = with_nearest_centre(
            self.vocabulary.encode(product_sets), self.centres
        )
        return assignments.select(*product_sets.columns, "segment")
