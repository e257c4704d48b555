"""Incremental k-means over a stream of profiles, reading only potentially affected customers.

Centroids are computed from per-segment sums, which change only when a profile is updated or
reassigned. A customer cannot be reassigned until centroid drift reaches their ``margin``, the gap
between the distances to the two nearest centroids (Hamerly, 2010). ``rechecks`` indexes customers
by the cumulative drift at which that first becomes possible, so each iteration scans only the
drift range it adds.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, explode, lit

from trug.concurrency import run_concurrently
from trug.operators.centres import MAX_CENTRE_ENTRIES, with_margin
from trug.operators.relational import collect_at_most
from trug.operators.versions import with_previous
from trug.plans.segment_model import SegmentModel
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import create_local_dataframe
from trug.streaming.history import stored

_KEY = ["customer"]


@dataclass(frozen=True)
class SegmentRefresh:
    """Model state for one micro-batch, with its ``(customer, items)`` reassignment candidates."""

    outputs: Outputs
    model: SegmentModel
    drift: float
    customers: DataFrame
    settled_sums: DataFrame

    @classmethod
    def refitted(
        cls, outputs: Outputs, model: SegmentModel, profiles: DataFrame
    ) -> SegmentRefresh:
        """Initialize state from a model newly fitted on all stored profiles."""
        empty_members = profiles.limit(0).withColumn("segment", lit(0))
        return cls(
            outputs, model, 0.0, profiles, _compute_member_contributions(empty_members)
        )

    @classmethod
    def resumed(
        cls, outputs: Outputs, model: SegmentModel, updated_profiles: DataFrame
    ) -> SegmentRefresh:
        """Resume from the last commit, with the batch's updated profiles as candidates."""
        drift = outputs.read("drift").first().drift
        sums = outputs.read("segment_sums")
        return cls(
            outputs,
            model.widened(updated_profiles),
            drift,
            updated_profiles.limit(0),
            sums,
        )._with(updated_profiles)

    def stepped(self) -> SegmentRefresh:
        """Run one k-means iteration and add customers who may now need reassignment."""
        centroids = self._means()
        max_shift = np.linalg.norm(centroids - self.model.centres, axis=1).max()
        if not max_shift:
            return self
        drift = self.drift + 2 * float(max_shift)
        needs_recheck = col("recheck_at").between(self.drift, drift)
        rechecks = (
            self.outputs.read("rechecks")
            .filter(needs_recheck)
            .join(self.customers, _KEY, "left_anti")
        )
        candidates = materialize(
            self.outputs.read("segments", materialize(rechecks)).filter(needs_recheck)
        )
        next_state = replace(
            self, model=replace(self.model, centres=centroids), drift=drift
        )
        return (
            next_state
            if candidates.isEmpty()
            else next_state._with(self.outputs.read("profiles", candidates))
        )

    def write(self, commit: Commit) -> None:
        """Write the model, the state tables and each candidate's segment assignment."""
        assignments = self._placed().withColumn(
            "recheck_at", self.drift + col("margin")
        )
        assignments = materialize(assignments.withColumn("moves", lit(0)))
        reassigned = (col("segment") != col("previous.segment")).cast("int")
        moves = coalesce(col("previous.moves") + reassigned, "moves").alias("moves")
        segments = with_previous(
            assignments, stored(commit, "segments", assignments), _KEY
        )
        segments = segments.select("customer", "segment", moves, "recheck_at")
        spark = self.outputs.spark
        run_concurrently(
            spark,
            lambda: self.model.write(commit),
            lambda: commit.replace(
                "drift", create_local_dataframe(spark, [(self.drift,)], "drift DOUBLE")
            ),
            lambda: commit.replace(
                "segment_sums",
                _merge_segment_sums(
                    self.settled_sums, _compute_member_contributions(assignments)
                ),
            ),
            lambda: commit.upsert("segments", segments, _KEY),
            lambda: commit.append(
                "rechecks", assignments.select("recheck_at", *_KEY), ["recheck_at"]
            ),
        )

    def _with(self, profiles: DataFrame) -> SegmentRefresh:
        """Add candidates and subtract their previous contributions from ``settled_sums``."""
        profiles = materialize(profiles)
        old_profiles, old_segments = (
            self.outputs.read(name, profiles) for name in ("profiles", "segments")
        )
        sums = materialize(
            _merge_segment_sums(
                self.settled_sums,
                _compute_member_contributions(
                    old_profiles.join(old_segments, _KEY), sign=-1
                ),
            )
        )
        return replace(
            self, customers=self.customers.unionByName(profiles), settled_sums=sums
        )

    def _placed(self) -> DataFrame:
        assignments = with_margin(
            self.model.vocabulary.encode(self.customers), self.model.centres
        )
        return assignments.select("customer", "items", "segment", "margin")

    def _means(self) -> np.ndarray:
        """Compute each segment's mean vector. Empty segments keep their current centroid."""
        totals = _merge_segment_sums(
            self.settled_sums, _compute_member_contributions(self._placed())
        )
        entries = totals.join(self.model.vocabulary.table, "product", "left")
        sums = np.zeros((len(self.model.centres), self.model.vocabulary.width + 1))
        for entry in collect_at_most(entries, MAX_CENTRE_ENTRIES, "centre entries"):
            sums[entry.segment, -1 if entry.product is None else entry.slot] = (
                entry.members
            )
        sizes = sums[:, -1:]
        return np.where(sizes > 0, sums[:, :-1] / sizes.clip(1), self.model.centres)


def _compute_member_contributions(members: DataFrame, sign: int = 1) -> DataFrame:
    """Return a signed count per member and product. The null product tracks segment size."""
    product = explode(array_append("items", None)).alias("product")
    return members.select("segment", product, lit(sign).cast("long").alias("members"))


def _merge_segment_sums(sums: DataFrame, deltas: DataFrame) -> DataFrame:
    combined = sums.unionByName(deltas)
    return combined.groupBy("segment", "product").agg(F.sum("members").alias("members"))
