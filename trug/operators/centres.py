"""Compute cluster centres of binary profiles and run k-means from caller-supplied centres.

MLlib's k-means does not accept initial centres, which are needed to refine a manual segmentation
and for streaming updates. The centres are a ``segments x width`` matrix embedded in the query
plan as a single literal; profiles are read through their ``slots`` and are not shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    sqrt,
    transform,
)

from trug.functions.expressions import nested_literal
from trug.operators.relational import collect_at_most

MAX_CENTRE_ENTRIES = 5_000_000

# Squared distances within this tolerance are ties, resolved by the lowest centre index.
TIE_TOLERANCE = 1e-9

_ALL_PROFILES_SLOT = -1


def compute_group_means(
    members: DataFrame, group_col: str, width: int
) -> dict[object, np.ndarray]:
    """Compute each group's mean profile: the fraction of its members with each slot set."""
    counts = (
        members.select(
            group_col, explode(array_append("slots", _ALL_PROFILES_SLOT)).alias("slot")
        )
        .groupBy(group_col, "slot")
        .count()
    )
    sums: dict[object, np.ndarray] = {}
    for group, slot, count in collect_at_most(
        counts, MAX_CENTRE_ENTRIES, "centre entries"
    ):
        if group not in sums:
            sums[group] = np.zeros(width + 1)
        sums[group][slot] = count
    return {
        group: row[:width] / row[_ALL_PROFILES_SLOT]
        for group, row in sorted(sums.items())
    }


def with_nearest_centre(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``segment``, the index of the nearest centre, and the squared ``distance`` to it."""
    return with_margin(profiles, centres).drop("margin")


def with_margin(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Like ``with_nearest_centre``, plus ``margin``: a lower bound on how much farther other centres are."""
    min_distance = array_min("_distances")
    is_nearest = transform(
        "_distances", lambda distance: distance <= min_distance + TIE_TOLERANCE
    )
    second_distance = coalesce(get(sort_array("_distances"), 1), lit(np.inf))
    margin = sqrt(second_distance) - sqrt(min_distance) - TIE_TOLERANCE**0.5
    return (
        profiles.withColumn(
            "_distances", transform(_centres_literal(centres), _squared_distance)
        )
        .withColumn("segment", (array_position(is_nearest, True) - 1).cast("int"))
        .withColumn("distance", get("_distances", "segment"))
        .withColumn("margin", greatest(margin, lit(0.0)))
        .drop("_distances")
    )


def with_distance_to_mean(members: DataFrame, width: int) -> DataFrame:
    """Add the squared ``distance`` to the row's ``segment`` mean. Segment IDs must run 0 to n - 1."""
    means = np.array(list(compute_group_means(members, "segment", width).values()))
    assigned_centre = F.slice(_centres_literal(means), col("segment") + 1, 1)
    return members.withColumn(
        "distance", get(transform(assigned_centre, _squared_distance), 0)
    )


def refine_centres(
    profiles: DataFrame, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run k-means iterations from the given centres, leaving those of empty clusters unchanged."""
    for _ in range(max_iterations):
        means = compute_group_means(
            with_nearest_centre(profiles, centres), "segment", centres.shape[1]
        )
        new_centres = np.array(
            [means.get(segment, centre) for segment, centre in enumerate(centres)]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _centres_literal(centres: np.ndarray) -> Column:
    """Precompute distance terms: for binary x, |x - c|^2 is |c|^2 plus 1 - 2c[i] per set slot i."""
    terms = [
        {"base": float(row @ row), "per_slot": (1 - 2 * row).tolist()}
        for row in centres
    ]
    return nested_literal(terms, "ARRAY<STRUCT<base: DOUBLE, per_slot: ARRAY<DOUBLE>>>")


def _squared_distance(centre: Column) -> Column:
    distance = aggregate(
        "slots", centre["base"], lambda acc, slot: acc + get(centre["per_slot"], slot)
    )
    return greatest(distance, lit(0.0))
