"""Approximate nearest neighbours of purchase profiles by Jaccard similarity.

As in MinHash, the more similar two sets are, the more likely they are to share a prefix under a
random permutation of the items. Sorting profiles under several permutations therefore places
similar ones close together, and each is compared only with those in a sliding window. The best
matches are then refined by scoring two-hop neighbours.

The work per profile is constant, and there are no hash buckets to become skewed. Profiles are
deduplicated before the search. Similarities are exact; only candidate selection is approximate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from trug.operators.ranking import with_row_index, top_k
from trug.operators.skew import salted_join_with_sketch
from trug.sources.scratch import materialize

NUM_ORDERINGS = 8
NEIGHBOUR_WINDOW = 6

# Number of sorted profiles per comparison block. Adjacent blocks overlap by the window size.
_BLOCK_SIZE = 4096


def find_nearest_customers(
    profiles: DataFrame, k: int, num_orderings: int = NUM_ORDERINGS
) -> DataFrame:
    """Return each customer's ``k`` nearest neighbours as ``lookalike``, with their ``similarity``.

    Returns fewer only if there are not enough other customers. More orderings improve recall.
    """
    profiles = profiles.select("customer", "slots")
    # Customers with identical profiles are interchangeable, so k + 1 representatives are enough.
    points = materialize(
        top_k(profiles, ["slots"], ["customer"], k + 1)
        .groupBy("slots")
        .agg(
            F.min("customer").alias("point"),
            collect_list("customer").alias("customers"),
        )
    )
    candidates = _find_candidate_pairs(points, num_orderings, max(NEIGHBOUR_WINDOW, k))
    matches = materialize(_best(candidates, 2 * k))
    matches = _best(matches.unionByName(_score_two_hop_neighbours(points, matches)), k)

    neighbours = F.filter(
        "ranked", lambda candidate: candidate["lookalike"] != col("customer")
    )
    return (
        salted_join_with_sketch(
            profiles,
            _rank_candidate_customers(points, matches),
            "slots",
            col("customer"),
        )
        .select(
            "customer", posexplode(F.slice(neighbours, 1, k)).alias("position", "other")
        )
        .select(
            "customer",
            (col("position") + 1).alias("place"),
            "other.lookalike",
            "other.similarity",
        )
    )


def _jaccard(left: str, right: str) -> Column:
    total_size = size(left) + size(right)
    intersection_size = size(array_intersect(left, right))
    return (intersection_size / (total_size - intersection_size)).alias("similarity")


def _find_candidate_pairs(
    points: DataFrame, num_orderings: int, window_size: int
) -> DataFrame:
    """Return scored pairs, in both directions, at most ``window_size`` rows apart in any ordering."""
    signature = sort_array(transform("slots", lambda slot: F.hash("ordering", slot)))
    replicated = points.select(
        "point",
        "slots",
        explode(sequence(lit(1), lit(num_orderings))).alias("ordering"),
    )
    current_block, first_block = (
        floor((col("position") - offset) / _BLOCK_SIZE) for offset in (0, window_size)
    )
    lookahead_window = (
        Window.partitionBy("block").orderBy("position").rowsBetween(1, window_size)
    )
    pairs = (
        with_row_index(replicated, ["ordering", signature, "point"], "position")
        .withColumn("block", explode(sequence(first_block, current_block)))
        .withColumn(
            "ahead", collect_list(struct("point", "slots")).over(lookahead_window)
        )
        .filter(col("block") == current_block)
        .select("point", "slots", explode("ahead").alias("next"))
        .select(
            "point", col("next.point").alias("match"), _jaccard("slots", "next.slots")
        )
    )
    forward = struct("point", "match")
    backward = struct(col("match").alias("point"), col("point").alias("match"))
    return pairs.select(inline(array(forward, backward)), "similarity")


def _score_two_hop_neighbours(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the similarity between each point and its neighbours' neighbours."""
    slots = points.select("point", "slots")
    adjacency = (
        matches.join(slots.toDF("match", "match_slots"), "match")
        .groupBy(col("point").alias("via"))
        .agg(collect_list(struct("match", "match_slots")).alias("onward"))
    )
    return (
        matches.select("point", col("match").alias("via"))
        .join(slots, "point")
        .join(adjacency, "via")
        .select("point", "slots", inline("onward"))
        .select("point", "match", _jaccard("slots", "match_slots"))
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.filter(col("point") != col("match")).distinct()
    return top_k(distinct_pairs, ["point"], [desc("similarity"), "match"], k).drop(
        "place"
    )


def _rank_candidate_customers(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Rank the representative customers of each distinct profile and its matches, most similar first."""
    self_matches = points.select(
        "point", col("point").alias("match"), lit(1.0).alias("similarity")
    )
    representatives = points.select(
        col("point").alias("match"), explode("customers").alias("lookalike")
    )
    candidate = struct(-col("similarity"), "lookalike", "similarity")
    return (
        matches.unionByName(self_matches)
        .join(representatives, "match")
        .groupBy("point")
        .agg(sort_array(collect_list(candidate)).alias("ranked"))
        .join(points.select("point", "slots"), "point")
    )
