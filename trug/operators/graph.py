"""Algorithms for undirected graphs, with edges as ``(node, neighbour)`` rows in both directions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from trug.sources.scratch import materialize

# Number of search steps per query before materializing results and checking for convergence.
_CHECKPOINT_INTERVAL = 4


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by its minimum node.

    Each iteration contracts every node into its lowest-hash neighbour, using a new salt. This
    removes a constant fraction of the nodes regardless of topology, so even a long chain takes
    a logarithmic number of iterations over a shrinking table. See Bögeholz, Brand and Todor,
    "In-database connected component analysis" (2020).
    """
    leader_maps = []
    edges = materialize(edges)
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(_select_leaders(edges, salt=len(leader_maps)))
        edges = materialize(_contract_edges(edges, leader_maps[-1]))

    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        joined = leader_map.join(roots.toDF("leader", "root"), "leader", "left")
        roots = joined.select("node", coalesce("root", "leader").alias("leader"))
    roots = materialize(roots)
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return roots.join(component_ids, "leader").select("node", "component")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source``, its ``weight`` and ``hops`` for each reachable non-source node.

    ``sources`` has one ``(node, weight)`` row per source. Ties go to the higher weight, then to
    the lower key. Uses a multi-source breadth-first search that keeps only the best path per node.
    """
    non_source_edges = materialize(edges.join(sources, "node", "left_anti"))
    self_loops = non_source_edges.select(
        "node", col("node").alias("neighbour"), lit(0).alias("length")
    )
    search_edges = materialize(
        non_source_edges.withColumn("length", lit(1)).unionByName(self_loops.distinct())
    )
    source_weights = sources.select(col("node").alias("neighbour"), "weight")
    one_hop_paths = non_source_edges.join(
        source_weights, "neighbour"
    ).withColumnRenamed("neighbour", "source")

    best_paths = _select_best_paths(one_hop_paths.withColumn("hops", lit(1)))
    depth = 1
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            candidates = search_edges.join(
                best_paths.withColumnRenamed("node", "neighbour"), "neighbour"
            )
            best_paths = _select_best_paths(
                candidates.withColumn("hops", col("hops") + col("length"))
            )
        best_paths = materialize(best_paths)
        depth = depth + _CHECKPOINT_INTERVAL
        if best_paths.filter(col("hops") == depth).isEmpty():
            return best_paths


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    candidates = edges.select(
        "node", explode(array("node", "neighbour")).alias("leader")
    )
    sort_key = struct(xxhash64("leader", lit(salt)), "leader")
    return candidates.groupBy("node").agg(F.min(sort_key)["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("node", "start"), "node")
        .join(leaders.toDF("neighbour", "end"), "neighbour")
        .filter(col("start") != col("end"))
        .select(col("start").alias("node"), col("end").alias("neighbour"))
        .distinct()
    )


def _select_best_paths(paths: DataFrame) -> DataFrame:
    best = F.min(struct("hops", -col("weight"), "source", "weight")).alias("best")
    return (
        paths.groupBy("node")
        .agg(best)
        .select("node", "best.source", "best.weight", "best.hops")
    )
