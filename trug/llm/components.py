"""Connected components for graphs that already consist mostly of small stars.

Uses the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014). They never increase the edge count and leave converged stars unchanged, so such
graphs take one or two iterations and long chains take a logarithmic number. Each step is a partial
aggregation and a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from trug.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node ID in its connected component.

    Expects ``(node, root)`` edges with ``root < node``. The result has one row per node, excluding
    the component roots themselves.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbor of its root, if that is smaller."""
    joined = edges.join(
        _min_root_per_node(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    joined = edges.join(_min_root_per_node(edges), "node")
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("lowest").alias("root")).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    is_unconverged = (F.max("has_root") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
