"""Tests for connected components and nearest sources on long chains, stars and cycles."""

from tests.sql import rows
from trug.operators.catalogue import links
from trug.operators.graph import components, find_nearest_sources
from trug.sources.tables import create_local_dataframe


def build_graph(spark, edges):
    return links(create_local_dataframe(spark, edges, "variety INT, replace_with INT"))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(999)]
    star = [(1500, leaf) for leaf in range(1000, 2000)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    actual = dict(
        rows(components(build_graph(spark, [*chain, *star, *cycle, (3000, None)])))
    )
    assert actual == {node: node // 1000 * 1000 for node in range(2003)}


def test_nearest_source_breaks_ties_by_highest_weight_then_lowest_id(spark):
    graph = build_graph(spark, [*[(node, node + 1) for node in range(21)], (50, 51)])
    weights = {0: 1, 4: 7, 8: 7}
    sources = create_local_dataframe(spark, weights.items(), "node INT, weight BIGINT")
    expected = set()
    for node in set(range(22)) - set(weights):
        hops, _, source = min(
            (abs(node - src), -weight, src) for src, weight in weights.items()
        )
        expected.add((node, source, weights[source], hops))
    assert set(rows(find_nearest_sources(graph, sources))) == expected
