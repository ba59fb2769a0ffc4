"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, measure, measure_as_table


def connected_components(links: DataFrame) -> SizedFrame:
    """Return ``node`` and ``component`` for each node connected to another in ``links`` (a, b).

    A component's ID is one of its node IDs. Each iteration replaces every node with a nearby
    representative, chosen using a new hash order. The graph shrinks by a constant factor, so even
    a long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    edges = measure_as_table(_undirected(links))
    mappings = [measure(_find_representatives(edges.frame, 0))]
    while (
        edges := measure_as_table(_contract_edges(edges.frame, mappings[-1]))
    ).n_rows > 0:
        mappings.append(measure(_find_representatives(edges.frame, len(mappings))))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping.frame, components.renamed("leader", "final"), "leader", "left"
        )
        components = measure(joined.select("node", F.coalesce("final", "leader")))
    return components.renamed("node", "component")


def _undirected(links: DataFrame) -> DataFrame:
    ordered = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lesser, by hash, of its minimum neighbour and that neighbour's own.

    Looking two hops ahead contracts a whole star into one node in a single iteration.
    """

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), node_col).alias("hash"),
            F.col(node_col).alias("id"),
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, near)")
    one_hop = measure(
        adjacency.groupBy("node").agg(F.min(sort_key("near"))["id"].alias("near"))
    )
    two_hop = skew_join(one_hop.frame, one_hop.renamed("near", "far"), "near")
    representative = F.least(sort_key("near"), sort_key("far"))["id"]
    return two_hop.select("node", representative.alias("leader"))


def _contract_edges(edges: DataFrame, mapping: SizedFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        keyed = edges.withColumnRenamed(endpoint, "node")
        edges = (
            skew_join(keyed, mapping, "node")
            .drop("node")
            .withColumnRenamed("leader", endpoint)
        )
    return _undirected(edges)
