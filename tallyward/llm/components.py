"""Distributed connected components for graphs too large for a single machine."""

from itertools import cycle

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, named_struct, rows
from tallyward.operators.relational import broadcast_if_small
from tallyward.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its connected component.

    The input is an edge list with long columns ``node`` and ``other``. Root nodes have no output row.
    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until the graph converges to a set of stars. Neither step increases the edge count, and in
    practice even a long chain converges in a logarithmic number of iterations.
    """
    edges = input_edges.select(
        *named_columns(node="greatest(node, other)", root="least(node, other)")
    ).filter("node <> root")
    steps = cycle((_large_star, _small_star))
    while True:
        edges = materialize(edges.distinct())
        unconverged_nodes = broadcast_if_small(_find_unconverged_nodes(edges))
        if unconverged_nodes.isEmpty():
            return edges
        edges = next(steps)(edges, unconverged_nodes)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star, each with its ``lowest`` neighbour."""
    endpoints = edges.selectExpr(
        rows(
            [
                named_struct(end="node", below="root"),
                named_struct(end="root", below="bigint(NULL)"),
            ]
        )
    )
    degrees = endpoints.groupBy("end").agg(
        *named_columns(lowest="min(below)", degree="count(*)")
    )
    return degrees.filter("lowest IS NOT NULL AND degree > 1").select("end", "lowest")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(unsettled.withColumnRenamed("end", "root"), "root", "left")
    return joined.select("node", *named_columns(root="coalesce(lowest, root)"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = edges.join(unsettled.withColumnRenamed("end", "node"), "node", "left")
    return joined.select(
        *named_columns(node="if(lowest < root, root, node)", root="least(lowest, root)")
    )
