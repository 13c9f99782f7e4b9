"""Connected components of a graph that may be too large for any one machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from funnelworks.operators.joins import find_hot_buckets, lookup_join
from funnelworks.operators.relational import aggregate, with_columns
from funnelworks.scratch import Scratch


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to the smallest id in its connected component.

    ``edges`` has two id columns, the greater id first, and the result has the same two. This follows
    the connect, shortcut and alter steps of Liu and Tarjan (2019). Each iteration halves the depth of
    a chain and never adds edges, and no component is ever collected on a single machine.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        current = scratch.store(edges.toDF("node", "target"))
        while True:
            observation, previous = Observation(), current
            rewired = _rewire_edges(current).observe(
                observation, F.expr("count_if(moved) AS moved")
            )
            current = scratch.store(rewired.where("node > target").drop("moved"))
            scratch.release(previous)
            if observation.get["moved"] == 0:
                return scratch.keep(current.toDF(*edges.columns))


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Run one iteration of the connected components algorithm.

    A node's parent is its smallest target, or the node itself if it has no outgoing edges. The edge
    to the parent is redirected to the grandparent. Any other edge is replaced by one between the
    parents of its endpoints. Hot buckets are computed once over both endpoints and reused by both joins.
    """
    parents = aggregate(edges, ["node"], parent="min(target)")
    hot_buckets = find_hot_buckets(
        edges.selectExpr("explode(array(node, target)) AS node"), ["node"]
    )
    with_node_parent = lookup_join(edges, parents, ["node"], hot=hot_buckets)
    with_parents = lookup_join(
        with_node_parent, parents.toDF("target", "far"), ["target"], hot=hot_buckets
    )
    endpoints = with_columns(
        with_parents,
        near="IF(target = parent, node, parent)",
        far="coalesce(far, target)",
    )
    return aggregate(
        with_columns(endpoints, moved="near <> node OR far <> target"),
        ["greatest(near, far) AS node", "least(near, far) AS target"],
        moved="bool_or(moved)",
    )
