"""Distributed connected components, computed without collecting the graph to the driver."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, greatest, least

from driftline.operators.joins import salted_join
from driftline.scratch import materialize, temporary_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given ``(doc_id, root)`` edges, map each id to the smallest id in its component as ``root``.

    The smallest id of a component has no output row. In each iteration, every node takes its
    smallest neighbour as its parent and is relinked to its grandparent, while its other edges move
    to the parents of their endpoints (Liu and Tarjan, 2019). This halves path lengths until every
    component is a star.
    """
    edges = _canonicalize_edges(input_edges, col("doc_id"), col("root"))
    with ExitStack() as temp_tables:
        while True:
            with temp_tables.pop_all():
                edges = temp_tables.enter_context(temporary_table(edges))
            nodes = temp_tables.enter_context(
                temporary_table(_parents_and_degrees(edges))
            )
            if nodes.filter("n_up > 1 or n_up = 1 and n_down > 0").isEmpty():
                return materialize(edges)
            edges = _link_to_grandparents(edges, nodes)


def _link_to_grandparents(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    src_parents = nodes.selectExpr("node as doc_id", "parent", "n_up")
    dst_parents = nodes.selectExpr("node as root", "parent as next", "n_down")
    joined = salted_join(
        edges, src_parents, ["doc_id"], spread_by=["root"], counted_in="n_up"
    )
    joined = salted_join(
        joined, dst_parents, ["root"], spread_by=["doc_id"], counted_in="n_down"
    )
    return _canonicalize_edges(
        joined, expr("if(root = parent, doc_id, parent)"), col("next")
    )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops, direct each edge from the larger id to the smaller, and deduplicate."""
    endpoints = greatest(src, dst).alias("doc_id"), least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _parents_and_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's ``parent``, out-degree (``n_up``) and in-degree (``n_down``).

    A node with no smaller neighbour is its own parent.
    """
    endpoints = edges.select("root", explode(array("doc_id", "root")).alias("node"))
    return endpoints.groupBy("node").agg(
        F.min("root").alias("parent"),
        count_if(col("node") != col("root")).alias("n_up"),
        count_if(col("node") == col("root")).alias("n_down"),
    )
