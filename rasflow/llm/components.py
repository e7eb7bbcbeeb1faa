"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasflow.llm.tables import stored


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with the smallest ``v`` of each ``u``.

    Both sides of the join are plain tables, so Spark can split the links of
    a node that has very many.
    """
    return links.join(stored(links.groupBy("u").agg(F.min("v").alias("least")), "least-neighbours"), "u")


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of itself and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    return _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.expr("if(least < u, least, u)").alias("v"))


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges point to the smaller node."""
    linked = _with_least(edges)
    return linked.select("u", F.col("least").alias("v")).union(
        linked.filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``u, v``): the smallest node it is connected to.

    A node that is the smallest of its component has no row of its own.
    Alternates the large-star and the small-star step (Kiveris et al., 2014)
    until nothing changes. Nodes may be of any type that Spark can order.
    """
    edges = stored(links.filter("u != v").selectExpr("if(u > v, u, v) u", "if(u > v, v, u) v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("node", "root")
        before = state
        edges = stored(_hand_over_larger(edges).distinct(), "large-stars")
        edges = stored(_hand_over_smaller(edges).distinct(), "small-stars")
