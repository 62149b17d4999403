"""Compute the connected components of an edge list in a logarithmic number of iterations."""

from dataclasses import replace

from pyspark.sql import functions as F

from riskframe.llm.stored import materialize
from riskframe.operators.lookups import Measured, measure


def connected_components(edge_list: Measured) -> Measured:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edge_list` has two integer columns. In each iteration, every node picks its smallest neighbor
    as its parent, shortcuts to its grandparent, and rewires its other edges to their endpoints'
    parents (Liu and Tarjan, 2019). Parents are computed by partial aggregation and joined with
    skew-aware lookups, so no task processes all edges of a high-degree node. Each iteration starts
    from a materialized table.
    """
    node_cols = edge_list.rows.columns
    endpoints = F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    edges = replace(
        edge_list, rows=edge_list.rows.select(*endpoints).filter("node != other")
    )
    parent = F.col("parent")
    other_parent = F.coalesce("above", "other")
    is_parent_edge = parent == F.col("other")
    new_edges = F.array(
        F.struct(
            F.greatest(parent, other_parent).alias("node"),
            F.least(parent, other_parent).alias("other"),
        ),
        F.when(is_parent_edge, F.struct("node", other_parent.alias("other"))),
    )
    is_moved = ~is_parent_edge | F.isnotnull("above")
    while edges.count and edges.totals.get("moved", True):
        # There are no more parents than edges, so reuse the edge table's size as an upper bound.
        parents = replace(edges, rows=edges.rows.groupBy("node").min("other"))
        joined = parents.renamed("node", "parent").onto(
            edges.rows, ["node"], spread_by=["other"]
        )
        joined = parents.renamed("other", "above").onto(
            joined, ["other"], spread_by=["node"]
        )
        rewired = joined.select(F.inline(new_edges), is_moved.alias("is_moved")).filter(
            "node != other"
        )
        rewired = rewired.groupBy("node", "other").agg(
            F.bool_or("is_moved").alias("is_moved")
        )
        edges = measure(materialize(rewired, "links"), moved=F.count_if("is_moved"))
        edges = replace(edges, rows=edges.rows.drop("is_moved"))
    return edges.renamed("node", "root")
