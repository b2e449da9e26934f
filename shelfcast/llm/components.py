"""Connected components for graphs of any size, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from shelfcast.llm.scratch import MaterializedTable, ScratchSpace, skew_safe_join

_EDGES_PER_TASK = 250_000


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> MaterializedTable:
    """Compute connected components from an edge list with ``left, right`` columns.

    Returns ``node, component`` for each node connected to a smaller one, where ``component`` is the
    smallest reachable node. Each iteration picks a node's smallest neighbour as its parent, points
    the node at its grandparent and moves its other edges to the parents. This halves path lengths,
    so the number of iterations is logarithmic in the path length.
    """
    edges = scratch.save(
        _orient_edges(pairs, col("left"), col("right"), lit(True)), "edges"
    )
    while not edges.rows.filter("moved").isEmpty():
        previous = edges
        edges = scratch.save(_contract_edges(edges), "edges")
        previous.folder.remove()
    return MaterializedTable(edges.rows.drop("moved"), edges.folder)


def with_component(df: DataFrame, components: MaterializedTable) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = skew_safe_join(
        df, components.rows, "node", "left", at_most=components.count
    )
    return joined.withColumn("component", coalesce("component", "node"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("component")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return edges.groupBy("node", "component").agg(F.max("moved").alias("moved"))


def _contract_edges(edges: MaterializedTable) -> DataFrame:
    n_tasks = edges.count // _EDGES_PER_TASK + 1
    parents = (
        edges.rows.groupBy("node")
        .agg(F.min("component").alias("parent"))
        .coalesce(n_tasks)
    )
    grandparents = parents.toDF("component", "above")
    joined = skew_safe_join(edges.rows, parents, "node", "left", at_most=edges.count)
    joined = skew_safe_join(
        joined, grandparents, "component", "left", at_most=edges.count
    )
    is_parent_edge = col("component") == col("parent")
    return _orient_edges(
        joined,
        when(is_parent_edge, col("node")).otherwise(col("parent")),
        coalesce("above", "component"),
        ~is_parent_edge | col("above").isNotNull(),
    ).coalesce(n_tasks)
