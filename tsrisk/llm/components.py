"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.operators.skew import join_lookup
from tsrisk.storage import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given edges (`node`, `other`), return (`node`, `root`) rows where `root` is the component's minimum node.

    Root nodes have no output row. Each iteration hooks every node to its smallest neighbour, applies path compression
    and contracts the resulting trees, so the iteration count is logarithmic in the size of the largest component.
    Neighbours are only aggregated with `min`; adjacency lists are never collected.
    """
    edges = _orient_edges(edges)
    forest = edges.select("node", F.col("other").alias("root")).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy("node").agg(F.min("other").alias("root"))
        forest = _compress_paths(store(forest.unionByName(parents)), store)
        edges = store(
            _orient_edges(
                _replace_with_parents(
                    _replace_with_parents(edges, forest, "node"), forest, "other"
                )
            ).distinct()
        )
    return forest


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.where("node != other").select(*endpoints)


def _replace_with_parents(df: DataFrame, forest: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its parent, if any, and flag the updated rows in `moved`."""
    joined = join_lookup(
        df.drop("moved"), forest.toDF(column, "above"), [column], "left"
    )
    return joined.withColumns(
        {column: F.coalesce("above", column), "moved": F.isnotnull("above")}
    ).drop("above")


def _compress_paths(forest: DataFrame, store: Store) -> DataFrame:
    """Point every node at its root using pointer jumping, which halves the tree depth in each iteration."""
    while (
        not (updated := _replace_with_parents(forest, forest, "root"))
        .where("moved")
        .isEmpty()
    ):
        forest = store(updated.select("node", "root"))
    return forest
