"""Connected components using iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
)

from stridelake.llm.workspace import Workspace


def find_connected_components(work: Workspace, id_pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` in an edge list to `root`, the smallest id in its component. Roots themselves are omitted.

    Edges point from larger to smaller ids. In each iteration, a node with several parents links them to the smallest
    one (hooking), and every node moves to its grandparent (pointer jumping), which halves long paths. The loop ends
    when every component is a star graph.
    """
    id_cols = id_pairs.columns[:2]
    directed_edges = id_pairs.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("parent")
    )
    edges = work.table(directed_edges.filter(col("doc_id") != col("parent")).distinct())
    while True:
        min_parents = work.table(
            edges.groupBy("doc_id").agg(F.min("parent").alias("root"))
        )
        hooked = edges.join(min_parents, "doc_id").filter(col("parent") != col("root"))
        hooked = hooked.select("parent", "root", lit(True))
        jumped = min_parents.join(
            min_parents.toDF("root", "above"), "root", "left"
        ).select(
            "doc_id",
            coalesce("above", "root").alias("parent"),
            isnotnull("above").alias("moved"),
        )
        next_edges = work.table(
            jumped.union(hooked)
            .groupBy("doc_id", "parent")
            .agg(bool_or("moved").alias("moved"))
        )
        if next_edges.filter("moved").isEmpty():
            return min_parents
        work.release(edges, min_parents)
        edges = next_edges
