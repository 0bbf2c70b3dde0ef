"""Connected components of an edge list, computed using only aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.workspace import checkpoint, measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node of a component has no output row. In each iteration, a node keeps only its smallest root, its
    other roots are linked to that one, and edges advance to their root's root (pointer jumping). This halves path
    lengths and never increases the edge count.
    """
    edges = checkpoint(edges.select("node", "root").distinct())
    while True:
        parents = edges.groupBy("node").agg(
            F.min("root").alias("parent"), F.max("root").alias("largest")
        )
        roots = edges.select(
            F.col("root").alias("node"), F.lit(True).alias("is_root")
        ).distinct()
        active_nodes = measure(
            parents.join(roots, "node", "left")
            .filter(F.col("is_root") | (F.col("parent") < F.col("largest")))
            .select("node", "parent")
        )
        if active_nodes.rows == 0:
            return edges
        root_parents = active_nodes.derive(active_nodes.frame.toDF("root", "next_root"))
        joined = join_lookup(
            join_lookup(edges, active_nodes, ["node"]), root_parents, ["root"]
        )
        src = F.when(F.col("parent") < F.col("root"), F.col("parent")).otherwise(
            F.col("node")
        )
        dst = F.coalesce("next_root", "root")
        new_edges = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
        edges = checkpoint(new_edges.distinct())
