"""Connected components of an edge list, using minimum-neighbour hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.columns import broadcast_if_small
from spendloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``root`` of its component, given edges from a ``node`` to a ``lower`` node.

    The root is the component's minimum node and has no row of its own. Each iteration is materialized to truncate
    the lineage, and the number of iterations is logarithmic in the component size.
    """
    while True:
        edges = materialize(edges.distinct())
        parents = materialize(edges.groupBy("node").agg(F.min("lower").alias("root")))
        parent_lookup = broadcast_if_small(parents)
        joined = edges.join(parent_lookup, "node").join(
            parent_lookup.toDF("lower", "root_of_lower"), "lower", "left"
        )
        is_star = (F.col("lower") == F.col("root")) & F.col("root_of_lower").isNull()
        if joined.where(~is_star).isEmpty():
            return parents
        # Replace each edge's lower endpoint with its parent. A node keeps only the edge to its minimum neighbour,
        # and its other edges are reattached to that neighbour.
        endpoints = [
            F.when(F.col("lower") == F.col("root"), F.col("node")).otherwise(
                F.col("root")
            ),
            F.coalesce("root_of_lower", "lower"),
        ]
        edges = joined.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("lower")
        ).where("node != lower")
