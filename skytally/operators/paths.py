"""Shortest paths in a weighted graph, with no limit on the number of hops."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import get_broadcast_row_limit
from skytally.sources.scratch import checkpoint


def find_min_cost_labels(
    initial_labels: DataFrame,
    extend: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    cost_col: str,
) -> DataFrame:
    """Find the minimum reachable cost for each key using Bellman-Ford.

    A label is a row of ``keys`` and ``cost_col``. The search starts from ``initial_labels``, and
    ``extend`` returns the labels one hop further. Only labels that have just improved are extended,
    until none improves. The graph must have no negative cycles. Each iteration is checkpointed.
    """
    candidates = initial_labels.withColumn(
        "_known", F.lit(None).cast(initial_labels.schema[cost_col].dataType)
    )
    is_improved = (~F.min(cost_col).eqNullSafe(F.min("_known"))).alias("_improved")
    while True:
        labels = checkpoint(
            candidates.groupBy(*keys).agg(F.min(cost_col).alias(cost_col), is_improved)
        )
        frontier = labels.filter("_improved").select(*keys, cost_col)
        frontier_size = frontier.count()
        if not frontier_size:
            return labels.select(*keys, cost_col)
        if frontier_size <= get_broadcast_row_limit(initial_labels.sparkSession):
            frontier = F.broadcast(frontier)
        candidates = labels.select(
            *keys, cost_col, F.col(cost_col).alias("_known")
        ).unionByName(
            extend(frontier).select(*keys, cost_col), allowMissingColumns=True
        )


def shortest_paths(edges: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Return the shortest ``length`` from each ``origin`` to every other reachable ``destination``.

    ``edges`` has those three columns, with non-negative lengths. ``origins`` has the column
    ``origin`` and restricts the source nodes; by default every node is a source.
    """
    edges = checkpoint(edges.filter(F.col("origin") != F.col("destination")))
    next_hops = edges.select("origin", "destination", "length").toDF(
        "destination", "beyond", "step"
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended = paths.join(next_hops, "destination").filter("beyond != origin")
        return extended.selectExpr(
            "origin", "beyond AS destination", "length + step AS length"
        )

    initial_paths = (
        edges if origins is None else edges.join(origins, "origin", "left_semi")
    )
    return find_min_cost_labels(
        initial_paths, extend_paths, ["origin", "destination"], "length"
    )
