"""List ranking: number the nodes of disjoint chains by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import union_all
from skytally.sources.scratch import materialize


def number_chains(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``head`` of its chain and its 1-based ``position``.

    ``edges`` must be acyclic and have one row per ``node`` with its ``previous`` node (null for a
    head). Each iteration doubles the pointer distance, so a million-node chain takes twenty. Nodes
    that have reached their head drop out and the rest point to distinct nodes, avoiding key skew.
    """
    is_head = F.isnull("previous")
    pointers = materialize(
        edges.select(
            "node",
            F.coalesce("previous", "node").alias("seen"),
            F.when(is_head, 0).otherwise(1).cast("bigint").alias("steps"),
            is_head.alias("at_head"),
        )
    )
    resolved = [pointers.filter("at_head")]
    while not (unresolved := pointers.filter(~F.col("at_head"))).isEmpty():
        next_hops = union_all([*resolved, unresolved]).toDF(
            "seen", "further", "more_steps", "arrived"
        )
        updated_pointers = unresolved.join(next_hops, "seen").select(
            "node", "further", F.col("steps") + F.col("more_steps"), "arrived"
        )
        pointers = materialize(updated_pointers.toDF(*pointers.columns))
        resolved.append(pointers.filter("at_head"))
    return union_all(resolved).select(
        "node", F.col("seen").alias("head"), (F.col("steps") + 1).alias("position")
    )
