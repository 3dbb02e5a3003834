"""Split groups of any size into bounded tiles that cover every candidate pair.

Members are rows with ``group``, ``member``, ``cluster`` and ``load`` columns. Members of the same
cluster are already connected, so they need no comparison. A block has a load capacity of 1, and a
tile is a pair of blocks. Blocks of a group's largest cluster are never paired with each other, so
a million near-duplicates mixed with a few other members take linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_group_stats(members: DataFrame) -> DataFrame:
    """Return each multi-cluster group's largest cluster (``main``), its load and the other load."""
    cluster_loads = members.groupBy("group", "cluster").agg(F.sum("load").alias("load"))
    main_cluster = F.max(F.struct("load", "cluster"))
    return (
        cluster_loads.groupBy("group")
        .agg(
            main_cluster["cluster"].alias("main"),
            main_cluster["load"].alias("main_load"),
            (F.sum("load") - main_cluster["load"]).alias("other_load"),
            F.count("*").alias("clusters"),
        )
        .filter(F.col("clusters") > 1)
        .drop("clusters")
    )


def assign_tiles(members_with_stats: DataFrame) -> DataFrame:
    """Explode members, already joined to their group stats, into one row per assigned ``tile``."""
    # A main cluster too small to fill a block is hash-partitioned together with the other clusters.
    isolate_main = F.col("main_load") >= 1
    n_combined_blocks = F.greatest(
        F.ceil(F.col("other_load") + F.col("main_load")), F.lit(2)
    )
    n_other_blocks = F.when(isolate_main, F.ceil("other_load")).otherwise(
        n_combined_blocks
    )
    n_blocks = n_other_blocks + F.when(isolate_main, F.ceil("main_load")).otherwise(0)
    in_main = isolate_main & (F.col("cluster") == F.col("main"))
    member_hash = F.xxhash64("member")
    block = F.when(
        in_main, n_other_blocks + F.pmod(member_hash, F.ceil("main_load"))
    ).otherwise(F.pmod(member_hash, n_other_blocks))
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_main, n_other_blocks).otherwise(n_blocks) - 1
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        members_with_stats.withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.array_remove(partner_blocks, F.col("block")))
        )
        .withColumn("tile", tile)
    )
