"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each
iteration ranks the nodes randomly and merges those with the same minimum-rank representative. The
graph is expected to shrink by a constant factor each time, so even a long chain takes a logarithmic
number of iterations, each cheaper than the last. This implementation picks a representative from
all nodes reachable within one task's edges, not just direct neighbours, saving most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.skew import SKEW_THRESHOLD_SLICES, get_slice_rows
from skytally.sources.scratch import materialize, staged

# Bytes of edges that a task processes at once. Peak memory use is several times this size.
CHUNK_BYTES = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by an arbitrary member node.

    ``edges`` are undirected and have two non-null columns of the same type, ``a`` and ``b``.
    Represent an isolated node as a self-loop.
    """
    spark = edges.sparkSession
    edges_per_task = SKEW_THRESHOLD_SLICES * get_slice_rows(spark)
    node_mappings = []
    with ExitStack() as staging_stack:
        while True:
            node_mapping = materialize(
                _find_local_representatives(edges, seed=len(node_mappings))
                # Nodes are unique within a chunk, so map-side aggregation would gain little.
                .repartition("node")
                .groupBy("node")
                .agg(F.min(F.struct("rank", "best"))["best"].alias("component"))
            )
            node_mappings.append(node_mapping)
            # Delete the previous iteration's staged edges as soon as the new ones are written.
            with staging_stack.pop_all():
                edges = staging_stack.enter_context(
                    staged(spark, _contract_edges(edges, node_mapping))
                )
            edge_count = edges.count()
            if not edge_count:
                break
            # Coalesce as the graph shrinks, so each task still has enough edges to merge many nodes.
            edges = edges.coalesce(math.ceil(edge_count / edges_per_task))

    components = node_mappings.pop()
    for node_mapping in reversed(node_mappings):
        components = node_mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, dropping self-loops and duplicates."""
    return (
        edges.join(node_mapping.toDF("a", "new_a"), "a")
        .join(node_mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``best``, the minimum-rank node reachable in a bounded chunk of edges."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def merge_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
        root = np.arange(num_nodes)
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
        return root

    def process_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in "ab" for batch in chunk]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate(
            [batch[f"rank_{side}"] for side in "ab" for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        root_indices = rank_order[merge_components(a, b, len(ranks))]
        nodes = endpoints.dictionary
        return pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "best": nodes.take(root_indices),
                "rank": ranks[root_indices],
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            if chunk and buffered_bytes + batch.nbytes > CHUNK_BYTES:
                yield process_chunk(chunk)
                chunk, buffered_bytes = [], 0
            chunk.append(batch)
            buffered_bytes += batch.nbytes
        if chunk:
            yield process_chunk(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.withColumns(
        {f"rank_{side}": F.xxhash64(F.lit(seed), side) for side in "ab"}
    )
    return ranked_edges.mapInArrow(
        process_partition, f"node {node_type}, best {node_type}, rank bigint"
    )
