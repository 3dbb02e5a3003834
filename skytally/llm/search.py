"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, both of bounded size, and one task
scores each block-shard pair. The task selects each query's top ``k`` without a full sort, and a
tree reduction merges the partial results. Neither side is broadcast, so both can be of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skytally.llm.tasks import counts_to_offsets, concat_ranges
from skytally.sources.scratch import materialize

# Vector components per block or shard: 65,536 vectors of dimension 64, or 32 MB.
TILE_COMPONENTS = 1 << 22

_SCORES_PER_BATCH = 1 << 21
_MAX_EXACT_DOUBLE_INT = 2.0**53
_BIGINT = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, quantizing components to bigint ``floor(scale * x)``.

    Invalid rows that :func:`top_k` would ignore are dropped.
    """
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return _filter_valid_vectors(embeddings).withColumn("embedding", quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    tile_components: int = TILE_COMPONENTS,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    id. If both embeddings are integral, scores are exact bigints clamped to that type's range;
    otherwise they are doubles. ``skip_own_id`` excludes candidates with the same id as the query.

    Rows with a null id, a null vector, or a null, NaN or infinite component are ignored. Short or
    empty vectors are zero-padded. Queries are deduplicated, while each duplicate candidate gets
    its own rank. If either input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    queries, candidates = _deduplicate_with_counts(queries), _deduplicate_with_counts(
        candidates
    )
    (n_queries, query_dim), (n_candidates, dim) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(candidates)
    dim = max(1, min(dim, query_dim))
    rows_per_side = max(1, tile_components // dim)
    n_blocks = max(1, math.ceil(n_queries / rows_per_side))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_candidates / rows_per_side), math.ceil(parallelism / n_blocks)
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            block, shard.sort_by("vec_id"), dim, k, is_integral, skip_own_id
        )

    hit_type = f"struct<score: {'bigint' if is_integral else 'double'}, vec_id: bigint>"
    hit_lists = (
        _assign_tiles(queries, dim, "block", n_blocks, "shard", n_shards)
        .cogroup(_assign_tiles(candidates, dim, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            search_tile,
            f"query_id bigint, query bigint, node int, hits array<{hit_type}>",
        )
    )
    while n_shards > 1:
        merged = F.slice(
            F.array_sort(F.flatten(F.collect_list("hits")), _compare_hits), 1, k
        )
        parent = F.floor(F.col("node") / fan_in).alias("node")
        hit_lists = hit_lists.groupBy("query_id", "query", parent).agg(
            merged.alias("hits")
        )
        n_shards = math.ceil(n_shards / fan_in)
    return hit_lists.select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    ).select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    projected = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return projected.filter(F.col("vec_id").isNotNull() & is_finite)


def _deduplicate_with_counts(vectors: DataFrame) -> DataFrame:
    """Deduplicate valid vectors and record their counts, so duplicates cannot skew a tile."""
    return materialize(
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "embedding")
        .agg(F.count("*").alias("repeats"))
    )


def _get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
    ).first()


def _assign_tiles(
    vectors: DataFrame,
    dim: int,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Hash-partition vectors, replicate them per partition of the other side, and group by tile."""
    key = F.xxhash64("vec_id", "embedding")
    return vectors.select(
        F.pmod(key, F.lit(n_partitions)).cast("int").alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        key.alias("key"),
        "vec_id",
        "repeats",
        F.slice("embedding", 1, dim).alias("embedding"),
    ).groupBy("block", "shard")


def _compare_hits(a: Column, b: Column) -> Column:
    def compare(x: Column, y: Column) -> Column:
        return F.when(x < y, -1).when(x > y, 1)

    return F.coalesce(
        compare(b["score"], a["score"]), compare(a["vec_id"], b["vec_id"]), F.lit(0)
    )


def _top_k_in_tile(
    block: pa.Table,
    shard: pa.Table,
    dim: int,
    k: int,
    is_integral: bool,
    skip_own_id: bool,
) -> pa.Table:
    """Return one row per query with its top hits in rank order. ``shard`` must be sorted by id."""
    score_type = np.int64 if is_integral else np.float64
    left, right = _cast_operands(
        _to_matrix(block, dim, score_type), _to_matrix(shard, dim, score_type)
    )
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    repeats = np.minimum(shard["repeats"].to_numpy(), k)
    n_self_matches = np.searchsorted(ids, query_ids, "right") - np.searchsorted(
        ids, query_ids
    )

    hit_scores = [np.empty(0, score_type)]
    hit_ids = [ids[:0]]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(ids)))
    for start in range(0, len(left), batch_size):
        products = left[start : start + batch_size] @ right.T
        if products.dtype == object:
            products = products.clip(_BIGINT.min, _BIGINT.max)
        for query_index, scores in enumerate(
            products.astype(score_type, copy=False), start
        ):
            top_indices = _top_k_indices(scores, k + n_self_matches[query_index])
            if skip_own_id:
                top_indices = top_indices[ids[top_indices] != query_ids[query_index]]
            top_indices = np.repeat(top_indices, repeats[top_indices])[:k]
            hit_scores.append(scores[top_indices])
            hit_ids.append(ids[top_indices])

    hits = pa.StructArray.from_arrays(
        [np.concatenate(hit_scores), np.concatenate(hit_ids)], ["score", "vec_id"]
    )
    offsets = counts_to_offsets([len(query_hits) for query_hits in hit_ids[1:]]).astype(
        np.int32
    )
    hit_lists = pa.ListArray.from_arrays(offsets, hits)
    return pa.table(
        {
            "query_id": block["vec_id"],
            "query": block["key"],
            "node": block["shard"],
            "hits": hit_lists,
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by lowest index."""
    if len(scores) > k:
        cutoff = np.partition(scores, -k)[-k]
        indices = np.union1d(
            np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)[:k]
        )
    else:
        indices = np.arange(len(scores))
    return indices[np.lexsort((-indices, scores[indices]))[::-1][:k]]


def _to_matrix(table: pa.Table, dim: int, dtype: type) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), dtype)
    flat_indices = concat_ranges(
        np.arange(len(vectors)) * dim, vectors.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_indices] = vectors.flatten().to_numpy()
    return matrix


def _cast_operands(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to doubles for speed, or to Python ints if an integer product could lose precision."""
    doubles = left.astype(np.float64, copy=False), right.astype(np.float64, copy=False)
    if left.dtype == np.float64:
        return doubles
    score_bound = left.shape[1] * math.prod(
        np.abs(matrix).max(initial=0) for matrix in doubles
    )
    return (
        doubles
        if score_bound < _MAX_EXACT_DOUBLE_INT
        else (left.astype(object), right.astype(object))
    )
