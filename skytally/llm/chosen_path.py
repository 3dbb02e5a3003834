"""Chosen Path set similarity join that finds enough edges to connect all similar documents.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each tree
node samples one or two MinHash positions and partitions its documents by their token at each. A
pair at the threshold shares slightly more than one child per shared node on average, so its common
path tends to survive at any depth, while dissimilar pairs are separated early.

* Small nodes are compared pairwise: a permissive prefilter checks one byte of each token, then the
  candidates are verified on their full shingle sets. Only a spanning forest is emitted.
* Clusters of near duplicates never split. When a level fails to shrink the large nodes, the
  medium-sized ones are compared in tiles. Documents in the rest are verified against pivots, and
  connected documents are treated as one cluster from then on.
* Nodes that are still large at the maximum depth are also compared pairwise, in tiles.

Trees are built from ids and tokens. Texts are fetched by key, once for large nodes and once for
prefilter candidates; :mod:`skytally.llm.sieve` keeps the other texts out of those joins' shuffles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.corpus import DOCUMENT_KEY
from skytally.llm.shingles import MINWISE_TOKENS, ShingleSets, merge_components
from skytally.llm.sieve import fetch_matches
from skytally.llm.tasks import Batches
from skytally.llm.tiles import compute_group_stats, assign_tiles
from skytally.operators.joins import broadcast_if_small, union_all

# Expected number of shared children per shared node, for a pair at the threshold.
_SHARED_CHILDREN = 1.125
# Probability that the prefilter rejects a pair at the threshold.
_SCREEN_FALSE_NEGATIVE_RATE = 1e-7
# Once branching stalls, nodes of up to this many blocks are cheaper to tile than to keep splitting.
_TILED_BLOCKS = 4
# At this size and above, a group's most frequent tokens do not depend on which members a tree finds.
_CONSENSUS_MEMBERS = 16
# Repetitive texts have few distinct shingles, so assume at least one per this many bytes.
_BYTES_PER_SHINGLE = 16
_EDGE_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of their shingle sets.

    ``percent`` is the similarity threshold and ``shingle_words`` is the shingle length.

    ``recall`` holds in the worst case: a pair exactly at the threshold whose documents stay in
    large nodes down to ``max_depth``. With the defaults, a pair at the threshold whose shingles are
    uncommon is missed about once in ten million times.

    A node is small if at most ``leaf_size`` documents are outside its largest known cluster. A task
    compares two blocks at once, each of about ``leaf_size`` documents or ``block_shingles``.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.99
    leaf_size: int = 512
    block_shingles: int = 1_000_000
    max_depth: int = 24
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )
        if (
            min(self.shingle_words, self.leaf_size, self.block_shingles, self.max_depth)
            < 1
        ):
            raise ValueError("sizes and depths must be at least 1")

    @property
    def branching(self) -> float:
        """The mean number of MinHash positions sampled per node."""
        return _SHARED_CHILDREN * 100 / self.percent

    @property
    def trees(self) -> int:
        """The minimum number of independent trees needed to reach the target recall."""
        n_trees = 1
        while self.miss_chance(n_trees, self.max_depth) > 1 - self.recall:
            n_trees += 1
        return n_trees

    @property
    def screen_tokens(self) -> int:
        """The minimum number of matching tokens for a pair to pass the prefilter."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), _SCREEN_FALSE_NEGATIVE_RATE)
        )

    def miss_chance(self, n_trees: int, depth: int) -> float:
        """Return the probability that a threshold pair shares no node at ``depth`` in any tree."""
        match_rates = np.arange(MINWISE_TOKENS + 1) / MINWISE_TOKENS
        min_branches, extra_prob = divmod(self.branching, 1)
        extinction_prob = np.zeros_like(match_rates)
        for _ in range(depth):
            fail_prob = 1 - match_rates * (1 - extinction_prob)
            extinction_prob = fail_prob**min_branches * (
                1 - extra_prob + extra_prob * fail_prob
            )
        return float(self._agreements() @ extinction_prob**n_trees)

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        n, p = MINWISE_TOKENS, self.percent / 100
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


class ChosenPathJoin:
    """Finds similarity edges between the ``member`` ids in ``sketches``.

    ``sketches`` also holds each member's document key, ``n_bytes``, ``n_shingles``, ``tokens`` and
    their low bytes as ``screen``. ``texts`` maps each key to its ``text``. ``materialize`` persists
    a DataFrame to shared storage.
    """

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        config: SimilarityConfig,
        materialize: Callable[[DataFrame], DataFrame],
    ):
        self._sketches, self._texts = sketches, texts
        self._similarity = config
        self._store = materialize

    def links(self, distinct_sketches: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` with the same connected components as the similarity graph.

        ``distinct_sketches`` holds the sketches to join, one per distinct set, and is read once.
        """
        level = self._counted(
            self._in_company(self._children(self._roots(distinct_sketches)))
        )
        edges, leaves = [], []
        # Narrow these to the documents in large nodes, so that no level joins the whole corpus.
        sketches = self._sketches.drop("screen")
        texts = self._texts
        is_large = F.col("other_load") > 1
        prev_large_row_count = math.inf
        for _ in range(1, self._similarity.max_depth):
            large_row_count = level.filter(is_large).count()
            if stalled := 2 * large_row_count > prev_large_row_count:
                is_large = F.col("other_load") > _TILED_BLOCKS
                large_row_count = level.filter(is_large).count()
            if not large_row_count:
                break
            sketches = self._matching(sketches, level.filter(is_large).select("member"))
            if stalled:
                if texts is self._texts:
                    texts = self._matching(texts, sketches.select(*DOCUMENT_KEY))
                pivot_groups = self._around_pivots(level.filter(is_large))
                edges.append(self._confirmed(pivot_groups, sketches, texts))
                leaves.append(level.filter(~is_large))
                level = self._counted(
                    _relabel_clusters(level.filter(is_large), edges[-1])
                )
                if not (large_row_count := level.filter(is_large).count()):
                    break
            prev_large_row_count = large_row_count
            leaves.append(level.filter(~is_large))
            large_nodes = broadcast_if_small(
                level.filter(is_large).select("group", "member", "cluster")
            )
            level = self._counted(self._children(sketches.join(large_nodes, "member")))
        candidates = self._screened(union_all([*leaves, level]))
        return union_all(
            [*edges, self._confirmed(candidates, self._sketches, self._texts)]
        )

    def _roots(self, sketches: DataFrame) -> DataFrame:
        """Assign every member to the root of every tree as a singleton cluster."""
        seed = self._similarity.seed
        n_trees = self._similarity.trees
        roots = F.lit([seed << 32 | tree for tree in range(n_trees)])
        return sketches.select(
            F.explode(roots).alias("group"),
            "member",
            F.col("member").alias("cluster"),
            "tokens",
        )

    def _matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return self._store(fetch_matches(df, keys, keys.columns, "left_semi"))

    def _children(self, nodes: DataFrame) -> DataFrame:
        """Assign each member of a node to one child per sampled MinHash position."""
        uniform_draw = F.xxhash64("group") / 2.0**64 + 0.5
        selections = F.sequence(
            F.lit(1), F.floor(self._similarity.branching + uniform_draw)
        )
        position = F.pmod(F.xxhash64("group", "selection"), F.lit(MINWISE_TOKENS)).cast(
            "int"
        )
        child_id = F.xxhash64("group", "selection", F.col("tokens")[position])
        exploded = nodes.withColumn("selection", F.explode(selections))
        return exploded.select(child_id.alias("group"), "member", "cluster")

    def _in_company(self, nodes: DataFrame) -> DataFrame:
        """Drop single-document nodes, which make up most of the first level."""
        nodes = self._store(nodes.drop("cluster"))
        shared_ids = (
            nodes.groupBy("group").count().filter(F.col("count") > 1).select("group")
        )
        return self._matching(nodes, self._store(shared_ids)).withColumn(
            "cluster", F.col("member")
        )

    def _counted(self, nodes: DataFrame) -> DataFrame:
        """Attach group statistics, keeping only nodes where an edge could still merge clusters."""
        members = nodes.withColumn("load", F.lit(1 / self._similarity.leaf_size))
        return self._store(
            members.join(
                broadcast_if_small(self._store(compute_group_stats(members))), "group"
            )
        )

    def _around_pivots(self, large_nodes: DataFrame) -> DataFrame:
        """Group each member with its most frequent pivot, where a pivot is a node's minimum id.

        Non-pivot members are labelled as one cluster, so the pivot is included in all their tiles.
        """
        pivots = self._store(
            large_nodes.groupBy("group").agg(F.min("member").alias("pivot"))
        )
        pivot_counts = (
            large_nodes.join(broadcast_if_small(pivots), "group")
            .groupBy("member", "pivot")
            .count()
        )
        assignments = (
            pivot_counts.filter(F.col("member") != F.col("pivot"))
            .groupBy("member")
            .agg(F.min(F.struct(-F.col("count"), "pivot"))["pivot"].alias("group"))
        )

        def build_member(id_col: str, cluster: int) -> Column:
            return F.struct(
                F.col(id_col).alias("member"), F.lit(cluster).alias("cluster")
            )

        pivot_and_member = F.array(build_member("group", 0), build_member("member", 1))
        return assignments.select("group", F.inline(pivot_and_member)).distinct()

    def _screened(self, leaves: DataFrame) -> DataFrame:
        """Return candidate groups that pass the token prefilter, deduplicated across trees."""
        config = self._similarity
        member = F.struct("n_shingles", "member", "cluster", "screen")
        # Without their texts, twice as many members fit in a tile.
        rescaled = leaves.withColumns(
            {name: F.col(name) / 2 for name in ("main_load", "other_load")}
        )
        assignments = assign_tiles(rescaled).select("tile", "member", "cluster")
        tiles = (
            fetch_matches(self._sketches, assignments, ["member"])
            .groupBy("tile")
            .agg(F.collect_list(member).alias("members"))
        )
        return tiles.mapInArrow(
            lambda batches: _screen_candidates(batches, config),
            "group bigint, member bigint, cluster bigint",
        ).distinct()

    def _confirmed(
        self, groups: DataFrame, sketches: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Verify each group on full shingle sets, and link matching members to a root ``a``."""
        config = self._similarity
        member_loads = sketches.select(
            "member", *DOCUMENT_KEY, text_load(config).alias("load")
        )
        members = self._store(groups.join(member_loads, "member"))
        with_stats = members.join(
            broadcast_if_small(self._store(compute_group_stats(members))), "group"
        )
        assignments = assign_tiles(with_stats).select("tile", "member", *DOCUMENT_KEY)
        tiles = (
            fetch_matches(texts, assignments, DOCUMENT_KEY)
            .groupBy("tile")
            .agg(F.collect_set(F.struct("member", "text")).alias("members"))
        )
        return self._store(
            tiles.mapInArrow(
                lambda batches: _verify_candidates(batches, config), _EDGE_SCHEMA
            )
        )


def text_load(config: SimilarityConfig) -> Column:
    """Return the fraction of a block that a document's full text occupies during comparison."""
    size = F.greatest("n_shingles", F.col("n_bytes") / _BYTES_PER_SHINGLE)
    block_fraction = F.least(size / config.block_shingles, F.lit(1.0))
    return F.greatest(block_fraction, F.lit(1 / config.leaf_size))


def _relabel_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each linked member's cluster id to the smallest root it is linked to."""
    roots = edges.groupBy(F.col("b").alias("member")).agg(F.min("a").alias("root"))
    cluster = F.coalesce("root", "cluster").alias("cluster")
    return nodes.join(roots, "member", "left").select("group", "member", cluster)


def _screen_candidates(batches: Batches, config: SimilarityConfig) -> Batches:
    """Prefilter each tile by sorting members by size and comparing pairs at increasing offsets."""
    min_matches = config.screen_tokens
    for batch in batches:
        tiles = batch["members"].value_parent_indices().to_numpy()
        rows = batch["members"].flatten()
        rows = rows.take(np.lexsort((rows.field("n_shingles").to_numpy(), tiles)))
        sizes, members, clusters = (rows.field(i).to_numpy() for i in range(3))
        signatures = np.frombuffer(b"".join(rows.field("screen").to_pylist()), np.uint8)
        signatures = signatures.reshape(-1, MINWISE_TOKENS)

        roots = np.arange(len(rows))
        left = np.arange(len(rows))
        offset = 1
        while len(left := left[left + offset < len(rows)]):
            right = left + offset
            passes_size_filter = 100 * sizes[left] >= config.percent * sizes[right]
            left = left[(tiles[left] == tiles[right]) & passes_size_filter]
            a = left[(clusters[left] != clusters[left + offset])]
            a = a[roots[a] != roots[a + offset]]
            matches = signatures.take(a, axis=0) == signatures.take(a + offset, axis=0)
            a = a[np.bitwise_count(matches.view(np.uint64)).sum(axis=1) >= min_matches]
            roots = merge_components(roots, a, a + offset)
            offset += 1

        groups = _assign_group_ids(roots, members, signatures)
        candidates = pa.record_batch(
            {"group": groups, "member": members, "cluster": clusters}
        )
        yield candidates.filter(np.bincount(roots)[roots] > 1)


def _assign_group_ids(
    roots: np.ndarray, members: np.ndarray, signatures: np.ndarray
) -> np.ndarray:
    """Assign group ids that are likely to match across tiles, so each group is verified once.

    Small groups use their minimum member id. Large groups use a hash of their most frequent tokens.
    """
    group_ids = members.copy()
    np.minimum.at(group_ids, roots, members)
    for root in np.flatnonzero(np.bincount(roots) >= _CONSENSUS_MEMBERS):
        consensus = bytes(
            int(np.bincount(column).argmax()) for column in signatures[roots == root].T
        )
        group_ids[root] = np.frombuffer(
            hashlib.blake2b(consensus, digest_size=8).digest(), np.int64
        )[0]
    return group_ids[roots]


def _verify_candidates(batches: Batches, config: SimilarityConfig) -> Batches:
    """Link each member ``b`` to the minimum id ``a`` of its connected component within the tile."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in batch["members"]:
            rows = tile.values.take(np.argsort(tile.values.field("member").to_numpy()))
            shingle_sets = ShingleSets.of(rows.field("text"), config.shingle_words)
            intersections = shingle_sets.intersections()
            unions = shingle_sets.sizes[:, None] + shingle_sets.sizes - intersections
            indices = np.arange(len(rows))
            roots = merge_components(
                indices.copy(),
                *np.nonzero(100 * intersections >= config.percent * unions),
            )
            members = rows.field("member").to_numpy()
            edges.append(np.stack([members[roots], members])[:, roots != indices])
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])
