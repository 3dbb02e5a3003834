"""Weighted PageRank, iterated to convergence.

Power iteration needs well over a hundred steps on a hub-and-spoke graph, where scores oscillate
between hubs and spokes. To converge faster, every few steps the scores are replaced by the linear
combination of those iterates that minimizes the residual: reduced rank extrapolation (Sidi, "Vector
extrapolation methods with applications to solution of large systems of equations and to PageRank
computations", 2008).
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import broadcast_if_small
from skytally.sources.scratch import checkpoint

STEPS_PER_CHECKPOINT = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its ``weight_out`` and PageRank ``score``. The scores sum to 1.

    ``edges`` has one row per ``origin`` and ``destination``, with a positive ``weight``. A dangling
    node distributes its score evenly across all nodes. Iteration stops once a step changes the
    scores by less than ``tolerance`` in L1 norm.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = checkpoint(edges)
    zero_weight = F.lit(0).cast(edges.schema["weight"].dataType)
    nodes = checkpoint(
        edges.select(F.stack(F.lit(2), "origin", "weight", "destination", zero_weight))
        .toDF("node", "weight")
        .groupBy("node")
        .agg(F.sum("weight").alias("weight_out"))
    )
    transitions = broadcast_if_small(checkpoint(_build_transitions(edges, nodes)))

    # The scores of dangling nodes are not redistributed here. Doing so would only scale all scores
    # by the same factor, which the final normalization already does.
    scores = nodes.select("node", F.array(F.lit(1.0)).alias("history"))
    extended_history = _extend_score_history(damping)
    residual_bound, extrapolating = math.inf, True
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = scores.join(transitions, "node").groupBy(
                F.col("destination").alias("node")
            )
            scores = contributions.agg(extended_history)
        scores = checkpoint(scores)
        total_score, residual, gram_matrix = _convergence_stats(scores)
        if not total_score or residual <= tolerance * total_score:
            break
        # Power iteration guarantees this convergence rate; stop extrapolating if it ever does worse.
        extrapolating = extrapolating and residual <= residual_bound
        residual_bound = residual * damping**STEPS_PER_CHECKPOINT
        restart_score = _extrapolate_scores(gram_matrix) if extrapolating else _latest()
        scores = scores.select("node", F.array(restart_score).alias("history"))

    score = (_latest() / (total_score or 1.0)).alias("score")
    return nodes.join(scores, "node").select("node", "weight_out", score)


def _latest() -> Column:
    """Return a node's current score, the last entry in its ``history`` since the last checkpoint."""
    return F.element_at("history", -1)


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge's transition probability as ``share``, plus a null-share self-loop per node.

    The self-loop carries the node's score history through a step, so each step reads its input once.
    """
    outgoing = edges.join(nodes, F.col("origin") == F.col("node")).select(
        "node", "destination", (F.col("weight") / F.col("weight_out")).alias("share")
    )
    return outgoing.unionByName(
        nodes.select("node", F.col("node").alias("destination")),
        allowMissingColumns=True,
    )


def _extend_score_history(damping: float) -> Column:
    """Build an aggregate over a node's incoming edges that appends its next score to its history."""
    own_history = F.max(F.when(F.isnull("share"), F.col("history")))
    incoming_score = F.coalesce(F.sum(_latest() * F.col("share")), F.lit(0.0))
    return F.concat(own_history, F.array(1 - damping + damping * incoming_score)).alias(
        "history"
    )


def _convergence_stats(
    scores: DataFrame,
) -> tuple[float | None, float | None, np.ndarray]:
    """Return the total score, the last step's L1 residual and the Gram matrix of the step deltas."""
    deltas = [
        f"(history[{step + 1}] - history[{step}])"
        for step in range(STEPS_PER_CHECKPOINT)
    ]
    pairs = list(combinations_with_replacement(range(STEPS_PER_CHECKPOINT), 2))
    total_score, residual, *inner_products = scores.selectExpr(
        f"sum(history[{STEPS_PER_CHECKPOINT}])",
        f"sum(abs({deltas[-1]}))",
        *(f"sum({deltas[i]} * {deltas[j]})" for i, j in pairs),
    ).first()
    gram_matrix = np.zeros((STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT))
    for (i, j), value in zip(pairs, inner_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    return total_score, residual, gram_matrix


def _extrapolate_scores(gram_matrix: np.ndarray) -> Column:
    """Return the weighted mean of the recent scores, with weights that minimize the residual."""
    regularized = gram_matrix / np.trace(gram_matrix) + 1e-14 * np.eye(len(gram_matrix))
    weights = np.linalg.solve(regularized, np.ones(len(gram_matrix)))
    weights /= weights.sum()
    history = F.col("history")
    return sum(
        history[step] * float(weight) for step, weight in enumerate(weights, start=1)
    )
