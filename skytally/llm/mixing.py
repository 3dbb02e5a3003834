"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame operations.

Sampling a source at 1.4 times its word count includes each document once, plus a second copy with
probability 0.4. Independent Bernoulli sampling would miss the target by many documents. Pivotal
sampling instead pairs two undecided documents and randomly transfers expected words between them
until one is rounded up or down (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998). Each step preserves both inclusion probabilities
and the pair's total expected words. Each node of a reduction tree processes about ``fan_in``
documents and passes the remaining undecided one to its parent, so a source of any size is
distributed across the cluster and ends up within half a document of its target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.corpus import spare_name
from skytally.operators.copies import repeat_rows
from skytally.operators.joins import broadcast_if_small, null_safe_join, union_all
from skytally.operators.ordered import OrderedGroups, RowNumber
from skytally.sources.scratch import materialize, staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_KEY = ("fingerprint", "doc_id")


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others``. ``None`` matches a null source."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(others)))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        numbered = OrderedGroups.of(flagged, [], ["unnamed", "source"]).scan(
            flagged, place=RowNumber()
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns, F.lit(list(weights))[index].alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, allocated by source weight.

    Each source is capped at ``max_epochs`` times its own word count. Any shortfall is redistributed
    by weight among the sources that are still below their cap.
    """

    weigh: WeightFunction
    share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 0 or self.fan_in < 2:
            raise ValueError(
                "share and max_epochs must not be negative, nor fan_in below 2"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``copies`` to sample of each distinct row of ``doc_id``, ``source``, ``text``.

    The result also includes the document's ``size`` in words, its ``source_size`` and its source's
    ``target``. The plan is deterministic for the same rows and seed, regardless of partitioning.

    Exact duplicate rows collapse into one entry: ``repeats`` is their count and ``copies`` is their
    combined total. Null sources and null ids are treated as ordinary values. A text that is null or
    has no words has size 0 and is never sampled. Empty input produces an empty result.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        _fingerprint(docs).alias("fingerprint"),
        "doc_id",
        "source",
        n_words.alias("size"),
    )
    deduplicated = doc_sizes.groupBy(doc_sizes.columns).agg(
        F.count("*").alias("repeats")
    )
    with staged(docs.sparkSession, deduplicated) as entries:
        sources = _compute_source_targets(entries, config)
        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        expected = null_safe_join(entries, sources, ["source"]).withColumn(
            "expected", rate * F.col("repeats")
        )
        max_entries = sources.agg(F.max("entries")).first()[0] or 0
        rounded_up = _select_rounded_up_keys(expected, max_entries, config).withColumn(
            "extra", F.lit(1)
        )
        copies = F.floor("expected") + F.coalesce("extra", F.lit(0))
        return materialize(
            null_safe_join(expected, rounded_up, _KEY, "left").select(
                *entries.columns, "source_size", "target", copies.alias("copies")
            )
        )


def copies_per_row(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, splitting ``copies`` evenly among duplicates."""
    quotient = F.expr("copies div repeats")
    remainder = F.col("copies") % F.col("repeats")
    allocations = F.array(
        F.struct((quotient + 1).alias("copies"), remainder.alias("repeats")),
        F.struct(
            quotient.alias("copies"), (F.col("repeats") - remainder).alias("repeats")
        ),
    )
    other_cols = plan.drop("copies", "repeats").columns
    return repeat_rows(plan.select(*other_cols, F.inline(allocations)), "repeats")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample and replicate rows of ``docs`` according to :func:`plan_mix`, keeping all columns."""
    plan = plan_mix(docs, config).filter(F.col("copies") > 0)
    hash_col, id_col, copies_col, copy_index_col = map(
        spare_name, (*_KEY, "copies", "copy")
    )

    def join_documents(entries: DataFrame) -> DataFrame:
        copy_counts = entries.select(*_KEY, "copies").toDF(hash_col, id_col, copies_col)
        condition = [
            _fingerprint(docs) == F.col(hash_col),
            F.col("doc_id").eqNullSafe(F.col(id_col)),
        ]
        return docs.join(broadcast_if_small(copy_counts), condition)

    mixed = (
        join_documents(plan.filter(F.col("repeats") == 1))
        .withColumn(copy_index_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(copies_col, copy_index_col)
    )
    duplicates = plan.filter(F.col("repeats") > 1)
    if not duplicates.isEmpty():
        deduplicated = join_documents(duplicates).dropDuplicates([hash_col, id_col])
        mixed = mixed.union(repeat_rows(deduplicated, copies_col, spread_by=[hash_col]))
    return mixed.drop(hash_col, id_col)


def _fingerprint(docs: DataFrame) -> Column:
    """Hash the whole row. JSON encoding supports any type and preserves which column is null."""
    metadata_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    return F.xxhash64(F.to_json(F.struct(*metadata_cols), {"timeZone": "UTC"}), "text")


def _compute_source_targets(entries: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    sizes = entries.groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
        F.count("*").alias("entries"),
    )
    sources = materialize(config.weigh(materialize(sizes)))
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    cap = size * float(config.max_epochs)
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        new_rate = (
            config.share * total_words - config.max_epochs * capped_words
        ) / uncapped_weight
        if new_rate <= rate:
            break
        rate = new_rate
    return sources.select(
        "source", size, "entries", F.least(cap, weight * rate).alias("target")
    )


def _select_rounded_up_keys(
    expected: DataFrame, max_entries: int, config: MixConfig
) -> DataFrame:
    """Return the keys of entries whose expected copy count is rounded up."""
    n_leaves = F.ceil(F.col("entries") / config.fan_in)
    mass = F.col("size") * (F.col("expected") - F.floor("expected"))
    undecided = expected.filter(mass > 0).select(
        "source",
        F.pmod("fingerprint", n_leaves).alias("node"),
        F.struct(F.struct(*_KEY).alias("key"), "size", mass.alias("mass")).alias(
            "unit"
        ),
    )
    selected = []
    n_nodes = math.ceil(max_entries / config.fan_in)
    while True:
        sample = _pivotal_sample(
            F.sort_array(F.collect_list("unit")), config.seed, len(selected)
        )
        node_samples = materialize(
            undecided.groupBy("source", "node").agg(sample.alias("duels"))
        )
        selected.append(node_samples.select(F.inline("duels.winners")))
        undecided = node_samples.select(
            "source", F.floor(F.col("node") / config.fan_in).alias("node"), "duels.unit"
        )
        if n_nodes <= 1:
            break
        n_nodes = math.ceil(n_nodes / config.fan_in)
    rounded_up_residuals = undecided.filter(
        2 * F.col("unit.mass") >= F.col("unit.size")
    )
    return union_all([*selected, rounded_up_residuals.select("unit.key.*")])


def _pivotal_sample(units: Column, seed: int, level: int) -> Column:
    """Reduce a node's units to the selected keys (``winners``) and one undecided ``unit``.

    A unit's ``mass`` is its size times its inclusion probability. At each step, one unit of a pair
    receives their combined mass, capped at its size. Either it reaches the cap and is selected, or
    the other unit is left with zero mass and is rejected.
    """

    def pivot_step(state: Column, incoming: Column) -> Column:
        current = state["unit"]
        selected = state["winners"]
        mass = current["mass"] + incoming["mass"]
        upper = F.least(current["size"], mass)
        lower = F.greatest(mass - incoming["size"], F.lit(0))
        draw = F.xxhash64(F.lit(seed), F.lit(level), incoming["key"]) / 2.0**64 + 0.5

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            excess = mass - receiver["size"]
            on_select = _sampling_state(
                F.concat(selected, F.array(receiver["key"])), donor, excess
            )
            return F.when(excess >= 0, on_select).otherwise(
                _sampling_state(selected, receiver, mass)
            )

        current_receives = draw * (upper - lower) < current["mass"] - lower
        return F.when(current_receives, transfer_mass(current, incoming)).otherwise(
            transfer_mass(incoming, current)
        )

    # Start with a zero-mass placeholder, which is always rejected in the first step.
    initial_state = _sampling_state(
        F.array_repeat(units[0]["key"], 0), units[0], F.lit(0.0)
    )
    return F.aggregate(units, initial_state, pivot_step)


def _sampling_state(selected: Column, undecided: Column, mass: Column) -> Column:
    unit = F.struct(
        undecided["key"].alias("key"),
        undecided["size"].alias("size"),
        mass.alias("mass"),
    )
    return F.struct(selected.alias("winners"), unit.alias("unit"))
