"""Group near-duplicate documents and keep one document per group.

Documents with identical shingle sets are deduplicated before the similarity join in
:mod:`skytally.llm.chosen_path`, so any number of copies of a text adds only one row to the join.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.chosen_path import ChosenPathJoin, SimilarityConfig
from skytally.llm.corpus import (
    DOCUMENT_KEY,
    select_distinct_documents,
    select_keyed_texts,
    exclude_documents,
)
from skytally.llm.shingles import MINWISE_TOKENS, ShingleSets
from skytally.llm.sieve import drop_matches
from skytally.llm.tasks import slice_batches
from skytally.operators.components import connected_components
from skytally.operators.joins import broadcast_if_small
from skytally.sources.scratch import materialize, staged

DEFAULT_SIMILARITY = SimilarityConfig()

_SET_HASH_COLUMNS = ["set_high", "set_low"]
_SKETCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [*DOCUMENT_KEY, "n_bytes", "n_shingles", *_SET_HASH_COLUMNS], pa.int64()
        ),
        "tokens": pa.list_(pa.int32()),
        "screen": pa.binary(),
    }
)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` and a ``first``-in-group flag.

    Shingles are built from the full ``text``, split on ASCII whitespace with A-Z lowercased.
    Candidate pairs are verified against the full shingle sets. ``component_id`` is the smallest
    ``doc_id`` in the document's connected component, including its own.

    A text shorter than the shingle width produces a single shingle. A text that is null or has no
    words produces none and matches nothing. Duplicate rows get identical results. Rows with the
    same id but different texts are distinct documents, and the text hash breaks ties for ``first``.
    Null ids sort last. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_keyed_texts(docs)
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(docs.sparkSession, df))

        sketches = texts.mapInArrow(
            lambda batches: (
                _compute_sketches(batch, config.shingle_words)
                for batch in slice_batches(batches)
            ),
            from_arrow_schema(_SKETCH_SCHEMA),
        )
        members = stage(sketches.withColumn("member", F.monotonically_increasing_id()))
        non_empty = members.where(F.col("n_shingles") > 0)
        exact_edges = stage(_link_identical_sets(non_empty, stage))
        distinct_sets = drop_matches(
            non_empty, exact_edges.select(F.col("b").alias("member"))
        )
        fuzzy_edges = ChosenPathJoin(
            non_empty.drop(*_SET_HASH_COLUMNS), texts, config, stage
        ).links(distinct_sets)
        components = connected_components(exact_edges.union(fuzzy_edges)).toDF(
            "member", "component"
        )

        labeled = stage(
            members.select("member", *DOCUMENT_KEY, "n_shingles").join(
                components, "member", "left"
            )
        )
        matched = labeled.where(F.col("component").isNotNull())
        canonical_keys = stage(
            matched.groupBy("component").agg(
                F.min(_document_sort_key()).alias("leader")
            )
        )
        canonical_key = F.coalesce("leader", _document_sort_key())
        return materialize(
            labeled.join(
                broadcast_if_small(canonical_keys), "component", "left"
            ).select(
                *DOCUMENT_KEY,
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == _document_sort_key()).alias("first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unchanged row for each group's first document, even if that row is duplicated."""
    groups = near_duplicate_groups(docs, config)
    drop_keys = groups.where(~F.col("first")).select(*DOCUMENT_KEY)
    canonical_counts = groups.where("first").groupBy(*DOCUMENT_KEY).count()
    duplicate_keys = materialize(
        canonical_counts.where(F.col("count") > 1).drop("count")
    )
    if duplicate_keys.isEmpty():
        return exclude_documents(docs, drop_keys)
    return exclude_documents(docs, drop_keys.union(duplicate_keys)).union(
        select_distinct_documents(docs, duplicate_keys)
    )


def _compute_sketches(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of(batch["text"], shingle_words)
    signatures = shingle_sets.minwise_tokens()
    offsets = MINWISE_TOKENS * np.arange(len(signatures) + 1, dtype=np.int32)
    columns = [
        *(batch[name] for name in DOCUMENT_KEY),
        pc.binary_length(batch["text"]).cast(pa.int64()),
        shingle_sets.sizes,
        *shingle_sets.fingerprints().view(np.int64).T,
        pa.ListArray.from_arrays(offsets, signatures.ravel()),
        [low_bytes.tobytes() for low_bytes in signatures.astype(np.uint8)],
    ]
    return pa.record_batch(columns, schema=_SKETCH_SCHEMA)


def _link_identical_sets(
    members: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return edges from the lowest member ``a`` to each other member ``b`` with the same set."""
    groups = members.groupBy(_SET_HASH_COLUMNS).agg(
        F.min("member").alias("a"), F.count("*").alias("rows")
    )
    duplicates = broadcast_if_small(stage(groups.where(F.col("rows") > 1).drop("rows")))
    edges = members.join(duplicates, _SET_HASH_COLUMNS).select(
        "a", F.col("member").alias("b")
    )
    return edges.where(F.col("a") != F.col("b"))


def _document_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("anonymous"), *DOCUMENT_KEY)
