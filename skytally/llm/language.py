"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal and elastic-net regularisation (McMahan et al., "Ad click
prediction: a view from the trenches", 2013). Each epoch trains on the shards of the sample in
parallel and averages their optimiser states. Temperature scaling, fitted on held-out snippets, then
turns the logits into calibrated probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import cycle, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.corpus import spare_name
from skytally.llm.ngrams import BUCKETS, ngram_counts, tf_idf
from skytally.llm.tasks import (
    Batches,
    iter_tuples,
    slice_batches,
    slice_bounds,
    sum_over_tasks,
)
from skytally.sources.scratch import staged

UNDETERMINED = "und"
# Together with the bucket count, this bounds the size of the model sent to each task.
MAX_LANGUAGES = 256

# Sampled texts are split by cycling through these lengths, so training also covers short texts.
_SNIPPET_CHARS = (128, 16, 256, 32, 512, 64)
_CALIBRATE_EVERY = 5
_SNIPPETS_PER_STEP = 32
_SHARD_CHARS = 1_000_000
_TEMPERATURES = np.geomspace(0.2, 5, 41)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. About ``rows_per_language`` texts are sampled per language."""

    rows_per_language: int = 1000
    epochs: int = 2
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights, which are zero wherever ``|z| <= l1``.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` squared gradients.
        """
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(n)) / self.learning_rate + self.l2
        )


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one row per language. ``columns`` maps each hash bucket to a column of
    ``weights``; unused buckets map to an all-zero column.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        logits = np.empty((len(texts), len(self.languages)))
        for bounds in slice_bounds(texts):
            features = tf_idf(texts[bounds], self.idf)
            columns = self.columns[features.columns]
            for lang_idx, weights in enumerate(self.weights):
                logits[bounds, lang_idx] = features.row_sums(
                    weights[columns] * features.values
                )
        return logits

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predicted = pa.array(self.languages).take(probs.argmax(axis=1))
        scores = probs.max(axis=1) * has_letter.to_numpy(zero_copy_only=False)
        return pc.if_else(has_letter, predicted, UNDETERMINED), scores


def train_language_model(
    labelled: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    Document frequencies are computed over all rows, while the weights are fitted on a deduplicated
    sample sized by ``training``. Rows with a null language or no letters are dropped; if none
    remain, the returned model has no languages.
    """
    spark = labelled.sparkSession
    df = labelled.select("text", F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    counts = dict(df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    df = df.filter(F.col("text").rlike(r"\p{L}"))
    idf, seen = _compute_idf(df)

    with staged(spark, _sample_per_language(df, counts, training)) as sample:
        char_counts = dict(
            sample.groupBy("lang").agg(F.sum(F.length("text"))).collect()
        )
        model = LanguageModel(
            tuple(sorted(char_counts)),
            idf,
            _assign_column_indices(seen),
            np.empty((0, 0)),
        )
        if not char_counts:
            return model
        n_shards = math.ceil(sum(char_counts.values()) / _SHARD_CHARS)
        shards = (
            sample.select(
                F.pmod(F.hash("text"), F.lit(n_shards)).alias("shard"), "lang", "text"
            )
            .repartition(n_shards, "shard")
            .sortWithinPartitions("shard", "lang", "text")
        )
        model = _fit_weights(model, shards, n_shards, training)
        return replace(model, temperature=_fit_temperature(model, shards))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties resolve to the first language in code point order. Rows are scored
    independently. Existing ``lang_pred`` and ``score`` columns are overwritten; others are kept.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(model.predict(texts), ["lang_pred", "score"])

    prediction_col = spare_name("prediction")
    return (
        docs.withColumn(prediction_col, predict("text"))
        .withColumns(
            {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
        )
        .drop(prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    allowed = list(model.languages if languages is None else languages)

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        predicted, scores = model.predict(texts)
        return pc.and_(
            pc.is_in(predicted, pa.array(allowed, pa.string())), scores >= min_score
        )

    return docs.filter(is_accepted("text"))


def _compute_idf(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed IDF of each bucket and a mask of the buckets seen in any text."""

    def count_frequencies(batches: Batches) -> Iterator[np.ndarray]:
        frequencies = np.zeros(BUCKETS + 1, np.int64)
        for batch in slice_batches(batches):
            np.add.at(frequencies, ngram_counts(batch["text"]).columns, 1)
            frequencies[BUCKETS] += batch.num_rows
        yield frequencies

    totals = sum_over_tasks(df.select("text"), count_frequencies, (BUCKETS + 1,))
    frequencies = totals[:BUCKETS]
    n_texts = totals[BUCKETS]
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(
        np.float32
    ), frequencies > 0


def _assign_column_indices(is_used: np.ndarray) -> np.ndarray:
    """Number the used entries consecutively from 1 and map all others to column 0."""
    return np.cumsum(is_used) * is_used


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], training: TrainingConfig
) -> DataFrame:
    lang_row_count = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit(list(counts.values())).cast("array<bigint>"),
    )[F.col("lang")]
    uniform_hash = F.xxhash64(F.lit(training.seed), "text") / 2.0**64 + 0.5
    return df.filter(
        uniform_hash * lang_row_count <= training.rows_per_language
    ).distinct()


def _snippets_by_shard(
    batches: Batches, languages: tuple[str, ...], calibrating: bool
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each shard's snippets and labels from either the calibration or the training split."""

    def iter_snippets(text: str) -> Iterator[str]:
        start = 0
        for snippet_number, length in enumerate(cycle(_SNIPPET_CHARS), 1):
            if start >= len(text):
                return
            if (snippet_number % _CALIBRATE_EVERY == 0) == calibrating:
                yield text[start : start + length]
            start += length

    for _, shard in groupby(iter_tuples(batches), itemgetter(0)):
        texts, labels = [], []
        for _, language, text in shard:
            texts += iter_snippets(text)
            labels += [languages.index(language)] * (len(texts) - len(labels))
        yield pa.array(texts, pa.string()), np.array(labels, np.int64)


def _fit_weights(
    model: LanguageModel, shards: DataFrame, n_shards: int, training: TrainingConfig
) -> LanguageModel:
    def run_epoch(initial_state: np.ndarray, epoch: int) -> np.ndarray:
        def compute_deltas(batches: Batches) -> Iterable[np.ndarray]:
            for texts, labels in _snippets_by_shard(
                batches, model.languages, calibrating=False
            ):
                shard_state = initial_state.copy()
                order = np.random.default_rng([training.seed, epoch]).permutation(
                    len(texts)
                )
                for indices in np.array_split(
                    order, math.ceil(len(order) / _SNIPPETS_PER_STEP)
                ):
                    _ftrl_step(
                        shard_state,
                        model,
                        texts.take(indices),
                        labels[indices],
                        training,
                    )
                yield shard_state - initial_state

        mean_delta = (
            sum_over_tasks(shards, compute_deltas, initial_state.shape) / n_shards
        )
        return initial_state + mean_delta.astype(np.float32)

    state = np.zeros((2, model.columns.max() + 1, len(model.languages)), np.float32)
    for epoch in range(training.epochs):
        state = run_epoch(state, epoch)
    weights = training.weights(*state)
    is_used = weights.any(axis=1)
    pruned = np.concatenate([weights[:1], weights[is_used]])
    return replace(
        model,
        columns=_assign_column_indices(is_used)[model.columns],
        weights=pruned.T.copy(),
    )


def _ftrl_step(
    state: np.ndarray,
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Apply one mini-batch FTRL update to ``state`` in place, for the active features only."""
    sparse = tf_idf(texts, model.idf)
    active, col_indices = np.unique(model.columns[sparse.columns], return_inverse=True)
    features = np.zeros((len(texts), len(active)), np.float32)
    features[np.repeat(np.arange(len(texts)), np.diff(sparse.offsets)), col_indices] = (
        sparse.values
    )
    features[:, active == 0] = 0

    z, n = state[:, active]
    weights = training.weights(z, n)
    errors = np.exp(_log_softmax(features @ weights))
    errors[np.arange(len(labels)), labels] -= 1
    gradient = features.T @ errors
    updated_n = n + gradient**2
    sigma = (np.sqrt(updated_n) - np.sqrt(n)) / training.learning_rate
    state[:, active] = z + gradient - sigma * weights, updated_n


def _fit_temperature(model: LanguageModel, shards: DataFrame) -> float:
    """Return the temperature minimising log loss on the calibration split, or 1 if it is empty."""

    def compute_losses(batches: Batches) -> Iterator[np.ndarray]:
        for texts, labels in _snippets_by_shard(
            batches, model.languages, calibrating=True
        ):
            logits, target_indices = model.logits(texts), (
                np.arange(len(labels)),
                labels,
            )
            yield np.array(
                [-_log_softmax(logits / t)[target_indices].sum() for t in _TEMPERATURES]
            )

    losses = sum_over_tasks(shards, compute_losses, _TEMPERATURES.shape)
    return float(_TEMPERATURES[losses.argmin()]) if losses.any() else 1.0


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
