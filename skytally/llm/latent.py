"""Latent semantic analysis of text passages using a distributed randomised SVD.

The matrix has one L2-normalised TF-IDF row per passage. Its leading right singular vectors are
computed by randomly initialised subspace iteration (Halko, Martinsson and Tropp, "Finding structure
with randomness", 2011). Each multiplication by the matrix is a Spark job; only matrices with one
row per term and a fixed number of columns are ever held in full on a single node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.tasks import (
    Batches,
    slice_batches,
    counts_to_offsets,
    concat_ranges,
    slice_bounds,
    sum_over_tasks,
)
from skytally.llm.words import SPLIT_ON_NON_ALPHANUMERICS, Words, split_words
from skytally.sources.scratch import staged

PASSAGE_WORDS = 32
BUCKETS = 1 << 20

_OVERSAMPLING = 16
# Each task emits a full matrix, so keep tasks large and shrink them only to avoid idle cores.
_PASSAGES_PER_TASK = 200_000
_MIN_PASSAGES_PER_TASK = 5000
_MATRIX_SLICE_BYTES = 1 << 18
_VECTORS_IN_CACHE = 512
# Terms that occur more than once per this many rows are faster to multiply as dense columns.
_DENSE_EVERY = 14
# Cap each component's strength at the equivalent of this many benchmark passages. Dominant ones,
# such as a language's stop words, would otherwise make unrelated passages look similar.
_COMMON_DIRECTION = 4
_IDEOGRAPH = "[\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
_WIDE_PUNCTUATION = "[\u3000-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
# All of the characters above have a UTF-8 lead byte of at least this value.
_FIRST_WIDE_BYTE = 0xE3


@dataclass(frozen=True)
class SvdConfig:
    """Settings for the SVD, which by default is fitted on all corpus and benchmark passages.

    The vocabulary is the benchmark's words plus the ``corpus_terms`` most frequent corpus words.
    For a quick run, ``sample_passages`` samples whole corpus texts totalling about that many
    passages.
    """

    rank: int = 128
    power_iterations: int = 1
    sample_passages: int | None = None
    corpus_terms: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class PassageFrequencies:
    """The number of corpus passages containing each word bucket, out of ``passages`` in total."""

    counts: np.ndarray
    passages: int

    @classmethod
    def of(cls, texts: DataFrame) -> PassageFrequencies:
        """Compute frequencies over all passages in the ``text`` column."""

        def count_frequencies(batches: Batches) -> Iterator[np.ndarray]:
            counts = np.zeros(BUCKETS + 1, np.int64)
            for batch in slice_batches(batches):
                passages, _ = to_padded_rows(
                    tokenize_words(batch["text"]), PASSAGE_WORDS
                )
                buckets = np.sort(hashes_to_buckets(passages), axis=1)
                np.add.at(counts, buckets[np.diff(buckets, axis=1, prepend=0) > 0], 1)
                counts[BUCKETS] += len(passages)
            yield counts

        totals = sum_over_tasks(texts.select("text"), count_frequencies, (BUCKETS + 1,))
        return cls(totals[:BUCKETS], int(totals[BUCKETS]))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent semantic space.

    ``terms`` maps hash buckets to rows of ``idf`` and ``vectors``. Out-of-vocabulary buckets map to
    an all-zero row.
    """

    terms: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Embed each row of word hashes. The projection is linear, so embeddings can be summed."""
        counts = TermCounts(self.terms.take(hashes_to_buckets(rows)))
        return counts.times(self.vectors).take(np.argsort(counts.order), axis=0)

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        return self.idf[self.terms[hashes_to_buckets(hashes)]]


class TermCounts:
    """A count matrix built from zero-padded rows of term IDs. Row ``i`` is input row ``order[i]``.

    The few frequent terms that make up about half of any prose are stored as dense columns, and the
    rest in sparse form.
    """

    def __init__(self, rows: np.ndarray):
        self._totals = np.bincount(rows.ravel(), minlength=1)
        self._totals[0] = 0
        self._common = np.flatnonzero(self._totals * _DENSE_EVERY > len(rows))
        self._totals[self._common] = 0
        is_rare = (self._totals > 0).take(rows)
        lengths = is_rare.sum(axis=1, dtype=np.min_scalar_type(rows.shape[1]))
        self.order = np.argsort(lengths, kind="stable")
        rows = rows.take(self.order, axis=0)
        self._lengths = lengths[self.order].astype(np.int64)
        self._rare = rows.ravel().compress(is_rare.take(self.order, axis=0).ravel())

        width = len(self._common) + 1
        columns = np.zeros(len(self._totals), np.int64)
        columns[self._common] = np.arange(1, width)
        flat_indices = columns.take(rows)
        flat_indices += np.arange(len(rows))[:, None] * width
        dense = np.bincount(flat_indices.ravel(), minlength=len(rows) * width).reshape(
            -1, width
        )
        self._dense = dense[:, 1:].astype(np.float32)

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        product = _segment_sums(
            term_vectors, self._rare, counts_to_offsets(self._lengths), self._lengths
        )
        product += self._dense @ term_vectors[self._common]
        return product

    def add_transposed_times(self, row_vectors: np.ndarray, out: np.ndarray) -> None:
        out[self._common] += self._dense.T @ row_vectors
        rows = np.repeat(np.arange(len(row_vectors)), self._lengths)
        rows_by_term = rows.take(np.argsort(self._rare, kind="stable"))
        terms = np.argsort(self._totals)[np.count_nonzero(self._totals == 0) :]
        term_sums = _segment_sums(
            row_vectors,
            rows_by_term,
            counts_to_offsets(self._totals)[terms],
            self._totals[terms],
        )
        for chunk_start in range(0, len(terms), _VECTORS_IN_CACHE):
            chunk = slice(chunk_start, chunk_start + _VECTORS_IN_CACHE)
            out[terms[chunk]] += term_sums[chunk]


def fit_latent_space(
    texts: DataFrame,
    frequencies: PassageFrequencies,
    benchmark: pa.Array,
    fitting: SvdConfig,
) -> LatentSpace:
    """Fit a shared latent space, upweighting the small benchmark to match the corpus."""
    spark = texts.sparkSession
    benchmark_words = tokenize_words(benchmark)
    top_buckets = np.argsort(-frequencies.counts, kind="stable")[: fitting.corpus_terms]
    top_buckets = top_buckets[frequencies.counts[top_buckets] > 0]
    buckets = np.union1d(top_buckets, hashes_to_buckets(benchmark_words.hashes))
    buckets = buckets[buckets > 0]
    terms = np.zeros(BUCKETS, np.int32)
    terms[buckets] = np.arange(1, len(buckets) + 1)
    inverse_frequency = (1 + frequencies.passages) / (1 + frequencies.counts[buckets])
    idf = np.append(0, np.log1p(inverse_frequency)).astype(np.float32)

    corpus_df, n_corpus = _select_training_texts(texts, frequencies.passages, fitting)
    n_benchmark = max(1.0, len(benchmark_words.hashes) / PASSAGE_WORDS)
    benchmark_weight = max(1.0, n_corpus / n_benchmark)
    benchmark_df = spark.createDataFrame(pa.table({"text": benchmark})).coalesce(1)
    benchmark_df = benchmark_df.withColumn("weight", F.lit(benchmark_weight))
    weighted_df = corpus_df.withColumn("weight", F.lit(1.0)).union(benchmark_df)
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil((n_corpus + n_benchmark) / _PASSAGES_PER_TASK / cores)
    tasks = min(
        waves * cores, math.ceil((n_corpus + n_benchmark) / _MIN_PASSAGES_PER_TASK)
    )
    singular_values, basis = randomised_svd(weighted_df, terms, idf, fitting, tasks)
    damping = np.minimum(
        1, math.sqrt(_COMMON_DIRECTION * benchmark_weight) / singular_values
    )
    return LatentSpace(terms, idf, (idf[:, None] * basis * damping).astype(np.float32))


def _select_training_texts(
    texts: DataFrame, n_passages: int, fitting: SvdConfig
) -> tuple[DataFrame, int]:
    """Return all texts and their passage count, or a deduplicated sample and its target size."""
    n_sample = fitting.sample_passages
    if n_sample is None or n_sample >= n_passages:
        return texts.select("text"), n_passages
    uniform_hash = F.xxhash64(F.lit(fitting.seed), "text") / 2.0**64 + 0.5
    return (
        texts.select("text").filter(uniform_hash * n_passages <= n_sample).distinct(),
        n_sample,
    )


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into words.

    Chinese and Japanese do not use spaces, so each ideograph is treated as a word and CJK
    punctuation as a delimiter.
    """
    if _unpack_binary(texts, np.uint8).max(initial=0) >= _FIRST_WIDE_BYTE:
        texts = pc.replace_substring_regex(
            texts.cast(pa.large_string()), _WIDE_PUNCTUATION, " "
        )
        texts = pc.replace_substring_regex(texts, _IDEOGRAPH, r" \0 ")
    return split_words(texts, SPLIT_ON_NON_ALPHANUMERICS)


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (BUCKETS - 1)


def to_padded_rows(
    words: Words, width: int, margin: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes as zero-padded rows of length ``width``, and each text's row offset.

    Each text is preceded and followed by ``margin`` all-zero rows.
    """
    offsets = margin + counts_to_offsets(-(-words.counts // width) + margin)
    rows = np.zeros((offsets[-1], width), np.uint64)
    rows.ravel()[concat_ranges(offsets[:-1] * width, words.counts)] = words.hashes
    return rows, offsets


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-20)[:, None]


def randomised_svd(
    weighted: DataFrame,
    terms: np.ndarray,
    idf: np.ndarray,
    fitting: SvdConfig,
    tasks: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors (as columns) of passage matrix A.

    ``weighted`` has a ``text`` column and a ``weight`` column, which gives the number of times each
    text's passages are counted. Texts are tokenized once; each multiplication then reads the staged
    matrix using at most ``tasks`` tasks.
    """
    term_dtype = np.min_scalar_type(len(idf))

    def iter_projections(batches: Batches, basis: np.ndarray) -> Iterator[tuple]:
        """Yield the term counts, row scales and ``counts @ basis`` for each slice of A."""
        for batch in batches:
            for bounds in slice_bounds(batch["terms"], _MATRIX_SLICE_BYTES):
                rows = _unpack_binary(batch["terms"][bounds], term_dtype).reshape(
                    -1, PASSAGE_WORDS
                )
                counts = TermCounts(rows)
                scales = _unpack_binary(batch["scales"][bounds], np.float32)[
                    counts.order, None
                ]
                yield counts, scales, counts.times(basis)

    def multiply_gram(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ basis``."""
        scaled_basis = (idf[:, None] * basis).astype(np.float32, order="C")

        def compute_partial_products(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                total = np.zeros_like(scaled_basis)
                for counts, scales, projected in iter_projections(
                    [batch], scaled_basis
                ):
                    projected *= scales**2
                    counts.add_transposed_times(projected, total)
                yield total

        return idf[:, None] * sum_over_tasks(
            matrix, compute_partial_products, basis.shape
        )

    def project_gram(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
        """Compute ``basis.T @ A.T @ A @ basis``, which needs only one multiplication by A."""
        scaled_basis = (idf[:, None] * basis).astype(np.float32, order="C")

        def compute_partial_products(batches: Batches) -> Iterator[np.ndarray]:
            for _, scales, projected in iter_projections(batches, scaled_basis):
                projected *= scales
                yield projected.T @ projected

        return sum_over_tasks(matrix, compute_partial_products, (width, width))

    width = min(fitting.rank + _OVERSAMPLING, len(idf))
    basis = np.random.default_rng(fitting.seed).standard_normal((len(idf), width))
    encoded_df = _passage_matrix(weighted, terms, idf, term_dtype)
    with staged(weighted.sparkSession, encoded_df) as staged_df:
        matrix = staged_df.coalesce(tasks) if tasks else staged_df
        for _ in range(1 + fitting.power_iterations):
            basis = np.linalg.qr(multiply_gram(matrix, basis)).Q
        eigenvalues, eigenvectors = np.linalg.eigh(project_gram(matrix, basis))
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][
        : fitting.rank
    ]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _passage_matrix(
    weighted: DataFrame, terms: np.ndarray, idf: np.ndarray, term_dtype: np.dtype
) -> DataFrame:
    """Encode each text as the packed ``terms`` of its passages and their row ``scales`` in A."""

    def pack_rows(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [chunk.tobytes() for chunk in np.split(rows, offsets[1:-1])], pa.binary()
        )

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            passages, offsets = to_padded_rows(
                tokenize_words(batch["text"]), PASSAGE_WORDS
            )
            columns = np.sort(terms.take(hashes_to_buckets(passages)), axis=1)
            weights = np.repeat(batch["weight"].to_numpy(), np.diff(offsets))
            squared_norms = _squared_norms(columns, idf)
            scales = np.sqrt(
                weights / np.where(squared_norms > 0, squared_norms, np.inf)
            )
            arrays = {
                "terms": columns.astype(term_dtype),
                "scales": scales.astype(np.float32),
            }
            yield pa.record_batch(
                {name: pack_rows(rows, offsets) for name, rows in arrays.items()}
            )

    return weighted.mapInArrow(encode, "terms binary, scales binary")


def _unpack_binary(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Read the concatenated bytes of ``values`` as a ``dtype`` array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, dtype)
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:stop], dtype)


def _squared_norms(columns: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of the TF-IDF vector for each sorted row of term IDs."""
    run_starts = np.flatnonzero(np.diff(columns, axis=1, prepend=np.int32(-1)) > 0)
    tf_idf_values = (
        np.diff(run_starts, append=columns.size) * idf[columns.ravel()[run_starts]]
    )
    return np.bincount(run_starts // columns.shape[1], tf_idf_values**2, len(columns))


def _segment_sums(
    vectors: np.ndarray, indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute a sparse matrix product as a segmented sum over ``vectors[indices]``.

    Output row ``i`` is the sum of the ``counts[i]`` rows starting at ``starts[i]``. ``counts`` must
    be sorted ascending. Equal-length segments are summed together to keep the Python loop short.
    """
    sums = np.empty((len(counts), vectors.shape[1]), vectors.dtype)
    boundaries = [*np.flatnonzero(np.diff(counts, prepend=0)).tolist(), len(counts)]
    sums[: boundaries[0]] = 0
    for start, stop in pairwise(boundaries):
        length = int(counts[start])
        group_indices = indices.take(np.arange(length)[:, None] + starts[start:stop])
        ones = np.ones(length, vectors.dtype)
        group_sums = sums[start:stop]
        chunk_size = max(1, _VECTORS_IN_CACHE // length)
        for chunk_start in range(0, stop - start, chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            gathered = vectors.take(group_indices[:, chunk], axis=0).reshape(length, -1)
            ones.dot(gathered, out=group_sums[chunk].ravel())
    return sums
