"""Tests for language identification, using synthetic languages that share most syllables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import language
from skytally.llm.ngrams import ngram_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, get_physical_plan

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka to mi ru se na lo pi",
    "bb": "ka to mi ru se na lo vu",
    "cc": "ка то ми ру се 漢 字",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(1000 * i + seed, 250, syllables), lang)
        for i, (lang, syllables) in enumerate(SYLLABLES.items())
        for seed in range(600 if lang == "aa" else 150)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None), rows[0], rows[0]]
    labelled_df = with_conflicting_columns(
        create_dataframe(spark, rows, LABELLED_SCHEMA).coalesce(3), "shard", "count"
    )
    return language.train_language_model(
        labelled_df, language.TrainingConfig(rows_per_language=150)
    )


def generate_held_out_samples(n_words: int) -> tuple[pa.Array, np.ndarray]:
    cases = [(lang, seed) for lang in ("aa", "bb") for seed in range(1000)]
    texts = [
        generate_text(9000 + n, n_words, SYLLABLES[lang])
        for n, (lang, _) in enumerate(cases)
    ]
    return pa.array(texts), np.array([lang for lang, _ in cases])


def test_classifies_held_out_texts(model):
    texts, labels = generate_held_out_samples(30)
    assert model.languages == ("aa", "bb", "cc")
    assert (np.array(model.predict(texts)[0].to_pylist()) == labels).mean() > 0.98


def test_scores_are_calibrated_on_short_texts(model):
    texts, labels = generate_held_out_samples(4)
    predicted, scores = model.predict(texts)
    accuracy = (np.array(predicted.to_pylist()) == labels).mean()
    assert 0.7 < accuracy < 0.97 and scores.mean() == pytest.approx(accuracy, abs=0.06)


def test_stronger_l1_penalty_selects_fewer_features(spark):
    rows = [
        (generate_text(seed, 100, SYLLABLES[lang]), lang)
        for lang in ("aa", "bb")
        for seed in range(40)
    ]
    labelled_df = create_dataframe(spark, rows, LABELLED_SCHEMA).coalesce(1)
    baseline_model, l1_model = (
        language.train_language_model(
            labelled_df, language.TrainingConfig(epochs=1, l1=l1)
        )
        for l1 in (0, 1)
    )
    assert 1 < l1_model.weights.shape[1] < baseline_model.weights.shape[1] / 2


def test_returns_prediction_for_each_edge_case_row(spark, model):
    mostly_cc = generate_text(1, 2000, SYLLABLES["aa"]) + generate_text(
        1, 100_000, SYLLABLES["cc"]
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, mostly_cc)]), "score", "lang"
    )
    predictions = collect_dicts(language.identify_languages(docs_df, model))
    undetermined = [i for i, row in enumerate(predictions) if row["lang_pred"] == "und"]
    assert undetermined == [i for i, row in enumerate(predictions) if row["score"] == 0]
    assert undetermined == [0, 1, 2, 4, 5] and predictions[-1]["lang_pred"] == "cc"
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_filter_keeps_requested_languages_and_preserves_schema(spark, model):
    texts = [generate_text(1, 50, syllables) for syllables in SYLLABLES.values()]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None, "42", (0, texts[0])]), "score", "lang_pred"
    )
    filtered_df = language.filter_by_language(docs_df, model, ["aa", "cc"])
    assert [row["doc_id"] for row in collect_dicts(filtered_df)] == [0, 2, 0]
    assert filtered_df.schema == docs_df.schema and "Exchange" not in get_physical_plan(
        filtered_df
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = language.train_language_model(
        create_dataframe(spark, [], LABELLED_SCHEMA)
    )
    (row,) = collect_dicts(
        language.identify_languages(documents(spark, ["some text"]), empty_model)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert language.identify_languages(documents(spark, []), empty_model).count() == 0


def test_ngrams_are_counted_independently_per_text():
    counts = ngram_counts(pa.array(["Abab, É", None, "b"]))
    for row, padded in enumerate(["  abab  é  ", "    ", "  b  "]):
        expected = Counter(
            padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)
        )
        values = counts.values[counts.offsets[row] : counts.offsets[row + 1]]
        assert sorted(values) == sorted(expected.values())
