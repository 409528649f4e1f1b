"""Tests for language identification against a reference implementation and on edge cases."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from reachmart.llm.language import (
    identify_language,
    filter_known_languages,
    train_language_model,
)
from tests.llm.support import make_documents_df, prose, with_clashing_columns
from tests.support import make_df, to_sorted_rows

TRAINING_SAMPLES = [
    (lang, prose(seed, 40, lang)) for seed, lang in enumerate(["en", "de", "en"] * 4)
]


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [(None, "unlabelled words"), ("en", None), ("xx", "123")]
    return make_df(spark, TRAINING_SAMPLES + edge_case_rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(with_clashing_columns(training, "language", "word"))


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def plain_prediction(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for lang, example in TRAINING_SAMPLES:
        for order in range(6):
            counts[lang, order].update(
                feature for word in example.split() for feature in features(word, order)
            )
    unseen_prob = 0.1 * min(
        min(counter.values()) / counter.total() for counter in counts.values()
    )
    log_scores = {"en": 0.0, "de": 0.0}
    for word in text.split():
        for order in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, order)
                if any(counts[lang, order][feature] for lang in log_scores)
            ]:
                break
        for lang, lang_counts in ((lang, counts[lang, order]) for lang in log_scores):
            log_scores[lang] += sum(
                math.log(lang_counts[feature] / lang_counts.total() or unseen_prob)
                for feature in known_features
            ) / len(known_features)
    margin = abs(log_scores["en"] - log_scores["de"]) / math.sqrt(len(text.split()))
    return max(log_scores, key=log_scores.get), 1 / (1 + math.exp(-margin))


def test_predictions_match_reference_for_known_words_and_all_backoff_orders(model):
    texts = [
        "th",
        "zu",
        "keit" * 4,
        "qingq",
        "qerq",
        "qnq",
        "qeq qhq",
        "th zu",
        prose(99, 5),
        prose(99, 5, "de"),
    ]
    languages, scores = model.predict(pa.array(texts))
    expected_languages, expected_scores = zip(*map(plain_prediction, texts))
    assert tuple(languages) == expected_languages
    assert scores == pytest.approx(expected_scores, abs=1e-5)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    texts = [
        None,
        "",
        "12 + 3 — \U0001f600",
        "́",
        "漢字 слово",
        "«SCHÜ»—GEZU 42",
        prose(7, 50_000),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts), "lang_pred", "score"
    )
    actual = to_sorted_rows(
        identify_language(docs_df, model).select("doc_id", "lang_pred", "lang_score")
    )
    assert [row[1:] for row in actual[:5]] == [("und", 0.0)] * 4 + [("en", 0.0)]
    assert [row[1] for row in actual[5:]] == ["de", "en"]
    filtered_df = filter_known_languages(docs_df, model)
    assert (filtered_df.columns, to_sorted_rows(filtered_df.select("doc_id"))) == (
        docs_df.columns,
        [(5,), (6,)],
    )


def test_model_pruned_to_max_entries_still_distinguishes_languages(training):
    pruned_model = train_language_model(training, max_entries=150)
    assert 100 < len(pruned_model.log_frequencies) <= 150
    assert list(
        pruned_model.predict(pa.array([prose(50), prose(50, lang="de")]))[0]
    ) == ["en", "de"]
