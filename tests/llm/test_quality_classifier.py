"""Tests that the quality classifier learns only from its labels and scores documents as specified."""

import numpy as np
import pyarrow as pa
import pytest

from reachmart.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_TRAINING_CONFIG = TrainingConfig(buckets=2**12, min_steps=500, shard_bytes=20_000)


def example(key: int) -> str:
    text = prose(key, 40)
    return (
        text,
        text.upper(),
        text,
        text.replace(" ", "$$ "),
        text,
        f"{text.split()[0]} " * 40,
    )[key % 6]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, [*map(example, range(300)), None, ""])


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_rows = [(0, 1), (300, 0), (301, None), (None, 1), (999, 1), (2, 7)]
    return make_df(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(300)] + edge_case_rows,
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return train_quality_model(
        with_clashing_columns(corpus, "quality"), labels, training=SMALL_TRAINING_CONFIG
    )


def test_classifies_unseen_texts(model):
    scores = model.probabilities(pa.array(map(example, range(1002, 1302))))[1]
    assert scores[::2].min() > 0.5 > scores[1::2].max()


def test_training_is_invariant_to_partitioning_and_duplicate_rows(
    model, corpus, labels
):
    retrained_model = train_quality_model(
        corpus.union(corpus).repartition(5),
        labels.repartition(3),
        training=SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


def test_duplicate_key_yields_one_training_example(spark, model, corpus, labels):
    duplicate_key_df = make_df(
        spark,
        [(4, f"{seed} {prose(seed)}") for seed in range(200)],
        "doc_id long, text string",
    )
    retrained_model = train_quality_model(
        corpus.union(duplicate_key_df), labels, training=SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


def test_score_uses_full_text_and_is_independent_of_batch(spark, model):
    texts = [*EDGE_CASE_TEXTS, "one", f"{prose(1, 2000)} {prose(2, 40_000).upper()}"]
    scored_df = score_quality(
        with_clashing_columns(
            make_documents_df(spark, texts).coalesce(1), "quality_score"
        ),
        model,
    )
    scores = [
        score
        for _, score in to_sorted_rows(scored_df.select("doc_id", "quality_score"))
    ]
    assert scores == pytest.approx(
        [model.probabilities(pa.array([text or ""]))[1, 0] for text in texts]
    )
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < 0.5 < scores[-3]


def test_empty_labels_yield_uniform_probabilities(spark, corpus):
    model = train_quality_model(
        corpus, make_df(spark, [], LABELS_SCHEMA), training=SMALL_TRAINING_CONFIG
    )
    assert model.probabilities(pa.array(["", "words"])).tolist() == [[0.5, 0.5]] * 2
