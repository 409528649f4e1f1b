"""Tests for PII detection and redaction. All addresses and numbers are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachmart.llm.boosting import fit_calibration, fit_trees, sigmoid
from reachmart.llm.pii import find_pii, redact_pii, train_pii_model
from reachmart.llm.pii_candidates import generate_candidates, find_strict_spans
from reachmart.llm.pii_examples import synthesize_examples
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    allocating_under,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import to_sorted_rows

FRAGMENTS = (
    "a a@b .c . . 1. 255. 256 0007 4111 1111 4111111111111111 + +1 ( ) - _ @ é ٣"
)


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        synthesize_examples(make_documents_df(spark, [None, *map(prose, range(50))]))
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS.split(), " ", "\n"]), max_size=25).map("".join)
)
def test_strict_spans_match_brute_force(text):
    assert [
        span[:3] for span in find_strict_spans(text)
    ] == brute_force.strict_personal_data(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "+1", ":", "AB12"])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + " @"
    assert (
        find_strict_spans(text) == [] and len(list(generate_candidates(text, []))) <= 1
    )


@pytest.mark.parametrize(("unit", "kinds"), [("1", []), ("1 ", []), (".c", ["email"])])
def test_repetitive_input_is_scanned_within_memory_limit(unit, kinds):
    text = "a@b" + unit * 200_000
    with allocating_under(12 * len(text)):
        assert [span.kind for span in find_strict_spans(text)] == kinds


def test_trees_learn_feature_interaction_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (20_000, 3)).astype(np.uint8)
    weights = np.ones(20_000)
    true_probs = np.where((features[:, 0] > 2) ^ (features[:, 1] > 6), 0.9, 0.2)
    margins = 3 * fit_trees(
        features, rng.random(20_000) < true_probs, weights, trees=20, depth=2
    ).margins(features)
    slope, intercept = fit_calibration(
        margins, rng.random(20_000) < true_probs, weights
    )
    assert np.abs(sigmoid(slope * margins + intercept) - true_probs).mean() < 0.01


def test_precision_and_recall_on_unseen_examples(spark, model):
    held_out_df = synthesize_examples(
        make_documents_df(spark, {doc_id: prose(doc_id) for doc_id in range(100, 200)}),
        examples=3000,
    )
    rows = find_pii(held_out_df, model).collect()
    true_spans = {
        (row_index, *span) for row_index, row in enumerate(rows) for span in row.spans
    }
    detected_spans = {
        (row_index, *span[:3]): span.strict
        for row_index, row in enumerate(rows)
        for span in row.personal_data
    }
    model_spans = {span for span, is_strict in detected_spans.items() if not is_strict}
    assert len(model_spans & true_spans) > 0.95 * len(model_spans) > 500
    assert len(detected_spans.keys() & true_spans) > 0.95 * len(true_spans)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please call 2025550143 tomorrow", ["phone"]),
        ("Your order 2025550143 has shipped", []),
        ("Reach us on (202) 555-0143.", ["phone"]),
        ("jane [at] example [dot] org", ["email"]),
        ("Pay to DE89 3704 0044 0532 0130 00 today", ["iban"]),
        ("SSN: 123-45-6789", ["ssn"]),
        ("seen at 2001:db8::8a2e:370:7334 again", ["ip"]),
        ("both 4111111111111111 4012888888881881 expired", ["card", "card"]),
        ("noted +1 (202) 555-0143 192.0.2.218 today", ["phone", "ip"]),
        ("the number 4111111111111112 is nothing", []),
        (
            "On 2025-03-16 at 12:30:45, 1.250.000 people (1990-2020) read ISBN 978-3-16-148410-0.",
            [],
        ),
    ],
)
def test_detection_uses_format_and_context(model, text, expected):
    assert [span.kind for span in model.spans(pa.array([text]))[0]] == expected


def test_redaction_changes_only_pii(spark, model):
    pii_text = (
        f"{EDGE_CASE_TEXTS[-1]} \U0001f600 ann@example.com, 192.0.2.1 or 202-555-0143"
    )
    redacted_df = redact_pii(
        with_clashing_columns(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, pii_text, pii_text])
        ),
        model,
    )
    expected = [
        *EDGE_CASE_TEXTS,
        *[f"{EDGE_CASE_TEXTS[-1]} \U0001f600 [EMAIL], [IP] or [PHONE]"] * 2,
    ]
    assert to_sorted_rows(redacted_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )


def test_untrained_model_finds_only_strict_spans(spark):
    untrained_model = train_pii_model(
        synthesize_examples(make_documents_df(spark, []), examples=0)
    )
    assert [
        span.kind
        for span in untrained_model.spans(pa.array(["a@b.c (202) 555-0143"]))[0]
    ] == ["email"]
