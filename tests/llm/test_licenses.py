"""Tests for exact matching of license names and fuzzy matching of license notices."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachmart.llm.license_templates import TEMPLATES
from reachmart.llm.licenses import MIN_SCORE, build_license_index, find_licenses
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import to_sorted_rows

TEXTS = st.lists(
    st.sampled_from("MIT mit apache General public license LICENSE licenses é".split()),
    max_size=12,
)


@pytest.fixture(scope="module")
def index(spark):
    return build_license_index(
        make_documents_df(
            spark, [f"the a of to under and is {prose(seed)}" for seed in range(50)]
        )
    )


def notices(index, *texts: str) -> list[list[dict]]:
    return index.scan(pa.array(texts), MIN_SCORE)[2].to_pylist()


@settings(deadline=None)
@given(texts=st.lists(TEXTS.map("-".join), min_size=1, max_size=5))
def test_mentions_match_brute_force_and_do_not_span_documents(index, texts):
    mentions = index.scan(pa.array(texts), MIN_SCORE)[1].to_pylist()
    actual = [
        [(match["start"], match["label"]) for match in matches] for matches in mentions
    ]
    assert actual == list(map(brute_force.license_mentions, texts))


def test_each_template_matches_only_itself(index):
    actual = notices(
        index,
        *(
            f"{prose(1, 7)} {template_text} {prose(2, 7)}"
            for _, template_text in TEMPLATES
        ),
    )
    assert [
        [(match["label"], match["start"], match["score"]) for match in matches]
        for matches in actual
    ] == [[(label, 7, 1.0)] for label, _ in TEMPLATES]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# Licensed to you under the\n# Apache License, version 2.0", ["apache-2.0"]),
        ("Licensed under the Apache License, Version 1.1", []),
        ("GNU Lesser General Public License (LGPL) version 3", ["lgpl-3.0"]),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            ["cc-by-nc-4.0", "proprietary"],
        ),
        ("All seats are reserved and rights apply", []),
        ("License: the MIT under released", []),
    ],
)
def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(
    index, text, expected
):
    assert [match["label"] for match in notices(index, text)[0]] == expected


def test_missing_rare_word_lowers_score_more_than_missing_common_word(index):
    (missing_common,), (missing_rare,) = notices(
        index,
        *(f"{word} the Apache License Version 2.0" for word in ("Licensed", "under")),
    )
    assert 1 > missing_common["score"] > missing_rare["score"]


def test_find_licenses_handles_edge_cases_and_trailing_notice(spark, index):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{EDGE_CASE_TEXTS[-1]}\nReleased under the MIT License"] * 2,
        "license " * 50_000,
    ]
    licenses_df = find_licenses(
        with_clashing_columns(make_documents_df(spark, texts), "n_words"), index
    )
    assert to_sorted_rows(
        licenses_df.select(
            "doc_id", "n_words", "license_mentions.start", "license_notices.label"
        )
    ) == [
        (
            doc_id,
            len(brute_force.words(text)),
            *(([60_003], ["mit"]) if "MIT" in (text or "") else ([], [])),
        )
        for doc_id, text in enumerate(texts)
    ]
