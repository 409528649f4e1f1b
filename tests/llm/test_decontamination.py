"""Tests that suffix-array matching agrees with a brute-force sliding-window lookup."""

import random
from difflib import SequenceMatcher

import pytest

from reachmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import get_final_plan, make_df, to_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def random_two_word_text(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(["p", "Q"], k=count))


QUESTION = prose(1, 30).split()
ITEMS = [
    *[(9, " ".join(QUESTION))] * 2,
    (10, " ".join(QUESTION[15:])),
    (11, "Short item!"),
    (11, "same id, other text"),
    (None, "nameless item"),
    (12, None),
    (13, "..."),
    (14, "again and " * 30),
    *((seed, random_two_word_text(seed, 12)) for seed in range(20, 26)),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    ", ".join(QUESTION[:10]).upper(),
    f"{EDGE_CASE_TEXTS[-1]} {' '.join(QUESTION)}",
    "a short\nITEM short item and a nameless item",
    "same id other text",
    *(random_two_word_text(seed, 50) for seed in range(100, 140)),
]


@pytest.mark.parametrize(
    "block_bytes", [10**6, 300], ids=["one block", "several blocks"]
)
def test_hits_and_item_ids_match_brute_force(spark, block_bytes):
    docs_df = with_clashing_columns(make_documents_df(spark, TEXTS), "n_hit", "hits")
    benchmark_df = make_df(spark, ITEMS, BENCHMARK_SCHEMA)
    expected = brute_force.benchmark_overlaps(dict(enumerate(TEXTS)), ITEMS)
    actual = find_contamination(
        docs_df.union(docs_df), benchmark_df, block_bytes=block_bytes
    ).collect()
    assert len(actual) == len(TEXTS)
    for row in actual:
        hit_positions = [
            position for start, end in row.hits for position in range(start, end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == expected[
            row.doc_id
        ] and row.n_hit == len(hit_positions)
    longest_match_by_text = {TEXTS[row.doc_id]: row.longest_match for row in actual}
    assert [longest_match_by_text[text] for text in TEXTS[9:17]] == [
        60,
        0,
        0,
        0,
        10,
        30,
        2,
        4,
    ]

    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_final_plan(
        clean_df.select("doc_id")
    )
    assert to_sorted_rows(clean_df.select("doc_id")) == [
        (doc_id,)
        for doc_id, (_, hit_positions, _) in expected.items()
        if not hit_positions
    ]


def test_longest_matches_returns_length_and_offsets_per_item(spark):
    texts = [
        None,
        "",
        "nothing shared",
        *(random_two_word_text(seed, 40) for seed in range(30)),
    ]
    items = [(seed, random_two_word_text(seed, 25)) for seed in range(50, 60)]
    expected = []
    for item_id, item_text in items:
        matchers = (
            SequenceMatcher(
                None, *map(brute_force.words, (text, item_text)), autojunk=False
            )
            for text in texts
        )
        doc_id, match = max(
            enumerate(matcher.find_longest_match() for matcher in matchers),
            key=lambda pair: pair[1].size,
        )
        expected.append((item_id, match.size, doc_id, match.a, match.b))
    benchmark_df = make_df(spark, [*items, (1, "absent"), (2, None)], BENCHMARK_SCHEMA)
    assert (
        to_sorted_rows(
            longest_matches(
                make_documents_df(spark, texts).repartition(20), benchmark_df
            )
        )
        == expected
    )
