"""Tests that MinHash signatures estimate weighted Jaccard similarity and clusters match an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachmart.llm.dart_minhash import dart_minhash
from reachmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from reachmart.llm.set_linking import SetLinker, find_connected_sets
from reachmart.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_rows


@pytest.mark.parametrize("size", [1, 3, 500, 50_000])
@pytest.mark.parametrize("scale", [0.001, 1, 300])
def test_signature_collision_rate_approximates_weighted_jaccard(size, scale):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    signature_a, signature_b = dart_minhash(
        np.array([size, size]), np.tile(np.arange(size), 2), weights.ravel(), 2048
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )


def test_signature_is_independent_of_batch():
    single = dart_minhash(np.array([2]), np.array([5, 6]), np.array([1, 3]), 64)
    batched = dart_minhash(
        np.array([0, 1, 2]), np.array([9, 6, 5]), np.array([70, 3, 1]), 64
    )
    assert single.all() and (batched[2] == single[0]).all() and not batched[0].any()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / max(len(a | b), 1)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.booleans(), st.sets(st.integers(0, 5))),
        min_size=1,
        max_size=25,
    )
)
def test_connected_sets_match_all_pairs_comparison_within_tiles(rows):
    tiles, is_target, sets = zip(*sorted(rows, key=lambda row: row[:2]))
    elements = np.array([element for members in sets for element in members], np.uint64)
    roots = find_connected_sets(
        np.array(list(map(len, sets))),
        elements,
        np.array(tiles),
        ~np.array(is_target),
        0.6,
    )
    pairs = (
        pair for pair in combinations(range(len(sets)), 2) if not is_target[pair[0]]
    )
    links = [
        (a, b)
        for a, b in pairs
        if tiles[a] == tiles[b] and jaccard(sets[a], sets[b]) >= 0.6
    ]
    assert dict(enumerate(roots.tolist())) == brute_force.connected_components(
        range(len(sets)), links
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [80, 20], ids=["tiled", "crowded"])
def test_large_group_preserves_connectivity_without_emitting_all_pairs(
    spark, block_bytes
):
    rng = random.Random(4)
    sets = [set(rng.sample(range(24), rng.randint(4, 6))) for _ in range(300)] + [
        {100, 101, 102, 103}
    ] * 300
    links, _ = link_one_group(spark, sets, 0.6, block_bytes)
    pairs = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if jaccard(sets[a], sets[b]) >= 0.6
    ]
    assert brute_force.connected_components(
        range(600), links
    ) == brute_force.connected_components(range(600), pairs)
    assert len(links) < len(pairs) / 20


def test_large_group_just_below_threshold_scales_linearly(spark):
    sets = [{*range(14), 100 + 2 * i, 101 + 2 * i} for i in range(3000)]
    links, read_count = link_one_group(spark, [sets[5] | {99}, *sets], 0.8, 200)
    assert set(links) == {(0, 6)} and read_count < 6 * len(sets)


def link_one_group(
    spark, sets: list[set[int]], threshold: float, block_bytes: int
) -> tuple[list[tuple], int]:
    """Link the sets as a single group and return the links and the total number of set reads across tasks."""
    packed_sets = [np.array(list(members), np.uint16).tobytes() for members in sets]
    payloads_df = make_df(spark, enumerate(packed_sets), "id long, payload binary")
    members_df = payloads_df.selectExpr(
        "7 AS group", "id", "length(payload) AS bytes", "0 AS centrality"
    )
    read_counter = spark.sparkContext.accumulator(0)

    def decode_sets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        read_counter.add(len(payloads := values.to_pylist()))
        return np.array(list(map(len, payloads))) // 2, np.frombuffer(
            b"".join(payloads), np.uint16
        ).astype(np.uint64)

    return (
        to_sorted_rows(
            SetLinker(payloads_df, decode_sets, threshold, block_bytes).link_exactly(
                members_df
            )
        ),
        read_counter.value,
    )


@pytest.mark.parametrize("at_scale", [False, True])
def test_clusters_match_brute_force(spark, setting, at_scale):
    if at_scale:
        setting(BROADCAST_SETTING, "0")
        setting(HOT_KEY_SETTING, "40")
    base_text = prose(1, 150)
    shared_prefix = prose(2, 80)
    short_text = prose(3, 49)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 60,
        *(
            replace_words(
                base_text,
                *random.Random(seed).sample(range(150), seed % 6),
                mark=f"x{seed}",
            )
            for seed in range(90)
        ),
        *(replace_words(prose(4, 200), *range(0, 20 * step, 10)) for step in range(10)),
        *(f"{shared_prefix} {prose(seed, seed % 40)}" for seed in range(100, 500)),
        *(
            short_text,
            replace_words(short_text, 20),
            replace_words(short_text, 10, 30, mark="y"),
        ),
        *(
            "Hello, World!",
            "hello world",
            "la " * 50,
            "la " * 55,
            "la " * 200,
            replace_words(EDGE_CASE_TEXTS[-1], 59_999),
        ),
    ]
    expected = brute_force.duplicate_clusters(dict(enumerate(texts)))
    assert expected[texts.index(replace_words(short_text, 20))] == texts.index(
        short_text
    ), "this pair sits exactly on the threshold"
    similarity = SimilarityConfig(block_bytes=500) if at_scale else SimilarityConfig()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), similarity=similarity
    )
    assert to_sorted_rows(clusters_df) == [
        (doc_id, cluster_id, list(expected.values()).count(cluster_id))
        for doc_id, cluster_id in expected.items()
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [("e", prose(1))] * 2 + [
        ("g", replace_words(prose(1), 9)),
        (None, prose(1)),
        ("h", None),
        ("i", None),
        ("c", ""),
    ]
    input_df = with_clashing_columns(
        make_df(spark, rows, "name string, body string"),
        "class_id",
        "signature",
        "text",
    )
    deduped_df = drop_near_duplicates(input_df, key="name", text="body")
    assert deduped_df.columns == input_df.columns
    assert to_sorted_rows(deduped_df.select("name", "class_id")) == [
        (key, "extra") for key in (None, *"cehi")
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("step", [1, -1], ids=["forwards", "backwards"])
def test_duplicate_key_resolution_is_independent_of_row_order(spark, step):
    rows = [
        (1, None, "z"),
        (1, "late", "a"),
        (1, "late", "b"),
        (1, "early", "z"),
        (2, None, "a"),
        (2, None, "b"),
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, rows[::step], "doc_id long, text string, row string")
    )
    assert to_sorted_rows(deduped_df) == [(1, "late", "b"), (2, None, "b")]
