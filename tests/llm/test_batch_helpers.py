"""Check tokenization, n-grams, suffix arrays and other batch helpers against reference results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachmart.llm.arrays import slices_by_weight
from reachmart.llm.frames import bounded_sample, map_texts, with_struct_fields
from reachmart.llm.spans import Span, redact
from reachmart.llm.suffix_array import SuffixArray, add_separators
from reachmart.llm.words import character_ngrams, split_words
from tests.llm import brute_force
from tests.support import get_final_plan, to_sorted_rows

SEQUENCES = st.lists(st.lists(st.integers(1, 2), max_size=80), min_size=1, max_size=4)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb1 .\n\x00É\U0001f600", max_size=40),
        min_size=2,
        max_size=6,
    )
)
def test_split_words_matches_reference_and_hashes_without_collisions(texts):
    tokenized = split_words(pa.array(texts, pa.string())[1:])
    expected = [brute_force.words(text) for text in texts[1:]]
    flat_words = sum(expected, [])
    assert (tokenized.strings().to_pylist(), tokenized.counts.tolist()) == (
        flat_words,
        list(map(len, expected)),
    )
    assert (
        len(set(zip(flat_words, tokenized.hashes())))
        == len(set(flat_words))
        == len(set(tokenized.hashes()))
    )


def test_character_ngrams_respect_word_boundaries_and_hash_consistently():
    words = pa.array(["aé", "é"])
    ngrams = {
        n: (word_indices.tolist(), hashes)
        for n, word_indices, hashes in character_ngrams(words, range(1, 6))
    }
    assert {n: word_indices for n, (word_indices, _) in ngrams.items()} == {
        1: [0, 0, 1],
        2: [0, 0, 0, 1, 1],
        3: [0, 0, 1],
        4: [0],
        5: [],
    }
    assert ngrams[2][1][2] == ngrams[2][1][4] and len(set(ngrams[2][1])) == 4


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_suffix_array_finds_every_occurrence_of_every_prefix(sequences, patterns):
    sequences, patterns = sequences * 2 + [[1] * 150], patterns + sequences + [
        [1] * 100
    ]
    (text, _), (queries, offsets) = (
        add_separators(
            np.array(sum(token_lists, []), np.int32),
            np.array(list(map(len, token_lists))),
        )
        for token_lists in (sequences, patterns)
    )
    index = SuffixArray(text, 100)
    matches = {
        (pattern_id, length, position)
        for length, active_pattern_ids, lows, highs in index.search(
            queries, offsets[:-1]
        )
        for pattern_id, low, high in zip(active_pattern_ids.tolist(), lows, highs)
        for position in index.order[low:high].tolist()
    }
    text_bytes = bytes(text.tolist())
    prefixes = [
        (pattern_id, bytes(pattern[: end + 1]))
        for pattern_id, pattern in enumerate(patterns)
        for end in range(len(pattern))
    ]
    assert matches == {
        (pattern_id, len(prefix), position)
        for pattern_id, prefix in prefixes
        for position in range(len(text_bytes))
        if text_bytes.startswith(prefix, position)
    }


def test_slices_by_weight_isolates_oversized_item():
    slices = slices_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_redact_merges_overlapping_spans():
    spans = [
        Span(kind, start, end, 1.0, True)
        for kind, start, end in (("b", 2, 5), ("a", 1, 3), ("c", 5, 6))
    ]
    assert redact("0123456", spans) == "0[A][C]6"


def test_map_texts_evaluates_udf_once_and_handles_invalid_utf8(spark):
    # The second byte is deliberately invalid UTF-8.
    df = spark.range(1).select(F.unhex(F.lit("61ff")).cast("string").alias("text"))
    mapped_df = with_struct_fields(
        df,
        map_texts("text", lambda texts: [texts.to_pylist()] * 2, "a string, b string"),
    )
    filtered_df = mapped_df.filter("a = b").select("a")
    assert to_sorted_rows(filtered_df) == [("a�",)]
    assert get_final_plan(filtered_df).count("ArrowEvalPython") == 1


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        to_sorted_rows(
            bounded_sample(spark.range(5000, numPartitions=num_partitions), "id", 200)
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len(single_partition_rows) == 200
    )
