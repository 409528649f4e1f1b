"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches it
for every suffix of every benchmark item. This gives the length and location of the longest exact match
at each position. The corpus is never shuffled; the benchmark is sent to the tasks in blocks of bounded size.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.names import unique_column_name
from reachmart.llm.arrays import (
    to_list_array,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    is_run_start,
)
from reachmart.llm.frames import (
    map_batches,
    map_texts,
    sanitize_utf8,
    text_chunks,
    with_struct_fields,
)
from reachmart.llm.suffix_array import (
    SuffixArray,
    distances_to_separator,
    add_separators,
)
from reachmart.llm.words import split_words
from reachmart.session import materialize_as_table

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_MIN_SHARD_BYTES = 2 * 2**20
_FINDINGS_SCHEMA = "n_words long, longest_match long, hits array<struct<start: long, end: long>>, item_ids array<string>"


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items, encoded as separator-delimited sequences of word IDs."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        tokens = split_words(table["text"].combine_chunks())
        vocabulary, word_ids = tokens.distinct()
        return cls(
            table["item_id"].combine_chunks(),
            vocabulary,
            *add_separators(word_ids + 1, tokens.counts),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    @property
    def shard_bytes(self) -> int:
        """The shard size, scaled with the block so that searching a shard costs about as much as indexing it."""
        return max(_MIN_SHARD_BYTES, 4 * len(self.words))

    def index(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        """Return a shard's suffix array and document offsets. Out-of-vocabulary words act as separators."""
        tokens = split_words(texts)
        word_ids, offsets = add_separators(
            tokens.numbers_in(self.vocabulary), tokens.counts
        )
        return SuffixArray(word_ids, int(self.lengths.max(initial=0))), offsets

    def findings(self, texts: pa.Array, window: int) -> list:
        """Compute the ``_FINDINGS_SCHEMA`` columns for a shard."""
        index, offsets = self.index(texts)
        doc_by_position = lengths_to_segment_ids(np.diff(offsets))
        item_by_position = lengths_to_segment_ids(self.lengths + 1)
        min_lengths = np.clip(self.lengths, 1, window)[item_by_position]
        starts = np.flatnonzero(distances_to_separator(self.words) >= min_lengths)

        # Past the window size, matches can only be extended. Record that in a difference array and sum it later.
        match_lengths = np.zeros(offsets[-1], np.int64)
        length_deltas = np.zeros(len(index.order) + 1, np.int64)
        doc_item_keys = [np.zeros(0, np.int64)]
        for length, suffixes, low, high in index.search(self.words, starts):
            # Ranges for one match length are equal or disjoint, and each counts once however many suffixes share it.
            if length > window:
                length_deltas[low] += 1
                length_deltas[high] -= 1
            elif (is_window := min_lengths[starts[suffixes]] == length).any():
                lows, first_indices, range_ids = np.unique(
                    low[is_window], return_index=True, return_inverse=True
                )
                highs = high[is_window][first_indices]
                suffix_items = item_by_position[starts[suffixes[is_window]]]
                positions = index.positions(lows, highs)
                match_lengths[positions] = length
                range_doc_keys = np.unique(
                    lengths_to_segment_ids(highs - lows) * len(texts)
                    + doc_by_position[positions]
                )
                doc_counts = np.bincount(range_doc_keys // len(texts))
                item_indices, ranges = np.divmod(
                    np.unique(suffix_items * len(lows) + range_ids), len(lows)
                )
                doc_indices = range_doc_keys[
                    expand_ranges(
                        lengths_to_offsets(doc_counts)[ranges], doc_counts[ranges]
                    )
                ] % len(texts)
                doc_item_keys.append(
                    np.unique(
                        doc_indices * len(self.ids)
                        + np.repeat(item_indices, doc_counts[ranges])
                    )
                )
        match_lengths[index.order] += np.cumsum(length_deltas)[:-1]

        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate(doc_item_keys)), max(len(self.ids), 1)
        )
        item_ids = to_list_array(
            self.ids.cast(pa.string()).take(item_indices),
            np.bincount(doc_indices, minlength=len(texts)),
        )
        max_lengths = np.maximum.reduceat(match_lengths, offsets[:-1])
        return [
            np.diff(offsets) - 1,
            max_lengths,
            _covered_ranges(match_lengths, doc_by_position, offsets),
            item_ids,
        ]

    def longest_matches(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Return the longest match for each item that shares a word with the shard; ties go to the earliest match."""
        documents = documents.sort_by("id")
        index, offsets = self.index(documents["text"])
        starts = np.flatnonzero(self.words)
        item_by_position = lengths_to_segment_ids(self.lengths + 1)
        lengths, lows, highs = np.zeros((3, len(starts)), np.int64)
        for length, suffixes, low, high in index.search(self.words, starts):
            lengths[suffixes], lows[suffixes], highs[suffixes] = length, low, high

        max_lengths = np.ones(len(self.ids), np.int64)
        np.maximum.at(max_lengths, item_by_position[starts], lengths)
        candidates = np.flatnonzero(lengths == max_lengths[item_by_position[starts]])
        ranges, range_ids = np.unique(
            np.stack([lows[candidates], highs[candidates]]), axis=1, return_inverse=True
        )
        min_positions = np.minimum.reduceat(
            index.positions(*ranges), lengths_to_offsets(ranges[1] - ranges[0])[:-1]
        )[range_ids]
        sort_order = np.lexsort((min_positions, item_by_position[starts[candidates]]))
        selected = sort_order[
            is_run_start(item_by_position[starts[candidates[sort_order]]])
        ]

        item_positions = starts[candidates[selected]]
        doc_positions = min_positions[selected]
        item_indices = item_by_position[item_positions]
        doc_indices = np.searchsorted(offsets, doc_positions, "right") - 1
        return pa.record_batch(
            {
                "item_id": self.ids.take(item_indices),
                "match_words": max_lengths[item_indices],
                "id": documents["id"].take(doc_indices),
                "doc_word": doc_positions - offsets[doc_indices],
                "item_word": item_positions - self.offsets[item_indices],
            }
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``key`` with the passages it shares with ``benchmark`` (columns ``item_id`` and ``text``).

    A match must span at least ``window`` words, or all of a shorter item. ``hits`` holds the word ranges
    covered by matches, ``n_hit`` their total length, ``longest_match`` the word count of the longest match, and
    ``item_ids`` the matched items as distinct sorted strings; a null id becomes the empty string.

    Null and empty texts have no words and never match, on either side. Duplicate rows don't affect the result,
    but different texts with the same key each get a row. Other columns are ignored, and an empty benchmark
    produces no matches. Long texts are searched without splitting, and an empty corpus returns no rows.
    """
    corpus_df = documents.select(
        F.col(key).alias("id"),
        F.col(text).alias("text"),
        F.xxhash64(text).alias("version"),
    )

    def scan_block(items: _Items) -> DataFrame:
        findings = map_texts(
            "text",
            lambda texts: items.findings(texts, window),
            _FINDINGS_SCHEMA,
            items.shard_bytes,
        )
        return with_struct_fields(corpus_df, findings).drop("text")

    def union_arrays(column_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column_name))))

    non_null_item_ids = F.transform(
        "item_ids", lambda item_id: F.coalesce(item_id, F.lit(""))
    )
    merged_df = (
        _scan_blocks(benchmark, block_bytes, scan_block)
        .withColumn("item_ids", non_null_item_ids)
        .groupBy("id", "version", "n_words")
        .agg(
            F.max("longest_match").alias("longest_match"),
            _merge_ranges(union_arrays("hits")).alias("hits"),
            union_arrays("item_ids").alias("item_ids"),
        )
    )
    n_hit = F.aggregate(
        "hits", F.lit(0).cast("long"), lambda acc, hit: acc + hit["end"] - hit["start"]
    )
    return merged_df.select(
        F.col("id").alias(key),
        "n_words",
        n_hit.alias("n_hit"),
        "longest_match",
        "hits",
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged and without a shuffle."""
    temp_col = unique_column_name(documents, "findings")

    def drop_matches(df: DataFrame, items: _Items) -> DataFrame:
        findings = map_texts(
            text,
            lambda texts: items.findings(texts, window),
            _FINDINGS_SCHEMA,
            items.shard_bytes,
        )
        return (
            df.withColumn(temp_col, findings)
            .filter(F.col(temp_col)["longest_match"] == 0)
            .drop(temp_col)
        )

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    clean_df = drop_matches(documents, next(blocks))
    for items in blocks:
        clean_df = drop_matches(materialize_as_table(clean_df), items)
    return clean_df


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the longest exact match, of any length, for each ``item_id`` that shares a word with the corpus.

    The match is ``match_words`` long and starts at the zero-based offsets ``doc_word`` in document ``key`` and
    ``item_word`` in the item. Ties are broken by the lowest ``key``, then ``doc_word``, then ``item_word``.
    """
    corpus_df = documents.select(
        F.col(key).alias("id"), sanitize_utf8(text).alias("text")
    )
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    key_type = corpus_df.dtypes[0][1]

    def scan_block(items: _Items) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in text_chunks(batch["text"], items.shard_bytes):
                    yield items.longest_matches(batch[shard])

        schema = f"item_id {item_type}, match_words long, id {key_type}, doc_word long, item_word long"
        return map_batches(corpus_df, search_partition, schema)

    best_match = F.min(
        F.struct(-F.col("match_words"), "id", "doc_word", "item_word", "match_words")
    ).alias("best")
    best_matches_df = (
        _scan_blocks(benchmark, block_bytes, scan_block)
        .groupBy("item_id")
        .agg(best_match)
    )
    position_cols = F.col("best.id").alias(key), "best.doc_word", "best.item_word"
    return best_matches_df.select("item_id", "best.match_words", *position_cols)


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_Items]:
    """Yield the benchmark in one or more blocks of about ``block_bytes``, collecting one block at a time."""
    items_df = benchmark.select(
        "item_id", sanitize_utf8("text").alias("text")
    ).distinct()
    (total_bytes,) = items_df.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + 8))
    ).first()
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    for block_id in range(num_blocks):
        yield _Items.of(
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
            ).toArrow()
        )


def _scan_blocks(
    benchmark: DataFrame, block_bytes: int, scan_block: Callable[[_Items], DataFrame]
) -> DataFrame:
    """Union the scan results of all blocks. All but the last are materialized so tasks hold one block at a time."""
    result_dfs = []
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        result_dfs[-1:] = [
            *map(materialize_as_table, result_dfs[-1:]),
            scan_block(items),
        ]
    return reduce(DataFrame.unionByName, result_dfs)


def _covered_ranges(
    match_lengths: np.ndarray, doc_by_position: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return each document's word ranges covered by matches, given the length of the match at each start position."""
    positions = np.arange(len(match_lengths))
    is_covered = np.maximum.accumulate(positions + match_lengths) > positions
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    doc_indices = doc_by_position[starts]
    ranges = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return to_list_array(ranges, np.bincount(doc_indices, minlength=len(offsets) - 1))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    starts = F.sort_array(ranges["start"])
    ends = F.sort_array(ranges["end"])
    null_padding = F.array(F.lit(None).cast("long"))
    end_start_pairs = F.zip_with(
        F.concat(null_padding, ends),
        starts,
        lambda end, start: F.struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(
        end_start_pairs,
        lambda pair: F.coalesce(pair["start"] > pair["end"], F.lit(True)),
    )
    return F.zip_with(
        F.array_compact(gaps["start"]),
        F.array_compact(gaps["end"]),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
