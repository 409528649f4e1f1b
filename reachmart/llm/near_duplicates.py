"""Near-duplicate clustering using DartMinHash signatures and LSH banding.

Each text is a bag of word shingles weighted by occurrence count. Two texts are linked if their weighted
Jaccard similarity reaches the threshold, and the clusters are the connected components of those links.

1. Exact duplicates are collapsed, so only distinct texts are compared.
2. Texts whose signatures share a band hash to the same bucket. Those that also agree in enough coordinates
   overall are connected into candidate groups.
3. Within each candidate group, exact similarity is computed from the texts, so no link relies on an estimate.

Buckets and candidate groups are never capped or collected into a single task; see ``set_linking``.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.names import quoted
from reachmart.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    is_run_start,
    segment_sum,
)
from reachmart.llm.dart_minhash import dart_minhash
from reachmart.llm.frames import map_texts, sanitize_utf8
from reachmart.llm.set_linking import BLOCK_BYTES, SetLinker
from reachmart.llm.words import texts_to_bytes, split_words
from reachmart.operators.components import connected_components
from reachmart.operators.skew import join_lookup
from reachmart.session import materialize_as_table

# Each coordinate's dart hash is truncated to this type for storage.
_SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold fails each of the two signature filters with probability below
    ``miss_rate``, and a more similar pair far less often. ``block_bytes`` only affects how work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_coordinates: int = 4
    miss_rate: float = 1e-4
    block_bytes: int = BLOCK_BYTES

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_coordinates

    @property
    def min_shared_bands(self) -> int:
        return _binomial_quantile(
            self.bands, self.threshold**self.band_coordinates, self.miss_rate
        )

    @property
    def min_agreement(self) -> int:
        return _binomial_quantile(self.coordinates, self.threshold, self.miss_rate)


def cluster_near_duplicates(
    documents_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per ``key`` with ``class_id`` (the minimum key in its cluster) and ``class_size``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A text shorter than the
    shingle width forms a single shingle. Texts without words match only their exact duplicates, and null
    texts match nothing. Rows with the same key count as one document, rows with a null key are dropped, other
    columns are ignored, and empty input gives empty output. Long texts are not truncated.
    """
    corpus_df = documents_df.select(
        F.col(key).alias("id"), F.col(text).alias("text")
    ).filter(F.isnotnull("id"))
    fingerprint_cols = F.unhex(F.sha1("text")).alias("digest"), F.octet_length(
        "text"
    ).alias("bytes")
    signatures_df = materialize_as_table(
        corpus_df.select(
            "id", *fingerprint_cols, signature("text", similarity).alias("signature")
        )
    )
    grouped_by_text = signatures_df.filter(F.isnotnull("digest")).groupBy(
        "digest", "bytes", "signature"
    )
    distinct_texts_df = materialize_as_table(
        grouped_by_text.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    candidates_df = _find_candidate_groups(
        distinct_texts_df.filter(F.isnotnull("signature")), similarity
    )

    candidate_texts_df = join_lookup(
        corpus_df, candidates_df.select("id"), ["id"], "left_semi"
    )
    similarity_edges_df = SetLinker(
        materialize_as_table(
            candidate_texts_df.select(
                "id", sanitize_utf8("text").alias("payload")
            ).distinct()
        ),
        lambda payloads: _shingle_occurrences(payloads, similarity.shingle_words),
        similarity.threshold,
        similarity.block_bytes,
    ).link_exactly(candidates_df)

    duplicated_texts_df = distinct_texts_df.filter(F.col("copies") > 1).select(
        "digest", F.col("id").alias("a")
    )
    duplicate_edges_df = join_lookup(
        signatures_df.select("digest", F.col("id").alias("b")),
        duplicated_texts_df,
        ["digest"],
    ).drop("digest")
    components_df = connected_components(
        similarity_edges_df.unionByName(duplicate_edges_df)
    )
    component_stats_df = components_df.groupBy("component").agg(
        F.min("vertex").alias("least"), F.count("*").alias("size")
    )
    clusters_df = join_lookup(
        components_df.toDF("id", "component"),
        materialize_as_table(component_stats_df),
        ["component"],
    )
    assignments_df = (
        signatures_df.select("id").distinct().join(clusters_df, "id", "left")
    )
    class_size = F.coalesce("size", F.lit(1)).alias("class_size")
    return assignments_df.select(
        F.col("id").alias(key), F.coalesce("least", "id").alias("class_id"), class_size
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum key, unchanged. Rows with a null key are also kept.

    If several rows share that key, the one whose text sorts last is kept, so a null text is chosen only if all are null.
    Ties are broken by the row serialized as JSON, so the result is deterministic across row orders and task retries.
    """
    corpus_df = documents_df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    clusters_df = cluster_near_duplicates(corpus_df, "id", "text", similarity)
    keys_to_drop_df = materialize_as_table(
        clusters_df.filter(F.col("id") != F.col("class_id")).select(
            F.col("id").alias(key)
        )
    )
    deduplicated_df = join_lookup(documents_df, keys_to_drop_df, [key], "left_anti")

    # Only rows with duplicate keys need a shuffle to be deduplicated.
    duplicate_keys_df = materialize_as_table(
        corpus_df.groupBy("id")
        .count()
        .filter("count > 1")
        .dropna()
        .select("id")
        .toDF(key)
    )
    if not duplicate_keys_df.isEmpty():
        unique_rows_df, duplicate_rows_df = (
            join_lookup(deduplicated_df, duplicate_keys_df, [key], how)
            for how in ("left_anti", "left_semi")
        )
        row = F.struct(*map(quoted, documents_df.columns))
        selected_row = F.max_by(row, F.struct(text, F.to_json(row))).alias("row")
        deduplicated_df = unique_rows_df.unionByName(
            duplicate_rows_df.groupBy(F.col(key).alias("id"))
            .agg(selected_row)
            .select("row.*")
        )
    return deduplicated_df.select(*map(quoted, documents_df.columns))


def signature(
    text: str | Column, similarity: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Return the DartMinHash signature of a text's weighted shingles (two bytes per coordinate), or null if it has no words."""

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        sizes, shingles, counts = weighted_shingles(texts, similarity.shingle_words)
        minhashes = dart_minhash(
            sizes, shingles, counts, similarity.coordinates
        ).astype(_SIGNATURE_DTYPE)
        return [
            pa.array([row.tobytes() for row in minhashes], pa.binary(), mask=sizes == 0)
        ]

    return map_texts(text, compute_signatures, "signature binary")["signature"]


def weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct shingles per text, their 64-bit hashes, and their occurrence counts."""
    words = split_words(texts)
    starts = lengths_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[expand_ranges(starts[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]

    shingles_per_text = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes[expand_ranges(starts[:-1], shingles_per_text)]
    for text_shingles in np.split(
        shingles, lengths_to_offsets(shingles_per_text)[1:-1]
    ):
        text_shingles.sort()
    is_first = is_run_start(shingles) | is_run_start(
        lengths_to_segment_ids(shingles_per_text)
    )
    counts = np.diff(np.flatnonzero(is_first), append=len(shingles))
    return (
        segment_sum(is_first, shingles_per_text, np.int64),
        shingles[is_first],
        counts,
    )


def _shingle_occurrences(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sets with one element per shingle occurrence, so their Jaccard similarity equals the weighted Jaccard."""
    sizes, shingles, counts = weighted_shingles(texts, width)
    return segment_sum(counts, sizes), np.repeat(shingles, counts) + expand_ranges(
        0, counts
    ).view(np.uint64)


def _find_candidate_groups(
    distinct_texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts that may have a near duplicate, each with the ``group`` that contains all its candidates."""
    coordinates = similarity.coordinates
    band_bytes = similarity.band_coordinates * _SIGNATURE_DTYPE.itemsize
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    )
    signatures_df = distinct_texts_df.select("id", "signature")
    bands_df = signatures_df.select(
        "id", F.explode(F.array(*band_hashes)).alias("group")
    )
    buckets_df = materialize_as_table(
        bands_df.groupBy("group").count().filter(F.col("count") > 1)
    )

    # Each text can skip its m - 1 largest buckets: two texts that share m buckets still collide in the smallest of those.
    id_window = Window.partitionBy("id")
    bucket_rank = F.row_number().over(id_window.orderBy(F.desc("count"), "group"))
    members_df = materialize_as_table(
        join_lookup(bands_df, buckets_df, ["group"])
        .withColumns(
            {"place": bucket_rank, "centrality": F.sum("count").over(id_window)}
        )
        .filter(F.col("place") >= similarity.min_shared_bands)
        .select(
            "group",
            "id",
            F.lit(coordinates * _SIGNATURE_DTYPE.itemsize).alias("bytes"),
            "centrality",
        )
    )

    def signatures_to_sets(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        minhashes = np.frombuffer(
            texts_to_bytes(payloads.cast(pa.binary()))[0], _SIGNATURE_DTYPE
        ).reshape(-1, coordinates)
        return (
            np.full(len(minhashes), coordinates),
            (minhashes + mix64(np.arange(coordinates)) * GOLDEN_GAMMA).ravel(),
        )

    # As sets of (coordinate, hash), two signatures that agree in m of k coordinates have Jaccard m / (2k - m).
    threshold = similarity.min_agreement / (2 * coordinates - similarity.min_agreement)
    linker = SetLinker(
        signatures_df.toDF("id", "payload"),
        signatures_to_sets,
        threshold,
        similarity.block_bytes,
    )
    edges_df = linker.link_generously(members_df)
    attributes_df = members_df.drop("group", "bytes").unionByName(
        distinct_texts_df.select("id", "bytes"), allowMissingColumns=True
    )
    attributes_df = attributes_df.groupBy("id").agg(
        *(F.max(name).alias(name) for name in ("bytes", "centrality"))
    )
    return materialize_as_table(
        connected_components(edges_df).toDF("id", "group").join(attributes_df, "id")
    )


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest k with P(successes >= k) >= ``1 - tail_prob``, clamped to a minimum of 1."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials)
    )
    return max(1, sum(cdf <= tail_prob for cdf in accumulate(pmf)))
