"""Licence notice detection using a positional index of each template's rarest words.

Every template word is weighted by its inverse document frequency (IDF) in the corpus. A match must cover
most of a template's weight, so it must contain at least one of the few highest-weighted words. Only those
are indexed, with their template and position (prefix filtering). Each occurrence in a document gives a
candidate start position. The other words are then checked at their relative positions in descending weight
order, pruning candidates that miss too much weight. Remaining candidates must match the key phrases exactly.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.arrays import (
    to_list_array,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from reachmart.llm.frames import (
    map_batches,
    map_texts,
    sanitize_utf8,
    text_chunks,
    with_struct_fields,
)
from reachmart.llm.license_templates import MENTIONS, TEMPLATES
from reachmart.llm.words import split_words

MIN_SCORE = 0.7

# Maximum distance of a word from its template position, to tolerate insertions and deletions.
_SLACK = 3
_CHUNK_BYTES = 4 * 2**20
_MATCHES_SCHEMA = "array<struct<label: string, start: long, end: long, score: double>>"


class _Corpus:
    """A chunk of documents encoded as word IDs, with a positional index of the template words."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array) -> None:
        tokens = split_words(texts)
        self.counts = tokens.counts
        self.offsets = lengths_to_offsets(tokens.counts)
        self.words = tokens.numbers_in(vocabulary)
        vocab_positions = np.flatnonzero(self.words)
        self.frequencies = np.bincount(
            self.words[vocab_positions], minlength=len(vocabulary) + 1
        )
        self._by_word, self._firsts = vocab_positions[
            np.argsort(self.words[vocab_positions])
        ], lengths_to_offsets(self.frequencies)

    def positions(self, word_ids: np.ndarray) -> np.ndarray:
        return self._by_word[
            expand_ranges(self._firsts[word_ids], self.frequencies[word_ids])
        ]

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def holds(
        self,
        phrase: np.ndarray,
        doc_indices: np.ndarray,
        positions: np.ndarray,
        slack: int,
    ) -> np.ndarray:
        """Return whether ``phrase`` starts within ``slack`` words of each position and lies inside its document."""
        min_start = self.offsets[doc_indices]
        max_start = self.offsets[doc_indices + 1] - len(phrase)
        found = np.zeros(len(positions), bool)
        for shift in range(-slack, slack + 1):
            starts = positions + shift
            is_match = (min_start <= starts) & (starts <= max_start)
            for offset, word_id in enumerate(phrase):
                is_match &= self.words.take(starts + offset, mode="clip") == word_id
            found |= is_match
        return found


@dataclass(frozen=True)
class _Template:
    """A compiled template. ``shares`` are normalized word weights and ``phrases`` are key-phrase slices of ``words``."""

    label: str
    words: np.ndarray
    shares: np.ndarray
    phrases: Sequence[slice]

    def find(self, corpus: _Corpus, min_score: float, slack: int) -> Iterator[tuple]:
        """Yield the document index, start and end word offsets, and score of every match."""
        max_missing_weight = 1 - min_score + 1e-9
        weight_order = np.argsort(-self.shares, kind="stable")
        anchors = weight_order[
            : np.searchsorted(
                np.cumsum(self.shares[weight_order]), max_missing_weight, "right"
            )
            + 1
        ]
        if not len(positions := corpus.positions(self.words[anchors])):
            return
        candidate_starts = positions - np.repeat(
            anchors, corpus.frequencies[self.words[anchors]]
        )
        starts, doc_indices = np.divmod(
            np.unique(
                candidate_starts * len(corpus.counts) + corpus.documents_at(positions)
            ),
            len(corpus.counts),
        )

        missing_weight = np.zeros(len(starts))
        for offset in weight_order:
            missing_weight += self.shares[offset] * ~corpus.holds(
                self.words[offset : offset + 1], doc_indices, starts + offset, slack
            )
            if not (keep_mask := missing_weight <= max_missing_weight).any():
                return
            doc_indices = doc_indices[keep_mask]
            starts = starts[keep_mask]
            missing_weight = missing_weight[keep_mask]
        for phrase in self.phrases:
            keep_mask = corpus.holds(
                self.words[phrase], doc_indices, starts + phrase.start, slack
            )
            doc_indices = doc_indices[keep_mask]
            starts = starts[keep_mask]
            missing_weight = missing_weight[keep_mask]

        starts = starts - corpus.offsets[doc_indices]
        ends = np.minimum(starts + len(self.words), corpus.counts[doc_indices])
        yield from zip(
            doc_indices.tolist(),
            np.maximum(starts, 0).tolist(),
            ends.tolist(),
            (1 - missing_weight).tolist(),
        )


@dataclass(frozen=True)
class LicenseIndex:
    vocabulary: pa.Array
    mentions: Sequence[_Template]
    notices: Sequence[_Template]

    def scan(self, texts: pa.Array, min_score: float) -> list:
        """Return the word count, licence mentions and licence notices of each text."""
        corpus = _Corpus(texts, self.vocabulary)

        def find_matches(
            templates: Sequence[_Template], threshold: float, slack: int
        ) -> list[tuple]:
            matches = [
                (*match, template.label)
                for template in templates
                for match in template.find(corpus, threshold, slack)
            ]
            return sorted(matches, key=lambda match: (match[0], match[1], match[4]))

        mentions = find_matches(self.mentions, 1.0, 0)
        notices = _suppress_overlapping_matches(
            find_matches(self.notices, min_score, _SLACK)
        )
        return [
            corpus.counts,
            _group_matches_by_document(mentions, len(texts)),
            _group_matches_by_document(notices, len(texts)),
        ]


def build_license_index(
    documents_df: DataFrame,
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
) -> LicenseIndex:
    """Build an index of templates with words weighted by IDF over ``documents_df``, or uniformly if it is empty.

    Counts are pre-aggregated per partition, so each task emits only one count per template word.
    """
    all_templates = [
        *((label, f"{{{name}}}") for name, label in mentions.items()),
        *templates,
    ]
    vocabulary, _ = split_words(
        pa.array([template_text for _, template_text in all_templates], pa.string())
    ).distinct()
    vocab_size = len(vocabulary) + 1

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count documents per word. ID 0 means out of vocabulary, so its slot is reused for the total document count."""
        counts = np.zeros(vocab_size, np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in text_chunks(batch["text"])
        ):
            tokens = split_words(texts)
            word_ids = tokens.numbers_in(vocabulary)
            counts += np.bincount(
                np.unique(
                    (lengths_to_segment_ids(tokens.counts) * vocab_size + word_ids)[
                        word_ids > 0
                    ]
                )
                % vocab_size,
                minlength=vocab_size,
            )
            counts[0] += len(texts)
        yield pa.record_batch({"word": np.arange(vocab_size), "documents": counts})

    partial_counts_df = map_batches(
        documents_df.select(sanitize_utf8(text).alias("text")),
        count_document_frequencies,
        "word long, documents long",
    )
    doc_frequencies = np.zeros(vocab_size)
    for word_id, count in (
        partial_counts_df.groupBy("word").agg(F.sum("documents")).collect()
    ):
        doc_frequencies[word_id] = count
    idf = 1 + np.log((1 + doc_frequencies[0]) / (1 + doc_frequencies))

    def compile_template(label: str, template_text: str) -> _Template:
        parts = split_words(pa.array(re.split("[{}]", template_text)))
        word_ids = parts.numbers_in(vocabulary)
        bounds = lengths_to_offsets(parts.counts).tolist()
        return _Template(
            label,
            word_ids,
            idf[word_ids] / idf[word_ids].sum(),
            list(map(slice, bounds[1:-1:2], bounds[2::2])),
        )

    compiled = [
        compile_template(label, template_text) for label, template_text in all_templates
    ]
    return LicenseIndex(
        vocabulary, compiled[: len(mentions)], compiled[len(mentions) :]
    )


def find_licenses(
    documents_df: DataFrame,
    index: LicenseIndex,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``n_words``, ``license_mentions`` and ``license_notices``, replacing any existing columns with those names.

    Each match has a ``label``, a zero-based word range and a ``score``: the fraction of the template's weight
    that matched. Mentions are all occurrences of a licence name. Of notices that match the same passage, the
    one with the highest score times length is kept, or the first on a tie. Null and empty texts have no words,
    long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    schema = f"n_words long, license_mentions {_MATCHES_SCHEMA}, license_notices {_MATCHES_SCHEMA}"
    return with_struct_fields(
        documents_df,
        map_texts(
            text, lambda texts: index.scan(texts, min_score), schema, _CHUNK_BYTES
        ),
    )


def _suppress_overlapping_matches(matches: list[tuple]) -> list[tuple]:
    """Keep the better of consecutive sorted matches whose overlap exceeds half of the shorter match."""
    selected = []
    for match in matches:
        doc_index, start, end, score, _ = match
        if selected and selected[-1][0] == doc_index:
            _, prev_start, prev_end, prev_score, _ = selected[-1]
            if 2 * (min(end, prev_end) - start) > min(
                end - start, prev_end - prev_start
            ):
                if score * (end - start) > prev_score * (prev_end - prev_start):
                    selected[-1] = match
                continue
        selected.append(match)
    return selected


def _group_matches_by_document(
    matches: list[tuple], document_count: int
) -> pa.ListArray:
    match_type = pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
    values = pa.array(
        [(label, start, end, score) for _, start, end, score, label in matches],
        match_type,
    )
    return to_list_array(
        values, np.bincount([match[0] for match in matches], minlength=document_count)
    )
