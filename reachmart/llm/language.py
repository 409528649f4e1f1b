"""Language identification using word frequencies with character n-gram backoff (HeLI; Jauhiainen et al., 2016).

A word in the model's vocabulary for any language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, at the highest order that has any.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.arrays import expand_ranges, lengths_to_offsets, segment_sum
from reachmart.llm.frames import (
    BATCH_BYTES,
    map_batches,
    map_texts,
    sanitize_utf8,
    text_chunks,
    with_struct_fields,
)
from reachmart.llm.words import (
    LOWER_ALPHANUMERIC_TRANSLATION,
    Words,
    character_ngrams,
    hash_strings,
    split_words,
)
from reachmart.operators.skew import join_lookup
from reachmart.session import materialize_as_table

UNDETERMINED = "und"
MAX_MODEL_ENTRIES = 500_000
MIN_SCORE = 0.5

_WORD_ORDER = 0
_NGRAM_ORDERS = range(1, 6)
_LETTER_TRANSLATION = LOWER_ALPHANUMERIC_TRANSLATION.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)

# Smoothing: a feature unseen in a language gets this fraction of the lowest frequency in the model.
_UNSEEN_SHARE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Sparse mapping from each hashed word or n-gram in ``features`` to its (language, log frequency) entries.

    Frequencies are relative to that of an unseen feature, so languages without an entry contribute zero.
    """

    languages: tuple[str, ...]
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    log_frequencies: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        words = _split_letters(texts)
        distinct_words, word_ids = words.distinct()
        word_scores = self._score_words(distinct_words)
        text_scores = np.stack(
            [segment_sum(scores[word_ids], words.counts) for scores in word_scores]
        )
        word_counts = np.maximum(words.counts, 1)
        # Words in a text are far from independent, so divide the scores by the square root of the word count.
        posterior = 1 / np.exp(
            (text_scores - text_scores.max(axis=0)) / np.sqrt(word_counts)
        ).sum(axis=0)
        coverage = (
            segment_sum(word_scores.any(axis=0)[word_ids], words.counts, np.int64)
            / word_counts
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[text_scores.argmax(axis=0)]
        return [
            np.where(has_letter, predictions, UNDETERMINED),
            posterior * coverage * has_letter,
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = self._mean_scores(
            np.arange(len(words)), hash_strings(words), len(words)
        )
        oov_indices = np.flatnonzero(~scores.any(axis=0))
        backoff = np.zeros((len(self.languages), len(oov_indices)))
        for _, word_indices, hashes in reversed(
            list(character_ngrams(words.take(oov_indices), _NGRAM_ORDERS))
        ):
            is_unscored = ~backoff.any(axis=0)[word_indices]
            backoff += self._mean_scores(
                word_indices[is_unscored], hashes[is_unscored], len(oov_indices)
            )
        scores[:, oov_indices] = backoff
        return scores

    def _mean_scores(
        self, word_indices: np.ndarray, hashes: np.ndarray, word_count: int
    ) -> np.ndarray:
        """Return the mean log frequency of each word's known features, per language."""
        feature_ids = self._index.get_indexer(hashes.view(np.int64))
        word_indices = word_indices[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        entry_counts = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = expand_ranges(self.offsets[feature_ids], entry_counts)
        flat_indices = self.entry_languages[entries].astype(
            np.int64
        ) * word_count + np.repeat(word_indices, entry_counts)
        sums = np.bincount(
            flat_indices,
            self.log_frequencies[entries],
            len(self.languages) * word_count,
        )
        feature_counts = np.maximum(np.bincount(word_indices, minlength=word_count), 1)
        return sums.reshape(len(self.languages), word_count) / feature_counts


def train_language_model(
    documents_df: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_entries: int = MAX_MODEL_ENTRIES,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all labelled documents, including duplicate rows.

    The model is shipped to every task, so it is pruned to at most ``max_entries`` entries: those with the
    highest frequency within their language and n-gram order. Pruned words back off to their n-grams.
    """
    labelled_df = documents_df.select(
        F.col(label).cast("string").alias("language"), sanitize_utf8(text).alias("text")
    ).dropna()
    words_df = map_batches(
        labelled_df, _count_words, "language string, word string, count long"
    )
    words_df = words_df.groupBy("language", "word").agg(F.sum("count").alias("count"))
    features_df = map_batches(
        words_df,
        _count_features,
        "language string, order long, feature long, count long",
    )
    counts_df = materialize_as_table(
        features_df.groupBy("language", "order", "feature").agg(
            F.sum("count").alias("count")
        )
    )
    totals_df = materialize_as_table(
        counts_df.groupBy("language", "order").agg(F.sum("count").alias("total"))
    )
    ranked_languages_df = totals_df.where(F.col("order") == _WORD_ORDER).orderBy(
        F.desc("total"), "language"
    )
    languages = tuple(row.language for row in ranked_languages_df.collect())

    frequencies_df = join_lookup(counts_df, totals_df, ["language", "order"])
    frequencies_df = frequencies_df.select(
        "feature",
        "language",
        F.log(F.col("count") / F.col("total")).alias("log_frequency"),
    )
    entries = (
        _select_top_features(frequencies_df, max_entries).toArrow().sort_by("feature")
    )
    feature_hashes, entry_counts = np.unique(
        entries["feature"].to_numpy(), return_counts=True
    )
    log_frequencies = entries["log_frequency"].to_numpy()
    return LanguageModel(
        languages,
        feature_hashes,
        lengths_to_offsets(entry_counts).astype(np.int32),
        pc.index_in(entries["language"], pa.array(languages, pa.string())).to_numpy(),
        (
            log_frequencies - log_frequencies.min(initial=0) - np.log(_UNSEEN_SHARE)
        ).astype(np.float32),
    )


def identify_language(
    documents_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` columns, replacing any existing columns with those names.

    The score, from 0 to 1, is the predicted language's posterior times the fraction of words that the model
    can score. Ties go to the language with the most training words. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the training set was empty. Long texts are not truncated,
    duplicate rows get the same result, and empty input gives empty output.
    """
    return with_struct_fields(
        documents_df,
        map_texts(text, model.predict, "lang_pred string, lang_score double"),
    )


def filter_known_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return, unchanged, the rows that score above ``min_score`` for one of the model's languages."""
    return documents_df.where(
        map_texts(text, model.predict, "language string, score double")["score"]
        > min_score
    )


def _split_letters(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and combining marks, in any script."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]", " "),
        _LETTER_TRANSLATION,
    )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        for chunk in text_chunks(rows["text"], BATCH_BYTES):
            words, counts = (
                _split_letters(rows["text"][chunk]).strings().value_counts().flatten()
            )
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(words)),
                    "word": words,
                    "count": counts,
                }
            )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Derive hashed word and n-gram counts from word counts, so each word's n-grams are extracted only once."""
    for language, rows in _group_by_language(batches):
        words = rows["word"].cast(pa.string())
        word_counts = rows["count"].to_numpy()
        word_features = _WORD_ORDER, np.arange(len(words)), hash_strings(words)
        for order, word_indices, hashes in (
            word_features,
            *character_ngrams(words, _NGRAM_ORDERS),
        ):
            feature_ids, features = pd.factorize(hashes.view(np.int64))
            counts = np.bincount(feature_ids, word_counts[word_indices]).astype(
                np.int64
            )
            constant_columns = {
                "language": pa.repeat(language, len(counts)),
                "order": np.full(len(counts), order),
            }
            yield pa.record_batch(
                constant_columns | {"feature": features, "count": counts}
            )


def _select_top_features(frequencies_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``log_frequency``, using a histogram to avoid a global sort."""
    bucket = F.floor(F.col("log_frequency") * 16)
    for cutoff_bucket, count in sorted(
        frequencies_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - count) < 0:
            return frequencies_df.where(bucket > cutoff_bucket)
    return frequencies_df
