"""A fastText-style classifier using learned subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

A word vector is the mean of the hashed embeddings of the word and its character n-grams. A document vector
is the mean of its word vectors, and a softmax layer maps it to class probabilities. Case and punctuation
are preserved because they are strong quality signals. Two special embeddings represent the end of the text,
whose weight in the mean decreases with length, and a word that repeats the previous word.

Training uses stochastic gradient descent (SGD) in numpy. Each task trains on its own shard of a bounded
sample, and the parameters are averaged after every cycle.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    is_run_start,
    segment_sum,
)
from reachmart.llm.frames import (
    bounded_sample,
    map_texts,
    sanitize_utf8,
    text_chunks,
    with_struct_fields,
)
from reachmart.llm.words import (
    WHITESPACE_TRANSLATION,
    character_ngrams,
    hash_strings,
    split_words,
)
from reachmart.session import materialize_as_table

_NUM_CLASSES = 2
_NGRAM_ORDERS = range(2, 5)
_END_OF_TEXT, _REPEATED_WORD, _FIRST_BUCKET = range(3)
_PARAMETERS_PER_BLOCK = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the sample of labelled documents, which are not truncated.

    Each cycle runs full epochs over every shard of about ``shard_bytes`` until it has made ``min_steps`` updates.
    """

    max_examples: int = 10_000
    buckets: int = 2**16
    dimensions: int = 8
    learning_rate: float = 0.5
    cycles: int = 2
    min_steps: int = 3_000
    shard_bytes: int = 4 * 2**20


@dataclass(frozen=True)
class _Subwords:
    """Subword features for a batch of texts.

    ``counts`` holds each text's word count and ``words`` the flattened word IDs. For each subword,
    ``owners`` holds its word ID and ``rows`` its index in the embedding table.
    """

    counts: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_embeddings: int) -> "_Subwords":
        tokenized = split_words(texts, WHITESPACE_TRANSLATION)
        vocabulary, word_ids = tokenized.distinct()
        whole_words = 0, np.arange(len(vocabulary)), hash_strings(vocabulary)
        _, subword_word_ids, hashes = zip(
            whole_words, *character_ngrams(vocabulary, _NGRAM_ORDERS)
        )
        buckets = (np.concatenate(hashes) >> 32) * (
            num_embeddings - _FIRST_BUCKET
        ) >> 32
        return cls(
            tokenized.counts,
            word_ids,
            np.concatenate(subword_word_ids),
            buckets.view(np.int64) + _FIRST_BUCKET,
        )

    @cached_property
    def repeats(self) -> np.ndarray:
        return segment_sum(
            ~is_run_start(self.words)
            & ~is_run_start(lengths_to_segment_ids(self.counts)),
            self.counts,
            np.int64,
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean-pool ``values`` (one per embedding row) for each text, using the same weights as its document vector."""
        word_means = np.bincount(self.owners, values[self.rows]) / np.bincount(
            self.owners
        )
        total = segment_sum(word_means[self.words], self.counts) + values[_END_OF_TEXT]
        return (total + self.repeats * values[_REPEATED_WORD]) / (self.counts + 1)

    def sparse(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text as a sparse vector of distinct embedding row indices and their pooling weights."""
        subword_counts = np.bincount(self.owners)
        offsets = lengths_to_offsets(subword_counts)
        rows_by_word = self.rows[np.argsort(self.owners, kind="stable")]
        examples = []
        for text_words, repeats in zip(
            np.split(self.words, lengths_to_offsets(self.counts)[1:-1]), self.repeats
        ):
            word_ids, counts = np.unique(text_words, return_counts=True)
            rows = np.append(
                [_END_OF_TEXT, _REPEATED_WORD],
                rows_by_word[
                    expand_ranges(offsets[word_ids], subword_counts[word_ids])
                ],
            )
            weights = np.append(
                [1, repeats],
                np.repeat(counts / subword_counts[word_ids], subword_counts[word_ids]),
            ) / (len(text_words) + 1)
            rows, inverse_indices = np.unique(
                rows.astype(np.int32), return_inverse=True
            )
            examples.append(
                (rows, np.bincount(inverse_indices, weights).astype(np.float32))
            )
        return examples


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``parameters`` holds the softmax weights, one row per class, then the embedding table."""

    parameters: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with shape (classes, texts)."""
        subwords = _Subwords.of(texts, self._logits.shape[1])
        return _softmax(np.stack([subwords.means(logits) for logits in self._logits]))

    @cached_property
    def _logits(self) -> np.ndarray:
        """Precompute logits per embedding. The output layer is linear, so it need not be applied per document."""
        return (
            self.parameters[:_NUM_CLASSES] @ self.parameters[_NUM_CLASSES:].T
        ).astype(np.float64)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``; other labels are ignored.

    Rows are deduplicated, keeping the text that sorts last for each key, so a skewed key can't inflate
    the sample. The model doesn't depend on input partitioning. With no training examples, it scores
    every text 0.5.
    """
    labels_df = labels.select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("label")
    ).dropna()
    sampled_labels_df = bounded_sample(
        labels_df.filter(F.col("label").isin(0, 1)).distinct(),
        "id",
        training.max_examples,
    )
    corpus_df = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    grouped = corpus_df.join(F.broadcast(sampled_labels_df), "id").groupBy(
        "id", "label"
    )
    examples_df = materialize_as_table(
        grouped.agg(F.max(sanitize_utf8("text")).alias("text"))
    )
    (total_bytes,) = examples_df.agg(F.sum(F.octet_length("text") + 1)).first()

    shape = _NUM_CLASSES + _FIRST_BUCKET + training.buckets, training.dimensions
    # Only the softmax layer is randomly initialized, so subwords unseen in training keep a zero embedding.
    parameters = np.zeros(shape, np.float32)
    parameters[:_NUM_CLASSES] = np.random.default_rng(0).normal(
        size=(_NUM_CLASSES, training.dimensions)
    )
    if total_bytes is None:
        return QualityModel(parameters)

    shards = examples_df.groupBy(
        F.pmod(F.xxhash64("id"), math.ceil(total_bytes / training.shard_bytes))
    )
    for cycle in range(training.cycles):
        train_shard = partial(_run_sgd_cycle, parameters, training, cycle)
        models_df = shards.applyInArrow(
            lambda shard: train_shard(shard), "block long, values binary"
        )
        averaged = (
            models_df.groupBy("block")
            .applyInArrow(_average_parameters, models_df.schema)
            .toArrow()
            .sort_by("block")
        )
        parameters = np.frombuffer(
            b"".join(averaged["values"].to_pylist()), np.float32
        ).reshape(shape)
    return QualityModel(parameters)


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``quality_score`` column with the probability of label 1, replacing any column of that name.

    Null and empty texts are scored using only the end-of-text embedding. Long texts are not truncated,
    duplicate rows get the same score, and empty input produces empty output.
    """
    return with_struct_fields(
        documents,
        map_texts(
            text, lambda texts: model.probabilities(texts)[1:], "quality_score double"
        ),
    )


def _run_sgd_cycle(
    start: np.ndarray, training: TrainingConfig, cycle: int, shard: pa.Table
) -> pa.Table:
    """Run one SGD cycle on the cross-entropy loss. The learning rate decays linearly to 0 across all cycles."""
    shard = shard.sort_by([(name, "ascending") for name in ("id", "label", "text")])
    parameters = start.copy()
    output_weights = parameters[:_NUM_CLASSES]
    embeddings = parameters[_NUM_CLASSES:]
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_pylist()
    examples = [
        example
        for chunk in text_chunks(texts)
        for example in _Subwords.of(texts[chunk], len(embeddings)).sparse()
    ]

    rng = np.random.default_rng(cycle)
    num_epochs = math.ceil(training.min_steps / len(labels))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(num_epochs)]
    )
    for step, example_index in enumerate(shuffled_indices):
        learning_rate = training.learning_rate * (
            1 - (cycle + step / len(shuffled_indices)) / training.cycles
        )
        rows, weights = examples[example_index]
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        error = _softmax(output_weights @ hidden)
        error[labels[example_index]] -= 1
        # Averaging over many subwords dilutes the update, so divide the step size by the norm of the weights.
        embeddings[rows] = vectors - np.outer(
            weights, learning_rate / np.linalg.norm(weights) * (error @ output_weights)
        )
        output_weights -= np.outer(
            learning_rate / (1 + hidden @ hidden) * error, hidden
        )

    flattened = parameters.ravel()
    offsets = range(0, len(flattened), _PARAMETERS_PER_BLOCK)
    return pa.table(
        {
            "block": offsets,
            "values": [
                flattened[offset : offset + _PARAMETERS_PER_BLOCK].tobytes()
                for offset in offsets
            ],
        }
    )


def _average_parameters(copies: pa.Table) -> pa.Table:
    values = np.stack(
        [
            np.frombuffer(block_bytes, np.float32)
            for block_bytes in sorted(copies["values"].to_pylist())
        ]
    )
    return pa.table(
        {"block": copies["block"][:1], "values": [values.mean(axis=0).tobytes()]}
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
