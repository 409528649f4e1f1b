"""PII detection and redaction using candidate spans and boosted trees.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always detected. In addition,
high-recall generators produce overlapping candidates: national phone numbers, spelled-out emails, IPv6
addresses, IBANs, social security numbers and mistyped card numbers. Boosted trees score each by its format and
context, the scores are calibrated on held-out examples, and a per-kind threshold selects the spans to redact.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from reachmart.llm.frames import (
    map_batches,
    map_texts,
    sanitize_utf8,
    with_struct_fields,
)
from reachmart.llm.pii_candidates import (
    FEATURE_COUNT,
    PII_KINDS,
    PREFILTER_PATTERN,
    extract_features,
    generate_candidates,
    find_strict_spans,
)
from reachmart.llm.spans import SPANS_SCHEMA, Span, redact

MAX_PATTERNS = 200_000

_HOLDOUT_MODULUS = 4
_CANDIDATES_PER_BATCH = 8192
_THRESHOLD_CHOICES = (0.5, 0.4, 0.6, 0.3, 0.7, 0.8, 0.9)


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans of each text, sorted by start offset and then by ``PII_KINDS`` order."""
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        prefiltered_texts = dict(
            zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
        )
        spans_by_row = [
            (
                find_strict_spans(prefiltered_texts[row])
                if row in prefiltered_texts
                else []
            )
            for row in range(len(texts))
        ]

        accepted_spans = defaultdict(list)
        candidates = (
            (row, candidate)
            for row, text in prefiltered_texts.items()
            for candidate in generate_candidates(text, spans_by_row[row])
        )
        for batch in batched(candidates, _CANDIDATES_PER_BATCH):
            scores = self.probabilities(
                _to_feature_matrix(
                    [
                        extract_features(prefiltered_texts[row], candidate)
                        for row, candidate in batch
                    ]
                )
            )
            for (row, candidate), score in zip(batch, scores.tolist()):
                if score > self.thresholds[candidate.kind]:
                    accepted_spans[row].append(Span(*candidate, score, False))

        for row, spans in accepted_spans.items():
            spans_by_row[row] += _drop_overlapping_spans(spans)
            spans_by_row[row].sort(
                key=lambda span: (span.start, PII_KINDS.index(span.kind))
            )
        return spans_by_row


def train_pii_model(
    examples_df: DataFrame, max_patterns: int = MAX_PATTERNS
) -> PiiModel:
    """Train on rows of ``text`` fully annotated with ``spans`` of ``kind, start, end``; null spans mean no PII.

    Executors generate candidates and extract features, and identical feature vectors are aggregated into counts.
    The trees are fitted on a sample of at most ``max_patterns`` of those. A quarter of the texts is held out for
    calibration and to select the thresholds that maximize F1. With no examples, the model detects only strict spans.
    """
    held_out = (F.pmod(F.xxhash64("text"), _HOLDOUT_MODULUS) == 0).alias("held_out")
    annotated_df = examples_df.select(
        sanitize_utf8("text").alias("text"), "spans", held_out
    )
    candidates_df = map_batches(
        annotated_df,
        _label_candidates,
        "features binary, label boolean, held_out boolean",
    )
    pattern_counts_df = candidates_df.groupBy(*candidates_df.columns).count()
    patterns = (
        pattern_counts_df.orderBy(F.xxhash64(*candidates_df.columns))
        .limit(max_patterns)
        .toArrow()
    )
    features = _to_feature_matrix(patterns["features"].to_pylist())
    labels, is_held_out, counts = (
        patterns[name].to_numpy() for name in ("label", "held_out", "count")
    )

    trees = fit_trees(
        features[~is_held_out], labels[~is_held_out], counts[~is_held_out]
    )
    features = features[is_held_out]
    labels = labels[is_held_out]
    counts = counts[is_held_out]
    slope, intercept = fit_calibration(
        margins := trees.margins(features), labels, counts
    )
    scores = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind_id, kind in enumerate(PII_KINDS):
        kind_mask = features[:, 0] == kind_id
        thresholds[kind] = _select_best_threshold(
            scores[kind_mask], labels[kind_mask], counts[kind_mask]
        )
    return PiiModel(trees, slope, intercept, thresholds)


def find_pii(documents_df: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add a ``personal_data`` column of PII spans, replacing any existing column with that name.

    Of overlapping candidates, the highest-scoring is kept; ties go to the longest, then the earliest. Strict spans
    are always kept. Null and empty texts have no spans, long texts are scanned in full in linear time, duplicate
    rows are preserved, and empty input gives empty output. No shuffle is required.
    """
    return with_struct_fields(
        documents_df,
        map_texts(
            text, lambda texts: [model.spans(texts)], f"personal_data {SPANS_SCHEMA}"
        ),
    )


def redact_pii(
    documents_df: DataFrame, model: PiiModel, text: str = "text"
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. Null texts and texts without PII are unchanged."""

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        return [
            [
                redact(value.as_py(), spans) if spans else None
                for value, spans in zip(texts, model.spans(texts))
            ]
        ]

    return documents_df.withColumn(
        text, F.coalesce(map_texts(text, redact_batch, "text string")["text"], text)
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"features": pa.binary(), "label": pa.bool_(), "held_out": pa.bool_()}
    )
    for batch in batches:
        rows = []
        for text, spans, held_out in zip(*batch.to_pydict().values()):
            ground_truth = {
                (span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            }
            # Label strict matches as positives so the trees learn to detect them when an adjacent number prevents a strict match.
            ground_truth.update(span[:3] for span in find_strict_spans(text))
            for candidate in generate_candidates(text, []):
                rows.append(
                    {
                        "features": extract_features(text, candidate),
                        "label": candidate in ground_truth,
                        "held_out": held_out,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _to_feature_matrix(feature_vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_vectors), np.uint8).reshape(-1, FEATURE_COUNT)


def _select_best_threshold(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> float:
    """Return the threshold with the highest F1 (the first on a tie), or 1 to reject everything if no label is positive."""

    def f1_score(threshold: float) -> float:
        predicted = scores > threshold
        return (
            2
            * counts[predicted & labels].sum()
            / (counts[predicted].sum() + counts[labels].sum())
        )

    return max(_THRESHOLD_CHOICES, key=f1_score) if labels.any() else 1.0


def _drop_overlapping_spans(spans: list[Span]) -> Iterator[Span]:
    covered_positions = set()
    for span in sorted(
        spans, key=lambda span: (-span.score, span.start - span.end, span.start)
    ):
        if covered_positions.isdisjoint(span_positions := range(span.start, span.end)):
            covered_positions.update(span_positions)
            yield span
