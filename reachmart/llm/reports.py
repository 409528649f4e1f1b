"""Reports that run each operator on a full corpus with production settings, one row per document or page.

A *corpus* is a folder of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). The reports contain
counts, offsets and digests, so they can be shared and compared without the source text.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.llm.archive_reader import locate_records, read_records, resolve_revisits
from reachmart.llm.archive_writer import PAGE_ID_HEADER, write_packages
from reachmart.llm.decontamination import find_contamination
from reachmart.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from reachmart.llm.licenses import build_license_index, find_licenses
from reachmart.llm.near_duplicates import cluster_near_duplicates
from reachmart.llm.piece_model import load_piece_model
from reachmart.llm.pii import find_pii, train_pii_model
from reachmart.llm.pii_examples import synthesize_examples
from reachmart.llm.quality_classifier import score_quality, train_quality_model
from reachmart.llm.quality_rules import evaluate_documents
from reachmart.llm.secret_scan import find_secrets
from reachmart.llm.tokenization import encode_texts
from reachmart.session import new_scratch_dir
from reachmart.sources.files import escape_glob

PIECE_MODEL_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3

# (number of folds, index of the holdout fold) for each model.
_LANGUAGE_HOLDOUT_FOLD = 4, 2
_QUALITY_HOLDOUT_FOLD = 5, 0


def read_table(spark: SparkSession, corpus: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{escape_glob(corpus)}/{name}.parquet")


def default_piece_model_path() -> str:
    """Return the SentencePiece model path in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents outside the holdout fold."""
    return train_language_model(documents.filter(~_in_fold(*_LANGUAGE_HOLDOUT_FOLD)))


def host_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's quality metrics and filter result. ``base_failed`` flags short or repetitive documents."""
    evaluated_df = evaluate_documents(
        read_table(spark, corpus).select("doc_id", "source", "text")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    ).alias("base_failed")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    detail_cols = (
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed, "kept", *detail_cols
    )


def duplicate_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return cluster_near_duplicates(read_table(spark, corpus)).withColumn(
        "kept", F.col("doc_id") == F.col("class_id")
    )


def archived_pages(
    spark: SparkSession, corpus: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages to ``folder`` (a scratch directory by default), read them back and report on each record.

    A revisit record reports the payload size and SHA-1 of the response record it ``refers_to``.
    """
    packages = write_packages(
        read_table(spark, corpus, "pages"), folder or new_scratch_dir(spark)
    )
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long")
    records_df = read_records(locate_records(packages)).select(
        F.when(F.isnull("error"), page_id)
        .otherwise(F.raise_error(F.col("error")))
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved_df = resolve_revisits(
        records_df, "page_id", "payload_bytes", "payload_digest"
    )
    payload_cols = (
        F.coalesce(f"response.{name}", name).alias(name)
        for name in ("payload_bytes", "payload_digest")
    )
    return resolved_df.select(
        "page_id",
        *payload_cols,
        "record_type",
        F.col("response.page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out of training."""
    documents = read_table(spark, corpus).select("doc_id", "text", "lang")
    predictions_df = identify_language(documents, fit_language_model(documents))
    held_out = _in_fold(*_LANGUAGE_HOLDOUT_FOLD).alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", F.col("lang_score").alias("score")
    )


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, corpus)), "secrets", ("assign", "access", "hex")
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and the matched items."""
    return find_contamination(
        read_table(spark, corpus), read_table(spark, corpus, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        _serialize_spans("hits", "start", "end").alias("hits"),
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's predicted quality and whether its label was held out of training."""
    documents = read_table(spark, corpus)
    held_out = _in_fold(*_QUALITY_HOLDOUT_FOLD)
    model = train_quality_model(
        documents, read_table(spark, corpus, "labels").filter(~held_out)
    )
    score = F.col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def personal_data_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the PII spans detected in each document."""
    documents = read_table(spark, corpus)
    findings_df = find_pii(documents, train_pii_model(synthesize_examples(documents)))
    return _build_span_report(
        findings_df, "personal_data", ("email", "ip", "card", "phone")
    )


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's license mentions (the base labels), license notices and highest notice score."""
    documents = read_table(spark, corpus)
    mentions = F.col("license_mentions")
    notices = F.col("license_notices")

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return find_licenses(documents, build_license_index(documents)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.concat(mentions, notices)).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def document_tokens(
    spark: SparkSession, corpus: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token IDs and whether they decode back to the original text."""
    model = load_piece_model(model_path or default_piece_model_path())
    return encode_texts(read_table(spark, corpus), model).select(
        "doc_id", "n_tokens", "token_ids", "lossless"
    )


REPORTS = (
    host_quality,
    duplicate_classes,
    archived_pages,
    document_languages,
    secret_findings,
    benchmark_overlap,
    quality_scores,
    personal_data_findings,
    license_findings,
    document_tokens,
)


def _in_fold(num_folds: int, fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _serialize_spans(spans: str | Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def _build_span_report(
    findings_df: DataFrame, spans_col: str, strict_kinds: Sequence[str]
) -> DataFrame:
    """Report counts and a digest of the strict spans (stable across new rules and retraining), plus all spans."""
    strict_spans = F.filter(spans_col, lambda span: span["strict"])
    counts = {
        kind: F.size(strict_spans) - F.size(F.array_remove(strict_spans["kind"], kind))
        for kind in strict_kinds
    }
    return findings_df.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(_serialize_spans(strict_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _serialize_spans(spans_col, "kind", "start", "end").alias("spans"),
    )
