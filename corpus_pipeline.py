"""Prepare raw documents for training: language ID, deduplication, decontamination, redaction and tokenization.

Each stage takes the session, the previous stage's output, and the corpus directory. Its output is written
as Parquet to the cluster's shared directory, so losing an executor only reruns one task of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.llm.decontamination import drop_contaminated
from reachmart.llm.language import filter_known_languages
from reachmart.llm.near_duplicates import drop_near_duplicates
from reachmart.llm.piece_model import load_piece_model
from reachmart.llm.reports import (
    default_piece_model_path,
    fit_language_model,
    read_table,
)
from reachmart.llm.secret_scan import redact_secrets
from reachmart.llm.tokenization import encode_texts
from reachmart.session import materialize_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or doesn't clearly match a language learned from ``lang``.

    If no document has a ``lang`` label to train on, all documents are dropped.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near duplicates, keeping the lowest ``doc_id``. Null texts are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item's word 10-gram, or a whole shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``[SECRET]`` and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids. Null or empty text produces no tokens."""
    return encode_texts(docs, load_piece_model(default_piece_model_path())).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_secrets),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns pass through, and empty input gives empty output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
