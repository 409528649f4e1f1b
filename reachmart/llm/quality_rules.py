"""Rule-based document quality filtering and host blocking, using only built-in Spark functions.

Each document is checked against the rules independently. Failures are then aggregated by host, and each
host's failure rate is smoothed with a beta prior fitted to all hosts, so a few bad pages block a host only
if failure rates vary widely between hosts. All documents from a blocked host are dropped, even passing ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.llm.frames import with_struct_fields
from reachmart.operators.skew import join_lookup
from reachmart.session import materialize_as_table

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 5

# Minimum and maximum prior strength, as a pseudo-count of documents per host.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Rule thresholds. Percentages are relative to a document's words, non-whitespace characters or non-blank lines."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_symbol_percent: int = 8
    max_capital_percent: int = 50
    max_duplicate_line_percent: int = 30
    free_duplicate_lines: int = 2
    max_host_failure_rate: float = 0.5


def with_rule_failures(
    documents: DataFrame,
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text metric columns and ``failed_rules``, replacing any columns with the same names.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by any repeated five-word window. Null and empty
    texts get 0 for every metric and fail ``too_short``. Runs in O(n log n) per text.
    """
    metrics_df = with_struct_fields(
        documents, _compute_text_metrics(F.coalesce(text, F.lit("")))
    )

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    rules = {
        "too_short": F.col("n_words") < limits.min_words,
        "repeated_words": exceeds_percent(
            "n_repeat_words", limits.max_repeated_word_percent, "n_words"
        ),
        "symbols": exceeds_percent(
            "n_symbols", limits.max_symbol_percent, "word_chars"
        ),
        "capitals": exceeds_percent(
            "n_capitals", limits.max_capital_percent, "word_chars"
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", limits.max_duplicate_line_percent, "n_lines"
        )
        & (F.col("n_dup_lines") > limits.free_duplicate_lines),
    }
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return metrics_df.withColumn("failed_rules", F.array_compact(failed_rules))


def extract_host(origin: str | Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or bare hostname. Null or blank input returns null."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(F.regexp_extract(F.lower(F.trim(origin)), pattern, 1), F.lit(""))


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from ``host_failures`` and ``host_documents`` using the method of moments.

    Hosts are weighted equally so that a large host doesn't dominate the fit. Only overdispersion (variance
    beyond binomial sampling noise) weakens the prior.
    """
    failure_rate = F.col("host_failures") / F.col("host_documents")
    moments = (
        F.avg(failure_rate),
        F.var_samp(failure_rate),
        F.avg(1 / F.col("host_documents")),
    )
    mean, variance, mean_inverse_count = hosts_df.agg(*moments).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    mean, strength = mean or 0.0, min_strength
    if variance is not None and 0 < mean < 1 and mean_inverse_count < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    checked_df: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return one row per non-null ``host`` with its counts, smoothed ``host_failure_rate`` and ``host_blocked`` flag."""
    counts = F.count("*").alias("host_documents"), F.count_if(
        F.size("failed_rules") > 0
    ).alias("host_failures")
    hosts_df = materialize_as_table(
        checked_df.filter(F.isnotnull("host")).groupBy("host").agg(*counts)
    )
    alpha, beta = fit_beta_prior(hosts_df)
    smoothed_rate = (F.col("host_failures") + alpha) / (
        F.col("host_documents") + alpha + beta
    )
    return hosts_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_blocked": smoothed_rate > limits.max_host_failure_rate,
        }
    )


def evaluate_documents(
    documents: DataFrame,
    origin: str = "source",
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text metrics, host statistics and a ``kept`` flag to every row, and drop the text column.

    The ``origin`` column holds URLs or hostnames. A document is kept if it passes every rule and its host
    isn't blocked; without a host, only the rules apply. Duplicate rows are counted separately, added columns
    replace those of the same name, and empty input produces empty output. Texts are read once and never shuffled.
    """
    checked_df = with_rule_failures(
        documents.withColumn("host", extract_host(origin)), text, limits
    )
    checked_df = materialize_as_table(checked_df.drop(text))
    hosts_df = evaluate_hosts(checked_df, limits)
    joined_df = join_lookup(
        checked_df.drop(*hosts_df.drop("host").columns), hosts_df, ["host"], "left"
    )
    return joined_df.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked").eqNullSafe(True)
    )


def drop_low_quality(
    documents: DataFrame,
    origin: str = "source",
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, unchanged. Computes metrics twice to avoid materializing texts."""
    packed_df = documents.select(
        F.struct("*").alias("row"),
        extract_host(origin).alias("host"),
        F.col(text).alias("text"),
    )
    checked_df = with_rule_failures(packed_df, limits=limits)
    blocked_hosts_df = (
        evaluate_hosts(checked_df, limits).filter("host_blocked").select("host")
    )
    # Filter with explode: predicate pushdown on a plain filter would recompute the metrics for every rule.
    passed_df = checked_df.select(
        "host",
        F.explode(F.when(F.size("failed_rules") == 0, F.array("row"))).alias("row"),
    )
    return join_lookup(passed_df, blocked_hosts_df, ["host"], "left_anti").select(
        "row.*"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would re-evaluate it per element in higher-order functions."""
    return F.transform(F.array(value), body)[0]


def _compute_text_metrics(text: Column) -> Column:
    def count_characters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_characters(_SYMBOLS),
            "n_capitals": count_characters(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE}]+"), "")
    all_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting and comparing adjacent windows."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, count: total + count)

    def count_repeats(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, start: F.struct(window.alias("words"), start.alias("start")),
        )
        covered_count = _let(
            _let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), covered_count
        ).otherwise(0)

    window_starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    all_windows = F.transform(
        window_starts,
        lambda start: F.array_join(F.slice(words, start, _WINDOW_WORDS), " "),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, _let(all_windows, count_repeats)
    ).otherwise(0)
