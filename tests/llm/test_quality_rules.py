"""Tests for text statistics, quality rules and host blocking."""

import random

import pytest

from reachmart.llm.quality_rules import (
    drop_low_quality,
    fit_beta_prior,
    extract_host,
    evaluate_documents,
    with_rule_failures,
)
from reachmart.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import get_final_plan, make_df, to_sorted_rows


def test_text_statistics_match_brute_force_without_python_udf_or_shuffle(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "a ", "b ", "\n", "|", "\t"], k=size))
        for size in range(150)
    ]
    checked_df = with_rule_failures(make_documents_df(spark, texts))
    stats_df = checked_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_sorted_rows(stats_df) == [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    plan = get_final_plan(stats_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_each_rule_flags_only_its_own_violations(spark):
    cases = {
        prose(1): [],
        prose(1, 9): ["too_short"],
        prose(1, 40) + " buy it now and save" * 2: [],
        prose(1, 39) + " buy it now and save" * 2: ["repeated_words"],
        prose(1).replace(" ", " | "): ["symbols"],
        prose(1).upper(): ["capitals"],
        prose(1) + "\nmenu" * 4: ["duplicate_lines"],
    }
    assert (
        dict(
            with_rule_failures(make_documents_df(spark, list(cases)))
            .select("text", "failed_rules")
            .collect()
        )
        == cases
    )


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    expected_hosts = {
        "HTTPS://me@www.Example.com:80/a?b": "example.com",
        "s7": "s7",
        "a.org/x": "a.org",
        " ": None,
        None: None,
    }
    assert (
        dict(
            make_documents_df(spark, list(expected_hosts))
            .select("text", extract_host("text"))
            .collect()
        )
        == expected_hosts
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    host_sizes = [rng.randint(1, 60) for _ in range(20_000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in host_sizes
    ] + [(10**9, 10**9)]
    prior = fit_beta_prior(
        make_df(spark, host_counts, "host_documents long, host_failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_drops_all_pages_of_low_quality_host_unless_host_is_small(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    setting(HOT_KEY_SETTING, "50")
    counts_by_host = {f"host{i}": (18, 2) for i in range(30)} | {
        "farm": (30, 270),
        "tiny": (1, 2),
        None: (1, 9),
    }
    rows = [
        (host, text)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for text in [prose(3, 20)] * n_passing + [None] * n_failing
    ]
    pages_df = with_clashing_columns(
        make_df(spark, rows, "source string, text string"),
        "host",
        "kept",
        "host_blocked",
    )
    evaluated_df = evaluate_documents(pages_df)
    kept_counts = dict(evaluated_df.filter("kept").groupBy("source").count().collect())
    assert kept_counts == {
        host: n_passing
        for host, (n_passing, _) in counts_by_host.items()
        if host != "farm"
    }
    assert evaluated_df.count() == len(rows)
    filtered_df = drop_low_quality(pages_df)
    assert (
        filtered_df.dtypes,
        dict(filtered_df.groupBy("source").count().collect()),
    ) == (pages_df.dtypes, kept_counts)
