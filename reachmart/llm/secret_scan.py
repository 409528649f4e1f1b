"""Detect and redact credentials.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is tried only at offsets where
one of its keywords starts, and tokens with an embedded checksum are validated against it. Nearly all texts
contain no keyword and need only that one pass. No shuffle is required.
"""

import re
import string
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.checksums import (
    BASE58,
    BECH32,
    has_crc32_suffix,
    has_jwt_header,
    is_base58check,
    is_bech32,
)
from reachmart.llm.frames import map_texts, with_struct_fields
from reachmart.llm.spans import SPANS_SCHEMA, Span, redact

# Keywords are matched against a lowercased copy of the text with every hex digit replaced by 0,
# so a run of hex digits can be matched as an ordinary keyword.
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(string.hexdigits.encode(), b"0" * 22))
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every match of ``pattern`` must start with one of ``keywords``.

    The secret is the ``value`` capture group if there is one, otherwise the full match, and must pass ``check``.
    ``score`` is the confidence of a validated match. ``strict`` marks the generic, provider-independent rules.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[str], bool] = bool
    score: float = 0.9
    strict: bool = False


def _with_token_boundaries(pattern: str) -> str:
    return rf"(?<![A-Za-z0-9_-]){pattern}(?![A-Za-z0-9_])"


# Three generic rules, followed by token formats published by their providers.
RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 12,
        score=0.7,
        strict=True,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        "AKIA[A-Z0-9]+",
        lambda value: len(value) >= 18,
        strict=True,
    ),
    SecretRule(
        "hex",
        ("0" * 16,),
        "[0-9a-f]+",
        lambda value: len(value) >= 16,
        score=0.3,
        strict=True,
    ),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        _with_token_boundaries("gh[pousr]_[A-Za-z0-9]{36}"),
        has_crc32_suffix,
        1.0,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        _with_token_boundaries("npm_[A-Za-z0-9]{36}"),
        has_crc32_suffix,
        1.0,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        _with_token_boundaries(f"[xyzt]prv[{BASE58}]{{107}}"),
        is_base58check,
        1.0,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        _with_token_boundaries(f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}"),
        is_bech32,
        1.0,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        _with_token_boundaries(r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}+"),
        has_jwt_header,
    ),
    SecretRule(
        "slack",
        ("xoxb-", "xoxp-"),
        _with_token_boundaries("xox[bp]-(?:[0-9]{8,14}-){2,3}[A-Za-z0-9]{24,34}"),
    ),
    SecretRule(
        "stripe",
        ("sk_live_", "rk_live_"),
        _with_token_boundaries("[sr]k_live_[A-Za-z0-9]{24,99}"),
    ),
    SecretRule("google", ("AIza",), _with_token_boundaries(r"AIza[\w-]{35}")),
    SecretRule(
        "url_password",
        ("://",),
        r"://[^\s:@/]++:(?P<value>[^\s@/\[<{$]{6,}+)@",
        score=0.7,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!-))*+-----END \1-----",
    ),
)


@dataclass(frozen=True)
class SecretScanner:
    rules: Sequence[SecretRule] = RULES

    def spans(self, text: str) -> list[Span]:
        """Return the spans of the full matches, sorted by start offset and then rule order."""
        match_spans = (
            Span(rule.kind, *match.span(), rule.score, rule.strict)
            for rule, match, _ in self._matches(text)
        )
        return sorted(match_spans, key=lambda span: span.start)

    def redacted(self, text: str) -> str | None:
        """Return the text with only the secret values redacted, or None if it contains no secrets."""
        matches = self._matches(text)
        secret_spans = [
            Span("secret", *match.span(value_group), rule.score, rule.strict)
            for rule, match, value_group in matches
        ]
        return redact(text, secret_spans) if secret_spans else None

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(self.rules):
            for keyword in set(map(_normalize_text, rule.keywords)):
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_index, len(keyword))]
                )
        automaton.make_automaton()
        return automaton

    def _matches(self, text: str) -> Iterator[tuple[SecretRule, re.Match, int]]:
        """Yield each rule's leftmost non-overlapping matches that pass its check, with the secret's group index."""
        # In a hex dump every character starts a keyword, so store offsets in compact arrays to limit memory.
        starts_by_rule = defaultdict(lambda: array("I"))
        for end_index, keyword_hits in self._automaton.iter(_normalize_text(text)):
            for rule_index, length in keyword_hits:
                starts_by_rule[rule_index].append(end_index + 1 - length)
        for rule_index, starts in sorted(starts_by_rule.items()):
            rule, previous_end = self.rules[rule_index], 0
            pattern = re.compile(rule.pattern, re.ASCII)
            value_group = pattern.groupindex.get("value", 0)
            for start in memoryview(np.sort(starts)):
                if start >= previous_end and (match := pattern.match(text, start)):
                    previous_end = match.end()
                    if rule.check(match[value_group]):
                        yield rule, match, value_group


def find_secrets(
    documents: DataFrame, text: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, replacing any column of that name.

    Spans of the same kind never overlap, but spans of different kinds may. Spans with the same start follow
    rule order. Null and empty texts have no spans, long texts are not truncated, duplicate rows are
    preserved, and empty input produces empty output.
    """
    scanner = SecretScanner(rules)
    spans = map_texts(
        text,
        lambda texts: [list(map(scanner.spans, texts.to_pylist()))],
        f"secrets {SPANS_SCHEMA}",
    )
    return with_struct_fields(documents, spans)


def redact_secrets(
    documents: DataFrame, text: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace every secret with ``[SECRET]``. No rows are dropped, and null or secret-free texts are unchanged."""
    scanner = SecretScanner(rules)
    redacted = map_texts(
        text,
        lambda texts: [list(map(scanner.redacted, texts.to_pylist()))],
        "text string",
    )
    return documents.withColumn(text, F.coalesce(redacted["text"], text))


def _normalize_text(text: str) -> str:
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()
