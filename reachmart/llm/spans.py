"""Represent detected matches as code point spans and redact them from text."""

from collections.abc import Iterable
from typing import NamedTuple

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double, strict: boolean>>"


class Span(NamedTuple):
    """A match with an exclusive ``end``. A ``strict`` span comes from one of an operator's fixed generic patterns."""

    kind: str
    start: int
    end: int
    score: float
    strict: bool


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the first, longest one."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
