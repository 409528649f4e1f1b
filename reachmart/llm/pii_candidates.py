"""Generate candidate PII spans and extract format and context features for each one."""

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from reachmart.llm.checksums import iban_remainder, passes_luhn
from reachmart.llm.spans import Span

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Every span contains a match of this pattern, and no span crosses a line break.
PREFILTER_PATTERN = r"[0-9@]|::|[\[(]at[\])]"

_PREFILTER = re.compile(PREFILTER_PATTERN)

# Repeated groups are possessive so the regex engine doesn't store backtracking state for every repetition.
_MAILBOX_CHARACTER = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(f"(?<!{_MAILBOX_CHARACTER}){_EMAIL.pattern}")
_IPV4 = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]++)++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# High-recall patterns, each paired with substrings of which at least one must be present for it to match.
_LOOSE_PATTERNS = {
    "email": (
        ("@", "at]", "at)"),
        re.compile(
            r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?"
            r"[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,8}"
        ),
    ),
    "ip": (
        (":",),
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    "iban": (
        ("",),
        re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
}
_DIGIT_GROUP = re.compile(r"[+(]?[0-9]+")
_GROUP_GAP = re.compile(r"\)?[ ./-]?")
_MAX_GROUPS = 6
_DIGIT_COUNTS = {"phone": range(7, 16), "ssn": range(9, 10), "card": range(13, 20)}

# Context keywords that indicate each kind of PII, followed by those that indicate non-PII numbers.
CUES = {
    "email": ("email", "mail", "write", "contact", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "from", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
OTHER_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "part",
    "total",
    "build",
    "ticket",
    "date",
)

_CUE_KINDS = {cue: kind for kind, cues in CUES.items() for cue in cues} | dict.fromkeys(
    OTHER_CUES, "other"
)
_CONTEXT_CHARACTERS = 32
FEATURE_COUNT = 22


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Spans are ordered by start offset, then kind. Matches of each kind are leftmost and non-overlapping,
    and a match that fails validation is not retried at a shorter length.
    """
    spans = []
    for line_start, line_end in _prefilter_lines(text):
        matches_by_kind = {
            "email": _find_emails(text, line_start, line_end),
            "ip": (
                match
                for match in _IPV4.finditer(text, line_start, line_end)
                if all(map(_is_valid_octet, match[0].split(".")))
            ),
            "card": (
                match
                for match in _CARD.finditer(text, line_start, line_end)
                if _is_valid_card_number(_extract_digits(match[0]))
            ),
            "phone": (
                match
                for match in _PHONE.finditer(text, line_start, line_end)
                if 10 <= len(_extract_digits(match[0])) <= 15
            ),
        }
        spans += (
            Span(kind, *match.span(), 1.0, True)
            for kind, matches in matches_by_kind.items()
            for match in matches
        )
    return sorted(spans, key=lambda span: span.start)


def generate_candidates(text: str, known_spans: list[Span]) -> Iterator[Candidate]:
    """Yield high-recall, possibly overlapping candidates, skipping any contained in one of the sorted ``known_spans``."""
    starts = [span.start for span in known_spans]
    max_ends = [0, *accumulate((span.end for span in known_spans), max)]
    for line_start, line_end in _prefilter_lines(text):
        for candidate in _generate_line_candidates(text, line_start, line_end):
            if candidate.end > max_ends[bisect_right(starts, candidate.start)]:
                yield candidate


def extract_features(text: str, candidate: Candidate) -> bytes:
    """Encode a candidate's format and context as ``FEATURE_COUNT`` integer features, each capped at 63."""
    kind, start, end = candidate
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    after = text[end : end + 3]
    groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(groups)
    cue_kinds = [
        _CUE_KINDS.get(word) for word in re.findall(r"[^\W\d]+", before.lower())
    ]
    nearest_cue = next(filter(None, reversed(cue_kinds)), None)
    format_features = (
        PII_KINDS.index(kind),
        len(value),
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        int(digits[:1] or 0),
        _passes_validation(kind, value, digits),
        sum(map(str.isalpha, value)),
        value.count("(") != value.count(")"),
        *map(value.count, "+( -./"),
    )
    context_features = (
        nearest_cue == kind,
        nearest_cue not in (kind, None),
        before[-1:].isalnum() or after[:1].isalnum(),
        _digit_continuation_level(before[:-4:-1]),
        _digit_continuation_level(after),
    )
    return bytes(min(feature, 63) for feature in format_features + context_features)


def _prefilter_lines(text: str) -> Iterator[tuple[int, int]]:
    line_end = 0
    while match := _PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, match.start()) + 1
        line_end = text.find("\n", match.end())
        line_end = len(text) if line_end < 0 else line_end
        yield line_start, line_end


def _find_emails(text: str, start: int, end: int) -> Iterator[re.Match]:
    """Yield emails that begin at the end of the previous match or at the start of a run of mailbox characters.

    Trying every position instead would take quadratic time on a long run.
    """
    while text.find("@", start, end) >= 0:
        if not (
            match := _EMAIL.match(text, start, end)
            or _EMAIL_AT_BOUNDARY.search(text, start, end)
        ):
            return
        yield match
        start = match.end()


def _generate_line_candidates(
    text: str, line_start: int, line_end: int
) -> Iterator[Candidate]:
    for kind, (substrings, pattern) in _LOOSE_PATTERNS.items():
        if any(
            text.find(substring, line_start, line_end) >= 0 for substring in substrings
        ):
            yield from (
                Candidate(kind, *match.span())
                for match in pattern.finditer(text, line_start, line_end)
            )
    # Emit each window of adjacent digit groups as a candidate for every kind that allows its digit count.
    windows, previous_end = [], line_start
    for group in _DIGIT_GROUP.finditer(text, line_start, line_end):
        if group[0][0] == "+" or not _GROUP_GAP.fullmatch(
            text, previous_end, group.start()
        ):
            windows = []
        group_size, previous_end = len(group[0].lstrip("+(")), group.end()
        windows = [
            (start, count + group_size)
            for start, count in [*windows[1 - _MAX_GROUPS :], (group.start(), 0)]
        ]
        for start, count in windows:
            yield from (
                Candidate(kind, start, group.end())
                for kind in _DIGIT_COUNTS
                if count in _DIGIT_COUNTS[kind]
            )


def _digit_continuation_level(adjacent_text: str) -> int:
    """Return 2 if more digits adjoin the span directly or via punctuation, 1 if after a space, else 0.

    ``adjacent_text`` is read outwards from the span, so left context must be reversed.
    """
    gap = re.match(r"([ ()./:-]{0,2})[0-9]", adjacent_text)
    return 0 if gap is None else 1 if gap[1] == " " else 2


def _passes_validation(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ssn":
            return (
                re.fullmatch(
                    "(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}", digits
                )
                is not None
            )
        case "ip":
            try:
                return not ipaddress.IPv6Address(value).is_loopback
            except ValueError:
                return False
        case "email":
            return value[-2:].isalpha()
    return False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid_octet(digits: str) -> bool:
    return len(digits := digits.lstrip("0")) < 3 or len(digits) == 3 and digits <= "255"


def _is_valid_card_number(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)
