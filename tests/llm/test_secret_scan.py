"""Tests for secret scanning. All credentials are dummy values or published test vectors."""

import base64
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachmart.llm.checksums import BASE62, is_base58check, is_bech32
from reachmart.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    allocating_under,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import to_sorted_rows

SCANNER = SecretScanner()
FRAGMENTS = "password PassWD secret oken api_key APIKEY ſecret toKen AKIA 0123ABCD deadbeef = : \" ' é \U0001f600 -"


def with_crc32(body: str) -> str:
    checksum = zlib.crc32(body.encode())
    return body + "".join(
        BASE62[checksum // 62**exponent % 62] for exponent in reversed(range(6))
    )


def detect_secret_kinds(text: str) -> list[str]:
    return [span.kind for span in SCANNER.spans(text)]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS.split(), " ", "\n", "token=", "0" * 11]),
        max_size=20,
    ).map("".join)
)
def test_prefilter_preserves_all_strict_matches(text):
    assert [
        span[:3] for span in SCANNER.spans(text) if span.strict
    ] == brute_force.strict_secrets(text)


@pytest.mark.parametrize(("kind", "prefix"), [("github", "ghp_"), ("npm", "npm_")])
def test_token_detection_requires_valid_checksum(kind, prefix):
    token = prefix + with_crc32("MadeUpForThisTestOnly123456789")
    assert detect_secret_kinds(f"é {token}.") == [kind]
    assert (
        detect_secret_kinds(token.replace("Test", "Text"))
        == detect_secret_kinds(f"x{token}")
        == []
    )


def test_base58check_and_bech32_reject_single_character_substitution():
    address = "3J98t1WpEZ73CNmQviecrnyiWrnqRhWNLy"
    bech32_string = "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    assert is_base58check(address) and not is_base58check(address.replace("t", "u"))
    assert (
        is_bech32(bech32_string)
        and is_bech32("A12UEL5L")
        and not is_bech32(bech32_string.replace("z", "r"))
    )


def test_detects_structured_secrets():
    def make_jwt(header: bytes) -> str:
        return ".".join(
            base64.urlsafe_b64encode(part).decode().rstrip("=")
            for part in (header, b"claims", b"x" * 20)
        )

    assert (
        detect_secret_kinds(make_jwt(b'{"alg":"HS256"}')),
        detect_secret_kinds(make_jwt(b'{"other":1}')),
    ) == (["jwt"], [])
    assert detect_secret_kinds(
        "-----BEGIN {0}-----\nmade+up\n-----END {0}-----".format("EC PRIVATE KEY")
    ) == ["private_key"]
    assert (
        SCANNER.redacted("db://ann:madeup99@example.com:80/x")
        == "db://ann:[SECRET]@example.com:80/x"
    )


@pytest.mark.parametrize(
    "unit", ["token ", "eyJ", "AKIA", "f", "://a", "-----BEGIN PRIVATE KEY-----"]
)
def test_repeated_keywords_are_scanned_in_linear_time(unit):
    assert len(SCANNER.spans(unit * 100_000)) <= 1


def test_hex_dump_is_scanned_within_memory_limit():
    text = "0123abcd" * 25_000
    with allocating_under(12 * len(text)):
        assert detect_secret_kinds(text) == ["hex"]


def test_redaction_removes_all_secrets_and_preserves_clean_texts(spark):
    clean_texts = [
        text for text in EDGE_CASE_TEXTS if not brute_force.strict_secrets(text)
    ]
    secret_text = f'{clean_texts[-1]} Token = "{"ab12" * 10}" and AKIA{"X" * 16}'
    redacted_df = redact_secrets(
        with_clashing_columns(
            make_documents_df(spark, [*clean_texts, secret_text, secret_text]),
            "secrets",
        )
    )
    expected = [
        *clean_texts,
        *[f'{clean_texts[-1]} Token = "[SECRET]" and [SECRET]'] * 2,
    ]
    rescanned_df = find_secrets(redacted_df).select("doc_id", "text", "secrets")
    assert to_sorted_rows(rescanned_df) == [
        (doc_id, text, []) for doc_id, text in enumerate(expected)
    ]
