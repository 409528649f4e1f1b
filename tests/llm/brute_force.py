"""Brute-force reference implementations for checking the operators on small inputs."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span[:3])) for span in spans)


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngram_counts = Counter(ngrams(tokens, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(tokens, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def connected_components(vertices, edges) -> dict:
    """Map each vertex to the smallest vertex in its connected component, using union-find."""
    parents = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parents[vertex] != vertex:
            vertex = parents[vertex]
        return vertex

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {vertex: find_root(vertex) for vertex in parents}


def duplicate_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words(text)
        shingle_counts[doc_id] = Counter(
            ngrams(tokens, min(5, len(tokens)))
            if tokens
            else [] if text is None else [text]
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    sizes = {doc_id: counts.total() for doc_id, counts in shingle_counts.items()}
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }

    def jaccard_similarity(a: int, b: int) -> float:
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        return intersection / (sizes[a] + sizes[b] - intersection)

    return connected_components(
        texts,
        (pair for pair in candidate_pairs if jaccard_similarity(*pair) >= threshold),
    )


def _find_valid_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def strict_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 12),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return _find_valid_spans(text, rules)


def strict_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(character) for character in match[0] if character.isdigit()]

    def is_valid_card_number(match: re.Match) -> bool:
        luhn_products = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_products) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return _find_valid_spans(text, rules)


def benchmark_overlaps(
    texts: dict[int, str | None], benchmark_items: list[tuple], ngram_size: int = 10
) -> dict[int, tuple]:
    """Return each text's word count, word positions covered by a benchmark n-gram, and matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := words(text):
            for ngram in ngrams(tokens, min(ngram_size, len(tokens))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in texts.items():
        tokens = words(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in ngram_lengths:
            for start, ngram in enumerate(ngrams(tokens, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(tokens),
            sorted(matched_positions),
            sorted(matched_item_ids),
        )
    return results


def license_mentions(text: str | None) -> list[tuple[int, str]]:
    license_by_ngram = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    candidates = (
        candidate for n in (2, 3) for candidate in enumerate(ngrams(words(text), n))
    )
    return sorted(
        (start, license_by_ngram[ngram])
        for start, ngram in candidates
        if ngram in license_by_ngram
    )
