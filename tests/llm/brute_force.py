"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import xxhash


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def component_min_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def benchmark_hits(texts: dict, items: list[tuple], size: int = 10) -> dict[int, tuple]:
    """Return (token count, matched token count, sorted benchmark item IDs) for each document."""

    def tokenise(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, text in items:
        tokens = tokenise(text)
        for start in range(max(len(tokens) - size, 0) + 1 if tokens else 0):
            ngram_index.setdefault(tokens[start : start + size], set()).add(
                str(item_id)
            )
    lengths, results = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        tokens = tokenise(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[doc_id] = (len(tokens), len(matched_positions), sorted(matched_ids))
    return results


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each valid PII match, ordered by type and then start."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def simhash(text: str | None) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = (
        (doc_id, ids[match_index])
        for doc_id, value in zip(ids, values)
        for match_index in np.flatnonzero(
            np.bitwise_count(values ^ value) <= max_distance
        )
    )
    return component_min_ids(ids, edges)


def cosine_groups(rows: list[tuple], min_cosine: float = 0.93) -> list[tuple]:
    """Return (vec_id, degree, component, kept) given well-formed (vec_id, embedding, label) rows."""
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = component_min_ids(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return sorted(
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in degrees
    )


def without_repeats(texts: dict[int, str | None], size: int = 100) -> dict[int, tuple]:
    """Remove duplicate substrings and return (removed ranges, retained bytes) for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - size + 1):
            if content[start : start + size] in seen:
                duplicate_mask[start : start + size] = b"x" * size
            seen.add(content[start : start + size])
        retained = bytes(
            byte for byte, masked in zip(content, duplicate_mask) if not masked
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained,
        )
    return results
