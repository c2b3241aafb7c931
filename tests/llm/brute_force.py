"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items: Sequence, window_size: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [
        items[start : start + window_size]
        for start in range(len(items) - window_size + 1)
    ]


def duplicate_word_positions(docs: Sequence[tuple], ngram_size: int) -> list[set[int]]:
    """For each (id, text, ...), return the word positions covered by n-grams that also occur under a smaller id."""
    doc_ids_by_ngram = defaultdict(set)
    ngrams_per_doc = [
        [] if doc_id is None else sliding_windows(split_words(text), ngram_size)
        for doc_id, text, *_ in docs
    ]
    for doc, ngrams in zip(docs, ngrams_per_doc):
        for ngram in ngrams:
            doc_ids_by_ngram[ngram].add(doc[0])
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min(doc_ids_by_ngram[ngram]) < doc[0]
            for offset in range(ngram_size)
        }
        for doc, ngrams in zip(docs, ngrams_per_doc)
    ]


def repeated_byte_spans(
    texts: Sequence[bytes], window_size: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, window_size)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, window_size)):
            if counts[hash(window)] > 1:
                mask[start : start + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def segments_outside_spans(
    text: bytes, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def benchmark_hits(
    text: str | None, items: Sequence[tuple], max_ngram_size: int = 13
) -> tuple[set[int], set]:
    """Return the word positions covered by n-grams shared with any (id, text) benchmark item, and the matching ids."""
    terms = extract_terms(text)
    positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if ngram_size := min(max_ngram_size, len(extract_terms(item_text))):
            item_ngrams = set(sliding_windows(extract_terms(item_text), ngram_size))
            for start, ngram in enumerate(sliding_windows(terms, ngram_size)):
                if ngram in item_ngrams:
                    positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    return positions, matched_ids


def fingerprint_of(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hash_bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hash_bits)]
            for bit_column in zip(*hash_bits)
        ),
        2,
    )


def reached(fingerprints: Sequence[int], max_distance: int = 3) -> list[set[int]]:
    """Return the indices in each unsigned fingerprint's connected component, linking pairs by Hamming distance."""
    components = [{i} for i in range(len(fingerprints))]
    for i, fingerprint in enumerate(fingerprints):
        for j in range(i):
            if (
                fingerprint ^ fingerprints[j]
            ).bit_count() <= max_distance and components[i] is not components[j]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components
