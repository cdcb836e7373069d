"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

import numpy as np


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    labels = {key: key for key in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_jaccard_pairs(sets, threshold_pct):
    """Return the key pairs whose sets have a Jaccard similarity of at least ``threshold_pct`` percent."""
    candidates = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if threshold_pct * len(sets[a]) <= 100 * len(sets[b])
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in candidates
        if threshold_pct * len(sets[b]) <= 100 * len(sets[a])
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def repeated_spans(texts, width):
    """Return each text's maximal byte spans covered by ``width``-byte substrings that are repeated in the corpus."""
    texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + width]
        for data in texts
        for start in range(len(data) - width + 1)
    )
    spans = []
    for data in texts:
        covered = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if substring_counts[data[start : start + width]] > 1:
                covered[start : start + width] = b"x" * width
        spans.append(tuple(match.span() for match in re.finditer(b"x+", covered)))
    return spans


def measure_contamination(text, items, width):
    """Return the word count, the count covered by n-grams from ``(item_id, text)`` items, and the matched item IDs."""

    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def find_cosine_pairs(rows, threshold):
    """Return ID pairs of ``(id, vector, label)`` rows with equal label and dimension and cosine similarity >= ``threshold``."""
    valid_rows = [
        (key, np.float32(vector).astype(float), (label, len(vector)))
        for key, vector, label in rows
        if None not in (key, vector, label)
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    ]
    normalized_rows = [
        (key, vector / np.linalg.norm(vector), group)
        for key, vector, group in valid_rows
    ]
    return [
        (a, b)
        for (a, x, group_a), (b, y, group_b) in combinations(normalized_rows, 2)
        if group_a == group_b and x @ y >= threshold
    ]
