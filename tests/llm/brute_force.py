"""Naive reference implementations of the text operators, using dicts that map id to text."""

import hashlib
import re
from itertools import combinations, groupby

Texts = dict[int, str | None]


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def _spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in runs)]


def without_repeated_strings(texts: Texts, length: int) -> dict:
    """Return each document's deduplicated bytes, original size and removed spans."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        text, removed = (texts[doc_id] or "").encode(), set()
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(text[start : start + length])
        deduplicated = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )
        result[doc_id] = deduplicated, len(text), _spans(removed)
    return result


def without_repeated_passages(texts: Texts, window: int) -> dict:
    """Return each document's deduplicated text, total and removed word counts, and removed spans."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        deduplicated = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result[doc_id] = deduplicated, len(words), len(removed), _spans(removed)
    return result


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(texts: Texts, shingle_size: int) -> dict:
    """Return each document's shingle count, component id and whether it is kept."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    pairs = (
        (a, b) for a, b in combinations(shingles, 2) if shingles[a] and shingles[b]
    )
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = smallest_reachable(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def find_contamination(texts: Texts, items: list[tuple], window: int = 13) -> dict:
    """Return each document's total and matched word counts, item ids and contamination flag."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]] - {None}
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(item_ids),
            0 < len(hit_positions) >= len(words) / 20,
        )
    return result
