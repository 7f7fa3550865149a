"""Brute-force reference implementations of the text operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def find_near_duplicates(
    docs: list[tuple[int, str | None]], min_similarity: str
) -> list[tuple]:
    """Cluster near-duplicates by exact Jaccard similarity, comparing every pair of documents that share a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    sorted_docs = sorted(docs, key=lambda doc: doc[0])
    for row, (_, text) in enumerate(sorted_docs):
        tokens = words(text)
        shingles[row] = (
            {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
            if tokens
            else set()
        )
        for shingle in shingles[row]:
            inverted_index[shingle].append(row)
    intersection_sizes = Counter()
    for postings, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(postings, 2):
            intersection_sizes[pair] += count
    parent = {row: row for row in shingles}
    threshold = Fraction(min_similarity)

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for (a, b), count in intersection_sizes.items():
        if count * threshold.denominator >= threshold.numerator * (
            len(shingles[a]) + len(shingles[b]) - count
        ):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    ids = [doc_id for doc_id, _ in sorted_docs]
    return [
        (
            ids[row],
            len(shingles[row]),
            ids[find_root(row)],
            ids[find_root(row)] == ids[row],
        )
        for row in shingles
    ]


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each PII match, grouped by kind and then ordered by start offset."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id], np.float64)
        distances = [
            (
                float(
                    np.sqrt(
                        np.square(np.array(vector, np.float64) - query_vector).sum()
                    )
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query_vector)
        ]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(sorted(distances)[:k], 1)
        ]
    return rows


class PPMModel:
    """Symbol-by-symbol PPM model with escape method C and exclusion. None is the start padding and end-of-text symbol."""

    def __init__(self, texts: list[bytes], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for (context, symbol), count in Counter(
            event for text in texts for event in self._events(text)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += count

    def probability(self, context: tuple, symbol: int | None) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(len(context) + 1):
            if symbol_counts := self.followers.get(context[start:]):
                total = sum(
                    count
                    for other, count in symbol_counts.items()
                    if other not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / total
                escape_prob *= len(symbol_counts) / total
                excluded |= symbol_counts.keys()
        return escape_prob / (257 - len(excluded))

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.probability(*event)) for event in self._events(text))

    def _events(self, text: bytes):
        symbols = (*[None] * self.order, *text, None)
        return (
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        )
