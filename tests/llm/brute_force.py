"""Brute-force reference implementations of the operators."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations


def split_words(text: str) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return text.encode().lower().split()


def shingles(text: str, width: int) -> set[tuple]:
    """Return the ``width``-word shingles. A shorter, non-blank text yields a single shingle."""
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def find_near_duplicates(
    texts: Mapping[int, str], width: int
) -> dict[int, tuple[int, int, bool]]:
    """Compare all pairs and return each document's shingle count, component ID and kept flag."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)
    ]
    roots = components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def repeated_byte_masks(texts: Mapping[int, str], width: int) -> dict[int, bytearray]:
    """Return a mask per document, with 1 for each byte in a previously seen window."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        masks[doc_id] = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                masks[doc_id][start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
    return masks


class Ppm:
    """Reference PPM model using escape method C and an explicit symbol exclusion set."""

    def __init__(self, texts: Iterable[bytes], order: int):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._events(text):
                for start in range(order + 1):
                    self.counts[context[start:]][symbol] += 1

    def score(self, text: bytes) -> float:
        """Return the log10 probability of the text, including the end-of-text symbol."""
        events = Counter(self._events(text))
        return sum(
            n * math.log10(self._probability(*event)) for event, n in events.items()
        )

    def _events(self, text: bytes) -> list[tuple[bytes, int]]:
        padded = b"\xff" * self.order + text + b"\xff"
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def _probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.counts.get(context[start:]):
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (256 - len(excluded))
