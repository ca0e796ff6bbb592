"""Plain Python reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size: int) -> set:
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def group_near_duplicates(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([roots[left], roots[right]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in texts]


def without_repeats(texts: dict, length: int) -> list[tuple]:
    """Remove repeated passages; return (id, byte count, removed spans, remaining bytes) rows."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded.items():
        spans = []
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        remaining = bytearray(data)
        for start, end in reversed(spans):
            del remaining[start:end]
        results.append((doc_id, len(data), spans, bytes(remaining)))
    return results


def min_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for word in text:
        previous, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (word != pattern_word),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def is_valid(kind: str, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return max(map(float, span.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_personal_data(text) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def allocate_budget(sizes: dict, weights: dict, budget, max_repeats: int) -> dict:
    """Allocate the budget by weight, capping each source and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = {
            s: max_repeats * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_repeats * sizes[s]
        }
        if not over_cap:
            return {
                source: float(capped.get(source, scale * weights[source]))
                for source in sizes
            }
        capped |= over_cap


def top_inner_products(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results
