"""Naive reference implementations used to verify the distributed corpus operators."""

import hashlib
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import xxhash

Document = tuple[int | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints: list[int], radius: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    values = np.array(sorted(set(fingerprints)), np.uint64)
    components: dict[int, int] = {}
    for root in values.tolist():
        stack = [] if root in components else [root]
        while stack:
            neighbours = values[
                np.bitwise_count(values ^ np.uint64(stack.pop())) <= radius
            ].tolist()
            stack += [
                neighbour for neighbour in neighbours if neighbour not in components
            ]
            components |= dict.fromkeys(neighbours, root)
    return components


def group_by_simhash(
    docs: list[Document], shingle_size: int = 3, radius: int = 2
) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text, shingle_size)) for doc_id, text in docs]
    components = group_by_hamming_distance([bits for _, bits in fingerprints], radius)
    ids_by_component = defaultdict(list)
    for doc_id, bits in fingerprints:
        ids_by_component[components[bits]] += [] if doc_id is None else [doc_id]
    return [
        (i, f"{bits:016x}", min(ids_by_component[components[bits]], default=None))
        for i, bits in fingerprints
    ]


def find_repeated_spans(docs: list[Document], ngram_size: int) -> list[tuple]:
    sorted_docs = sorted(set(docs), key=lambda doc: (doc[0] is not None, doc[0] or 0))
    tokenized_docs = [words(text) for _, text in sorted_docs]
    ngram_positions = defaultdict(list)
    for doc_index, tokens in enumerate(tokenized_docs):
        for start in range(len(tokens) - ngram_size + 1):
            ngram_positions[tuple(tokens[start : start + ngram_size])].append(
                (doc_index, start)
            )
    repeated_masks, copied_masks = (
        [np.zeros(len(tokens), bool) for tokens in tokenized_docs] for _ in range(2)
    )
    for occurrences in ngram_positions.values():
        for rank, (doc_index, start) in enumerate(
            occurrences if len(occurrences) > 1 else ()
        ):
            repeated_masks[doc_index][start : start + ngram_size] = True
            copied_masks[doc_index][start : start + ngram_size] |= rank > 0
    spans = []
    for doc_index, mask in enumerate(repeated_masks):
        for is_repeated, run in groupby(range(len(mask)), mask.item):
            if is_repeated and (span := list(run)):
                spans.append(
                    (
                        sorted_docs[doc_index][0],
                        span[0],
                        len(span),
                        copied_masks[doc_index][span].sum(),
                    )
                )
    return spans


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def nearest(
    vectors: dict[int, list[float]], query_ids: list[int], k: int = 10
) -> list[tuple]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float32).astype(float)
    results = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - matrix[ids == query_id]).sum(axis=1))
        top_k = [
            row for row in np.argsort(distances, kind="stable") if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[row], distances[row].item())
            for rank, row in enumerate(top_k, 1)
        ]
    return results
