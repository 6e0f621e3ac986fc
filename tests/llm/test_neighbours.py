import math

import numpy as np
import pytest

from billwarden.llm.neighbours import BinaryQuantizedIndex
from tests.llm import plain
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_embeddings(
    n_vectors: int, dimensions: int
) -> dict[int, list[float]]:
    rng = np.random.default_rng(dimensions)
    centroids = 5 + 2 * rng.normal(size=(6, dimensions))
    noise = rng.normal(size=(n_vectors, dimensions)) * rng.uniform(
        0.5, 2, (n_vectors, 1)
    )
    return dict(
        enumerate((centroids[rng.integers(6, size=n_vectors)] + noise).tolist())
    )


@pytest.mark.parametrize(
    ("dimensions", "block_rows"), [(64, 8192), (300, 1000), (5, 25)]
)
def test_recall_against_brute_force(spark, dimensions, block_rows):
    vectors = generate_clustered_embeddings(3000, dimensions)
    embeddings = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    results = BinaryQuantizedIndex.build(embeddings).search(
        embeddings.where("vec_id % 100 = 0"), block_rows=block_rows
    )
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in rows(results)}
    exact_scores = {
        (q, i): score
        for q, _, i, score in plain.nearest(vectors, list(range(0, 3000, 100)))
    }
    hits = scores.keys() & exact_scores.keys()
    assert len(scores) == len(exact_scores) and len(hits) >= 0.98 * len(exact_scores)
    assert all(scores[pair] == exact_scores[pair] for pair in hits)


def test_lower_bounds_hold_and_prune_most_vectors(spark):
    matrix = (
        np.random.default_rng(1)
        .normal(size=(4000, 64))
        .astype(np.float32)
        .astype(float)
    )
    index = BinaryQuantizedIndex.build(
        table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    )
    codes = index.rows.toArrow().sort_by("vec_id")
    lower_bounds = index.quantizer.lower_bounds(codes, matrix[:20], confidence=2.5)
    squared_distances = np.square(matrix[:20, None] - matrix).sum(axis=2)
    assert (lower_bounds <= squared_distances).mean() > 0.99
    assert (lower_bounds <= np.sort(squared_distances)[:, 10:11]).mean() < 0.1


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {i: [1.0, 2.0] for i in range(40, 0, -1)} | {
        50: [1.0, 3.0],
        51: [1.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    input_rows = [
        *valid_vectors.items(),
        (50, [1, 3]),
        (51, [9, 9]),
        (None, [1, 2]),
        *enumerate(invalid_vectors, 60),
    ]
    embeddings = with_conflicting_columns(table(spark, input_rows, EMBEDDING_SCHEMA))
    assert_rows_equal(
        BinaryQuantizedIndex.build(embeddings).search(embeddings),
        plain.nearest(valid_vectors, list(valid_vectors)),
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = {i: [i + 1.0, 0.0] for i in range(size)}
    embeddings = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    results = BinaryQuantizedIndex.build(embeddings).search(embeddings)
    assert_rows_equal(results, plain.nearest(vectors, list(vectors)))
