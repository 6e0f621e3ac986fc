"""Approximate nearest neighbour search using binary quantization with a random rotation.

Each vector is centred, normalized to unit length and randomly rotated. Its code is the sign bits of
the result. Two scalars are stored with the code: ``radius``, the norm before normalization, and
``alignment``, the cosine similarity between the code and the direction it encodes. Together they
give an unbiased estimate of any inner product, and an error bound (Gao and Long, "RaBitQ", SIGMOD
2024). Exact distances are computed only for vectors that could still be among the nearest under
that bound.

The index is hash-partitioned into shards and the queries into blocks, both of bounded size. Each
task searches one shard for one block, and only its top ``k`` results per query are shuffled.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from billwarden.llm.batches import Batches
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import materialize_with_stats

register_pickle_by_value(__name__)

_MIN_CODE_BITS = 256
_ROWS_PER_BATCH = 256

_INDEX_SCHEMA = (
    "vec_id bigint, vector array<double>, code binary, radius double, alignment double"
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer defined by a centre and a rotation into one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> Self:
        """Create a quantizer with a random rotation.

        Low-dimensional vectors get more bits than dimensions, since more bits reduce the error.
        """
        num_bits = max(_MIN_CODE_BITS, 64 * math.ceil(len(centre) / 64))
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, len(centre)))
        )
        return cls(centre, rotation.T.astype(np.float32))

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centre, normalize and rotate the vectors, returning their unit directions and radii."""
        centred = vectors - self.centre
        radii = np.linalg.norm(centred, axis=1)
        unit_vectors = centred / np.where(radii > 0, radii, 1)[:, None]
        return unit_vectors.astype(np.float32) @ self.rotation, radii

    def encode(self, batches: Batches) -> Batches:
        """Add ``code``, ``radius`` and ``alignment`` columns to batches with a ``vector``."""
        for batch in batches:
            directions, radii = self.rotate(_to_numpy_matrix(batch["vector"]))
            alignment = np.abs(directions).sum(axis=1, dtype=float) / math.sqrt(
                directions.shape[1]
            )
            codes = pa.array(
                map(bytes, np.packbits(directions > 0, axis=1)), pa.binary()
            )
            yield (
                batch.append_column("code", codes)
                .append_column("radius", pa.array(radii))
                .append_column(
                    "alignment", pa.array(np.where(radii > 0, alignment, 1).clip(0, 1))
                )
            )

    def lower_bounds(
        self, encoded: pa.Table, query_vectors: np.ndarray, confidence: float
    ) -> np.ndarray:
        """Estimate a lower bound on the squared distance from each query to each encoded vector."""
        num_bits = self.rotation.shape[1]
        packed_codes = np.frombuffer(b"".join(encoded["code"].to_pylist()), np.uint8)
        signs = (
            np.unpackbits(packed_codes).reshape(-1, num_bits).astype(np.float32) * 2 - 1
        )
        radius = encoded["radius"].to_numpy()
        alignment = encoded["alignment"].to_numpy()
        directions, query_radii = self.rotate(query_vectors)
        cosine = directions @ signs.T / (alignment * math.sqrt(num_bits))
        cosine += confidence * np.sqrt((1 - alignment**2) / (num_bits - 1)) / alignment
        return (
            radius**2
            + query_radii[:, None] ** 2
            - 2 * radius * query_radii[:, None] * cosine
        )


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """An index of valid vectors and their binary codes, materialized in shared storage."""

    rows: DataFrame
    size: int
    quantizer: Quantizer

    @classmethod
    def build(cls, embeddings: DataFrame, seed: int = 0) -> Self:
        """Build an index from ``(vec_id, embedding)`` rows, centred on their mean.

        Drops null ids, and vectors that are null, all zeros, contain a null or non-finite value, or
        differ from the most common dimension. Duplicate ids keep the vector that sorts first.
        """
        vectors = materialize_with_stats(_select_valid_vectors(embeddings))
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dim, num_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        vectors = vectors.where(F.size("vector") == dim)
        means = dict(
            vectors.select(posexplode("vector")).groupBy("pos").avg("col").collect()
        )
        quantizer = Quantizer.around(
            np.array([means.get(i, 0.0) for i in range(dim)]), seed
        )
        return cls(
            materialize_with_stats(vectors.mapInArrow(quantizer.encode, _INDEX_SCHEMA)),
            num_vectors,
            quantizer,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 2.5,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest as ``(query_id, rank, vec_id, score)``.

        ``score`` is the exact Euclidean distance, with ties broken by lower id. A query never
        matches its own id, and queries that ``build`` would drop return no rows. ``confidence`` is
        the error bound in standard deviations: higher values rerank more vectors for better recall.
        """
        valid_queries = _select_valid_vectors(queries).where(
            F.size("vector") == len(self.quantizer.centre)
        )
        valid_queries = materialize_with_stats(
            valid_queries.withColumnRenamed("vec_id", "query_id")
        )
        num_shards, num_blocks = (
            max(1, math.ceil(n / block_rows))
            for n in (self.size, valid_queries.count())
        )
        index_df = self.rows.withColumns(
            {
                "shard": _hash_bucket(num_shards, "vec_id"),
                "block": _explode_buckets(num_blocks),
            }
        )
        valid_queries = valid_queries.withColumns(
            {
                "shard": _explode_buckets(num_shards),
                "block": _hash_bucket(num_blocks, "query_id"),
            }
        )
        shard_search = _ShardSearch(self.quantizer, k, confidence)
        candidates_df = (
            index_df.groupBy("shard", "block")
            .cogroup(valid_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: shard_search.run(shard, block),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.where(col("rank") <= k)


@dataclass(frozen=True)
class _ShardSearch:
    quantizer: Quantizer
    k: int
    confidence: float

    def run(self, shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return _NEIGHBOURS_SCHEMA.empty_table()
        shard = self._without_surplus_copies(shard.sort_by("vec_id"))
        ids = shard["vec_id"].to_numpy()
        vectors = _to_numpy_matrix(shard["vector"].combine_chunks())
        results = []
        for batch in queries.to_batches(_ROWS_PER_BATCH):
            query_ids = batch["query_id"].to_numpy()
            query_vectors = _to_numpy_matrix(batch["vector"])
            batch_bounds = self.quantizer.lower_bounds(
                shard, query_vectors, self.confidence
            )
            for query_id, query_vector, lower_bounds in zip(
                query_ids, query_vectors, batch_bounds, strict=True
            ):
                indices, scores = self._rerank(
                    vectors, query_vector, lower_bounds, np.flatnonzero(ids != query_id)
                )
                columns = [np.full(len(indices), query_id), ids[indices], scores]
                results.append(pa.record_batch(columns, _NEIGHBOURS_SCHEMA))
        return pa.Table.from_batches(results, _NEIGHBOURS_SCHEMA).combine_chunks()

    def _without_surplus_copies(self, shard: pa.Table) -> pa.Table:
        """Keep only the first ``k + 1`` duplicates of each vector.

        Only the first ``k``, not counting the query itself, can win the tie-break.
        """
        vectors = _to_numpy_matrix(shard["vector"].combine_chunks())
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        order = np.argsort(vector_bytes, kind="stable")
        drop_indices = order[self.k + 1 :]
        drop_indices = drop_indices[
            vector_bytes[drop_indices] == vector_bytes[order[: len(drop_indices)]]
        ]
        return shard.take(np.delete(np.arange(len(order)), drop_indices))

    def _rerank(
        self,
        vectors: np.ndarray,
        query_vector: np.ndarray,
        lower_bounds: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact distances of the top ``k`` candidates.

        Scores a shortlist with the smallest lower bounds first, then every candidate whose bound
        does not exceed the shortlist's k-th smallest squared distance.
        """

        def squared_distances(indices: np.ndarray) -> np.ndarray:
            return np.square(vectors[indices] - query_vector).sum(axis=1)

        if len(candidates) > 3 * self.k:
            shortlist = candidates[
                np.argpartition(lower_bounds[candidates], 3 * self.k)[: 3 * self.k]
            ]
            threshold = np.sort(squared_distances(shortlist))[self.k - 1]
            candidates = np.union1d(
                shortlist, candidates[lower_bounds[candidates] <= threshold]
            )
        scores = np.sqrt(squared_distances(candidates))
        top_k = np.argsort(scores, kind="stable")[: self.k]
        return candidates[top_k], scores[top_k]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    grouped_by_id = embeddings.where(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return grouped_by_id.agg(F.min("embedding").cast("array<double>").alias("vector"))


def _hash_bucket(num_buckets: int, key: str) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
