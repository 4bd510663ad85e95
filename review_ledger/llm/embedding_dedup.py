"""Near-duplicate detection for embeddings using multi-probe cross-polytope LSH.

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform. Its hash
is the nearest vertex of the cross-polytope: the axis and sign of its largest-magnitude coordinate
(Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, size

from review_ledger.llm.common import arrays
from review_ledger.llm.common.links import BLOCK_ROWS, Similarity, link_similar

# Shorter vectors are padded to this length, as Hadamard rotations mix poorly in low dimensions.
_MIN_WIDTH = 32

# Minimum number of buckets per vector in each hash table, to keep random collisions rare.
_BUCKETS_PER_VECTOR = 1000

_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class Hashing:
    """Multi-probe cross-polytope LSH configuration.

    Each of the `tables` hash tables combines `hashes` vertices into a bucket key and assigns
    every vector to `probes` buckets.
    """

    width: int
    hashes: int
    probes: int
    tables: int = 1

    @classmethod
    def for_recall(
        cls, width: int, vectors: int, threshold: float, recall: float, probes: int
    ) -> "Hashing":
        """Choose the key length for the vector count and the table count for the target `recall`.

        Per-table recall is estimated on random pairs with a cosine similarity of exactly
        `threshold`.
        """
        # A hash has 2 * width vertices, but near misses roughly halve the effective bucket count.
        num_hashes = math.ceil(math.log(vectors * _BUCKETS_PER_VECTOR, width))
        single_table = cls(width, num_hashes, probes)
        anchors, orthogonal = np.random.default_rng(0).normal(
            size=(2, _CALIBRATION_PAIRS, width)
        )
        anchors = _l2_normalize(anchors)
        orthogonal = _l2_normalize(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        has_collision = (
            single_table.keys(anchors)[:, :, None]
            == single_table.keys(neighbors)[:, None, :]
        ).any(axis=(1, 2))
        if not has_collision.any():
            raise ValueError(
                f"a cosine of {threshold} is too low to be found by hashing"
            )
        miss_rate = 1 - has_collision.sum() / (_CALIBRATION_PAIRS + 1)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return `tables * probes` bucket keys for each row of a matrix of unit vectors."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        table_keys = [
            self._probe(columns, table_index, vectors.shape[1])
            for table_index in range(self.tables)
        ]
        return np.hstack(table_keys).view(np.int64)

    def _probe(self, columns: np.ndarray, table_index: int, dim: int) -> np.ndarray:
        """Return one table's `probes` lowest-cost bucket keys per vector, using beam search.

        A key's cost is the sum of squared score gaps between its vertices and the nearest ones.
        """
        num_vectors = columns.shape[1]
        keys = arrays.mix64(
            np.full((num_vectors, 1), dim << 32 | table_index, np.uint64)
        )
        costs = np.zeros((num_vectors, 1), np.float32)
        for hash_index in range(self.hashes):
            rotated = _rotate(columns, seed=table_index * self.hashes + hash_index).T
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
            top_coords = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (top_coords < 0)).astype(np.uint64)
            vertex_costs = (np.abs(top_coords[:, :1]) - np.abs(top_coords)) ** 2

            keys = arrays.mix64(keys[:, :, None] + vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_indices, 1)
            costs = np.take_along_axis(costs, best_indices, 1)
        return keys


def embedding_dedup(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 4,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs with a cosine similarity of at least `threshold`.

    Returns one row per integer id, with these columns:

    - `n_links`: the number of other vectors directly linked to this one.
    - `component_id`: the smallest id in the connected component.
    - `kept`: true for that smallest id.

    Similarity is computed in double precision. A pair exactly at the threshold is found with a
    probability of about `recall` at any dataset size; more similar pairs have higher recall.

    Null ids are never linked, nor are vectors that are null, empty, all zero, or contain a null or
    non-finite element. Vectors of different lengths are never linked to each other. Rows sharing
    an id count as one vector; if their values differ, one is chosen by hash. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    items_df = vectors.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("content")
    )
    width_bits = F.length(F.bin(greatest(size("content"), lit(_MIN_WIDTH)) - 1))
    hashings = {
        1 << bits: Hashing.for_recall(1 << bits, count, threshold, recall, probes)
        for bits, count in items_df.groupBy(width_bits).count().collect()
    }
    similarity = Similarity(
        partial(_bucket_keys, hashings=hashings),
        partial(_similar_vectors, threshold=threshold),
    )
    return link_similar(items_df, similarity, block_rows).select(
        col("id").alias(id_column),
        "n_links",
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column, in `n log n` additions."""
    width = len(columns)
    for _ in range(width.bit_length() - 1):
        even, odd = columns[::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns / math.sqrt(width)


def _rotate(columns: np.ndarray, seed: int) -> np.ndarray:
    counters = np.arange(3 * len(columns), dtype=np.uint64) + np.uint64(
        (seed + 1) << 32
    )
    signs = 1 - 2 * (arrays.mix64(counters) >> 63).astype(np.float32)
    for sign_flips in signs.reshape(3, -1, 1):
        columns = hadamard_transform(columns * sign_flips)
    return columns


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_valid_vectors(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group finite, non-zero vectors by length into (row indices, rescaled matrix) pairs."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        values = vectors.take(row_indices).flatten().to_numpy(zero_copy_only=False)
        matrix = values.astype(np.float64).reshape(-1, length)
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        if is_valid.any():
            # Scaling by a power of two avoids overflow and underflow when squaring, and leaves
            # cosine similarity unchanged.
            _, exponents = np.frexp(max_abs[is_valid, None])
            groups.append(
                (row_indices[is_valid], np.ldexp(matrix[is_valid], -exponents))
            )
    return groups


def _bucket_keys(vectors: pa.ListArray, hashings: dict[int, Hashing]) -> pa.ListArray:
    keys = [[]] * len(vectors)
    for row_indices, matrix in _group_valid_vectors(vectors):
        width = 1 << (max(matrix.shape[1], _MIN_WIDTH) - 1).bit_length()
        for row_index, row_keys in zip(
            row_indices, hashings[width].keys(_l2_normalize(matrix))
        ):
            keys[row_index] = row_keys
    return pa.array(keys, pa.list_(pa.int64()))


def _similar_vectors(vectors: pa.ListArray, threshold: float) -> np.ndarray:
    is_similar = np.zeros((len(vectors), len(vectors)), bool)
    for row_indices, matrix in _group_valid_vectors(vectors):
        norms = np.linalg.norm(matrix, axis=1)
        is_similar[np.ix_(row_indices, row_indices)] = (
            matrix @ matrix.T / np.outer(norms, norms) >= threshold
        )
    return is_similar
