import numpy as np
import pyarrow as pa
import pytest

from review_ledger.llm import jobs
from review_ledger.llm.embedding_dedup import (
    Hashing,
    embedding_dedup,
    hadamard_transform,
)
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import collect_sorted_rows


def table(spark, rows):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_is_orthonormal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 0.25
    )


@pytest.mark.parametrize(
    ("length", "width", "vectors"), [(5, 32, 10**3), (100, 128, 10**10)]
)
def test_recall_holds_across_scales_and_orthogonal_vectors_rarely_collide(
    length, width, vectors
):
    def collision_rate(left, right):
        return (
            (hashing.keys(left)[:, :, None] == hashing.keys(right)[:, None])
            .any((1, 2))
            .mean()
        )

    rng = np.random.default_rng(3)
    hashing = Hashing.for_recall(width, vectors, 0.95, 0.999, probes=4)
    points = normalize(rng.normal(size=(1000, length)))
    assert collision_rate(points, rotate_to_cosine(points, 0.95, rng)) >= 0.98
    assert collision_rate(points, rotate_to_cosine(points, 0.0, rng)) <= 0.01


def test_more_probes_need_fewer_tables():
    single_probe, multi_probe = (
        Hashing.for_recall(64, 10**6, 0.95, 0.99, probes) for probes in (1, 4)
    )
    assert multi_probe.tables < single_probe.tables / 3


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    points = normalize(rng.normal(size=(600, 64)))
    neighbors = [
        *rotate_to_cosine(points[:400], 0.950001, rng),
        *rotate_to_cosine(points[400:], 0.949999, rng),
    ]
    result_df = embedding_dedup(table(spark, list(enumerate([*points, *neighbors]))))
    link_counts = [n for _, n in collect_sorted_rows(result_df, "vec_id", "n_links")]
    assert np.mean(link_counts[:400]) >= 0.98
    assert not any(link_counts[400:600])


def test_tiled_large_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    cluster = rotate_to_cosine(normalize(np.ones((150, 48))), 0.976, rng)
    points = np.vstack([cluster, cluster[:40], normalize(rng.normal(size=(50, 48)))])
    cosines = points @ points.T
    result_df = embedding_dedup(
        table(spark, list(enumerate(points))), recall=1 - 1e-9, block_rows=16
    )
    expected = brute_force_components(
        range(len(points)), lambda a, b: cosines[a, b] >= 0.95
    )
    assert (
        collect_sorted_rows(result_df, "vec_id", "component_id", "n_links") == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]] * 2
    rows = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, [3e300, 4e300]),
        (3, [3e-320, 4e-320]),
        (4, [-3, -4]),
    ]
    rows += [(5, [3, 4, 0]), (None, [3, 4]), *enumerate(invalid_vectors, 10)]
    assert collect_sorted_rows(
        embedding_dedup(with_conflicting_columns(table(spark, rows)))
    ) == [
        (None, 0, None, True),
        *((vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)),
        *((vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(10, 22))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup(table(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *collect_sorted_rows(
            jobs.read_table(spark, sample_dir, "embeddings").drop("label")
        )
    )
    points = normalize(np.array(vectors))
    link_counts = (points @ points.T >= 0.95).sum(axis=1) - 1
    result_df = jobs.embedding_near_dedup(spark, sample_dir)
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == list(
        zip(ids, link_counts)
    )
