from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postloom.llm import embeddings
from postloom.llm.binary_codes import LEFT, RIGHT, Codebook
from postloom.llm.embeddings import cluster_embeddings
from postloom.llm.queries import embedding_duplicates
from postloom.llm.tiles import map_tiles
from tests.llm.support import to_multiset, min_component_ids, with_conflicting_columns


def table(spark, data):
    data = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    return with_conflicting_columns(data)


def generate_vector_pairs(cosine, count, dimensions, seed):
    """Return two matrices of unit vectors whose paired rows have the given cosine similarity."""
    bases = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(count, dimensions, 2))
    )[0]
    return (
        bases[..., 0],
        cosine * bases[..., 0] + (1 - cosine**2) ** 0.5 * bases[..., 1],
    )


def estimate_similarities(codebook, left_vectors, right_vectors):
    left = codebook.encode(left_vectors)
    right = codebook.encode(right_vectors)
    return (
        np.vecdot(codebook.decode(*left, LEFT), codebook.decode(*right, RIGHT)),
        left[1],
        right[1],
    )


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_estimates_are_unbiased_over_rotations(cosine):
    pair = generate_vector_pairs(cosine, 1, 16, seed=1)
    estimates = [
        estimate_similarities(Codebook(16, seed), *pair)[0] for seed in range(400)
    ]
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.015)


@pytest.mark.parametrize("dimensions", [2, 64, 200])
def test_error_bounds_hold_and_are_tight(dimensions):
    codebook = Codebook(dimensions, seed=0)
    estimates, left, right = estimate_similarities(
        codebook, *generate_vector_pairs(0.9, 1_000, dimensions, seed=2)
    )
    margins = codebook.margins(left, right, 0.9).diagonal()
    assert (estimates + margins >= 0.9).all()
    assert margins.max() < 0.3


def test_components_match_brute_force_with_dense_cluster(spark, at_scale):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(120, 32))
    near_duplicates = centres[[0] * 60 + [1, 1, 2, 3]] + rng.normal(size=(64, 32)) / 50
    border_points = centres[0] + rng.normal(size=(30, 32)) / 3
    vectors = np.vstack(
        [
            centres,
            near_duplicates,
            near_duplicates[:9],
            border_points,
            centres[[4] * 20],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    ids = rng.permutation(len(unit_vectors)).tolist()
    component_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    is_representative = [
        vec_id == component_id for vec_id, component_id in zip(ids, component_ids)
    ]
    vectors_df = table(spark, list(zip(ids, vectors.tolist())))
    clusters_df = cluster_embeddings(vectors_df, recall=0.999999, block_vectors=16)
    assert to_multiset(clusters_df) == Counter(
        zip(ids, adjacency.sum(axis=1).tolist(), component_ids, is_representative)
    )


def test_tight_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    row_counts = []

    def spy_map_tiles(df, *args):
        row_counts.append(df.count())
        return map_tiles(df, *args)

    monkeypatch.setattr(embeddings, "map_tiles", spy_map_tiles)
    vectors = 1 + np.random.default_rng(6).normal(size=(3_000, 16)) / 1_000
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), block_vectors=16
    )
    assert to_multiset(clusters_df.select("n_links", "component_id")) == {
        (2_999, 0): 3_000
    }
    assert sum(row_counts) < 3_000


def test_query_compares_each_pair_in_loose_cluster_about_once(
    spark, tmp_path, monkeypatch
):
    pair_counts = []

    def spy_map_tiles(df, *args):
        tiles_df = df.groupBy("tile").agg(
            (F.count_if("left") * F.count_if("right")).alias("pairs")
        )
        pair_counts.append(tiles_df.agg(F.sum("pairs")).first()[0])
        return map_tiles(df, *args)

    monkeypatch.setattr(embeddings, "map_tiles", spy_map_tiles)
    vectors = np.random.default_rng(7).normal(size=(6_500, 64)) * 0.036
    vectors[:6_000, 0] += 1
    table(spark, list(enumerate(vectors.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = embedding_duplicates(spark, str(tmp_path)).orderBy("vec_id").toPandas()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degrees = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        actual.n_links <= degrees
    ).all() and actual.n_links.sum() >= 0.9999 * degrees.sum()
    assert actual.component_id.tolist() == [0] * 6_000 + list(range(6_000, 6_500))
    assert actual.kept.sum() == 501 and pair_counts[0] < 2 * 6_000**2 / 2


def test_high_recall_at_threshold_and_no_false_positives(spark):
    vectors = np.vstack(
        [
            *generate_vector_pairs(0.9001, 1_000, 64, seed=4),
            *generate_vector_pairs(0.8999, 300, 64, seed=5),
        ]
    )
    rows = cluster_embeddings(table(spark, list(enumerate(vectors.tolist())))).collect()
    degrees = {row.vec_id: row.n_links for row in rows}
    assert sum(degrees[vec_id] == 1 for vec_id in range(2_000)) >= 0.98 * 2_000
    assert not any(degrees[vec_id] for vec_id in range(2_000, 2_600))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1.0, 0.0]),
            (20, [1.0, 0.0]),
            (None, [1e200, 1e198]),
            (21, [1e-200, 0.0]),
        ],
        *[
            (22, [1.0, 0.0, 0.0]),
            (22, [0.0, 1.0]),
            (None, [-1.0, 0.0]),
            (23, [2.0]),
            (24, [3.0]),
        ],
    ]
    assert to_multiset(cluster_embeddings(table(spark, rows))) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(12)),
            *[
                (20, 3, 20, True),
                (20, 3, 20, False),
                (None, 3, 20, False),
                (21, 3, 20, False),
            ],
            *[(22, 0, 22, True), (22, 0, 22, True), (None, 0, None, True)],
            *[(23, 1, 23, True), (24, 1, 23, False)],
        ]
    )


def test_empty_table(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []
