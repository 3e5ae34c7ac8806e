import math

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, with_clashing_columns
from tests.support import assert_same_rows
from viatica.llm.embedding_dedup import PivotIndex, link_recall, near_duplicate_vectors
from viatica.llm.queries import read_table, vector_groups


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_links(vectors, labels):
    return (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def make_indexed_embeddings_df(spark, vectors, labels):
    return embeddings(
        spark, list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    )


@pytest.mark.parametrize(
    ("width", "common_direction", "key_size"),
    [(64, 0, None), (256, 1, None), (4, 0, None), (64, 0, 2)],
)
def test_high_recall_and_no_false_positives_near_threshold(
    spark, width, common_direction, key_size
):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(1000, width)) + common_direction)
    vectors = np.concatenate(
        [
            originals,
            7 * make_vectors_at_cosine(rng, originals, 0.9301),
            make_vectors_at_cosine(rng, originals, 0.9299),
        ]
    )
    labels = np.arange(3000) % 2
    embeddings_df = make_indexed_embeddings_df(spark, vectors, labels)
    expected_counts = brute_force_links(vectors, labels).sum(axis=1)
    result_df = near_duplicate_vectors(
        embeddings_df, index=PivotIndex(key_size=key_size)
    )
    actual_counts = result_df.toPandas().sort_values("vec_id")["n_links"].to_numpy()
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.97 * expected_counts.sum()
    assert link_recall(embeddings_df, result_df, every=2) == pytest.approx(
        actual_counts[::2].sum() / expected_counts[::2].sum()
    )


@pytest.mark.parametrize("key_size", [1, 3])
def test_dense_cluster_duplicates_and_chain_match_brute_force_across_tiles(
    spark, many_partitions, key_size
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(400, 32)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 300, axis=0), 0.995
    )
    chain = [
        math.cos(angle) * base_vectors[1] + math.sin(angle) * base_vectors[2]
        for angle in np.arange(0, 3, 0.25)
    ]
    vectors = rng.permutation(
        np.concatenate([base_vectors, cluster, cluster[:40], chain, chain])
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = brute_force_links(vectors, labels)
    components = brute_force_components(len(adjacency), np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()), component_id, i == component_id)
        for i, component_id in enumerate(components)
    ]
    index = PivotIndex(key_size=key_size, tile_size=50)
    assert_same_rows(
        near_duplicate_vectors(
            make_indexed_embeddings_df(spark, vectors, labels), index=index
        ),
        expected,
    )


def test_key_size_grows_with_vector_count():
    assert [
        PivotIndex().fitted(n_vectors, 5000).key_size
        for n_vectors in (10**6, 10**8, 10**10)
    ] == [1, 2, 3]


@pytest.mark.parametrize("n_pivots", [4096, 65_536])
def test_larger_keys_do_not_lower_recall_at_the_threshold(n_pivots):
    rng = np.random.default_rng(2)
    pivots = l2_normalize(rng.normal(size=(n_pivots, 64)))
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    indexes = [
        PivotIndex(key_size=key_size).fitted(10**9, n_pivots) for key_size in (1, 2, 3)
    ]
    top_k = max(index.n_nearest for index in indexes)

    def find_nearest_pivots(vectors):
        distances = -vectors @ pivots.T
        pivot_ids = np.argpartition(distances, top_k)[:, :top_k]
        return np.take_along_axis(
            pivot_ids, np.take_along_axis(distances, pivot_ids, 1).argsort(), 1
        )

    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(rng, originals, 0.9301)]
    )
    left, right = np.split(
        np.concatenate(
            [find_nearest_pivots(batch) for batch in np.split(vectors, 100)]
        ),
        2,
    )

    def count_shared_pivots(k):
        return (left[:, :k, None] == right[:, None, :k]).sum(axis=(1, 2))

    recalls = [
        (
            (count_shared_pivots(index.n_leading) >= index.key_size)
            & (count_shared_pivots(index.n_nearest) >= index.min_shared)
        ).mean()
        for index in indexes
    ]
    assert 0.97 <= recalls[0] <= min(recalls[1:])


def test_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (50, [1.0, 2.0], 1),
        (50, [1.0, 2.0], 1),
        (None, [1e-200, 2e-200], 1),
        (40, [1e200, 2e200], 1),
    ]
    embeddings_df = embeddings(
        spark, [*((vec_id, *row) for vec_id, row in enumerate(singletons)), *duplicates]
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    assert_same_rows(
        near_duplicate_vectors(embeddings_df),
        expected + [(row[0], 3, 40, row[0] == 40) for row in duplicates],
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_link_counts_match_brute_force_on_sample_data(spark, sample_tables):
    embeddings_pdf = read_table(spark, sample_tables, "embeddings").toPandas()
    adjacency = brute_force_links(
        np.stack(embeddings_pdf["embedding"]).astype(float),
        embeddings_pdf["label"].to_numpy(),
    )
    result_df = vector_groups(spark, sample_tables).select("vec_id", "n_links")
    assert_same_rows(
        result_df,
        zip(embeddings_pdf["vec_id"].tolist(), adjacency.sum(axis=1).tolist()),
    )
