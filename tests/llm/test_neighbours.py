import math

import numpy as np
import pytest

from swipewatch.llm.neighbours import IndexSettings, PartitionedIndex
from swipewatch.llm.queries import nearest_embeddings
from swipewatch.llm.routing import MAX_IMBALANCE, partition_graph, build_knn_graph
from swipewatch.llm.tables import TABLES, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import table, with_extra_columns


def make_embeddings_df(spark, rows):
    return table(spark, TABLES["embeddings"], rows)


def make_clustered_vectors(count, dimensions=12):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(16, dimensions))
    return (
        centroids[np.arange(count) % 16] + 0.1 * rng.normal(size=(count, dimensions))
    ).astype(np.float32)


def brute_force_knn(matrix, query_ids, k=5):
    matrix = matrix.astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    for query_id in query_ids:
        similarities = (matrix * matrix[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, float(similarities[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        )


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_partitions_are_balanced_and_colocate_most_neighbours():
    unit_vectors = make_clustered_vectors(800) / np.linalg.norm(
        make_clustered_vectors(800), axis=1, keepdims=True
    )
    graph = build_knn_graph(unit_vectors, 10)
    partition_ids = partition_graph(unit_vectors, graph, 8)
    assert np.abs(np.bincount(partition_ids) - 100).max() <= 100 * MAX_IMBALANCE + 1
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_clustered_vectors_need_few_probes(spark):
    matrix = make_clustered_vectors(3000)
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = PartitionedIndex(
        vectors_df, IndexSettings(partitions=16, sample_rows=800, trial_queries=60)
    )
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    assert index.rows.count() == 3000
    assert index.probes_for_recall(queries_df, 5) <= 3
    assert (
        recall(
            collect_rows(index.search(queries_df, 5)),
            list(brute_force_knn(matrix, range(0, 3000, 7))),
        )
        >= 0.9
    )


def test_splits_oversized_partitions_to_limit_vectors_scanned(spark):
    matrix = make_clustered_vectors(3200)
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = PartitionedIndex(
        vectors_df,
        IndexSettings(partitions=4, sample_rows=320, trial_queries=60, block_rows=100),
    )
    partition_sizes = [
        size for _, size in collect_rows(index.rows.groupBy("partition").count())
    ]
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    assert sum(partition_sizes) == 3200
    assert len(partition_sizes) > 10
    assert max(partition_sizes) <= 400
    assert index.probes_for_recall(queries_df, 5) <= 3
    assert (
        recall(
            collect_rows(index.search(queries_df, 5)),
            list(brute_force_knn(matrix, range(0, 3200, 7))),
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_small_blocks_and_many_duplicates(spark):
    matrix = make_clustered_vectors(600)
    matrix[::3] = matrix[0]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = PartitionedIndex(vectors_df, IndexSettings(block_rows=40))
    neighbours_df = index.search(vectors_df.filter("vec_id % 10 = 0"), 5, probes=99)
    assert_same_rows(neighbours_df, brute_force_knn(matrix, range(0, 600, 10)))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e-30, 0.0]),
        (2, [0.0, 1.0]),
        (1, [-3.0, 4.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_extra_columns(
        make_embeddings_df(spark, rows), "partition score query_id"
    )
    neighbours_df = PartitionedIndex(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -0.6)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    assert (
        PartitionedIndex(make_embeddings_df(spark, rows))
        .search(make_embeddings_df(spark, rows), 5)
        .isEmpty()
    )


def test_job_meets_recall_target_with_exact_scores(spark, medium_data):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                collect_rows(read_table(spark, medium_data, "embeddings"))
            )
        ]
    )
    actual = collect_rows(nearest_embeddings(spark, medium_data))
    expected = list(brute_force_knn(matrix, range(0, len(matrix), 50)))
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.95
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert [score for *_, score in actual] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in actual], abs=1e-12
    )
