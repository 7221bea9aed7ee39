"""Tests for inverted multi-index nearest-neighbour search against a brute-force baseline."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    read_rows,
    make_corpus_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillbook.llm import neighbours, queries


def brute_force_search(rows, query_ids, top_k=10):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    results = []
    for query_id in sorted(query_ids):
        distances = np.linalg.norm(vectors - vectors[ids == query_id][0], axis=1)
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][
            :top_k
        ]
        results += [
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(nearest, 1)
        ]
    return results


def compute_recall(actual, exact):
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (actual, exact)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(make_corpus_table("embeddings", rows))


def test_search_has_high_recall_and_exact_scores_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, data_dir))
    exact = brute_force_search(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert compute_recall(actual, exact) >= 0.9
    vectors = dict(rows)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )


def test_clustered_vectors_need_few_probes_and_probing_all_cells_is_exact(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 15))
    points = centroids[rng.integers(60, size=5000)] + rng.normal(0, 0.1, (5000, 15))
    rows = list(enumerate(points.tolist()))
    vectors_df = make_embeddings_df(spark, rows)
    query_df = vectors_df.filter("vec_id % 50 = 0")
    exact = brute_force_search(rows, range(0, 5000, 50))
    index = neighbours.build_index(vectors_df, sample_rows=2000)
    assert index.cell_sizes.sum() == 5000
    assert index.visits < 0.1 * index.quantiser.cell_count
    recall = compute_recall(
        collect_sorted_rows(neighbours.search(index, query_df)), exact
    )
    assert 0.9 <= recall == pytest.approx(neighbours.measure_recall(index, query_df))
    exhaustive_df = neighbours.search(
        replace(index, visits=index.quantiser.cell_count), query_df
    )
    assert collect_sorted_rows(exhaustive_df, "query_id", "rank", "vec_id") == [
        row[:3] for row in exact
    ]


def test_cells_by_distance_yields_all_cells_nearest_first():
    rng = np.random.default_rng(2)
    quantiser = neighbours.ProductQuantiser(
        rng.normal(size=(7, 3)), rng.normal(size=(5, 4))
    )
    query = rng.normal(size=7)
    centroids = [
        [*first, *second] for first in quantiser.first for second in quantiser.second
    ]
    expected = np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    assert list(quantiser.cells_by_distance(query)) == expected


def test_skewed_cell_spans_shards_and_ties_break_by_id(spark):
    points = np.random.default_rng(3).normal(size=(6000, 4))
    points[::3] = points[0]
    vectors_df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id = 9")
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id", "score") == [
        (rank, vec_id, 0.0)
        for rank, vec_id in enumerate([0, 3, 6, *range(12, 31, 3)], 1)
    ]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(0, [1, 0]), (1, [0, 1]), (2, [1, 1]), (100, [3, 4])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        valid_rows[1],
        (None, [1, 0]),
        *enumerate(invalid_vectors, 200),
    ]
    vectors_df = with_conflicting_columns(make_embeddings_df(spark, rows)).selectExpr(
        "*", "7 cell", "8 shard"
    )
    actual = collect_sorted_rows(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    )
    assert actual == brute_force_search(valid_rows, [0, 1, 2, 100])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, None)], []),
        ([(0, [1.0])], []),
        ([(0, [1.0]), (1, [3.0])], [(0, 1, 1, 2.0)]),
    ],
    ids=["empty", "only null", "alone", "one dimension"],
)
def test_handles_empty_and_tiny_tables(spark, tmp_path, rows, expected):
    result_df = queries.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert collect_sorted_rows(result_df) == expected
