"""Tests for approximate nearest neighbour search against a brute-force reference."""

from dataclasses import replace
from math import inf, nan

import numpy as np
import pytest

from fleetdeed.llm.neighbours import (
    IndexOptions,
    build_indexes,
    find_nearest_neighbours,
)
from tests.llm.corpus import frame
from tests.support import collect_rows, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
HIT_COLUMNS = "query_id", "rank", "vec_id", "score"


def brute_force(vectors: np.ndarray, query_ids: range, k: int = 10) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest = [n for n in np.argsort(distances, kind="stable") if n != query_id][:k]
        hits += [(query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)]
    return hits


def build_index_and_queries(spark, vectors: np.ndarray, **options):
    df = frame(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    (index,) = build_indexes(df, IndexOptions(**options)).values()
    return index, df.where("vec_id % 50 = 0")


def test_recall_is_high_without_probing_every_inverted_list(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 40), np.float32)
    index, queries = build_index_and_queries(spark, vectors)
    actual = collect_sorted_tuples(index.search(queries), *HIT_COLUMNS)
    expected = brute_force(vectors, range(0, 3000, 50))

    assert index.probes < len(index.geometry.centroids)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    for query_id, _, neighbour_id, score in actual:
        exact_distance = np.linalg.norm(
            vectors[query_id].astype(float) - vectors[neighbour_id]
        )
        assert score == pytest.approx(exact_distance, rel=1e-14)
    recall = len({hit[::2] for hit in actual} & {hit[::2] for hit in expected}) / len(
        expected
    )
    assert index.recall(queries) == recall >= 0.9

    overpruned_index = replace(index, options=IndexOptions(significance=0))
    overpruned_hits = set(
        collect_sorted_tuples(overpruned_index.search(queries), "query_id", "vec_id")
    )
    assert (
        len(overpruned_hits & {hit[::2] for hit in expected}) / len(expected) < recall
    )


def test_skewed_list_of_duplicate_vectors_is_split_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 20), np.float32) * 1000
    vectors[::3] = vectors[0]
    index, queries = build_index_and_queries(spark, vectors, part_values=1000)
    sizes = collect_sorted_tuples(
        index.parts.selectExpr("size(members) AS size"), "size"
    )
    assert sum(size for (size,) in sizes) == 900 and sizes[-1] < (100,)
    actual = collect_sorted_tuples(
        index.search(queries.where("vec_id % 3 = 0")), *HIT_COLUMNS
    )
    assert actual == brute_force(vectors, range(0, 900, 150))


def test_skips_invalid_rows_and_searches_each_dimensionality_separately(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [4, 4]), (3, [1, -5])]
    valid_rows += [(4, [1, 2, 3]), (5, [1, 2, 5]), (6, [7])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [-inf, 1]]
    rows = [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    vectors = frame(spark, rows, VECTORS_SCHEMA, "list", "score")
    assert collect_sorted_tuples(
        find_nearest_neighbours(vectors, vectors.where("vec_id <> 3")), *HIT_COLUMNS
    ) == [
        (1, 1, 2, 5),
        (1, 2, 3, 5),
        (2, 1, 1, 5),
        (2, 2, 3, 90**0.5),
        (4, 1, 5, 2),
        (5, 1, 4, 2),
    ]


def test_empty_index_returns_no_neighbours(spark):
    queries = frame(spark, [(1, [1.0]), (2, [1.0, 2.0])], VECTORS_SCHEMA)
    assert (
        collect_rows(find_nearest_neighbours(frame(spark, [], VECTORS_SCHEMA), queries))
        == []
    )


def test_scanned_fraction_decreases_as_index_grows(spark):
    rng = np.random.default_rng(3)
    # Like real embeddings, these vectors have a low intrinsic dimensionality.
    vectors = rng.standard_normal((16_000, 10)) @ rng.standard_normal((10, 64))
    searches = (
        build_index_and_queries(spark, vectors[:num_rows])
        for num_rows in (2000, 16_000)
    )
    (small_scan_ratio, _), (large_scan_ratio, values_read) = (
        index.effort(queries) for index, queries in searches
    )
    assert (
        large_scan_ratio < 0.6 * small_scan_ratio
        and large_scan_ratio < 0.1
        and values_read < 0.6
    )
