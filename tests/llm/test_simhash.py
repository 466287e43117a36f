"""Fuzzy keys find every near-duplicate pair, and groups match a brute-force comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from fleetdeed.llm import bit_cells
from fleetdeed.llm.bit_cells import UnionFind, assign_bounded_cells
from fleetdeed.llm.golay import generate_fuzzy_keys, find_nearby_codewords
from fleetdeed.llm.simhash import (
    SimHashConfig,
    assign_candidate_cells,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import DOCS_SCHEMA, frame, edge_case_documents, prose
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = Counter(
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    )
    votes = (
        sum(freq for h, freq in hashes.items() if h >> bit & 1) for bit in range(64)
    )
    return sum((2 * count > len(starts)) << bit for bit, count in enumerate(votes))


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_edges(fingerprints, distance: int = 3) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if (a ^ b).bit_count() <= distance]


def make_near_duplicates(size: int, noise: float, seed: int = 0) -> np.ndarray:
    """Generate distinct fingerprints by adding Gaussian noise to one template's bit votes."""
    rng = np.random.default_rng(seed)
    votes = rng.normal(size=64) + noise * rng.normal(size=(4 * size, 64))
    return rng.permutation(np.unique(np.packbits(votes > 0).view(np.int64)))[:size]


def brute_force_roots(
    fingerprints: np.ndarray, distance: int = 3
) -> list[tuple[int, int]]:
    """Pair each non-root fingerprint with its component's minimum, using breadth-first search."""
    unvisited, pairs = np.sort(fingerprints), []
    while len(unvisited):
        component, unvisited = [unvisited[0]], unvisited[1:]
        for node in component:
            is_neighbour = (
                np.bitwise_count((unvisited ^ node).view(np.uint64)) <= distance
            )
            component.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        pairs += [(int(node), int(component[0])) for node in component[1:]]
    return sorted(pairs)


def forest_roots(forest: UnionFind) -> list[tuple[int, int]]:
    return list(zip(*forest.stars().to_pydict().values()))


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    """Return clusters of texts that differ by a few words, plus edge-case rows."""
    rows = [(n, f"{prose(n % 12, 150)} {prose(n, n % 5)}") for n in range(120)]
    return [*rows, *edge_case_documents(), (None, rows[7][1]), (None, prose(99))]


@pytest.fixture(scope="module")
def groups(documents) -> list[dict]:
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    components = connected_components(fingerprints, brute_force_edges(fingerprints))
    with_ids = [
        (doc_id, f)
        for (doc_id, _), f in zip(documents, fingerprints)
        if doc_id is not None
    ]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                (n for n, f in with_ids if f in components[fingerprint]), default=None
            ),
        }
        for (doc_id, _), fingerprint in zip(documents, fingerprints)
    ]


def test_word_and_neighbours_decode_to_one_or_six_codewords():
    codeword_counts = (find_nearby_codewords(np.arange(0, 1 << 23, 41)) >= 0).sum(
        axis=1
    )
    assert set(codeword_counts) == {1, 6}
    assert (codeword_counts == 1).mean() == pytest.approx(277 / 2048, abs=0.005)


@pytest.mark.parametrize(
    "fingerprint", [0, -1, *(Random(n).getrandbits(63) for n in range(3))]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(fingerprint):
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    variants = np.array(masks, np.uint64).view(np.int64) ^ fingerprint
    keys, key_fingerprints = generate_fuzzy_keys(variants)
    assert set(
        key_fingerprints[np.isin(keys, keys[key_fingerprints == fingerprint])]
    ) == set(variants)


def test_groups_match_brute_force(spark, documents, groups):
    docs = frame(spark, documents, DOCS_SCHEMA, "fingerprint", "member", "group")
    assert_same_rows(find_near_duplicate_groups(docs), groups)
    component_sizes = Counter(
        {row["fingerprint"]: row["component_id"] for row in groups}.values()
    )
    assert max(component_sizes.values()) > 2


def test_deduplication_keeps_one_row_per_group(spark, documents, groups):
    docs = frame(spark, documents, DOCS_SCHEMA, "row", "member", "_place")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    component_ids = sorted({row["component_id"] for row in groups} - {None})
    assert collect_sorted_tuples(deduped_df, "doc_id", "member") == [
        (n, "member") for n in (None, None, *component_ids)
    ]


def test_deduplicates_groups_spanning_multiple_batches(
    spark, configure, documents, groups
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    deduped_df = drop_near_duplicates(
        frame(spark, documents), SimHashConfig(bucket_rows=1)
    )
    component_ids = sorted({row["component_id"] for row in groups} - {None})
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (n,) for n in (None, None, *component_ids)
    ]


@pytest.mark.parametrize("distance, per_task", [(1, 100), (3, 2000), (3, 10**6)])
def test_skewed_buckets_are_split_across_tasks_without_losing_edges(
    spark, configure, distance, per_task
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng = Random(distance)
    fingerprints = {
        sum(1 << 3 * bit for bit in rng.sample(range(20), 2 + distance))
        for _ in range(400)
    }
    fingerprints |= {0, 1, *(rng.getrandbits(63) for _ in range(50))}
    df = frame(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    config = SimHashConfig(
        max_distance=distance, bucket_rows=32, cell_rows=32, links_per_task=per_task
    )
    components = connected_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )
    assert collect_sorted_tuples(
        cluster_fingerprints(df, config), "fingerprint", "root"
    ) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("distance", range(4))
@pytest.mark.parametrize("noise", [0.1, 0.25, 0.4])
def test_cell_splitting_preserves_connected_components(monkeypatch, distance, noise):
    monkeypatch.setattr(bit_cells, "_FEW_OUTSIDERS", 8)
    monkeypatch.setattr(bit_cells, "_MEMBERS_AT_ONCE", 1000)
    fingerprints = np.unique(
        np.concatenate([make_near_duplicates(1000, noise, seed) for seed in range(3)])
    )
    forest = UnionFind(fingerprints)
    forest.link_within(np.zeros_like(fingerprints), distance)
    assert forest_roots(forest) == brute_force_roots(fingerprints, distance)


@pytest.mark.parametrize("noise", [0.2, 0.35])
def test_comparisons_grow_subquadratically_with_cluster_size(spark, noise):
    comparisons = []
    for size in (4000, 16_000):
        fingerprints = make_near_duplicates(size, noise)
        df = frame(spark, [(fp,) for fp in fingerprints.tolist()], "fingerprint long")
        cells = assign_candidate_cells(df).toArrow().sort_by("cell")
        forest = UnionFind(cells["fingerprint"].to_numpy())
        forest.link_within(cells["cell"].to_numpy(), 3)
        assert len(fingerprints) == size and forest_roots(forest) == brute_force_roots(
            fingerprints
        )
        comparisons.append(forest.comparisons)
    assert comparisons[1] < 4**1.35 * comparisons[0]
    assert comparisons[1] < 0.1 * 16_000**2 / 2


def test_candidate_pool_spanning_multiple_batches_is_fully_searched(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    fingerprints = make_near_duplicates(2000, 0.15)
    df = frame(spark, [(fp,) for fp in fingerprints.tolist()], "fingerprint long")
    clustered_df = cluster_fingerprints(df)
    assert collect_sorted_tuples(
        clustered_df, "fingerprint", "root"
    ) == brute_force_roots(fingerprints)


def test_bounded_cells_respect_size_limit_and_colocate_near_duplicates(spark):
    fingerprints = make_near_duplicates(600, 0.2).tolist()
    df = frame(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    assignments = collect_sorted_tuples(
        assign_bounded_cells(df, 3, 100), "cell", "fingerprint"
    )
    assert max(Counter(cell for cell, _ in assignments).values()) <= 100
    cells_by_fp = {fp: set() for fp in fingerprints}
    for cell, fp in assignments:
        cells_by_fp[fp].add(cell)
    edges = brute_force_edges(fp % 2**64 for fp in fingerprints)
    cells_by_unsigned_fp = {fp % 2**64: cells for fp, cells in cells_by_fp.items()}
    assert edges and all(
        cells_by_unsigned_fp[a] & cells_by_unsigned_fp[b] for a, b in edges
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_near_duplicate_groups(frame(spark, []))) == []


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError):
        SimHashConfig(max_distance=4)


def test_rejects_cell_rows_below_minimum():
    with pytest.raises(ValueError):
        SimHashConfig(cell_rows=7)
