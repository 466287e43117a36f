"""Tests for MinHash clustering against exact pairwise Jaccard similarity. All texts are synthetic."""

import re
from dataclasses import replace
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from fleetdeed.llm import jobs, minhash
from fleetdeed.llm.minhash import MinHashConfig, cluster_near_duplicates
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, frame, edge_case_documents, prose
from tests.support import assert_same_rows, collect_sorted_tuples


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def expected_results(rows: list[tuple], options: MinHashConfig) -> list[dict]:
    shingle_sets = [shingle_set(text, options.shingle_words) for _, text in rows]
    clusters = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= options.min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for idx in (merged := clusters[a] | clusters[b]):
                clusters[idx] = merged
    results = []
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, clusters):
        min_id = min({rows[idx][0] for idx in members} - {None}, default=None)
        result = {"doc_id": doc_id, "n_shingles": len(shingles), "component_id": min_id}
        results.append(result | {"kept": doc_id is not None and doc_id == min_id})
    return results


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for idx in Random(seed).sample(range(len(words)), num_edits):
        words[idx] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "options",
    [jobs.MINHASH, MinHashConfig(shelf_shingles=700)],
    ids=["production", "small shelves"],
)
def test_clusters_match_reference_for_edit_chains_variants_and_shared_passages(
    spark, options
):
    chain = [prose(1, 150)]
    for step in range(60):
        chain.append(mutate_text(chain[-1], 3, step))
    variants = [mutate_text(prose(2, 200), 1 + n % 6, n) for n in range(120)]
    shared_passage_texts = [
        f"{prose(3, 100)} {prose(100 + n, 4 + n)}" for n in range(40)
    ]
    texts = [
        *chain,
        *variants,
        *shared_passage_texts,
        *map(prose, range(200, 220)),
        *[prose(4)] * 30,
    ]
    rows = list(zip(Random(0).sample(range(999), len(texts)), texts))

    expected = expected_results(rows, options)
    assert_same_rows(cluster_near_duplicates(frame(spark, rows), options), expected)
    assert len({row["component_id"] for row in expected[: len(chain)]}) == 1
    assert (
        10
        < len({row["component_id"] for row in expected[len(chain) :][: len(variants)]})
        < 100
    )


def test_handles_edge_cases_exact_threshold_and_column_name_collisions(
    spark, scattered
):
    words = [f"w{n}" for n in range(22)]
    texts = [" ".join(words[:size]) for size in (22, 19)] + [" ".join(words[4:])]
    texts += [
        "one two",
        "two one",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "A a\na",
        "",
        None,
    ]
    rows = [
        *enumerate(texts),
        *edge_case_documents(),
        (None, "ONE"),
        (99, mutate_text(LONG_TEXT, 900, 1)),
    ]
    docs = frame(
        spark, rows, DOCS_SCHEMA, "digest", "node", "sketch", "component_id", "kept"
    )

    expected = expected_results(rows, jobs.MINHASH)
    assert [row["component_id"] for row in expected[:3]] == [0, 0, 2]
    assert_same_rows(cluster_near_duplicates(docs, jobs.MINHASH), expected)
    assert cluster_near_duplicates(docs.limit(0)).isEmpty()


def test_avoids_pairwise_comparison_between_large_cluster_and_near_misses(spark):
    texts = [prose(5, 200), *(mutate_text(prose(5, 200), 4, n) for n in range(1500))]
    near_misses = [mutate_text(texts[0], 14, -n) for n in range(1, 500)]
    near_misses.append(" ".join(texts[0].split()[:160]))
    comparisons = []

    def record_comparisons(*args, original=minhash.open_comparisons):
        comparisons.append(original(*args))
        return comparisons[0]

    with patch.object(minhash, "open_comparisons", record_comparisons):
        docs = frame(spark, list(enumerate([*texts, *near_misses])))
        clusters = cluster_near_duplicates(docs, jobs.MINHASH)
    assert clusters.where("kept").count() == 1 + len(near_misses)
    assert (
        0
        < comparisons[0].where("visits").select("node").distinct().count()
        < len(near_misses) / 20
    )


def test_near_misses_with_shared_edits_do_not_probe_every_cluster_chunk(spark):
    options = replace(jobs.MINHASH, shelf_shingles=2000)
    template = prose(6, 200)
    variants = [template, *(mutate_text(template, 2, n) for n in range(300))]
    near_misses = [
        f"{mutate_text(template, 9, -n)} {suffix}"
        for n in range(1000, 1040)
        for suffix in "ab"
    ]
    rows = list(enumerate([*variants, *near_misses]))
    comparisons = []

    def record_comparisons(*args, original=minhash.open_comparisons):
        comparisons.append(original(*args))
        return comparisons[0]

    with patch.object(minhash, "open_comparisons", record_comparisons):
        clusters = cluster_near_duplicates(frame(spark, rows), options)
    assert_same_rows(clusters, expected_results(rows, options))
    assert comparisons[0].where("visits").count() < len(near_misses)


def test_half_key_collision_rate_matches_theoretical_probability():
    options = replace(jobs.MINHASH, shingle_words=1)
    word_lists = [[f"{pair}-{n}" for n in range(100)] for pair in range(3000)]
    left, right = (
        np.array(
            options.sketches(pa.array(map(" ".join, texts))).field("halves").to_pylist()
        )
        for texts in (
            [words[:75] for words in word_lists],
            [words[25:] for words in word_lists],
        )
    )
    assert (left == right).mean() == pytest.approx(0.5**options.minhashes, rel=0.05)
    miss_rate = ((left == right).sum(axis=1) < 2).mean()
    assert miss_rate == pytest.approx(options.miss_chance(0.5), abs=0.03)
    assert options.miss_chance(options.min_percent / 100) < 1e-6


def test_job_assigns_every_document_to_a_cluster(spark, tiny_dir):
    clusters = jobs.group_similar_texts(spark, tiny_dir)
    rows = collect_sorted_tuples(
        jobs.table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        clusters, expected_results(rows, MinHashConfig(shingle_words=3, min_percent=85))
    )
    assert [dtype for _, dtype in clusters.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]


@pytest.mark.parametrize(
    "options", [{"min_percent": 0}, {"collections": 1}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MinHashConfig(**options)
