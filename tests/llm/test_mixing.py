"""Tests for hierarchical token budget allocation and document sampling."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from fleetdeed.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    compute_leaf_budgets,
    build_mixture,
)
from tests.llm.corpus import frame, edge_case_documents, prose
from tests.support import collect_rows, collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
SUPPLY = {
    "web/en/big": 1000,
    "web/en/small": 10,
    "web/de/big": 1000,
    "books/en/rare": 50,
}


@pytest.mark.parametrize(
    "budget, weights, wanted",
    [
        pytest.param(80, {}, [10, 10, 20, 40], id="no shortage"),
        pytest.param(200, {}, [30, 20, 50, 100], id="a sibling makes up"),
        pytest.param(1000, {}, [430, 20, 450, 100], id="another domain makes up"),
        pytest.param(9999, {}, [2000, 20, 2000, 100], id="all exhausted"),
        pytest.param(
            200, {("books",): 0, (WILDCARD, "de"): 9}, [10, 10, 180, 0], id="weighted"
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, budget, weights, wanted
):
    rows = [(leaf.split("/"), supply) for leaf, supply in SUPPLY.items()]
    supply = frame(spark, rows, "leaf array<string>, supply long")
    budgets = collect_rows(
        compute_leaf_budgets(supply, MixtureConfig(weights, budget=budget))
    )
    assert {"/".join(row["leaf"]): row["budget"] for row in budgets} == dict(
        zip(SUPPLY, wanted)
    )


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(spark, scattered):
    rows = [
        (n, prose(n, 1 + n % 9), "en", "hot" if n % 10 else "rare") for n in range(300)
    ]
    config = MixtureConfig(levels=["lang", "source"], budget=700, max_epochs=3, seed=5)
    docs = frame(spark, rows, DOCS_SCHEMA)
    candidates = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    candidates = candidates.withColumn("draw", xxhash64(lit(5), "epoch", "doc_id"))

    expected, tokens_used = [], Counter()
    for source, epoch, _, doc_id in collect_sorted_tuples(
        candidates, "source", "epoch", "draw", "doc_id"
    ):
        if tokens_used[source] < 350:
            tokens_used[source] += 1 + doc_id % 9
            expected.append((doc_id, epoch))
    assert collect_sorted_tuples(
        build_mixture(docs, config), "doc_id", "epoch"
    ) == sorted(expected)
    assert {epoch for doc_id, epoch in expected if doc_id % 10 == 0} == {0, 1, 2}
    assert collect_sorted_tuples(
        build_mixture(docs, replace(config, seed=6)), "doc_id", "epoch"
    ) != sorted(expected)


def test_edge_case_rows_are_sampled_unless_they_have_no_tokens(spark):
    rows = [
        (*doc, None, ["", None][idx % 2])
        for idx, doc in enumerate(edge_case_documents())
    ]
    docs = frame(spark, rows, DOCS_SCHEMA, "leaf", "tokens", "epoch")
    mixture = collect_rows(
        build_mixture(docs, MixtureConfig(levels=["lang", "source"], budget=10**9))
    )
    expected = [
        (doc_id, len(text.split()))
        for doc_id, text, *_ in rows
        if text and text.strip()
    ]
    assert Counter((row["doc_id"], row["epoch"]) for row in mixture) == Counter(
        (doc_id, epoch) for doc_id, _ in expected for epoch in (0, 1)
    )
    assert max(row["n_tokens"] for row in mixture) == 60_000
    assert {(row["leaf"], row["tokens"]) for row in mixture} == {("leaf", "tokens")}


def test_duplicate_rows_are_sampled_together_and_empty_input_returns_no_rows(spark):
    config = MixtureConfig(levels=["source"], budget=1)
    assert (
        build_mixture(
            frame(spark, [(1, "a b", "en", "s")] * 3, DOCS_SCHEMA), config
        ).count()
        == 3
    )
    assert build_mixture(frame(spark, [], DOCS_SCHEMA), config).count() == 0


@pytest.mark.parametrize("weights", [{("web",): -1}, {("a", "b", "c", "d"): 1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
