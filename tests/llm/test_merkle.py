"""Tests for the Merkle manifest against a pure-Python reference. All rows are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, concat, lit, when

from fleetdeed.llm import jobs
from fleetdeed.llm.merkle import (
    MerkleTreeConfig,
    build_manifest,
    compute_root_from_proof,
    hash_leaf,
)
from tests.llm.corpus import frame, edge_case_documents, plan_text
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
OUTPUTS = ["leaf", "subroot", "root", "proof"]


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_digest(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of the given leaves and an inclusion proof for each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // span, fan_out)
            proof.append(
                {
                    "before": groups[group_idx][:offset],
                    "after": groups[group_idx][offset + 1 :],
                }
            )
        nodes, span = [digest(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def expected_manifest(rows: list[tuple], fan_out: int = 2) -> list[dict]:
    def sort_key(leaf: dict) -> tuple:
        lang, doc_id = leaf["lang"], leaf["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf["leaf"],
        )

    leaves = sorted(
        (
            {"doc_id": r[0], "lang": r[2], "leaf": reference_leaf_digest(r)}
            for r in rows
        ),
        key=sort_key,
    )
    groups = [
        list(members) for _, members in groupby(leaves, lambda leaf: leaf["lang"])
    ]
    subtrees = [
        build_reference_tree([leaf["leaf"] for leaf in members], fan_out)
        for members in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        leaf | {"subroot": subroot, "root": root, "proof": proof + subroot_proof}
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for leaf, proof in zip(members, proofs)
    ]


def build_test_manifest(docs, **options):
    return build_manifest(
        docs, hash_leaf(*jobs.MANIFEST_FIELDS), "lang", "doc_id", **options
    )


@pytest.mark.parametrize(
    "shape",
    [MerkleTreeConfig(), MerkleTreeConfig(2, 2), MerkleTreeConfig(3, 2)],
    ids=repr,
)
def test_manifest_matches_reference_for_boundary_group_sizes_and_edge_cases(
    spark, shape
):
    sizes = {"en": 65, "de": 64, None: 1, "": 2, "Z": 3, "é": 4, "～": 5, "🚜": 9}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 7919 % 1009 - 500, "s", lang, n, f"text {n}")
        for n, lang in enumerate(langs)
    ]
    rows += [
        (doc_id, None, "odd", None, text) for doc_id, text in edge_case_documents()
    ]
    rows += [(1001, "-", "odd", 0, "the same id as another")]

    manifest = build_test_manifest(
        frame(spark, rows, DOCS_SCHEMA, "tree", "order", "node", "rank"), shape=shape
    )
    assert_same_rows(manifest, expected_manifest(rows, shape.fan_out))
    assert manifest.where(
        compute_root_from_proof(col("leaf"), col("proof")) != col("root")
    ).isEmpty()
    assert not [
        keyword
        for keyword in ("Join", "Python", "Arrow")
        if keyword in plan_text(manifest)
    ]


def test_single_leaf_is_the_root_and_empty_input_returns_no_rows(spark):
    row = (7, "s", "en", 1, "x")
    docs = frame(spark, [row], DOCS_SCHEMA, "root", "digest")
    manifest = build_test_manifest(docs, carried=["root", "digest"])
    assert manifest.columns == ["doc_id", "lang", "digest", *OUTPUTS]
    assert collect_sorted_tuples(manifest, "digest", *OUTPUTS) == [
        ("digest", *[reference_leaf_digest(row)] * 3, [])
    ]
    assert build_test_manifest(docs.limit(0)).isEmpty()


def test_job_proofs_verify_original_documents_and_reject_tampered_ones(spark, tiny_dir):
    docs = jobs.table(spark, tiny_dir, "documents")
    manifest = jobs.publish_manifest(spark, tiny_dir)
    assert_same_rows(
        manifest, expected_manifest(collect_sorted_tuples(docs, *jobs.MANIFEST_FIELDS))
    )

    text = when(col("doc_id") % 2 == 1, concat("text", lit(" "))).otherwise(col("text"))
    docs_with_proofs = docs.withColumn("text", text).join(
        manifest.drop("lang"), "doc_id"
    )
    is_valid = compute_root_from_proof(
        hash_leaf(*jobs.MANIFEST_FIELDS), col("proof")
    ) == col("root")
    results = collect_rows(docs_with_proofs.select("doc_id", is_valid.alias("holds")))
    assert all(row["holds"] == (row["doc_id"] % 2 == 0) for row in results)


@pytest.mark.parametrize("options", [{"fan_out": 1}, {"block_levels": 0}])
def test_rejects_configs_that_cannot_reduce_to_a_root(options):
    with pytest.raises(ValueError):
        MerkleTreeConfig(**options)
