"""End-to-end tests of the pipeline stages on sample documents with injected test cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from fleetdeed.llm.jobs import table
from fleetdeed.sources.scratch import materialize
from tests.llm.corpus import DOCS_SCHEMA, frame, edge_case_documents
from tests.support import collect_rows, collect_sorted_tuples

CONFLICTING_COLUMNS = "row", "evidence", "keep", "score", "member", "domain", "epoch"
COPY, JUNK = 5000, 5001


@pytest.fixture(scope="module")
def labels(spark, sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row for row in collect_rows(table(spark, sample_dir, "labels"))
    }


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, labels) -> dict:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    docs = table(spark, sample_dir, "documents")
    clean_id = min(
        doc_id for doc_id, label in labels.items() if label["quality"] > label["toxic"]
    )
    ((text,),) = collect_sorted_tuples(docs.where(col("doc_id") == clean_id), "text")
    injected_docs = frame(
        spark, [(COPY, f" {text}\n"), (JUNK, "BUY!! " * 99), *edge_case_documents(6000)]
    )
    docs = docs.unionByName(injected_docs, allowMissingColumns=True)
    results = {
        "input": (
            docs := docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, sample_dir))
    return {name: collect_rows(df) for name, df in results.items()}


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_every_stage_except_the_last_returns_a_strict_subset_of_its_input(outputs):
    row_sets = [
        {tuple(row.items()) for row in rows} for rows in list(outputs.values())[:-1]
    ]
    assert all(
        downstream < upstream for upstream, downstream in zip(row_sets, row_sets[1:])
    )


def test_filters_drop_only_documents_labelled_low_quality_or_toxic(outputs, labels):
    high_quality_ids = {doc_id for doc_id, label in labels.items() if label["quality"]}
    assert (
        ids(outputs["quality"]).keys() & {*labels, JUNK, 6000, 6001, 6002}
        == high_quality_ids
    )
    retained_ids = ids(outputs["toxicity"])
    toxic_retained = [
        doc_id in retained_ids for doc_id in high_quality_ids if labels[doc_id]["toxic"]
    ]
    assert all(
        doc_id in retained_ids
        for doc_id in high_quality_ids
        if not labels[doc_id]["toxic"]
    )
    assert sum(toxic_retained) <= 0.2 * len(toxic_retained)


def test_removes_duplicates_and_upsamples_scarce_domains(outputs):
    assert COPY in ids(outputs["toxicity"]) and COPY not in ids(
        outputs["near_duplicates"]
    )
    assert max(Counter(row["text"] for row in outputs["near_duplicates"]).values()) == 1
    assert set(ids(outputs["mixing"]).values()) == {1, 2}


def test_tokenizes_every_sampled_row(outputs):
    assert ids(outputs["tokenizing"]) == ids(outputs["mixing"])
    assert all(row["round_trip"] and row["ids"] for row in outputs["tokenizing"])


@pytest.mark.parametrize(
    "name, wanted",
    [
        # Document 1005 is low quality: only single letters, a symbol and a control character.
        ("quality", [None, 1003, 1004, 1004, 1006]),
        ("toxicity", [None, 1000, 1001, 1002, 1003, 1004, 1004, 1005, 1006]),
        ("near_duplicates", [None, 1000, 1003, 1004, 1005, 1006]),
        ("mixing", [None, 1003, 1004, 1004, 1005, 1006]),
        ("tokenizing", [None, 1000, 1001, 1002, 1003, 1004, 1004, 1005, 1006]),
    ],
)
def test_each_stage_handles_edge_case_texts_duplicates_and_nulls(
    spark, sample_dir, labels, name, wanted
):
    texts = dict(
        collect_sorted_tuples(table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    clean_texts = {
        texts[doc_id]
        for doc_id, label in labels.items()
        if label["quality"] > label["toxic"]
    }
    # Build the long text from clean documents so that no stage filters it out.
    overrides = {1006: "\n".join(sorted(clean_texts)), None: min(clean_texts)}
    assert len(overrides[1006]) > 300_000
    rows = [
        (n, overrides.get(n, text), None, None) for n, text in edge_case_documents(1000)
    ]
    tokenizer_columns = "ids", "n_ids", "round_trip"
    docs = frame(
        spark,
        rows,
        f"{DOCS_SCHEMA}, lang string, source string",
        *CONFLICTING_COLUMNS,
        *tokenizer_columns,
    )

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    assert collect_sorted_tuples(result, "doc_id", *CONFLICTING_COLUMNS) == [
        (doc_id, *CONFLICTING_COLUMNS) for doc_id in wanted
    ]
    actual_dtypes = [
        dtype for column, dtype in result.dtypes if column in tokenizer_columns
    ]
    tokenizer_dtypes = ["array<int>", "bigint", "boolean"]
    assert actual_dtypes == (
        tokenizer_dtypes if name == "tokenizing" else ["string"] * 3
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
