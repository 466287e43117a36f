"""Test the jobs with their production settings, and the CLI."""

import re
from math import exp
from zlib import crc32

import pytest
import xxhash
from pyspark.sql.functions import col, lit, when

from fleetdeed.llm import jobs
from fleetdeed.llm.__main__ import main
from fleetdeed.llm.toxicity import fit_toxicity
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.mix_documents, "doc_id bigint, domain string, text string"),
        (
            jobs.score_quality,
            "doc_id bigint, host_posterior double, quality double, keep boolean",
        ),
        (
            jobs.group_near_duplicates,
            "doc_id bigint, fingerprint string, component_id bigint",
        ),
        (jobs.tokenize_documents, "doc_id bigint, ids array<int>, round_trip boolean"),
        (
            jobs.find_neighbours,
            "query_id bigint, rank int, vec_id bigint, score double",
        ),
    ],
)
def test_job_returns_expected_columns_without_nulls(spark, tiny_dir, job, columns):
    expected_dtypes = [tuple(column.split()) for column in columns.split(", ")]
    result = job(spark, tiny_dir).select(*dict(expected_dtypes))
    rows = collect_rows(result)
    assert (
        result.dtypes == expected_dtypes
        and rows
        and not any(None in row.values() for row in rows)
    )


def test_toxicity_log_odds_equal_sum_of_distinct_feature_weights(spark, sample_dir):
    docs = jobs.table(spark, sample_dir, "documents")
    model = fit_toxicity(docs, jobs.table(spark, sample_dir, "labels"))
    weights = dict(zip(model.slots.tolist(), model.weights))
    multiplier = 0x9E3779B97F4A7C15
    for row in collect_rows(model.score(docs)):
        hashes = list(
            map(xxhash.xxh32_intdigest, re.findall(r"\w+", row["text"].lower()))
        )
        slots = {2 << 20, *(word_hash >> 12 for word_hash in hashes)}
        for gap in (1, 2, 3):
            pair_hashes = (
                (a * multiplier + b + (gap > 1)) * multiplier % 2**64
                for a, b in zip(hashes, hashes[gap:])
            )
            slots |= {(1 << 20) + (pair_hash >> 44) for pair_hash in pair_hashes}
        log_odds = sum(weights.get(slot, 0) for slot in slots)
        assert row["score"] == pytest.approx(1 / (1 + exp(-log_odds)))


def test_held_out_likelihood_exceeds_unigram_baseline(spark, tiny_dir):
    rows = collect_rows(jobs.score_likelihood(spark, tiny_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 7 == 2) for row in rows
    )
    training_rows = [row for row in rows if not row["held_out"]]
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_known"] for row in training_rows)
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, tiny_dir, tmp_path):
    baseline = collect_rows(jobs.score_toxicity(spark, tiny_dir))
    is_held_out = col("doc_id").isin(
        [row["doc_id"] for row in baseline if row["held_out"]]
    )
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    for name in ("documents", "labels"):
        df = jobs.table(spark, tiny_dir, name)
        overrides = (
            {"toxic": flipped_label} if name == "labels" else {"source": lit("other")}
        )
        df.withColumns(overrides).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(jobs.score_toxicity(spark, str(tmp_path)), baseline)


def test_cli_does_not_overwrite_previous_output(spark, tiny_dir, tmp_path, capsys):
    for _ in range(2):
        main(["archive_pages", "--data", tiny_dir, "--output", str(tmp_path)])
    page_count = jobs.table(spark, tiny_dir, "pages").count()
    first_path, second_path = capsys.readouterr().out.splitlines()
    assert (
        first_path != second_path
        and spark.read.parquet(first_path, second_path).count() == 2 * page_count
    )
    folders = {file.parent.name for file in tmp_path.glob("*/*.warc.zst")}
    assert folders == {"archives", "archives 2"}
