"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import re
from fractions import Fraction
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetdeed.llm import jobs
from fleetdeed.llm.periodic_runs import (
    RunCriteria,
    collapse_runs,
    find_runs,
    get_most_repeated_run,
    build_synchronising_set,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    frame,
    edge_case_documents,
    plan_text,
    prose,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_runs(
    words: list, criteria: RunCriteria = RunCriteria()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every candidate period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // criteria.min_exponent + 1):
        matches = word_ids[period:] == word_ids[:-period]
        start = 0
        if matches.sum() < (criteria.min_exponent - 1) * period:
            continue
        for is_match, group in groupby(matches.tolist()):
            size = len(list(group))
            if is_match and size + period >= max(
                criteria.min_length, criteria.min_exponent * period
            ):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def expected_result(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs(words)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return {
        "n_words": len(words),
        "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
        "collapsed": " ".join(word for n, word in enumerate(words) if n not in dropped),
    }


def assert_finds_all(texts: list[list[int]], criteria: RunCriteria) -> None:
    symbols = np.array([symbol for text in texts for symbol in text], np.int64)
    actual = find_runs(
        symbols, np.array([len(text) for text in texts]), criteria
    ).tolist()
    assert actual == [
        [n, *run]
        for n, text in enumerate(texts)
        for run in brute_force_runs(text, criteria)
    ]


def repeated(phrase: list[int], times: float) -> list[int]:
    return (phrase * 7)[: int(len(phrase) * times)][:3000]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=9),
    lambda children: st.builds(repeated, children, st.floats(3.5, 6))
    | st.lists(children, max_size=3).map(lambda phrases: sum(phrases, [])),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=4), st.sampled_from([1, 2, 4, 16]))
def test_finds_all_nested_runs_for_any_first_scale(texts, first_scale):
    assert_finds_all(texts, RunCriteria(first_scale=first_scale))


@pytest.mark.parametrize("period", [*range(1, 20), 31, 32, 33, 63, 64, 127, 128, 300])
def test_run_requires_at_least_four_full_periods(period):
    rng = Random(period)
    phrases = [
        rng.choices(range(50), k=period),
        [0] * (period - 1) + [1],
        list(range(period)),
    ]
    rotations = [
        phrase[offset:] + phrase[:offset]
        for phrase in phrases
        for offset in range(0, period, 7)
    ]
    texts = [(phrase * 4)[skip:] for phrase in rotations for skip in (0, 1)]
    assert_finds_all(texts, RunCriteria())
    assert_finds_all(
        [text * 2 for text in texts], RunCriteria(min_exponent=6, min_length=20)
    )


def test_synchronising_set_has_bounded_size_and_gaps_and_skips_short_period_runs():
    window_hashes = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    positions = build_synchronising_set(window_hashes, 64, np.empty((0, 3), int))
    assert (
        len(positions) < 2.2 * len(window_hashes) / 64
        and np.diff(positions).max() <= 64
    )

    window_hashes[1000:9000] = 0
    positions = build_synchronising_set(window_hashes, 64, np.array([[1000, 9063, 1]]))
    assert not ((positions >= 1000) & (positions < 8900)).any()


def test_handles_edge_cases_and_column_name_collisions(spark, scattered):
    repetitive_texts = [
        f"{prose(n, 9)}\n" + f"{prose(-n, n)}\t" * 5 + prose(n, 3) for n in range(1, 30)
    ]
    texts = [
        *repetitive_texts,
        "a A a a a a",
        "a\u00a0a " * 6,
        " x " * 6,
        "a a a a a a b " * 4,
    ]
    rows = [
        *enumerate(texts),
        *edge_case_documents(),
        (2000, f"{LONG_TEXT[:90_000]} " * 4),
    ]
    docs = frame(spark, rows, DOCS_SCHEMA, "RUNS", "collapsed", "row", "result")

    actual = collapse_runs(docs)
    passthrough = {"row": "row", "result": "result"}
    expected = [
        {"doc_id": n, "text": text} | passthrough | expected_result(text)
        for n, text in rows
    ]
    assert_same_rows(actual, expected)
    assert expected[-1]["runs"][0]["period"] > 10_000
    assert collapse_runs(docs.limit(0)).isEmpty()


def test_most_repeated_run_uses_exact_comparison_and_picks_first_on_tie(spark):
    run_lists = [
        [],
        [(0, 8, 2), (9, 12, 3)],
        [(0, 40_001, 10_000), (1, 39_997, 9_999), (5, 8, 2)],
    ]
    schema = "runs array<struct<start long, length long, period long>>"
    df = spark.createDataFrame([(runs,) for runs in run_lists], schema)
    for runs, best in df.withColumn(
        "best", get_most_repeated_run(col("runs"))
    ).collect():
        assert best == max(
            runs, key=lambda run: Fraction(run.length, run.period), default=None
        )


def test_job_processes_every_document_without_a_shuffle(spark, sample_dir):
    actual = jobs.collapse_repetitions(spark, sample_dir)
    docs = collect_rows(jobs.table(spark, sample_dir, "documents"))
    assert_same_rows(actual, [doc | expected_result(doc.pop("text")) for doc in docs])
    assert "Exchange" not in plan_text(actual)


@pytest.mark.parametrize(
    "options", [{"min_exponent": 3}, {"first_scale": 6}, {"first_scale": 0}]
)
def test_rejects_criteria_that_could_miss_runs(options):
    with pytest.raises(ValueError):
        RunCriteria(**options)
