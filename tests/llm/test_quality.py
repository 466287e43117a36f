"""Tests for the quality classifier on held-out labels and the effect of site-level priors."""

from collections import defaultdict
from math import exp, log
from random import Random
from statistics import fmean, variance

import pytest
from pyspark.sql.functions import col

from fleetdeed.llm.jobs import score_pages, table
from fleetdeed.llm.quality import fit_quality, pool_evidence
from fleetdeed.llm.urls import extract_host_and_path_prefix
from tests.llm.corpus import DOCS_SCHEMA, frame, edge_case_documents
from tests.support import collect_rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def score_with_pooled_evidence(docs, classifier, host_col="source", path_col="lang"):
    evidence = classifier.evidence()
    base_log_odds = classifier.base_log_odds
    return pool_evidence(docs, evidence, col(host_col), col(path_col), base_log_odds)


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs = table(spark, sample_dir, "documents")
    labels = table(spark, sample_dir, "labels")
    classifier = fit_quality(docs, labels.where("doc_id % 2 = 0"), max_rows=150)
    held_out = labels.where("doc_id % 2 = 1").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    predictions = collect_sorted_tuples(
        score_with_pooled_evidence(docs, classifier).join(held_out, "doc_id"),
        "is_good",
        "keep",
    )
    assert predictions.count((False, False)) >= 15
    assert sum(is_good == keep for is_good, keep in predictions) >= 0.99 * len(
        predictions
    )

    # Generate synthetic gibberish, since the labelled data contains none.
    rng = Random(1)
    alphabets = ["bcdfghjklmnpqrstvwxz", "abcdefghijklmnopqrstuvwxyz"]
    gibberish = [
        " ".join("".join(rng.choices(letters, k=6)) for _ in range(num_words))
        for letters in alphabets
        for num_words in (5, 300)
    ]
    gibberish_docs = frame(
        spark,
        list(enumerate([*gibberish, "asdfgh jklqw zxcvb"])),
        DOCS_SCHEMA,
        "source",
        "lang",
    )
    assert (
        collect_sorted_tuples(
            score_with_pooled_evidence(gibberish_docs, classifier), "keep"
        )
        == [(False,)] * 5
    )


def test_posteriors_match_balanced_anova(spark):
    rng = Random(2)
    num_hosts = 6
    num_paths = 4
    num_pages = 5
    rows = []
    for host in range(num_hosts):
        level = rng.gauss(0, 0.4)
        for path, mean in enumerate(rng.gauss(level, 0.7) for _ in range(num_paths)):
            rows += [(host, path, rng.gauss(mean, 1.5)) for _ in range(num_pages)]
    site_probs = defaultdict(list)
    for host, path, evidence in rows:
        for site in ((), (host,), (host, path)):
            site_probs[site].append(1 / (1 + exp(-evidence)))

    within_var = fmean(
        variance(probs) for site, probs in site_probs.items() if len(site) == 2
    )
    path_var = fmean(
        variance(fmean(site_probs[h, p]) for p in range(num_paths))
        for h in range(num_hosts)
    )
    host_var = variance(fmean(site_probs[(h,)]) for h in range(num_hosts))
    prior_strengths = within_var / (host_var - path_var / num_paths), within_var / (
        path_var - within_var / num_pages
    )
    assert min(prior_strengths) > 2

    pages = frame(spark, rows, "host int, path int, llr double")
    for row in collect_rows(pool_evidence(pages, col("llr"), col("host"), col("path"))):
        page_prob = 1 / (1 + exp(-row["llr"]))
        rate = (sum(site_probs[()]) + 0.5) / (len(rows) + 1)
        probs_by_level = {
            "host": site_probs[(row["host"],)],
            "path": site_probs[row["host"], row["path"]],
        }
        for (level, probs), strength in zip(probs_by_level.items(), prior_strengths):
            rate = (sum(probs) - page_prob + strength * rate) / (
                len(probs) - 1 + strength
            )
            assert row[f"{level}_posterior"] == pytest.approx(rate)
        assert row["quality"] == pytest.approx(
            1 / (1 + exp(-row["llr"] - log(rate / (1 - rate))))
        )


def test_same_borderline_text_is_classified_differently_per_host(
    spark, sample_dir, tmp_path
):
    for name in ("documents", "labels"):
        table(spark, sample_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    labels = table(spark, sample_dir, "labels")
    labelled = table(spark, sample_dir, "documents").join(labels, "doc_id")
    good, bad = (
        collect_sorted_tuples(labelled.where(f"quality = {n}"), "text")[:30]
        for n in (1, 0)
    )
    words = max(text for (text,) in good if len(text) > 1500).split()[:200]
    # Both synthetic sites share the same texts, which degrade gradually from prose to all-caps spam.
    spam_words = [f"{word.upper()}!!!" for word in words]
    borderline_texts = [
        (" ".join(spam_words[:n] + words[n:]),) for n in range(0, 201, 8)
    ]
    sites = {"good": borderline_texts + good * 4, "spam": borderline_texts + bad * 4}
    pages = [
        (n, f"https://{host}.example/a/{n}", f"<script>$$$</script><p>{text}</p>")
        for host, texts in sites.items()
        for n, (text,) in enumerate(texts)
    ]
    schema = "page_id long, url string, html string"
    frame(spark, pages, schema).write.parquet(str(tmp_path / "pages.parquet"))

    scored = score_pages(spark, str(tmp_path)).where(
        col("page_id") < len(borderline_texts)
    )
    predictions = [
        keep for *_, keep in collect_sorted_tuples(scored, "page_id", "url", "keep")
    ]
    assert set(zip(predictions[::2], predictions[1::2])) == {
        (True, True),
        (True, False),
        (False, False),
    }


def test_site_prior_effect_on_borderline_pages_grows_with_sample_size(spark):
    # Synthetic sites, each mapped to its counts of clearly good and clearly bad pages.
    sites = {
        "good.example/a": (40, 1),
        "good.example/b": (40, 1),
        "good.example/ads": (1, 40),
        "good.example/new": (0, 0),
        "spam.example/a": (1, 40),
        "spam.example/b": (1, 40),
        "spam.example/new": (0, 0),
        "fine.example/a": (40, 1),
        "fine.example/b": (40, 1),
        "sparse.example/a": (0, 1),
        "unseen.example/a": (0, 0),
    }
    rows = [
        (f"https://{site}/page", evidence)
        for site, (num_good, num_bad) in sites.items()
        for evidence in [0.0] + [9.0] * num_good + [-9.0] * num_bad
    ]
    pages = frame(spark, rows, "url string, llr double")
    pooled = collect_rows(
        pool_evidence(pages, col("llr"), *extract_host_and_path_prefix(col("url")))
    )

    assert all(row["keep"] == (row["llr"] > 0) for row in pooled if row["llr"])
    borderline_scores = {
        row["url"][8:-5]: row["quality"] for row in pooled if not row["llr"]
    }
    base_rate = (
        sum(num_good for num_good, _ in sites.values()) + len(sites) / 2
    ) / len(rows)
    assert borderline_scores["unseen.example/a"] == pytest.approx(base_rate, abs=0.01)
    assert (
        borderline_scores["spam.example/a"]
        < 0.1
        < borderline_scores["sparse.example/a"]
        < base_rate
    )
    assert (
        borderline_scores["spam.example/new"] < 0.1
        and borderline_scores["good.example/new"] > base_rate
    )
    assert (
        borderline_scores["good.example/ads"] < 0.1
        and borderline_scores["good.example/a"] > 0.9
    )


@pytest.mark.parametrize(
    "labels", [[], [(1006, 1), (1006, 1), (1004, 0), (1003, None), (None, 0)]]
)
def test_scores_every_edge_case_row(spark, labels):
    rows = [
        (*doc, ["s", None][idx % 2], None)
        for idx, doc in enumerate(edge_case_documents())
    ]
    docs = frame(
        spark,
        rows,
        f"{DOCS_SCHEMA}, source string, lang string",
        "vote",
        "host",
        "quality",
    )
    scored = collect_rows(
        score_with_pooled_evidence(
            docs, fit_quality(docs, frame(spark, labels, LABELS_SCHEMA))
        )
    )

    assert len(scored) == len(rows)
    for row in scored:
        assert (row["vote"], row["host"]) == ("vote", "host") and 0 <= row[
            "quality"
        ] <= 1
        if not (row["text"] or "").strip():
            assert (row["evidence"], row["quality"], row["keep"]) == (None, 0, False)
        elif not labels or row["doc_id"] == 1006:
            assert row["keep"]


def test_empty_input_returns_no_rows(spark):
    docs = frame(spark, [], DOCS_SCHEMA, "source", "lang")
    assert (
        collect_rows(
            score_with_pooled_evidence(
                docs, fit_quality(docs, frame(spark, [(1, 1)], LABELS_SCHEMA))
            )
        )
        == []
    )
