"""Test the learner against the published FTRL-Proximal update and the model on held-out texts."""

from math import copysign, exp, sqrt
from random import Random

import numpy as np
import pytest

from fleetdeed.llm.toxicity import (
    FtrlProximal,
    TrainingConfig,
    fit_toxicity,
    build_training_sample,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    frame,
    edge_case_documents,
    plan_text,
    prose,
)
from tests.support import collect_rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults. The gapped phrase is non-toxic when its words are reversed.
INSULTS = ["Blorp!", "you ZARK", "grim {} wobble"]
HARMLESS = ["", "you", "wobble {} grim"]


def make_example(doc_id: int) -> tuple[int, str]:
    phrase = (
        Random(doc_id)
        .choice(HARMLESS if doc_id % 5 else INSULTS)
        .format(prose(-doc_id, 1))
    )
    return doc_id, f"{prose(doc_id, 30)} {phrase} {prose(doc_id + 10_000, 30)}"


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(1000)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    docs = [make_example(n) for n in (0, *range(1000))] + edge_case_documents(
        first_id=2000
    )
    return frame(spark, docs, DOCS_SCHEMA, "label"), frame(
        spark, [*labels, (2000, 0), (2006, 0)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_ftrl_matches_published_update_rule():
    rng = Random(2)
    config = TrainingConfig(l1=0.5, l2=0.3)
    learner = FtrlProximal(6, config)
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        thresholded_z = copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded_z / ((config.beta + sqrt(n[i])) / config.alpha + config.l2)

    for _ in range(200):
        features = {i: rng.uniform(0.5, 2) for i in rng.sample(range(6), 3)}
        label = int(0 in features)
        learner.learn(np.array([*features]), np.array([*features.values()]), label)
        error = (
            1 / (1 + exp(-sum(compute_weight(i) * x for i, x in features.items())))
            - label
        )
        for i, x in features.items():
            updated_n = n[i] + (error * x) ** 2
            z[i] += error * x - (
                sqrt(updated_n) - sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] = updated_n
    assert learner.weights().tolist() == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )


def test_sparse_model_detects_toxic_words_and_gapped_phrases_in_held_out_texts(
    spark, model
):
    scored_df = model.score(frame(spark, [make_example(n) for n in range(1000, 1300)]))
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (n, n % 5 == 0) for n in range(1000, 1300)
    ]
    assert len(model.slots) < 100


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    rows = [*edge_case_documents(), (1, f"{LONG_TEXT} blorp")]
    scored_rows = collect_rows(
        model.score(frame(spark, rows, DOCS_SCHEMA, "row", "SCORE"))
    )
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert list(row) == ["doc_id", "text", "row", "score", "predicted"]
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["doc_id"] == 1)
    plan = plan_text(model.score(spark.range(1).selectExpr("string(id) AS text")))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_from_bounded_sample_is_independent_of_partitioning(labelled, model):
    docs, labels = labelled
    config = TrainingConfig(max_rows=400)
    coalesced_model = fit_toxicity(docs.coalesce(1), labels.coalesce(1), config)
    repartitioned_model = fit_toxicity(
        docs.repartition(5), labels.repartition(5), config
    )
    assert (
        coalesced_model.weights.tolist()
        == repartitioned_model.weights.tolist()
        != model.weights.tolist()
    )


def test_model_from_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert collect_sorted_tuples(
        model.score(frame(spark, [(1, "blorp")])), "predicted"
    ) == [(0,)]
    assert collect_rows(model.score(frame(spark, []))) == []


def test_sample_is_capped_at_max_bytes_before_single_task_training(spark, scattered):
    texts = [(n, "word " * (2000 if n % 10 == 0 else 20)) for n in range(100)]
    docs = frame(spark, texts)
    labels = frame(spark, [(n, n % 2) for n in range(100)], "doc_id long, toxic int")
    sample, repartitioned_sample = (
        sorted(
            build_training_sample(df, labels, TrainingConfig(max_bytes=3050)).collect()
        )
        for df in (docs, docs.repartition(5))
    )
    assert sample == repartitioned_sample and [row.size for row in sample] == [100] * 30
    assert build_training_sample(docs, labels, TrainingConfig()).count() == 100
