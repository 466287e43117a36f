"""Test the stored model against a pure-Python reference implementation of Katz backoff."""

from collections import Counter, defaultdict
from functools import cache
from math import comb, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fleetdeed.llm.good_turing import compute_good_turing_counts, estimate_unseen_words
from fleetdeed.llm.katz import KatzModel, fit_and_score
from fleetdeed.llm.packets import Route, ShardingConfig
from fleetdeed.llm.word_ids import UNKNOWN, tokenize_into_blocks
from tests.llm.corpus import DOCS_SCHEMA, frame, edge_case_documents, prose
from tests.support import collect_rows

START, END = object(), object()


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [START] * (order - 1) + tokens(text)
    return list(zip(*(padded[start:] for start in range(order))))


def katz_discounts(count_of_counts: Counter) -> dict[int, float]:
    """Return Katz-discounted counts up to the largest cutoff (<= 5) with all discounts in (0, 1)."""
    for cutoff in (5, 4, 3, 2):
        counts = range(1, cutoff + 1)
        if all(count_of_counts[r] for r in counts):
            correction = (cutoff + 1) * count_of_counts[cutoff + 1] / count_of_counts[1]
            turing_ratios = {
                r: (r + 1) * count_of_counts[r + 1] / (r * count_of_counts[r])
                for r in counts
            }
            if all(0 < correction < ratio < 1 for ratio in turing_ratios.values()):
                return {
                    r: r * (ratio - correction) / (1 - correction)
                    for r, ratio in turing_ratios.items()
                }
    return {1: 0.5}


class ReferenceKatz:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.kept = {}
        for length in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
            self.kept[length] = katz_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
        self.totals = {
            context: sum(seen.values()) for context, seen in self.followers.items()
        }
        count_of_counts = Counter(self.followers[()].values())
        self.unseen = comb(count_of_counts[1], 2) // (count_of_counts[2] + 1) or 1

    @cache
    def probability(self, context: tuple, word) -> float:
        if count := self.followers[context].get(word):
            return (
                self.kept[len(context) + 1].get(count, count - 0.01)
                / self.totals[context]
            )
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / self.unseen
        )
        return self.backoff(context) * lower_order_prob

    @cache
    def backoff(self, context: tuple) -> float:
        seen = self.followers[context]
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen) if context else 0
        )
        return (1 - sum(self.probability(context, word) for word in seen)) / (
            1 - lower_order_mass
        )

    def scores(self, doc_id: int | None, text: str | None) -> dict:
        word_counts = self.followers[()]
        total = self.totals.get((), 0)
        counts = [word_counts.get(token, 0) for token in tokens(text)]
        score = sum(
            log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in ngrams(text, self.order)
        )
        base_score = sum(
            log10((count + 1) / (total + len(word_counts) + 1)) for count in counts
        )
        return {
            "doc_id": doc_id,
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "train_tokens": total,
            "base_score": pytest.approx(base_score),
            "score": pytest.approx(score, abs=2e-7 * len(counts)),
        }


def assert_scores(scores, reference: ReferenceKatz, rows: list[tuple]) -> None:
    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    assert collect_rows(scores.orderBy("doc_id")) == [
        reference.scores(*row) for row in sorted_rows
    ]


def test_total_discount_equals_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40, 9: 7}
    adjusted_counts = compute_good_turing_counts(count_of_counts)
    assert len(adjusted_counts) == 5
    discount = sum(
        count_of_counts[count] * (count - adjusted)
        for count, adjusted in enumerate(adjusted_counts, 1)
    )
    assert discount == pytest.approx(1000)
    assert len(compute_good_turing_counts(count_of_counts | {5: 500})) == 3
    assert (
        compute_good_turing_counts({}) == compute_good_turing_counts({2: 50}) == [0.5]
    )


@pytest.mark.parametrize(
    "order, sharding",
    [
        (2, ShardingConfig(400, fan_out=4)),
        (3, ShardingConfig(20_000)),
        (4, ShardingConfig(9000, fan_out=4, waves=3)),
    ],
)
def test_scores_match_reference_on_skewed_and_edge_case_data(
    spark, tmp_path, order, sharding
):
    rows = [(n, f"{prose(n, 60)} word{n % 90} {'la la ' * 150}") for n in range(150)]
    rows += edge_case_documents()
    docs = frame(spark, rows, DOCS_SCHEMA, "serial", "training", "score")
    model, scores = fit_and_score(
        docs, col("doc_id") % 5 > 0, str(tmp_path), order, sharding
    )

    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id and doc_id % 5], order
    )
    assert_scores(scores, reference, rows)
    for context in {ngram[:-1] for ngram in ngrams("la la la unseen one", order)}:
        words = [
            *reference.followers[()],
            *(b"unseen%d" % n for n in range(reference.unseen)),
        ]
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)
    followers = (
        seen
        for context, seen in reference.followers.items()
        if len(context) == order - 1
    )
    assert model.table("probabilities", order).count() == sum(map(len, followers))


def test_stored_model_scores_new_documents(spark, tmp_path):
    texts = [prose(n, 30) for n in range(20)]
    fit_and_score(
        frame(spark, list(enumerate(texts))), lit(True), str(tmp_path), order=1
    )
    new_docs = [(1, "never seen before"), (2, prose(77)), (3, None)]
    scores = KatzModel(spark, str(tmp_path), order=1).score(frame(spark, new_docs))
    assert_scores(scores, ReferenceKatz(texts, 1), new_docs)


def test_reads_model_written_with_different_sharding_config(spark, tmp_path):
    texts = [prose(n, 30) for n in range(20)]
    docs = frame(spark, list(enumerate(texts)))
    fit_and_score(docs, lit(True), str(tmp_path), 3, ShardingConfig(100, waves=1))
    new_docs = [(1, f"never seen {texts[3]}"), (2, prose(77)), (3, None)]
    scores = KatzModel(spark, str(tmp_path), order=3).score(frame(spark, new_docs))
    assert_scores(scores, ReferenceKatz(texts, 3), new_docs)


def test_gibberish_scores_below_prose_and_stored_probabilities_sum_to_one(
    spark, tmp_path
):
    texts = [
        prose(n, 60) + "".join(f" name{n}.{i}" for i in range(8)) for n in range(100)
    ]
    model, _ = fit_and_score(
        frame(spark, list(enumerate(texts))), lit(True), str(tmp_path), 2
    )
    # The synthetic gibberish has the same word count as the prose it is compared with.
    new_docs = [(1, prose(777, 60)), (2, " ".join(f"zq{n}xj" for n in range(60)))]
    fluent, gibberish = collect_rows(
        model.score(frame(spark, new_docs)).orderBy("doc_id")
    )
    assert gibberish["score"] < 2 * fluent["score"]

    def read_model_table(name: str, order: int) -> dict[tuple, float]:
        return {row[:-1]: 10**row.log10 for row in model.table(name, order).collect()}

    unigrams = read_model_table("probabilities", 1)
    bigrams = read_model_table("probabilities", 2)
    unigrams[(UNKNOWN,)] *= estimate_unseen_words(model.word_counts.count_of_counts)
    assert sum(unigrams.values()) == pytest.approx(1)
    for context, weight in read_model_table("backoffs", 1).items():
        probs = (
            bigrams.get(context + word, weight * unigram_prob)
            for word, unigram_prob in unigrams.items()
        )
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_handles_empty_training_set(spark, tmp_path, rows):
    _, scores = fit_and_score(frame(spark, rows), lit(False), str(tmp_path), order=2)
    assert_scores(scores, ReferenceKatz([], 2), rows)


def test_route_limits_fan_out_and_sends_each_key_to_one_shard(spark):
    keys = np.random.default_rng(1).choice([-(2**63), 2**63 - 1, *range(900)], 5000)
    rows = pa.table({"key": keys, "n": np.ones_like(keys)})
    route = Route(
        ["key", "n"], ["key"], len(rows), ShardingConfig(rows_per_shard=100, fan_out=4)
    )
    assert len(route.deal(rows)) == 4

    routed = route.send(spark.createDataFrame(rows))
    packets = routed.packets.toArrow()
    shards = [packets.filter(packets["shard"].to_numpy() == n) for n in range(51)]
    totals = pa.concat_tables(
        route.gather_totals(shard.to_batches()) for shard in shards
    )
    assert sorted(zip(*totals.to_pydict().values())) == sorted(
        Counter(keys.tolist()).items()
    )
    shard_sizes = sorted(routed.sizes.groupBy("shard").sum("rows").collect())
    assert shard_sizes == [
        (n, shard["rows"].to_numpy().sum()) for n, shard in enumerate(shards)
    ]


def test_tokenizer_limits_arrow_batch_size(spark):
    session = spark.newSession()
    assert tokenize_into_blocks(frame(session, [(1, prose(1))]), lit(True)).count() == 1
    assert session._jconf.arrowMaxBytesPerBatch() <= 8 << 20
