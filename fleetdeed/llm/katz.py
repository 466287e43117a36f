"""An n-gram language model with Katz backoff (Katz, 1987).

The probability of an observed n-gram is its Good-Turing discounted count divided by its context
count. An unseen n-gram gets the probability of its last word given a shorter context, multiplied by
the context's backoff weight, which normalises each distribution to sum to exactly one. The leftover
unigram mass is split evenly across the estimated number of out-of-vocabulary words. Assigning the
full mass to each would make gibberish more likely than prose. Rare n-grams are not pruned.

The model is stored as a directory of Parquet tables, with no size limit:

- `vocabulary`: `word`, `id`, `count`.
- `counts/order=k`: sharded n-grams, with word ids `w1` to `wk` and a `count`.
- `contexts/order=k`: sharded k-word contexts, with a `total` count and `backoff` weight.
- `layout`: the shard size.

Counts need far less storage than probabilities, so token probabilities are computed at scoring
time. `KatzModel.table` exposes the probabilities and weights as ordinary rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, posexplode

from fleetdeed.llm.good_turing import (
    MAX_DISCOUNTED_COUNT,
    discounts,
    estimate_unseen_words,
)
from fleetdeed.llm.ngram_tables import Rows, ShardedTable, to_packet, sum_by_shard
from fleetdeed.llm.packets import PACKET_SCHEMA, Batches, Route, ShardingConfig, totals
from fleetdeed.llm.word_ids import (
    END_TOKEN,
    START,
    UNKNOWN,
    Block,
    WordCounts,
    count_words,
    tokenize_into_blocks,
    encode_blocks,
)
from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.scratch import (
    materialize,
    new_scratch_path,
    shuffles_released,
    temporary_tables,
)

# Fixed-point units for logarithms and discounts. Summing integer multiples keeps results
# independent of summation order.
_LOG_UNIT, _DISCOUNT_UNIT = 2.0**-25, 2.0**-29


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in `folder`, using n-grams of up to `order` words."""

    spark: SparkSession
    folder: str
    order: int
    sharding: ShardingConfig = ShardingConfig()

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs` (`doc_id`, `text`), ignoring other columns.

        Returns one row per input row with `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens),
        `train_tokens`, `score` (log10 probability) and `base_score` (an add-one smoothed unigram
        baseline). Null and empty texts consist of just the end token. Duplicate rows and null ids
        are scored normally. A model trained on no data scores every text 0.
        """
        return _scores(self, _encode_corpus(self, docs))

    def table(self, name: str, order: int | None = None) -> DataFrame:
        """Return `vocabulary`, or one order of `probabilities` or `backoffs` (ids and `log10`)."""
        if name == "probabilities":
            return _compute_log_probabilities(self, order)
        if name == "backoffs":
            weight = (col("backoff") * _LOG_UNIT).alias("log10")
            return self.contexts(order).frame().select(*_word_columns(order), weight)
        return self.spark.read.parquet(self.path(name, order))

    def path(self, name: str, order: int | None = None) -> str:
        """Return the storage path of a model table."""
        return f"{self.folder}/{name}" + (f"/order={order}" if order else "")

    def counts(self, order: int) -> ShardedTable:
        """Return the sharded n-gram counts for an order of 2 or more."""
        return ShardedTable(self.table("counts", order), self.route(order, "count"))

    def contexts(self, order: int) -> ShardedTable:
        """Return the sharded context table for an order of 1 or more."""
        return ShardedTable(
            self.table("contexts", order), self.route(order, "total", "backoff")
        )

    def route(self, order: int, *value_cols: str) -> Route:
        """Build the route that partitions n-grams and value columns across the model's shards."""
        word_cols = _word_columns(order)
        return Route(
            [*word_cols, *value_cols],
            word_cols,
            self.word_counts.tokens,
            self._stored_sharding,
        )

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for n-grams of the given order, indexed by count."""
        if order == 1:
            return discounts(self.word_counts.count_of_counts)
        histograms = self.table("counts", order).select(
            posexplode("tally").alias("count", "ngrams")
        )
        return discounts(dict(histograms.groupBy("count").sum("ngrams").collect()))

    @cached_property
    def word_counts(self) -> WordCounts:
        """The word counts from the training data."""
        return WordCounts.of(self.table("vocabulary"))

    @cached_property
    def documents(self) -> int:
        """The number of training documents."""
        end_token_row = self.table("vocabulary").where(col("word") == END_TOKEN).first()
        return end_token_row["count"] if end_token_row else 0

    @cached_property
    def unknown_probability(self) -> float:
        """The unigram probability of each out-of-vocabulary word."""
        word_counts = self.word_counts
        total_discount = (
            self.discounts(1).take(word_counts.counts, mode="clip") @ word_counts.words
        )
        leftover_mass = (
            float(total_discount) / word_counts.tokens if word_counts.tokens else 1.0
        )
        return leftover_mass / estimate_unseen_words(word_counts.count_of_counts)

    @cached_property
    def _stored_sharding(self) -> ShardingConfig:
        return replace(self.sharding, **self.table("layout").first().asDict())


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    model_dir: str,
    order: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where `is_training` is true and save it to a new directory.

    Duplicate rows are each counted. Returns the model and the scores of all rows, equivalent to
    calling `KatzModel.score` but without tokenizing a second time.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    model = KatzModel(spark, model_dir, order, sharding)
    layout = spark.range(1).select(lit(sharding.rows_per_shard).alias("rows_per_shard"))
    layout.coalesce(1).write.parquet(model.path("layout"))
    corpus = _encode_corpus(model, docs, is_training)
    with shuffles_released(spark):
        for ngram_order in range(2, order + 1):
            _count_ngrams(model, corpus, ngram_order)
            _compute_backoff_weights(model, ngram_order)
    return model, _scores(model, corpus)


def _word_columns(order: int) -> list[str]:
    return [f"w{position}" for position in range(1, order + 1)]


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.writer.version", "v2").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_log_units(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / _LOG_UNIT).astype(np.int64)


def _encode_corpus(
    model: KatzModel, docs: DataFrame, is_training: Column | None = None
) -> DataFrame:
    """Materialize `docs` as word id blocks. If `is_training` is given, fit the vocabulary first."""
    with temporary_tables(model.spark), shuffles_released(model.spark):
        blocks = tokenize_into_blocks(
            docs, lit(False) if is_training is None else is_training
        )
        if is_training is not None:
            _write_and_reload(count_words(blocks), model.path("vocabulary"))
        encoded = encode_blocks(blocks, model.table("vocabulary"), model.sharding)
        return _write_and_reload(encoded, new_scratch_path(model.spark, "word-ids"))


def _count_ngrams(model: KatzModel, corpus: DataFrame, order: int) -> None:
    """Write the training n-gram counts for one order, aggregating per block and then per shard."""
    route = model.route(order, "count")

    def count_in_blocks(batches: Batches) -> Batches:
        for block in Block.each(batches):
            ngrams = pa.table(
                [*block.ngrams(order), np.ones_like(block.ids)], route.columns
            )
            yield route.deal(
                totals(ngrams.filter(block.per_token(block.training)), route.key)
            )

    counts = sum_by_shard(
        route,
        corpus.mapInArrow(count_in_blocks, PACKET_SCHEMA),
        MAX_DISCOUNTED_COUNT + 1,
    )
    _write_and_reload(counts, model.path("counts", order))


def _compute_backoff_weights(model: KatzModel, order: int) -> None:
    """Write the total count and backoff weight of each context for one n-gram order.

    The weight is the probability mass `freed` by discounting the context's observed continuations,
    divided by the lower-order mass of all other words. That denominator is derived from the same
    continuations' `count` and `discount` under the shorter context.
    """
    word_cols = _word_columns(order)
    context_cols = _word_columns(order - 1)
    sums_route = model.route(
        order - 1, "total", "freed", "shorter_count", "shorter_discount"
    )
    weights_route = model.route(order - 1, "total", "backoff")
    discount_units, lower_order_discount_units = (
        np.ceil(model.discounts(ngram_order) / _DISCOUNT_UNIT).astype(np.int64)
        for ngram_order in (order, order - 1)
    )

    def sum_by_context(
        ngrams: pa.Table, lower_order_counts: np.ndarray
    ) -> pa.RecordBatch:
        counts = ngrams["own"].to_numpy()
        value_arrays = [counts, discount_units.take(counts, mode="clip")]
        value_arrays += [
            lower_order_counts,
            lower_order_discount_units.take(lower_order_counts, mode="clip"),
        ]
        rows = pa.table(
            [*ngrams.select(context_cols).columns, *value_arrays], sums_route.columns
        )
        return sums_route.deal(totals(rows, context_cols))

    def compute_weights(
        contexts: pa.Table, lower_order_total: np.ndarray
    ) -> pa.RecordBatch:
        total, total_discount, count, discount = (
            contexts[name].to_numpy() for name in sums_route.columns[-4:]
        )
        leftover_mass = (
            lower_order_total - count + discount * _DISCOUNT_UNIT
        ) / lower_order_total
        backoff = _to_log_units(total_discount * _DISCOUNT_UNIT / total / leftover_mass)
        return weights_route.deal(contexts.append_column("backoff", pa.array(backoff)))

    ngrams = (
        model.counts(order)
        .scan()
        .select(**dict(zip(word_cols, word_cols)), own="count")
    )
    for wave in range(waves := model.sharding.waves if order > 2 else 1):
        with temporary_tables(model.spark):
            partial_sums = _map_with_counts(
                model,
                ngrams.in_wave(sums_route, wave, waves),
                word_cols[1:],
                sum_by_context,
            )
            contexts = Rows.unpacked(
                materialize(sum_by_shard(sums_route, partial_sums)), sums_route.columns
            )
            weights = weights_route.deliver(
                _map_with_counts(model, contexts, context_cols[1:], compute_weights)
            )
            _write_and_reload(
                weights, f"{model.path('contexts', order - 1)}/wave={wave}"
            )


def _map_with_counts(
    model: KatzModel,
    rows: Rows,
    word_cols: Sequence[str],
    map_fn: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Build packets by applying `map_fn` to `rows` and the training counts of their `word_cols`.

    A unigram count can be derived from the word id, so only longer n-grams need a table lookup.
    """
    word_counts = model.word_counts
    num_docs = model.documents

    def apply_with_counts(table: pa.Table) -> pa.RecordBatch:
        if not word_cols:
            return map_fn(table, np.full(len(table), word_counts.tokens))
        last_ids = table[word_cols[-1]].to_numpy()
        counts = (
            word_counts[last_ids]
            if len(word_cols) == 1
            else table["count"].fill_null(0).to_numpy()
        )
        return map_fn(table, np.where(last_ids == START, num_docs, counts))

    if len(word_cols) < 2:
        return rows.apply(apply_with_counts)
    return next(
        model.counts(len(word_cols)).look_up([rows], word_cols, apply_with_counts)
    )


def _compute_log_probabilities(model: KatzModel, order: int) -> DataFrame:
    count = col("count")
    discount_by_count = model.discounts(order).tolist()
    adjusted_count = (
        count
        - lit(discount_by_count)[
            least(count, lit(len(discount_by_count) - 1)).cast("int")
        ]
    )
    if order == 1:
        known_df = model.table("vocabulary").select(
            "id", F.log10(adjusted_count / model.word_counts.tokens)
        )
        unknown_cols = lit(UNKNOWN), lit(log10(model.unknown_probability))
        return known_df.union(model.spark.range(1).select(*unknown_cols)).toDF(
            "w1", "log10"
        )
    contexts = model.contexts(order - 1).frame()
    ngrams = skew_join(model.counts(order).frame(), contexts, _word_columns(order - 1))
    return ngrams.select(
        *_word_columns(order), F.log10(adjusted_count / col("total")).alias("log10")
    )


def _scores(model: KatzModel, corpus: DataFrame) -> DataFrame:
    """Return each document's statistics and the sum of its tokens' log probability terms."""
    num_tokens = corpus.select(explode("lengths").alias("n")).agg(F.sum("n")).first()[0]
    sums_route = Route(["serial", "units"], ["serial"], num_tokens or 0, model.sharding)
    order = model.order
    columns = ["serial", *_word_columns(model.order)]

    def extract_ngrams(batches: Batches) -> Iterator[pa.Table]:
        for block in Block.each(batches):
            yield pa.table(
                [block.per_token(block.serials), *block.ngrams(order)], columns
            )

    def sum_by_document(rows: pa.Table, log_units: np.ndarray) -> pa.RecordBatch:
        return sums_route.deal(
            totals(
                pa.table([rows["serial"], log_units], sums_route.columns),
                sums_route.key,
            )
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        yield from sums_route.gather_totals(batches).to_batches()

    with shuffles_released(model.spark):
        terms = _compute_backoff_terms(
            model,
            Rows(corpus, extract_ngrams, columns),
            sum_by_document,
            model.sharding.waves,
        )
    shards = sums_route.deliver(terms).groupBy("shard")
    return (
        _compute_unigram_stats(corpus, model.word_counts)
        .join(
            shards.applyInArrow(merge_partial_sums, "serial long, units long"), "serial"
        )
        .withColumn("score", col("units") * _LOG_UNIT)
        .drop("serial", "units")
    )


def _compute_backoff_terms(
    model: KatzModel,
    ngrams: Rows,
    sum_by_document: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    waves: int = 1,
) -> DataFrame:
    """Apply Katz backoff recursively, returning packets of terms that sum to log probabilities.

    An observed n-gram contributes its log discounted count. The log context total is subtracted for
    every token, so that lookup is independent of the n-gram lookup and its input is never
    materialized. For a token that backs off, the log total is added back along with the backoff
    weight, and scoring continues at the next lower order. Unseen contexts contribute nothing.
    """
    word_cols = ngrams.columns[1:]
    order = len(word_cols)
    discount_by_count = model.discounts(len(word_cols))
    word_counts = model.word_counts
    unknown_prob = model.unknown_probability

    def apply_discounts(counts: np.ndarray) -> np.ndarray:
        return counts - discount_by_count.take(counts, mode="clip")

    def score_unigrams(rows: pa.Table) -> pa.RecordBatch:
        probs = apply_discounts(word_counts[rows["w1"].to_numpy()]) / max(
            word_counts.tokens, 1
        )
        return sum_by_document(
            rows, _to_log_units(np.where(probs, probs, unknown_prob))
        )

    def score_ngrams(rows: pa.Table) -> pa.RecordBatch:
        matched = rows.select(["serial", "count"]).drop_null()
        term_packets = sum_by_document(
            matched, _to_log_units(apply_discounts(matched["count"].to_numpy()))
        )
        unmatched_packet = to_packet(
            rows.select(["serial", *word_cols]).filter(pc.is_null(rows["count"]))
        )
        packets = pa.concat_batches([term_packets, unmatched_packet])
        return packets.append_column(
            "answered", pa.array(np.arange(len(packets)) < len(term_packets))
        )

    def score_contexts(rows: pa.Table) -> pa.RecordBatch:
        matched = rows.select(["serial", "backs_off", "total", "backoff"]).drop_null()
        backs_off, total, backoff = (
            column.to_numpy() for column in matched.columns[1:]
        )
        log_total = _to_log_units(total)
        return sum_by_document(
            matched, np.where(backs_off, backoff + log_total, -log_total)
        )

    def run_lookup(
        table: ShardedTable, queries: list[Rows], map_fn: Callable, schema: str
    ) -> DataFrame:
        wave_results = table.look_up(queries, table.route.key, map_fn, schema, waves)
        return reduce(DataFrame.union, map(materialize, wave_results))

    if order == 1:
        return ngrams.apply(score_unigrams)
    lookup_results = run_lookup(
        model.counts(order),
        [ngrams],
        score_ngrams,
        f"{PACKET_SCHEMA}, answered boolean",
    )
    unmatched = Rows.unpacked(lookup_results.where("NOT answered"), ngrams.columns)
    context_cols = {name: name for name in ngrams.columns[:-1]}
    context_queries = [
        ngrams.select(**context_cols, backs_off=0),
        unmatched.select(**context_cols, backs_off=1),
    ]
    context_terms = run_lookup(
        model.contexts(order - 1), context_queries, score_contexts, PACKET_SCHEMA
    )
    backoff_ngrams = unmatched.select(
        serial="serial", **dict(zip(word_cols, word_cols[1:]))
    )
    count_terms = lookup_results.where("answered").drop("answered")
    return count_terms.union(context_terms).union(
        _compute_backoff_terms(model, backoff_ngrams, sum_by_document)
    )


def _compute_unigram_stats(corpus: DataFrame, word_counts: WordCounts) -> DataFrame:
    """Return each document's `doc_id`, token counts and unigram baseline, keyed by `serial`."""
    log_total = log10(word_counts.tokens + word_counts.words.sum() + 1)

    def compute_stats(batches: Batches) -> Batches:
        for block in Block.each(batches):
            counts = word_counts[block.ids]
            yield pa.record_batch(
                {
                    "serial": block.serials,
                    "doc_id": block.doc_ids,
                    "n_tokens": block.lengths,
                    "n_known": block.per_document(np.sign(counts)),
                    "train_tokens": np.full(len(block.lengths), word_counts.tokens),
                    "base_score": block.per_document(np.log10(counts + 1) - log_total),
                }
            )

    id_type = corpus.schema["doc_ids"].dataType.elementType.simpleString()
    return corpus.mapInArrow(
        compute_stats,
        f"serial long, doc_id {id_type}, n_tokens long, n_known long, train_tokens long, "
        "base_score double",
    )
