"""Encode a corpus as blocks of word ids, using a vocabulary of any size.

Texts are split on ASCII whitespace, with A-Z lower-cased, and an end-of-text token is appended to
each. Each block looks up its distinct words by a join on their 64-bit hashes, so the vocabulary is
never broadcast. Ids are assigned in descending order of frequency, which makes common words cheap
to store and lets a task derive a word's count from its id alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    inline,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from fleetdeed.llm.frames import split_by_bytes, limit_arrow_batch_size, whole_text
from fleetdeed.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    Route,
    ShardingConfig,
    group_requests_with_entries,
    pack_columns,
    compute_shard_replication,
    unpack_columns,
)
from fleetdeed.llm.words import Words
from fleetdeed.operators.ordering import number_rows
from fleetdeed.sources.scratch import materialize

UNKNOWN, START, FIRST_WORD = 0, 1, 2
# Words never contain spaces, so this token cannot collide with one.
END_TOKEN = "<end of text>"

_BLOCK_BYTES = 6 << 20


def tokenize_into_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into materialized blocks of a few megabytes, keeping each text intact.

    A block holds its distinct `words`, their `counts` in the training documents, and its `tokens`
    as indices into `words`. Its documents have consecutive serial numbers starting at `block`.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, size in split_by_bytes(batch["text"], _BLOCK_BYTES):
                yield _tokenize_block(batch.slice(start, size))

    limit_arrow_batch_size(docs.sparkSession)
    numbered_docs = docs.select(
        monotonically_increasing_id().alias("serial"),
        "doc_id",
        is_training.eqNullSafe(True).alias("training"),
        whole_text().cast("binary").alias("text"),
    )
    schema = (
        f"block long, doc_ids array<{numbered_docs.schema['doc_id'].dataType.simpleString()}>, "
        "training array<boolean>, lengths array<long>, tokens binary, "
        "words array<string>, counts array<long>"
    )
    return materialize(numbered_docs.mapInArrow(tokenize_batches, schema))


def _tokenize_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = Words.of(pc.ascii_lower(docs["text"].cast(pa.string())))
    encoded = tokens.values.dictionary_encode()
    lengths = tokens.lengths + 1
    words = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
    indices = np.insert(
        encoded.indices.to_numpy(), np.cumsum(tokens.lengths), len(words) - 1
    )
    training_mask = np.repeat(docs["training"].to_numpy(zero_copy_only=False), lengths)
    return pa.record_batch(
        {
            "block": docs["serial"][:1],
            "doc_ids": _to_single_list_array(docs["doc_id"]),
            "training": _to_single_list_array(docs["training"]),
            "lengths": _to_single_list_array(lengths),
            "tokens": [pack_columns([indices])],
            "words": _to_single_list_array(words),
            "counts": _to_single_list_array(
                np.bincount(indices[training_mask], minlength=len(words))
            ),
        }
    )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def count_words(blocks: DataFrame) -> DataFrame:
    """Build the vocabulary of the training documents: each `word` with its `id` and `count`."""
    counts = materialize(
        blocks.select(inline(arrays_zip("words", "counts")))
        .where(col("counts") > 0)
        .groupBy(col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    ranked = number_rows(counts, [], [desc("count"), "word"], "rank")
    return ranked.select("word", (col("rank") - 1 + FIRST_WORD).alias("id"), "count")


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Map each block's `tokens` to vocabulary ids, using `UNKNOWN` for out-of-vocabulary words."""
    num_rows = max(
        blocks.agg(F.sum(F.size("counts"))).first()[0] or 0, vocabulary.count()
    )
    request_route = Route(["word", "block", "place"], ["word"], num_rows, sharding)
    entry_route = Route(["word", "id"], ["word"], num_rows, sharding)
    response_route = Route(
        ["block", "place", "id"], ["block"], num_rows, sharding, by_value=True
    )

    def build_requests(batches: Batches) -> Iterator[pa.Table]:
        for row in _iter_single_row_batches(batches):
            words = row["words"].flatten()
            block_ids = pa.repeat(row["block"][0], len(words))
            yield pa.table(
                [words, block_ids, np.arange(len(words))], request_route.columns
            )

    def look_up_ids(packets: pa.Table) -> pa.Table:
        requests = request_route.gather(packets["questions"])
        entries = entry_route.gather(packets["entries"])
        matches = requests.join(entries, "word", join_type="inner", use_threads=False)
        return pa.table(response_route.deal(matches))

    def remap_tokens(batches: Batches) -> Batches:
        for row in _iter_single_row_batches(batches):
            matches = response_route.gather(row["found"].flatten())
            indices = unpack_columns(row["tokens"][0].as_py(), 1)
            ids = np.full(indices.max() + 1, UNKNOWN)
            ids[matches["place"].to_numpy()] = matches["id"].to_numpy()
            yield row.drop_columns(["tokens", "found"]).append_column(
                "tokens", [pack_columns(ids[indices])]
            )

    hashed_blocks = blocks.select(
        "block", transform("words", lambda w: xxhash64(w)).alias("words")
    )
    hashed_vocabulary = vocabulary.select(xxhash64("word").alias("word"), "id")
    sharded_requests = request_route.send(hashed_blocks, build_requests)
    sharded_entries = entry_route.send(hashed_vocabulary)
    grouped = group_requests_with_entries(
        sharded_requests.packets,
        sharded_entries.packets,
        compute_shard_replication(sharded_requests.sizes, sharding),
    )
    responses = (
        response_route.deliver(grouped.applyInArrow(look_up_ids, PACKET_SCHEMA))
        .groupBy(col("shard").alias("block"))
        .agg(collect_list("packet").alias("found"))
    )
    token_blocks = blocks.drop("words", "counts")
    return token_blocks.join(responses, "block", "left").mapInArrow(
        remap_tokens, token_blocks.schema
    )


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


@dataclass(frozen=True)
class Block:
    """An in-memory encoded block. `ids` has one value per token, other fields one per document."""

    serials: np.ndarray
    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @staticmethod
    def each(batches: Batches) -> Iterator["Block"]:
        """Yield a block for each row of the batches."""
        for row in _iter_single_row_batches(batches):
            lengths = row["lengths"].flatten().to_numpy()
            yield Block(
                row["block"][0].as_py() + np.arange(len(lengths)),
                row["doc_ids"].flatten(),
                row["training"].flatten().to_numpy(zero_copy_only=False),
                lengths,
                unpack_columns(row["tokens"][0].as_py(), 1)[0],
            )

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, as one array per position.

        Each text is left-padded with `START`.
        """
        columns = [self.ids]
        while len(columns) < order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self._starts()] = START
        return columns

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per token."""
        return np.repeat(values, self.lengths)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self._starts())

    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


@dataclass(frozen=True)
class WordCounts:
    """A vocabulary's distinct counts in descending order, and the number of words with each.

    N tokens have at most sqrt(2N) distinct counts, so this is small enough to send to every task.
    """

    counts: np.ndarray
    words: np.ndarray

    @staticmethod
    def of(vocabulary: DataFrame) -> "WordCounts":
        """Collect the count histogram from a vocabulary built by `count_words`."""
        histogram = vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
        descending = histogram.sort_by([("count", "descending")])
        return WordCounts(
            descending["count"].to_numpy(), descending["words"].to_numpy()
        )

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.words)

    @property
    def count_of_counts(self) -> dict[int, int]:
        """The number of words with each count."""
        return dict(zip(self.counts.tolist(), self.words.tolist()))

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each id, or 0 for `UNKNOWN` and `START`."""
        first_ids = FIRST_WORD + np.cumsum(self.words) - self.words
        return np.append(0, self.counts)[np.searchsorted(first_ids, ids, side="right")]
