"""Gibberish detection using a hashed character trigram model of well-formed text.

Labelled data rarely includes gibberish, so it can't be learned as a class. Instead, it is modelled
as the same characters in random order (a unigram model). Characters are UTF-8 bytes, with A-Z
lowercased and a single space after each word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_HASH_BITS = 19
_MULTIPLIER = np.uint32(0x9E3779B1)
# A single array holds the unigram counts, then the bigram counts, then the hashed trigram counts.
_BIGRAM_OFFSET = 1 << 8
_TRIGRAM_OFFSET = _BIGRAM_OFFSET + (1 << 16)
_NUM_SLOTS = _TRIGRAM_OFFSET + (1 << _HASH_BITS)
# Pseudo-count per bigram context and minimum interpolation weight of the unigram prior. Smoothing
# keeps unseen scripts neutral, lets related languages pass, and limits the effect of one rare word.
_PRIOR_SIGHTINGS, _RANDOM_SHARE = 20, 0.3


@dataclass(frozen=True, eq=False)
class Spelling:
    """Character n-gram model backed by a fixed-size array of counts."""

    counts: np.ndarray

    @staticmethod
    def learnt_from(texts: DataFrame) -> "Spelling":
        """Fit on the `text` column, which must be non-null. Empty input gives a neutral model."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_NUM_SLOTS, np.int64)
            for text in (text.as_py() for batch in batches for text in batch["text"]):
                np.add.at(counts, np.concatenate(_get_ngram_slots(text)), 1)
            yield pa.record_batch(
                {"slot": np.flatnonzero(counts), "seen": counts[counts > 0]}
            )

        partial_counts = texts.select("text").mapInArrow(
            count_ngrams, "slot long, seen long"
        )
        slots, totals = partial_counts.groupBy("slot").sum("seen").toArrow().columns
        counts = np.zeros(_NUM_SLOTS, np.float32)
        counts[slots.to_numpy()] = totals.to_numpy()
        counts[:_BIGRAM_OFFSET] += 1
        return Spelling(counts)

    def fluency(self, text: str) -> float:
        """Return the log-likelihood ratio of prose to gibberish."""
        unigram_counts, bigram_counts, trigram_counts = map(
            self.counts.take, _get_ngram_slots(text)
        )
        unigram_probs = unigram_counts / self.counts[:_BIGRAM_OFFSET].sum()
        scaled_counts = np.minimum(trigram_counts, bigram_counts) / unigram_probs
        ratios = (scaled_counts + _PRIOR_SIGHTINGS) / (bigram_counts + _PRIOR_SIGHTINGS)
        return float(np.log(_RANDOM_SHARE + (1 - _RANDOM_SHARE) * ratios).sum())


def _get_ngram_slots(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count indices of each byte's unigram, preceding bigram and trigram."""
    normalized = b". " + b" ".join(text.encode().lower().split()) + b" "
    byte_values = np.frombuffer(normalized, np.uint8).astype(np.uint32)
    bigrams = byte_values[:-2] << 8 | byte_values[1:-1]
    trigram_hashes = (bigrams << 8 | byte_values[2:]) * _MULTIPLIER >> 32 - _HASH_BITS
    return byte_values[2:], _BIGRAM_OFFSET + bigrams, _TRIGRAM_OFFSET + trigram_hashes
