"""Batch tokenization into flat arrays, for operators vectorized with NumPy."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetdeed.llm.frames import split_by_bytes

# Small enough for a chunk's arrays to fit in a CPU core's cache.
_CHUNK_BYTES = 1 << 20
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, and the word count of each text."""

    values: pa.StringArray
    lengths: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The texts must not be null."""
        splits = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(splits.values).to_numpy() > 0
        word_offsets = offsets(is_word)[splits.offsets.to_numpy()]
        return Words(splits.values.filter(is_word), np.diff(word_offsets))


def apply_per_chunk(
    function: Callable[[pa.Array], pa.Array], result_type: str, texts: Column
) -> Column:
    """Apply a function to roughly 1 MB chunks of whole texts, producing one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            for start, size in split_by_bytes(batch, _CHUNK_BYTES):
                yield function(batch.slice(start, size)).cast(arrow_type)

    return arrow_udf(apply, spark_type)(texts)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(lengths), values)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned integers."""
    hashes = first * _HASH_MULTIPLIERS[0] + second
    hashes ^= hashes >> np.uint64(31)
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes
