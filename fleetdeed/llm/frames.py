"""Shared helpers for corpus operators: column preservation, Arrow UDFs and bounded sampling."""

from collections.abc import Callable, Iterator
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetdeed.operators.joins import semi_join
from fleetdeed.operators.ordering import first_per_key

_ROWS_PER_CHUNK = 256
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20


def whole_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def stash_columns(
    rows: DataFrame, *passthrough_cols: str, **derived_cols: Column
) -> DataFrame:
    """Select working columns, packing the originals into a `row` struct to avoid name collisions."""
    aliased_cols = (column.alias(name) for name, column in derived_cols.items())
    return rows.select(F.struct("*").alias("row"), *passthrough_cols, *aliased_cols)


def restore_columns(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the stashed columns and add `outputs`, replacing columns with the same names."""
    output_names = {name.lower() for name in outputs}
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in output_names
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in outputs.items()),
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    stashed_df = stash_columns(rows, result=struct)
    names = stashed_df.schema["result"].dataType.names
    return restore_columns(stashed_df, **{name: col("result")[name] for name in names})


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    By default a text batch can reach 64 MB, with several copies held outside the executor's heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def apply_per_row(func: Callable, result_type: str, *input_cols: Column) -> Column:
    """Apply `func` to each row in an Arrow UDF, converting to Python objects in small chunks."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                columns = batch.slice(start, _ROWS_PER_CHUNK).flatten()
                results = map(func, *(column.to_pylist() for column in columns))
                yield pa.array(list(results), arrow_type)

    fields = (
        column.alias(f"argument_{index}") for index, column in enumerate(input_cols)
    )
    return arrow_udf(apply, spark_type)(F.struct(*fields))


def split_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, length) for balanced chunks of whole texts, each up to about `max_bytes`."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    chunk_ids = (end_offsets - 1) * ceil(end_offsets[-1] / max_bytes) // end_offsets[-1]
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return zip(starts, lengths)


def full_batches(
    batches: Iterator[pa.RecordBatch], enough: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they exceed `enough` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count > enough:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable, data: Any
) -> Callable[[], Any]:
    """Broadcast data of a bounded size, and return a function that tasks call for `build(data)`.

    Each Python worker caches the result with the broadcast value and reuses it in later tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def bounded_sample(
    rows: DataFrame, key: str, limit: int, total: int | None = None
) -> DataFrame:
    """Sample at most `limit` rows by key hash, so the result is independent of partitioning.

    `total` is the row count, if already known. A hash threshold filters rows during the scan, so
    only slightly more than `limit` rows need to be sorted.
    """
    total = rows.count() if total is None else total
    key_hash = xxhash64(key)
    fraction = (1.2 * limit + 100) / max(total, 1)
    return (
        rows.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(limit)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `text` and a 0/1 `label` for at most `limit` labelled documents.

    Null labels and ids are ignored. Documents are deduplicated by id, keeping the highest label.
    """
    doc_labels = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).cast("int").alias("label"))
    )
    sampled_labels = bounded_sample(
        semi_join(doc_labels, docs, ["doc_id"]), "doc_id", limit
    )
    texts = docs.select("doc_id", whole_text().alias("text"))
    return first_per_key(
        texts.join(F.broadcast(sampled_labels), "doc_id"), ["doc_id"], "text"
    )
