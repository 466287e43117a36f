"""Stream incoming files and apply each micro-batch to a snapshot store exactly once."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.operators.joins import semi_join, anti_join
from fleetdeed.schemas import TABLE_SCHEMAS
from fleetdeed.sources.scratch import materialize, temporary_tables
from fleetdeed.sources.snapshots import Snapshot, SnapshotStore


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, using the input table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def follow(
    stream_df: DataFrame,
    store: SnapshotStore,
    load_fn: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `load_fn` on each micro-batch. It must be idempotent, as Spark may replay a batch."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_tables(store.spark):
            load_fn(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(load_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/progress").start()


class IncrementalBatch(NamedTuple):
    """A batch's new rows and the high-water mark (maximum ID) after loading them."""

    rows: DataFrame
    high_water: int | None


def filter_new_rows(
    batch_df: DataFrame, id_column: str, snapshot: Snapshot, log_table: str
) -> IncrementalBatch:
    """Filter out rows whose ID already exists in the snapshot's `log_table`.

    Callers must commit the returned `high_water` as progress. A batch entirely above the
    high-water mark skips the log, and other batches read only IDs at or above their own minimum,
    so deduplication doesn't need unbounded state.
    """
    min_id, max_id = batch_df.agg(F.min(id_column), F.max(id_column)).first()
    high_water = snapshot.progress.get("high_water")
    if max_id is None:
        return IncrementalBatch(batch_df, high_water)
    if high_water is None or min_id > high_water:
        return IncrementalBatch(batch_df, max_id)
    logged_ids = snapshot[log_table].select(id_column).where(col(id_column) >= min_id)
    possible_duplicates = batch_df.where(col(id_column) <= high_water)
    # Materialize the IDs so they are computed once and, if small, broadcast to avoid a shuffle.
    duplicate_ids = materialize(semi_join(logged_ids, possible_duplicates, [id_column]))
    return IncrementalBatch(
        anti_join(batch_df, duplicate_ids, [id_column]), max(high_water, max_id)
    )
