"""Streaming key lookups, similar to a live worksheet formula."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.operators.key_lists import LIST_KEY, get_non_blank_cells
from fleetdeed.operators.lookup import look_up_stored
from fleetdeed.sources.lookup_table import LookupTable
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Append, Snapshot, SnapshotStore
from fleetdeed.streaming.feeds import follow, filter_new_rows


def follow_lookups(
    cells: DataFrame,
    store: SnapshotStore,
    source: SnapshotStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Look up each incoming non-blank cell as a key and append its rows to the `results` table.

    `source` holds the lookup table. Each micro-batch reads the rows for its keys from the latest
    snapshot, so it sees changes that command runs have committed in the meantime.
    """

    def process_batch(batch: DataFrame) -> None:
        load_lookups(store, batch, LookupTable(source.latest()))

    return follow(cells, store, process_batch, interval)


def load_lookups(
    store: SnapshotStore, cells: DataFrame, table: LookupTable
) -> Snapshot:
    """Look up the cells that have no stored results yet."""
    parent = store.latest()
    new_cells, high_water = filter_new_rows(cells, "ordinal", parent, "results")
    keys = materialize(get_non_blank_cells(new_cells).distinct())
    results = look_up_stored(keys, table).drop(*LIST_KEY, "stored_dcn")
    return store.commit(parent, {"results": Append(results)}, high_water=high_water)
