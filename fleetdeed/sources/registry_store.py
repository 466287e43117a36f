"""Persist a registry in a snapshot store."""

from pyspark.sql import DataFrame, SparkSession

from fleetdeed.registry import Registry
from fleetdeed.schemas import ASSET_KEY, RECORD_KEY, REQUEST_KEY
from fleetdeed.sources.bucketed import LookupKeys
from fleetdeed.sources.scratch import input_bytes
from fleetdeed.sources.snapshots import Replace, Snapshot, SnapshotStore, Upsert

# All rows of an asset are co-located in the same bucket of each table.
BUCKET_KEY = "serial_number"

_TABLE_KEYS = {
    "assets": ASSET_KEY,
    "records": RECORD_KEY,
    "requests": [*ASSET_KEY, *REQUEST_KEY],
}


def registry_store(
    spark: SparkSession, folder: str, retention: int | None = None
) -> SnapshotStore:
    """Return the registry snapshot store of an output folder or data folder."""
    return SnapshotStore(spark, f"{folder}/registry", retention)


def read_stored_registry(
    snapshot: Snapshot, keys: DataFrame | LookupKeys | None = None
) -> Registry:
    """Read the registry as of a snapshot, optionally filtered to the serial numbers in `keys`."""
    if "records" not in snapshot:
        raise FileNotFoundError(f"No registry has been committed to {snapshot.root}")
    serials = LookupKeys(keys, BUCKET_KEY) if isinstance(keys, DataFrame) else keys
    tables = (
        snapshot.near(table, serials) if serials else snapshot[table]
        for table in _TABLE_KEYS
    )
    return Registry(*tables, snapshot.progress["generation"])


def to_replacements(registry: Registry) -> dict[str, Replace]:
    """Convert a full registry to `Replace` changes, with one bucket count for all three tables."""
    size = input_bytes(registry.records)
    return {
        name: Replace(getattr(registry, name), key, BUCKET_KEY, size)
        for name, key in _TABLE_KEYS.items()
    }


def to_upserts(patch: Registry) -> dict[str, Upsert]:
    """Convert changed registry rows to upserts against the stored tables."""
    return {
        name: Upsert(getattr(patch, name), key, BUCKET_KEY)
        for name, key in _TABLE_KEYS.items()
    }


def compact(store: SnapshotStore) -> Snapshot:
    """Rewrite each patched keyed table, merging its patches and rebucketing it for its size.

    Commits compact only one slice at a time. After a run that changed much of the registry, a full
    compaction saves full-table reports from merging a large patch on every read.
    """
    latest = store.latest()
    patched = {
        name: table
        for name, table in latest.layouts.items()
        if table.key and table.recent
    }
    changes = {
        name: Replace(latest[name], table.key, table.by)
        for name, table in patched.items()
    }
    if "records" in patched:
        changes |= to_replacements(read_stored_registry(latest))
    return store.commit(latest, changes) if changes else latest
