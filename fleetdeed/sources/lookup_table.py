"""A denormalized table of all live records, optimized for point lookups.

Lookups are case-insensitive and join five tables, so on the registry even one key scans them all.
This table precomputes the joins and stores two copies: one keyed by lowercase serial number, the
other by lowercase customer number and dealer. Each key then reads only a few pages of one copy.

When stored with a registry, the table is refreshed as part of every commit that changes the
registry. For plain input tables, it is built once and rebuilt whenever they change.
"""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from fleetdeed.functions.records import is_live, report_fields
from fleetdeed.operators.joins import semi_join, upsert_rows
from fleetdeed.operators.records import enrich_records, live_records
from fleetdeed.registry import MasterData, Patch, Registry
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, RECORD_KEY
from fleetdeed.sources.registry_store import registry_store, read_stored_registry
from fleetdeed.sources.scratch import (
    materialize,
    shared_folder,
    small_tasks,
    temporary_tables,
)
from fleetdeed.sources.snapshots import Replace, Snapshot, SnapshotStore, Upsert
from fleetdeed.sources.tables import Tables

# Maps each key kind to its table name and sort columns, with the lowercase key first.
_TABLE_LAYOUTS = {
    "serial": ("by_serial", ["serial_key", *RECORD_KEY]),
    "dcn": ("by_account", ["dcn_key", *ACCOUNT_KEY, *ASSET_KEY]),
}
_REPORT_METADATA_COLUMNS = [*ASSET_KEY, "model", "model_year"]


@dataclass(frozen=True)
class LookupTable:
    """The lookup table as of a snapshot, with `serial_key`, `dcn_key` and the report columns.

    Customer numbers are not masked here; the lookups that read the table apply the masking.
    """

    snapshot: Snapshot

    @staticmethod
    def is_in(snapshot: Snapshot) -> bool:
        """Return whether the snapshot contains the lookup table."""
        return all(name in snapshot for name, _ in _TABLE_LAYOUTS.values())

    def records(self, key_kind: str = "serial") -> DataFrame:
        """Return all rows from the copy optimized for filtering on `key_kind`."""
        name, _ = _TABLE_LAYOUTS[key_kind]
        return self.snapshot[name]

    def under(self, key_kind: str, keys: DataFrame) -> DataFrame:
        """Return rows across all dealers whose `key_kind` key matches a `query_key`, ignoring case."""
        name, (key_column, *_) = _TABLE_LAYOUTS[key_kind]
        return self.snapshot.near(
            name, keys.select(lower("query_key").alias(key_column))
        )


def get_maintained_lookup_table(tables: Tables) -> LookupTable | None:
    """Return the lookup table maintained by the data folder's registry, or None if it has none."""
    latest = registry_store(tables.spark, tables.folder).latest()
    return LookupTable(latest) if LookupTable.is_in(latest) else None


def get_or_build_lookup_store(
    tables: Tables, folder: str | None = None
) -> SnapshotStore:
    """Return a store whose latest snapshot contains the data folder's lookup table.

    Use the data folder's registry store if it maintains the table. Otherwise build the table in
    `folder`, unless one already exists there for the current data. If `folder` is omitted, the
    table has the same lifetime as the application's intermediate tables.
    """
    spark = tables.spark
    if get_maintained_lookup_table(tables):
        return registry_store(spark, tables.folder)
    store = SnapshotStore(
        spark, f"{folder or shared_folder(spark)}/lookup-{tables.stamp()}"
    )
    if not (latest := store.latest()).version:
        # A concurrent job may commit the same rows first.
        with temporary_tables(spark), suppress(FileExistsError):
            store.commit(
                latest, build_lookup_replacements(tables.registry(), tables.master())
            )
    return store


def build_lookup_replacements(
    registry: Registry, master: MasterData
) -> dict[str, Replace]:
    """Build the `Replace` changes that write both copies of the lookup table in full."""
    with small_tasks(registry.records.sparkSession):
        rows = materialize(_enrich_records(registry.records, registry.assets, master))
    return {name: Replace(rows, key, key[0]) for name, key in _TABLE_LAYOUTS.values()}


def build_refresh_upserts(
    parent: Snapshot, patch: Patch, master: MasterData
) -> dict[str, Upsert]:
    """Build the upserts that sync a snapshot's lookup table with a materialized registry patch.

    They cover the changed records, plus all other live records of any asset whose model or year
    changed. Make, dealer and customer names are refreshed for those rows only.
    """
    old, new = (
        side.assets.select(_REPORT_METADATA_COLUMNS)
        for side in (patch.before, patch.changed)
    )
    assets = upsert_rows(patch.before.assets, patch.changed.assets, ASSET_KEY)
    with small_tasks(parent.spark):
        changed_assets = materialize(new.subtract(old))
        live_records = parent.near("records", changed_assets).where(is_live())
        affected_records = semi_join(live_records, changed_assets, ASSET_KEY)
        records = materialize(
            upsert_rows(affected_records, patch.changed.records, RECORD_KEY)
        )
        rows = materialize(_enrich_records(records, assets, master.near(records)))
    delete_keys = records.where(~is_live()).select(*_lowercase_keys(), *RECORD_KEY)
    return {
        name: Upsert(rows, key, key[0], cleared=delete_keys)
        for name, key in _TABLE_LAYOUTS.values()
    }


def build_lookup_upserts(enriched_records: DataFrame) -> dict[str, Upsert]:
    """Build the upserts that write enriched live records to both copies of the lookup table."""
    rows = materialize(enriched_records.select(*_lowercase_keys(), *report_fields()))
    return {name: Upsert(rows, key, key[0]) for name, key in _TABLE_LAYOUTS.values()}


def _enrich_records(
    records: DataFrame, assets: DataFrame, master: MasterData
) -> DataFrame:
    return enrich_records(live_records(records), assets, master).select(
        *_lowercase_keys(), *report_fields()
    )


def _lowercase_keys() -> list[Column]:
    return [lower("serial_number").alias("serial_key"), lower("dcn").alias("dcn_key")]
