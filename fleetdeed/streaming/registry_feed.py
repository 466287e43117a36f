"""Incrementally update a stored registry from commands or journal entries.

In addition to the three registry tables, the store holds `outcomes` (one row per loaded command),
`quarantine` (invalid commands in raw form), and optionally the dealers' transfer `inbox` and the
lookup table. Each increment reads only the rows for its serials, writes only changed rows, and
commits all of these tables together. Batch runs follow the same steps.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.operators import transfers
from fleetdeed.operators.commands import deduplicate_deliveries, normalize
from fleetdeed.operators.joins import upsert_rows
from fleetdeed.operators.ledger import entries_to_commands
from fleetdeed.operators.merge.effects import merge, apply_manufacturer_overrides
from fleetdeed.operators.merge.openings import (
    materialize_registry,
    summarize_command_serials,
    prefilter_registry,
    drop_false_positives,
)
from fleetdeed.operators.merge.replay import FeedProfile, profiled, replay_working
from fleetdeed.operators.validation import filter_valid, validate
from fleetdeed.registry import MasterData, Patch, Registry
from fleetdeed.schemas import ASSET_KEY, RECORD_KEY
from fleetdeed.settings import READ_ONLY, Settings
from fleetdeed.sources import lookup_table
from fleetdeed.sources.bucketed import LookupKeys
from fleetdeed.sources.lookup_table import LookupTable
from fleetdeed.sources.registry_store import (
    BUCKET_KEY,
    to_upserts,
    to_replacements,
    read_stored_registry,
)
from fleetdeed.sources.scratch import materialize_with_metrics, temporary_tables
from fleetdeed.sources.snapshots import Change, Replace, Snapshot, SnapshotStore, Upsert
from fleetdeed.streaming.feeds import follow, filter_new_rows
from fleetdeed.streaming.outcome_log import build_log_appends, reject_stale_commands

INBOX_COLUMNS = [
    "transfer_id",
    "opened_seq",
    *ASSET_KEY,
    "side",
    "dealer_code",
    "to_dealer_code",
    "to_dcn",
]


def seed(
    store: SnapshotStore,
    registry: Registry,
    with_inbox: bool = False,
    lookups_from: MasterData | None = None,
) -> Snapshot:
    """Write the registry as the initial snapshot, unless the store already has one.

    If they are missing, `with_inbox` adds the transfer inbox and `lookups_from` adds the lookup
    table, using names from that master data. Subsequent runs and increments keep them up to date.
    """
    latest, changes = store.latest(), {}
    needs_inbox = with_inbox and "inbox" not in latest
    needs_lookups = lookups_from is not None and not LookupTable.is_in(latest)
    if not latest.version:
        registry = replace(
            registry, assets=apply_manufacturer_overrides(registry.assets)
        )
        changes = to_replacements(registry)
    elif needs_inbox or needs_lookups:
        registry = read_stored_registry(latest)
    else:
        return latest

    with temporary_tables(store.spark):
        if needs_inbox:
            changes["inbox"] = Replace(_build_inbox(registry), ASSET_KEY, BUCKET_KEY)
        if needs_lookups:
            changes |= lookup_table.build_lookup_replacements(registry, lookups_from)
        return store.commit(latest, changes, generation=registry.generation)


def replay_on_snapshot(
    parent: Snapshot, commands: DataFrame, settings: Settings, profile: FeedProfile
) -> tuple[DataFrame, Patch]:
    """Replay valid commands on a stored registry and return their effects and the resulting patch.

    The commands' serials are routed to the registry's buckets, which are scanned once and filtered
    to the rows that the commands can depend on or change.
    """
    serials, metrics = materialize_with_metrics(
        summarize_command_serials(commands), busiest=F.max("commands")
    )
    candidates = read_stored_registry(
        parent, LookupKeys(serials, BUCKET_KEY, are_distinct=True)
    )
    before = materialize_registry(prefilter_registry(candidates, serials))
    working_set = drop_false_positives(before, commands)
    effects = replay_working(
        working_set, commands, settings, profile._replace(**metrics)
    )
    return effects, Patch(before, merge(before, effects, only_changed=True))


def commit_patch(
    store: SnapshotStore,
    parent: Snapshot,
    patch: Patch,
    master: MasterData,
    extra_changes: Mapping[str, Change],
    **progress: int | None,
) -> Snapshot:
    """Commit a patch along with the resulting updates to the inbox and lookup table, if present.

    A run's `tally` table is not carried over to the next snapshot.
    """
    derived_changes: dict[str, Change | None] = {"tally": None}
    has_derived_tables = LookupTable.is_in(parent) or "inbox" in parent
    changed = (
        materialize_registry(patch.changed) if has_derived_tables else patch.changed
    )
    if LookupTable.is_in(parent):
        derived_changes |= lookup_table.build_refresh_upserts(
            parent, replace(patch, changed=changed), master
        )
    if "inbox" in parent:
        merged_records = upsert_rows(patch.before.records, changed.records, RECORD_KEY)
        inbox = _build_inbox(replace(changed, records=merged_records))
        derived_changes["inbox"] = Upsert(
            inbox, ASSET_KEY, BUCKET_KEY, cleared=changed.requests
        )
    changes = {**to_upserts(changed), **derived_changes, **extra_changes}
    return store.commit(parent, changes, generation=changed.generation, **progress)


def load_increment(
    store: SnapshotStore,
    raw_commands: DataFrame,
    master: MasterData,
    settings: Settings = READ_ONLY,
    check_callers: bool = True,
) -> Snapshot:
    """Apply unprocessed commands to the stored registry. Loading is idempotent.

    A command first delivered after a later one for the same machine can no longer be applied in
    order. It is rejected and logged as STALE_COMMAND rather than dropped.
    """
    settings.require_writes()
    parent = store.latest()
    with temporary_tables(store.spark):
        raw_commands, high_water = filter_new_rows(
            raw_commands, "seq", parent, "outcomes"
        )
        previous_high_water = parent.progress.get("high_water")
        if (
            "outcomes" in parent
            and high_water == previous_high_water
            and raw_commands.isEmpty()
        ):
            return parent

        commands = normalize(raw_commands, settings)
        validated = validate(commands, master.near(commands), check_callers)
        validated, profile = profiled(
            reject_stale_commands(validated, raw_commands, parent)
        )
        effects, patch = replay_on_snapshot(
            parent, filter_valid(validated), settings, profile
        )
        log_appends = build_log_appends(raw_commands, validated, effects)
        return commit_patch(
            store, parent, patch, master, log_appends, high_water=high_water
        )


def follow_commands(
    commands: DataFrame,
    store: SnapshotStore,
    master: MasterData,
    settings: Settings = READ_ONLY,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of commands to a seeded store.

    A feed that can arrive out of order needs a `delivery_id` that increases in arrival order. It
    determines which commands are stale, regardless of micro-batch boundaries.
    """
    settings.require_writes()

    def process_batch(batch: DataFrame) -> None:
        has_delivery_id = "delivery_id" in batch.columns
        load_increment(
            store,
            deduplicate_deliveries(batch) if has_delivery_id else batch,
            master,
            settings,
        )

    return follow(commands, store, process_batch, interval)


def follow_journal(
    entries: DataFrame,
    store: SnapshotStore,
    master: MasterData,
    settings: Settings = READ_ONLY,
    interval: str | None = None,
) -> StreamingQuery:
    """Add and expire records in a seeded store as dealers book sales, deliveries and returns.

    Entry IDs are used as the command `seq`, so a store can consume a journal or a command feed,
    but not both.
    """
    settings.require_writes()

    def process_batch(batch: DataFrame) -> None:
        load_increment(
            store, entries_to_commands(batch), master, settings, check_callers=False
        )

    return follow(entries, store, process_batch, interval)


def _build_inbox(registry: Registry) -> DataFrame:
    return transfers.inbox(registry.requests, registry.records).select(*INBOX_COLUMNS)
