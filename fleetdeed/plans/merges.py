"""Jobs that apply the command feed to the registry.

`run_commands` refuses every command unless its settings enable writes. The jobs on a data folder
enable them by default, as they leave that folder alone and write a new registry elsewhere.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, size

from fleetdeed.operators.commands import normalize, filter_by_op
from fleetdeed.operators.merge import reports
from fleetdeed.operators.merge.replay import (
    profiled,
    replay,
    replay_as_patch,
    retry_until_stable,
)
from fleetdeed.operators.ordering import split_into_ranges
from fleetdeed.operators.owners import count_records
from fleetdeed.operators.validation import (
    filter_admitted,
    quarantine,
    screen,
    filter_valid,
    validate,
)
from fleetdeed.registry import MasterData, Registry
from fleetdeed.schemas import ASSET_KEY
from fleetdeed.settings import READ_ONLY, WRITING, Settings
from fleetdeed.sources import lookup_table
from fleetdeed.sources.lookup_names import sync_names
from fleetdeed.sources.lookup_table import LookupTable
from fleetdeed.sources.registry_store import registry_store, read_stored_registry
from fleetdeed.sources.results import ResultFolder, run_concurrently
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Replace, Snapshot
from fleetdeed.sources.tables import Tables
from fleetdeed.streaming.feeds import filter_new_rows
from fleetdeed.streaming.outcome_log import (
    build_log_appends,
    read_outcomes,
    reject_stale_commands,
)
from fleetdeed.streaming.registry_feed import (
    commit_patch,
    load_increment,
    replay_on_snapshot,
    seed,
)


@dataclass(frozen=True)
class CommandRun:
    """What a run left: a snapshot or the given registry, each outcome, and the valid effects."""

    state: Snapshot | Registry
    outcomes: DataFrame
    effects: DataFrame

    @cached_property
    def registry(self) -> Registry:
        """The registry after the run."""
        return (
            self.state
            if isinstance(self.state, Registry)
            else read_stored_registry(self.state)
        )


def run_commands(
    raw_commands: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> CommandRun:
    """Apply a feed in seq order. A failed command neither stops nor undoes the others.

    The changes are committed as one snapshot, with the run's `tally` and its additions to the logs
    `outcomes` and `quarantine`. With writes off, these three are stored without a snapshot.

    The first run on an output folder stores the given registry there, in buckets. Every run then
    reads and writes only the rows of its own machines, and later ones continue where it left off,
    as a stream would. A seq that is in the log is not applied again, and keeps its outcome.
    """
    results = ResultFolder(raw_commands.sparkSession, output_dir)
    if not settings.writes_enabled:
        return _reject_all_commands(raw_commands, registry, master, results, settings)

    store = registry_store(results.spark, results.path)
    parent = store.latest()
    is_first = "outcomes" not in parent
    fresh = (
        raw_commands
        if is_first
        else filter_new_rows(raw_commands, "seq", parent, "outcomes").rows
    )
    commands = normalize(fresh, settings)
    checked = validate(commands, master.near(commands) if parent.version else master)
    check = partial(profiled, reject_stale_commands(checked, fresh, parent))
    parent, (checked, profile) = run_concurrently(
        store.spark, [partial(seed, store, registry), check]
    )
    effects, patch = replay_on_snapshot(
        parent, filter_valid(checked), settings, profile
    )

    logs = build_log_appends(fresh, checked, effects)
    tally = Replace(logs["outcomes"].rows.agg(*reports.outcome_counts()))
    marks = {profile.highest_seq, parent.progress.get("high_water")} - {None}
    snapshot = commit_patch(
        store,
        parent,
        patch,
        master,
        logs | {"tally": tally},
        high_water=max(marks, default=None),
    )
    outcomes = read_outcomes(snapshot, None if is_first else raw_commands)
    return CommandRun(snapshot, outcomes, effects)


def apply_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Apply upserts, expires and transfer decisions together, with one outcome for each."""
    run = _run_from_tables(Tables(spark, data_dir), output_dir, settings)
    return run.outcomes.select(
        "seq", "outcome", "status_code", "record_status", "error_code"
    )


def write_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feed with writes off: whatever is submitted is refused, and nothing changes."""
    run = _run_from_tables(Tables(spark, data_dir), output_dir, READ_ONLY)
    return run.outcomes.select("seq", "outcome", "status_code", "error_code")


def add_update_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Apply only the upserts: insert, patch or revive records, and settle claims to ownership."""
    effects = _run_from_tables(
        Tables(spark, data_dir), output_dir, settings, "UPSERT"
    ).effects
    expired = reports.expired_count().alias("expired_rivals")
    return effects.select("seq", "outcome", "error_code", "record_status", expired)


def expire_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Apply only the expires: end records, and cancel the requests of withdrawn claims."""
    effects = _run_from_tables(
        Tables(spark, data_dir), output_dir, settings, "EXPIRE"
    ).effects
    cancelled = size("closed_requests").alias("cancelled_requests")
    return effects.select("seq", "outcome", "error_code", "previous_status", cancelled)


def decide_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Apply only the owning dealers' approvals and rejections of open transfer requests."""
    effects = _run_from_tables(
        Tables(spark, data_dir), output_dir, settings, "TRANSFER"
    ).effects
    return effects.select(
        "seq",
        "outcome",
        "error_code",
        reports.decided_transfer_id().alias("transfer_id"),
        reports.expired_count().alias("expired_records"),
    )


def registry_after_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """The ownership records after the whole feed, as read back from the new snapshot."""
    return _run_from_tables(
        Tables(spark, data_dir), output_dir, settings
    ).registry.records


def guard_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """The machines after the whole feed: only owners may edit them, and factory values win."""
    run = _run_from_tables(Tables(spark, data_dir), output_dir, settings)
    return reports.with_ignored_update_count(run.registry.assets, run.effects)


def transfer_audit_trail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """All transfer requests after the whole feed, with the commands that opened and closed them."""
    return _run_from_tables(
        Tables(spark, data_dir), output_dir, settings
    ).registry.requests.select(
        "transfer_id",
        "opened_seq",
        *ASSET_KEY,
        "to_dealer_code",
        "to_dcn",
        "request_state",
        "reason",
        "closed_seq",
    )


def load_in_increments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
    increments: int = 3,
) -> DataFrame:
    """Apply the feed in seq ranges, each a snapshot of its own, and return control totals.

    Run again on the same output folder, it skips what was committed and continues from there.
    """
    loaded = _load_ranges(Tables(spark, data_dir), output_dir, settings, increments)
    return count_records(loaded["records"])


def refresh_lookup_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
    increments: int = 3,
) -> DataFrame:
    """Store the live records as a lookup table, and keep it current through the feed's ranges.

    Returns the table as read back at the end. With the data folder as the output folder, the single
    lookups and the lookup stream use it from then on.
    """
    tables = Tables(spark, data_dir)
    loaded = _load_ranges(tables, output_dir, settings, increments, with_lookups=True)
    return LookupTable(loaded).records()


def rebuild_lookup_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the stored lookup table anew, with current names and buckets that suit its size.

    No command is applied. Returns how many live records, machines and accounts each dealer has.
    """
    tables = Tables(spark, data_dir)
    store = registry_store(spark, ResultFolder(spark, output_dir).path)
    parent = seed(store, tables.registry())
    rebuilt = store.commit(
        parent,
        lookup_table.build_lookup_replacements(
            read_stored_registry(parent), tables.master()
        ),
    )
    by_dealer = (
        LookupTable(rebuilt).records("dcn").groupBy("dealer_code", "dealer_name")
    )
    return by_dealer.agg(
        count("*").alias("live_records"),
        count_distinct(*ASSET_KEY).alias("machines"),
        count_distinct("dcn").alias("accounts"),
    )


def sync_lookup_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Carry renamed makes, dealers and customers into the stored lookup table, as a patch.

    Returns each replaced name with its successor and its number of records. An output folder that
    has no lookup table yet gets one, in which no name is outdated.
    """
    tables = Tables(spark, data_dir)
    store = registry_store(spark, ResultFolder(spark, output_dir).path)
    master = tables.master()
    seed(store, tables.registry(), lookups_from=master)
    return sync_names(store, master)


def registry_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """The records that the feed changes on balance. Stores them with their old and new values."""
    tables = Tables(spark, data_dir)
    _, patch = replay_as_patch(
        tables.registry(), _load_valid_commands(tables, settings), settings
    )
    changes = reports.diff_records(tables["ownership_records"], patch.records)
    return (
        ResultFolder(spark, output_dir)
        .store("Record Changes", changes)
        .drop("old", "new")
    )


def ownership_history(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """Each machine's owners through the feed, as periods from one command to another."""
    tables = Tables(spark, data_dir)
    return reports.build_ownership_periods(
        tables["ownership_records"], _dry_run_commands(tables, settings)
    )


def explain_commands(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """A dry run that names the rule which settles each valid command, and whom it affects."""
    return reports.explain_applied_rules(
        _dry_run_commands(Tables(spark, data_dir), settings)
    )


def rerun_until_stable(
    spark: SparkSession, data_dir: str, settings: Settings = READ_ONLY
) -> DataFrame:
    """A dry run that resubmits failures until none passes, to find those that only came early."""
    tables = Tables(spark, data_dir)
    return retry_until_stable(
        tables.registry(), _load_valid_commands(tables, settings), settings
    )


def _reject_all_commands(
    raw_commands: DataFrame,
    registry: Registry,
    master: MasterData,
    results: ResultFolder,
    settings: Settings,
) -> CommandRun:
    checked, profile = profiled(
        screen(normalize(raw_commands, settings), master, settings)
    )
    effects = replay(registry, filter_admitted(checked, settings), settings, profile)
    outcomes = reports.outcomes(checked, effects, "seq", "op", "tracking_id")
    outputs = {
        "outcomes": outcomes,
        "tally": outcomes.agg(*reports.outcome_counts()),
        "quarantine": quarantine(raw_commands, checked),
    }
    return CommandRun(registry, results.store_all(outputs)[0], effects)


def _run_from_tables(
    tables: Tables, output_dir: str | None, settings: Settings, op: str | None = None
) -> CommandRun:
    feed = filter_by_op(tables["commands"], op) if op else tables["commands"]
    return run_commands(feed, tables.registry(), tables.master(), output_dir, settings)


def _load_ranges(
    tables: Tables,
    output_dir: str | None,
    settings: Settings,
    increments: int,
    with_lookups: bool = False,
) -> Snapshot:
    settings.require_writes()
    store = registry_store(tables.spark, ResultFolder(tables.spark, output_dir).path)
    master = tables.master()
    seed(store, tables.registry(), lookups_from=master if with_lookups else None)
    for commands in split_into_ranges(tables["commands"], "seq", increments):
        load_increment(store, commands, master, settings)
    return store.latest()


def _load_valid_commands(tables: Tables, settings: Settings) -> DataFrame:
    checked = validate(normalize(tables["commands"], settings), tables.master())
    return materialize(filter_valid(checked))


def _dry_run_commands(tables: Tables, settings: Settings) -> DataFrame:
    return replay(tables.registry(), _load_valid_commands(tables, settings), settings)
