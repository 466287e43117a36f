"""Process dealer uploads in order, in batch or streaming mode.

The registry store logs each processed file in the same commit as its changes. That commit is the
last step, so a run that fails before it leaves the registry unchanged, and a rerun after it is
idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sha2, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.operators import key_lists, lookup, sheets, worksheets
from fleetdeed.operators.joins import semi_join, anti_join
from fleetdeed.operators.ordering import first_per_key
from fleetdeed.operators.upload_states import HELD, file_states
from fleetdeed.plans.sheets import SheetRun, evaluate_sheets
from fleetdeed.plans.uploads import (
    read_and_classify_uploads,
    store_annotated,
    store_lookups,
)
from fleetdeed.registry import MasterData, Registry
from fleetdeed.settings import READ_ONLY, WRITING, Settings
from fleetdeed.sources.bucketed import LookupKeys
from fleetdeed.sources.lookup_table import LookupTable
from fleetdeed.sources.registry_store import (
    BUCKET_KEY,
    registry_store,
    read_stored_registry,
)
from fleetdeed.sources.results import ResultFolder, run_concurrently
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Append, SnapshotStore
from fleetdeed.sources.tables import Tables
from fleetdeed.streaming.feeds import follow
from fleetdeed.streaming.registry_feed import commit_patch, seed

# The store's table of file states, with each file's hash in the `upload` column.
FILE_STATE_LOG = "file_states"

# An upload is a duplicate of an earlier one only if all of these columns match.
_FILE_IDENTITY_COLUMNS = ("file_id", "dealer_code", "key_kind", "key_column", "purpose")


def run_queue(
    files: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Process files in id order, performing only the operation that each sender declared.

    A sheet is applied only if its sender confirmed it and writes are enabled. Each key list gets a
    point-in-time lookup that sees changes from earlier files only. This ordering is logical: all
    sheets are applied in one merge, and all lists are resolved in one join to its change history.

    Returns each file's state and counts, which are also written to "File States". Sheet results go
    to "Annotated Files", lookup results to "Lookup Files", and errors to "File Errors".
    "Held Files" contains the unapplied sheets, each with the `row_count` that it would submit.
    Resubmit those rows with the purpose "write" to confirm them.

    A file already in the output folder's log with the same id, content and declared metadata is
    skipped and keeps its state. With writes disabled, nothing is appended to that log.
    """
    folder = ResultFolder(files.sparkSession, output_dir)
    snapshot = registry_store(folder.spark, folder.path).latest()
    file_identity = struct(
        *(name for name in _FILE_IDENTITY_COLUMNS if name in files.columns)
    )
    upload_hash = sha2(concat_ws("", to_json(file_identity), sha2("content", 256)), 256)
    files = files.withColumn("upload", upload_hash)
    if FILE_STATE_LOG not in snapshot:
        return _process_new_files(files, registry, master, folder, settings)

    (min_file_id,) = files.agg(F.min("file_id")).first()
    logged_states = snapshot[FILE_STATE_LOG].where(col("file_id") >= min_file_id)
    processed = materialize(semi_join(logged_states, files, ["upload"]))
    new_files = materialize(anti_join(files, processed, ["upload"]))
    return _process_new_files(
        new_files, registry, master, folder, settings
    ).unionByName(processed.drop("upload"))


def stream_uploads(
    files: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str,
    settings: Settings = READ_ONLY,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the queue on each micro-batch of incoming files.

    The output folder's registry is seeded with a lookup table, so each micro-batch reads only the
    assets that its files reference or match.
    """
    settings.require_writes()
    spark = files.sparkSession
    seed(registry_store(spark, output_dir), registry, lookups_from=master)

    def process_batch(batch: DataFrame) -> None:
        deduplicated = materialize(first_per_key(batch, ["file_id"]))
        run_queue(deduplicated, registry, master, output_dir, settings)

    return follow(
        files, SnapshotStore(spark, f"{output_dir}/uploads"), process_batch, interval
    )


def run_upload_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Process uploads in order: apply confirmed sheets, hold unconfirmed ones and run lookups."""
    tables = Tables(spark, data_dir)
    files = tables["dealer_files"]
    registry = tables.registry()
    return run_queue(files, registry, tables.master(), output_dir, settings)


def _process_new_files(
    files: DataFrame,
    registry: Registry,
    master: MasterData,
    folder: ResultFolder,
    settings: Settings,
) -> DataFrame:
    store = registry_store(folder.spark, folder.path)
    uploads, kinds = read_and_classify_uploads(files, folder)
    should_submit = col("is_confirmed") & lit(settings.writes_enabled)
    submitted = kinds.where(should_submit)
    unsubmitted = kinds.where(~should_submit)
    sheet_rows = worksheets.extract_add_update_rows(uploads, submitted)
    sheet_run = evaluate_sheets(sheet_rows, registry, master, store, settings)

    def process_key_lists() -> DataFrame:
        cells = materialize(
            key_lists.read_keys_with_blanks(
                worksheets.extract_key_cells(uploads, kinds)
            )
        )
        rows = materialize(
            _look_up_keys(cells.dropna(subset="query_key"), sheet_run, registry, master)
        )
        store_lookups(folder, kinds, rows)
        return lookup.count_sheet_results(cells, rows)

    write_annotated = partial(
        store_annotated, folder, uploads, submitted, sheet_run.results
    )
    lookup_counts, _ = run_concurrently(
        folder.spark, [process_key_lists, write_annotated]
    )
    held_rows = sheets.parse_rows(
        worksheets.extract_add_update_rows(uploads, unsubmitted)
    )
    states = folder.store(
        "File States",
        file_states(files, kinds, held_rows, sheet_run.results, lookup_counts),
    )
    held_files = states.where(col("file_state") == HELD).select("file_id", "row_count")
    folder.write(
        "Held Files", files.drop("upload", "row_count").join(held_files, "file_id")
    )
    if sheet_run.patch:
        log_append = Append(states.join(files.select("file_id", "upload"), "file_id"))
        commit_patch(
            store,
            sheet_run.parent,
            sheet_run.patch,
            master,
            {FILE_STATE_LOG: log_append},
        )
    return states


def _look_up_keys(
    keys: DataFrame, sheet_run: SheetRun, initial_registry: Registry, master: MasterData
) -> DataFrame:
    """Return the key lists' results, using the lookup table, if any, to prune the assets read."""
    serial_filter = None
    if LookupTable.is_in(sheet_run.parent):
        matched_serials = lookup.get_matched_serials(
            keys, LookupTable(sheet_run.parent)
        )
        serials = materialize(
            matched_serials.union(sheet_run.effects.select(BUCKET_KEY)).distinct()
        )
        serial_filter = LookupKeys(serials, BUCKET_KEY, are_distinct=True)
    base_registry = (
        read_stored_registry(sheet_run.parent, serial_filter)
        if sheet_run.parent.version
        else initial_registry
    )
    changes = sheet_run.effects.withColumnRenamed("sheet_id", "list_id")
    return lookup.look_up_point_in_time(keys, base_registry, changes, master)
