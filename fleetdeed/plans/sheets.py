"""Jobs that process dealers' add/update sheets from a table of cells or a folder of CSV files."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetdeed.operators import sheets
from fleetdeed.operators.joins import upsert_rows
from fleetdeed.operators.merge.replay import FeedProfile, profiled, replay
from fleetdeed.operators.merge.reports import outcomes
from fleetdeed.operators.ordering import number_rows, with_sequence_id
from fleetdeed.operators.sheets import ROW_KEY
from fleetdeed.operators.validation import filter_admitted, screen
from fleetdeed.registry import MasterData, Patch, Registry
from fleetdeed.schemas import UPSERT_FIELDS
from fleetdeed.settings import READ_ONLY, WRITING, Settings
from fleetdeed.sources.csv_sheets import read_csv_sheets
from fleetdeed.sources.registry_store import registry_store
from fleetdeed.sources.results import ResultFolder, run_concurrently
from fleetdeed.sources.snapshots import Replace, Snapshot, SnapshotStore
from fleetdeed.sources.tables import Tables
from fleetdeed.streaming.registry_feed import commit_patch, replay_on_snapshot, seed


class SheetRun(NamedTuple):
    """Per-row results, the effects of accepted rows, and the resulting patch against `parent`."""

    results: DataFrame
    effects: DataFrame
    parent: Snapshot
    patch: Patch | None


def evaluate_sheets(
    sheet_rows: DataFrame,
    registry: Registry,
    master: MasterData,
    store: SnapshotStore,
    settings: Settings = READ_ONLY,
) -> SheetRun:
    """Compute the changes that the rows, in sheet and row order, make to the stored registry.

    An empty store is first seeded from `registry`. With writes disabled, seeding is skipped and
    no patch is produced.
    """
    validate = partial(_validate_rows, sheets.parse_rows(sheet_rows), master, settings)
    if settings.writes_enabled:
        tasks = partial(seed, store, registry), validate
        parent, (validated, profile) = run_concurrently(store.spark, tasks)
        effects, patch = replay_on_snapshot(
            parent, filter_admitted(validated, settings), settings, profile
        )
    else:
        parent, (validated, profile) = store.latest(), validate()
        effects = replay(
            registry, filter_admitted(validated, settings), settings, profile
        )
        patch = None
    results = _build_results(validated, effects).withColumn(
        "first_outcome", col("outcome")
    )
    return SheetRun(results, effects, parent, patch)


def apply_sheets(
    sheet_rows: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Apply all rows in sheet and row order, and return each row's result.

    If writes are enabled, the changes and the `results` table are committed together to the
    registry in the output folder. The first run seeds that registry from `registry`.
    """
    store = registry_store(sheet_rows.sparkSession, output_dir)
    results, _, parent, patch = evaluate_sheets(
        sheet_rows, registry, master, store, settings
    )
    if patch is None:
        return results
    return commit_patch(store, parent, patch, master, {"results": Replace(results)})[
        "results"
    ]


def run_sheets(
    sheet_rows: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Run `apply_sheets` and write the annotated sheets, outcome counts and any errors."""
    folder = ResultFolder(sheet_rows.sparkSession, output_dir)
    results = apply_sheets(sheet_rows, registry, master, folder.path, settings)
    _write_sheet_outputs(folder, sheet_rows, results)
    return results


def rerun_sheets(
    sheet_rows: DataFrame,
    master: MasterData,
    output_dir: str,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Retry the failed rows of the last run in `output_dir` and upsert their new results."""
    folder = ResultFolder(sheet_rows.sparkSession, output_dir)
    store = registry_store(folder.spark, folder.path)
    parent = store.latest()
    if "results" not in parent:
        raise FileNotFoundError(f"No sheets have been run in {output_dir}")
    previous_results = parent["results"]

    failed_keys = previous_results.where(col("outcome") == "FAILED").select(
        *ROW_KEY, "first_outcome"
    )
    failed_rows = sheets.parse_rows(sheet_rows).join(failed_keys, ROW_KEY)
    validated, profile = _validate_rows(failed_rows, master, settings)
    effects, patch = replay_on_snapshot(
        parent, filter_admitted(validated, settings), settings, profile
    )
    results = upsert_rows(
        previous_results, _build_results(validated, effects, "first_outcome"), ROW_KEY
    )
    if settings.writes_enabled:
        committed = commit_patch(
            store, parent, patch, master, {"results": Replace(results)}
        )
        results = committed["results"]
    _write_sheet_outputs(folder, sheet_rows, results)
    return results


def read_command_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse sheets of any layout into a common add/update schema, and report unreadable sheets."""
    sheet_rows = Tables(spark, data_dir)["sheet_rows"]
    ResultFolder(spark, output_dir).write(
        "Sheet Errors", sheets.find_unreadable_sheets(sheet_rows)
    )
    return sheets.parse_rows(sheet_rows)


def batch_add_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Process raw sheet cells into a new registry snapshot and return each row's result."""
    results = _run_from_tables(Tables(spark, data_dir), output_dir, settings)
    return results.select(*ROW_KEY, "outcome", "error_code", "result")


def rerun_add_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Apply the sheets, then retry failed rows, which a later row may have unblocked."""
    tables = Tables(spark, data_dir)
    output_dir = ResultFolder(spark, output_dir).path
    results = _run_from_tables(tables, output_dir, settings)
    if settings.writes_enabled:
        results = rerun_sheets(
            tables["sheet_rows"], tables.master(), output_dir, settings
        )
    return results.select(*ROW_KEY, "first_outcome", "outcome", "error_code")


def annotate_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Dry-run the sheets and write them out with each row's result in the Result column."""
    tables = Tables(spark, data_dir)
    annotated = sheets.annotate_with_results(
        tables["sheet_rows"], _dry_run_sheets(tables, settings)
    )
    stored = ResultFolder(spark, output_dir).store(
        "Annotated Sheets", annotated.orderBy(*ROW_KEY)
    )
    return stored.select(*ROW_KEY, "result_column", "result_cell")


def write_tally(
    spark: SparkSession, data_dir: str, settings: Settings = WRITING
) -> DataFrame:
    """Dry-run the sheets, count each sheet's rows by outcome and flag unprocessable sheets."""
    tables = Tables(spark, data_dir)
    return sheets.count_row_outcomes(
        tables["sheet_rows"], _dry_run_sheets(tables, settings)
    )


def ingest_csv_sheets(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Read a folder of CSV sheets into numbered add/update rows, and report unreadable files."""
    sheet_rows, renumbered = read_csv_sheets(spark, folder)
    errors = sheets.find_unreadable_sheets(sheet_rows, "file").unionByName(
        renumbered.withColumn("error_code", lit("SHEET_ID_TAKEN"))
    )
    ResultFolder(spark, output_dir).write("Sheet Errors", errors)
    numbered = number_rows(
        sheets.parse_rows(sheet_rows.drop("file")), ["sheet_id"], ["row_no"]
    )
    return numbered.select("sheet_id", col("position").cast("int"), *UPSERT_FIELDS)


def _validate_rows(
    bound_rows: DataFrame, master: MasterData, settings: Settings
) -> tuple[DataFrame, FeedProfile]:
    """Convert sheet rows to upserts, validate them and assign `seq` in sheet and row order."""
    rows_with_dealer = bound_rows.withColumn(
        "dealer_code", settings.acting_dealer("dealer_code")
    )
    upserts = sheets.to_upserts(rows_with_dealer)
    relevant_master = master.near(upserts) if settings.writes_enabled else master
    validated = screen(upserts, relevant_master, settings, check_callers=False)
    return profiled(with_sequence_id(validated, ROW_KEY))


def _build_results(
    validated: DataFrame, effects: DataFrame, *carried: str
) -> DataFrame:
    return outcomes(validated, effects, *ROW_KEY, *carried).withColumn(
        "result", sheets.result_text()
    )


def _write_sheet_outputs(
    folder: ResultFolder, sheet_rows: DataFrame, results: DataFrame
) -> None:
    def write_counts_and_errors() -> None:
        outcome_counts = folder.store(
            "Sheet Tally", sheets.count_row_outcomes(sheet_rows, results)
        )
        unreadable = outcome_counts.where(col("sheet_state") == sheets.NO_SERIAL_COLUMN)
        folder.write(
            "Sheet Errors",
            unreadable.selectExpr("sheet_id", "sheet_state AS error_code"),
        )

    annotated = sheets.annotate_with_results(sheet_rows, results).orderBy(*ROW_KEY)
    run_concurrently(
        folder.spark,
        [partial(folder.write, "Annotated Sheets", annotated), write_counts_and_errors],
    )


def _run_from_tables(
    tables: Tables, output_dir: str | None, settings: Settings
) -> DataFrame:
    sheet_rows = tables["sheet_rows"]
    return run_sheets(
        sheet_rows, tables.registry(), tables.master(), output_dir, settings
    )


def _dry_run_sheets(tables: Tables, settings: Settings) -> DataFrame:
    validated, profile = _validate_rows(
        sheets.parse_rows(tables["sheet_rows"]), tables.master(), settings
    )
    effects = replay(
        tables.registry(), filter_admitted(validated, settings), settings, profile
    )
    return _build_results(validated, effects)
