"""Jobs that process dealers' workbooks and CSV files into spreadsheet-compatible result files.

`files` has the schema of `dealer_files`; `sources.uploads.read_upload_folder` builds it from a
folder. Senders can set an optional `purpose` column, which `operators.worksheets` otherwise infers.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    try_element_at,
    when,
)

from fleetdeed.functions.records import RECORD_FIELDS
from fleetdeed.functions.text import null_to_blank
from fleetdeed.operators import key_lists, lookup, sheets, worksheets
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.ordering import number_rows
from fleetdeed.operators.sheets import ROW_KEY
from fleetdeed.plans.lookups import (
    KEY_HEADERS,
    SHEET_HEADERS,
    build_lookup_results,
    store_tally,
)
from fleetdeed.plans.sheets import apply_sheets
from fleetdeed.registry import MasterData, Registry
from fleetdeed.settings import READ_ONLY, WRITING, Settings
from fleetdeed.sources.lookup_table import LookupTable, get_maintained_lookup_table
from fleetdeed.sources.results import ResultFolder, run_concurrently
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.tables import Tables
from fleetdeed.sources.uploads import (
    Uploads,
    read_uploads,
    read_upload_folder,
    write_files,
)

# The spreadsheet row limit, excluding the header row.
ROWS_PER_SHEET = 1_048_575


def read_and_classify_uploads(
    files: DataFrame, folder: ResultFolder
) -> tuple[Uploads, DataFrame]:
    """Read and classify files, and write any errors to "File Errors"."""
    uploads = read_uploads(files)
    kinds = materialize(worksheets.classify(uploads))
    folder.write("File Errors", worksheets.find_file_errors(uploads, kinds))
    return uploads, kinds


def store_annotated(
    folder: ResultFolder, uploads: Uploads, kinds: DataFrame, results: DataFrame
) -> str:
    """Write the sheets in `kinds` with their results to "Annotated Files" and return the path."""
    display_rows = worksheets.extract_add_update_rows(uploads, kinds, show_errors=True)
    file_names = kinds.select(
        col("file_id").alias("sheet_id"), _csv_name().alias("file")
    )
    annotated = skew_join(
        sheets.annotate_with_results(display_rows, results), file_names, ["sheet_id"]
    )
    path = f"{folder.path}/{folder.fresh_name('Annotated Files')}"
    write_files(annotated.select("file", "row_no", "cells"), path)
    return path


def store_lookups(folder: ResultFolder, kinds: DataFrame, rows: DataFrame) -> DataFrame:
    """Number each key list's result rows and write them to "Lookup Files"."""
    numbered = materialize(
        number_rows(rows, ["list_id"], lookup.ROW_ORDER).select(
            col("list_id").alias("file_id"),
            (col("position") + 1).alias("sheet_row"),
            "key_kind",
            col("ordinal").cast("int").alias("row_no"),
            "query_key",
            *RECORD_FIELDS,
            "note",
        )
    )
    path = f"{folder.path}/{folder.fresh_name('Lookup Files')}"
    write_files(_build_csv_rows(numbered, kinds), path)
    return numbered


def run_add_update_files(
    files: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str | None = None,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Apply the add/update sheets in `files` in upload order, and write an annotated copy of each.

    All sheets are treated as confirmed, except files whose sender declared a lookup.

    "Annotated Files" contains one CSV file per sheet, preserving cell positions and adding a result
    to each row. The returned rows hold the cells as read back from those files.
    """
    folder = ResultFolder(files.sparkSession, output_dir)
    uploads, kinds = read_and_classify_uploads(files, folder)
    sheet_rows = worksheets.extract_add_update_rows(uploads, kinds)
    results = apply_sheets(sheet_rows, registry, master, folder.path, settings)

    outcome_counts = sheets.count_row_outcomes(sheet_rows, results).withColumnRenamed(
        "sheet_id", "file_id"
    )
    write_annotated = partial(store_annotated, folder, uploads, kinds, results)
    path, _ = run_concurrently(
        folder.spark,
        [write_annotated, partial(folder.write, "File Tally", outcome_counts)],
    )

    display_rows = worksheets.extract_add_update_rows(uploads, kinds, show_errors=True)
    cells = F.slice("cells", 1, sheets.last_non_empty_column())
    return (
        skew_join(
            _read_stored_sheets(folder.spark, path),
            sheets.layouts(display_rows),
            ["sheet_id"],
        )
        .join(results, ROW_KEY, "left")
        .select(
            col("sheet_id").alias("file_id"),
            "row_no",
            "outcome",
            "error_code",
            "result_column",
            null_to_blank(try_element_at("cells", col("result_column"))).alias(
                "result_cell"
            ),
            array_join(cells, "|").alias("row_text"),
        )
    )


def run_lookup_files(
    files: DataFrame,
    registry: Registry,
    master: MasterData,
    output_dir: str | None = None,
    lookup_table: LookupTable | None = None,
) -> DataFrame:
    """Look up each key list in `files` on behalf of its dealer, and return the numbered rows.

    "Lookup Files" contains one CSV file per list. Results that exceed the spreadsheet row limit,
    such as a national fleet's, are split across multiple files.
    """
    folder = ResultFolder(files.sparkSession, output_dir)
    uploads, kinds = read_and_classify_uploads(files, folder)
    cells = worksheets.extract_key_cells(uploads, kinds)
    rows, lookup_counts = build_lookup_results(
        cells, key_lists.KEY_KINDS, registry, master, lookup_table
    )
    write_tasks = [
        partial(store_lookups, folder, kinds, rows),
        partial(store_tally, folder, lookup_counts),
    ]
    numbered, _ = run_concurrently(folder.spark, write_tasks)
    return numbered


def read_file_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the non-empty cells of all uploaded worksheets, and report read errors."""
    uploads = read_uploads(Tables(spark, data_dir)["dealer_files"])
    ResultFolder(spark, output_dir).write(
        "File Errors", worksheets.find_file_errors(uploads)
    )
    return worksheets.explode_non_empty_cells(uploads.rows)


def classify_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each readable upload, for review before processing."""
    files = Tables(spark, data_dir)["dealer_files"]
    return read_and_classify_uploads(files, ResultFolder(spark, output_dir))[1]


def add_update_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = WRITING,
) -> DataFrame:
    """Apply uploaded sheets to create a new registry snapshot, and write annotated copies."""
    tables = Tables(spark, data_dir)
    files = tables["dealer_files"]
    registry = tables.registry()
    return run_add_update_files(files, registry, tables.master(), output_dir, settings)


def lookup_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the values in each uploaded list's key column, and write one result sheet per list."""
    tables = Tables(spark, data_dir)
    registry = tables.registry()
    master = tables.master()
    lookup_table = get_maintained_lookup_table(tables)
    return run_lookup_files(
        tables["dealer_files"], registry, master, output_dir, lookup_table
    )


def read_workbook_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract lookup keys and add/update rows from uploads, and report invalid files and cells."""
    files = Tables(spark, data_dir)["dealer_files"]
    return worksheets.extract_keys_and_upserts(
        *read_and_classify_uploads(files, ResultFolder(spark, output_dir))
    )


def ingest_workbooks(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    key_kind: str = "",
    key_column: int = 0,
) -> DataFrame:
    """Extract lookup keys and add/update rows from a folder with one subfolder per dealer.

    Returns the same columns as `read_workbook_files`, plus `file_name`. If `key_kind` is set, all
    files are read as key lists of that kind, from `key_column` if given or else by column header.
    """
    files = read_upload_folder(spark, folder, key_kind or None, key_column or None)
    uploads, kinds = read_and_classify_uploads(files, ResultFolder(spark, output_dir))
    file_names = kinds.select("file_id", "file_name")
    return skew_join(
        worksheets.extract_keys_and_upserts(uploads, kinds), file_names, ["file_id"]
    )


def _csv_name(suffix: Column | None = None) -> Column:
    """Build a CSV name from the sanitized upload name, prefixed with the file id for uniqueness."""
    stem = regexp_replace(
        regexp_replace("file_name", r"\.[^.]*$", ""), r"[^\w ()-]", "_"
    )
    parts = col("file_id").cast("string"), left(stem, lit(60)), lit(suffix)
    return concat(concat_ws(" ", *parts), lit(".csv"))


def _build_csv_rows(numbered: DataFrame, kinds: DataFrame) -> DataFrame:
    """Format lookup results as CSV rows, with a header row at the start of each file."""
    row_offset = col("sheet_row") - 2
    part_no = floor(row_offset / ROWS_PER_SHEET) + 1
    row_no = row_offset % ROWS_PER_SHEET + 2
    rows = skew_join(
        numbered, kinds.select("file_id", "file_name"), ["file_id"]
    ).withColumns(
        {
            "file": _csv_name(when(part_no > 1, format_string("part %d", part_no))),
            "row_no": row_no,
        }
    )
    key_header = when(col("key_kind") == "dcn", KEY_HEADERS["dcn"])
    headers = array_prepend(
        lit(SHEET_HEADERS), key_header.otherwise(KEY_HEADERS["serial"])
    )
    values = array("query_key", *RECORD_FIELDS, "note").alias("cells")
    first_rows = rows.where(col("row_no") == 2)
    return rows.select("file", "row_no", values).union(
        first_rows.select("file", lit(1), headers)
    )


def _read_stored_sheets(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.csv")
    file_id = regexp_extract("path", r"/(-?\d+)[^/]*$", 1).cast("bigint")
    rows = read_uploads(files.withColumn("file_id", file_id)).rows.where(
        col("row_no") > 0
    )
    return rows.select(col("file_id").alias("sheet_id"), "row_no", "cells")
