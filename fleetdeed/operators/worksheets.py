"""Classify the worksheets in dealer uploads as key lists or add/update sheets.

A sender can declare a file's purpose in the optional `purpose` column: "lookup" or "write".
Setting `key_kind` also declares a lookup, and a worksheet named `WRITE_SHEET` declares a write.
Headers can identify an add/update sheet, but never confirm that it should be written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetdeed.functions.text import first_matching_label, trimmed
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.key_lists import (
    KEY_KINDS,
    count_keys,
    find_empty_lists,
    read_keys,
)
from fleetdeed.operators.sheets import NO_SERIAL_COLUMN, parse_rows, parse_header_rows
from fleetdeed.schemas import METADATA_FIELDS, NAME_FIELDS, UPSERT_FIELDS
from fleetdeed.sources.uploads import LOOKUP, WRITE, Uploads

ADD_UPDATE, UNKNOWN = "add_update", "unknown"
# Worksheet name (case-insensitive) that marks a workbook as a write request.
WRITE_SHEET = "Batch Add-Update"

UNREADABLE_FILE = "UNREADABLE_FILE"
NO_KEY_COLUMN = "NO_KEY_COLUMN"
BAD_PURPOSE = "BAD_PURPOSE"
_ERROR_MESSAGES = {
    NO_SERIAL_COLUMN: "Row 1 of the add/update sheet has no header Serial or Serial Number.",
    NO_KEY_COLUMN: "No column of serials or DCNs was chosen, and none has a header that says so.",
    BAD_PURPOSE: f"The purpose must be '{LOOKUP}', or '{WRITE}' without a kind of key.",
    "NO_KEYS": "The column of keys is empty.",
}


def explode_non_empty_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with either `cell_text` or `cell_error` set."""
    column_no = col("place") + 1
    is_error = array_contains("error_columns", column_no)
    return (
        rows.select("*", posexplode("cells").alias("place", "cell"))
        .where(col("cell") != "")
        .select(
            *rows.drop("cells", "error_columns").columns,
            column_no.alias("column_no"),
            when(~is_error, col("cell")).alias("cell_text"),
            when(is_error, col("cell")).alias("cell_error"),
        )
    )


def classify(uploads: Uploads) -> DataFrame:
    """Return each readable file's `sheet_kind`, plus the `sheet_no` and any `key_column` to read.

    The first matching rule applies:

    1. If `key_kind` is set, the active worksheet is a key list of that kind. The key column
       defaults to the column of the first cell that contains the kind's name.
    2. Unless a lookup was declared, `WRITE_SHEET` is an add/update sheet. If it is absent, the
       active worksheet is one when a write was declared or it has DCN, make and value headers.
    3. The active worksheet is a key list, read from its serial column or else its DCN column.

    A declared write sets `is_confirmed`. Unusable files are `unknown`, with the reason in `fault`.
    """
    declared_key_kind = when(col("key_kind").isin(*KEY_KINDS), col("key_kind"))
    purpose = lower(trimmed("purpose"))
    declared_purpose = coalesce(
        purpose,
        first_matching_label(
            {LOOKUP: declared_key_kind.isNotNull(), WRITE: isnotnull("named")}
        ),
    )
    active_sheet = col("active")
    target_sheet = coalesce("named", active_sheet)

    def has_any_header(*fields: str) -> Column:
        return coalesce(*(active_sheet.column_of[name] for name in fields)).isNotNull()

    has_value_header = has_any_header("ownership_type", *METADATA_FIELDS, *NAME_FIELDS)
    has_upsert_headers = (
        has_any_header("dcn")
        & has_any_header("make_code", "dealer_make_code")
        & has_value_header
    )
    is_add_update = coalesce(declared_purpose == WRITE, has_upsert_headers)
    inferred_key_kind = first_matching_label(
        {"serial": has_any_header("serial_number"), "dcn": has_any_header("dcn")}
    )
    key_column = (
        when(
            declared_key_kind.isNull(),
            coalesce(active_sheet.column_of.serial_number, active_sheet.column_of.dcn),
        )
        .when(isnull("key_column"), col("heading.column_no"))
        .when(col("key_column") > 0, col("key_column"))
    )
    error_code = first_matching_label(
        {
            BAD_PURPOSE: (purpose != LOOKUP)
            & ((purpose != WRITE) | declared_key_kind.isNotNull()),
            NO_SERIAL_COLUMN: is_add_update
            & target_sheet.column_of.serial_number.isNull(),
            NO_KEY_COLUMN: ~is_add_update & key_column.isNull(),
        }
    )
    non_list_kind = when(error_code.isNotNull(), UNKNOWN).when(
        is_add_update, ADD_UPDATE
    )
    files_without_key_column = uploads.files.where(
        declared_key_kind.isNotNull() & isnull("key_column")
    )
    return (
        uploads.files.join(uploads.unreadable, "file_id", "left_anti")
        .join(_get_candidate_sheets(uploads), "file_id", "left")
        .join(_find_key_headers(uploads, files_without_key_column), "file_id", "left")
        .select(
            "file_id",
            "dealer_code",
            "file_name",
            coalesce(non_list_kind, declared_key_kind, inferred_key_kind).alias(
                "sheet_kind"
            ),
            when(is_add_update, target_sheet.sheet_no)
            .otherwise(active_sheet.sheet_no)
            .alias("sheet_no"),
            when(non_list_kind.isNull(), key_column).alias("key_column"),
            (error_code.isNull() & declared_purpose.eqNullSafe(WRITE)).alias(
                "is_confirmed"
            ),
            error_code.alias("fault"),
        )
    )


def extract_key_cells(uploads: Uploads, classified_files: DataFrame) -> DataFrame:
    """Return each list's key column in the pasted-cell schema, with the row number as `ordinal`.

    Error cells become null. Each list also has a blank cell at 0 so empty lists can be detected.
    """
    return _get_selected_sheet_rows(
        uploads, classified_files.where(col("sheet_kind").isin(*KEY_KINDS))
    ).select(
        col("row_no").cast("bigint").alias("ordinal"),
        col("file_id").alias("list_id"),
        col("sheet_kind").alias("key_kind"),
        col("dealer_code").alias("party_number"),
        try_element_at(_nullify_error_cells(), col("key_column")).alias("raw_key"),
    )


def extract_add_update_rows(
    uploads: Uploads, classified_files: DataFrame, show_errors: bool = False
) -> DataFrame:
    """Return the add/update sheet rows. Error cells become null unless `show_errors` is set."""
    cells = col("cells") if show_errors else _nullify_error_cells()
    return (
        _get_selected_sheet_rows(
            uploads, classified_files.where(col("sheet_kind") == ADD_UPDATE)
        )
        .where(col("row_no") > 0)
        .select(
            col("file_id").alias("sheet_id"),
            "row_no",
            "dealer_code",
            cells.alias("cells"),
        )
    )


def extract_keys_and_upserts(
    uploads: Uploads, classified_files: DataFrame
) -> DataFrame:
    """Return one row per lookup key (as `query_key`) and per upsert in the usable files."""
    keys = read_keys(extract_key_cells(uploads, classified_files))
    keys = keys.selectExpr("list_id AS sheet_id", "int(ordinal) AS row_no", "query_key")
    upserts = parse_rows(extract_add_update_rows(uploads, classified_files)).drop(
        "dealer_code"
    )
    rows = upserts.unionByName(keys, allowMissingColumns=True)
    return skew_join(
        rows.withColumnRenamed("sheet_id", "file_id"), classified_files, ["file_id"]
    ).select(
        "file_id",
        "row_no",
        "sheet_no",
        "sheet_kind",
        "dealer_code",
        "query_key",
        *UPSERT_FIELDS,
    )


def find_file_errors(
    uploads: Uploads, classified_files: DataFrame | None = None
) -> DataFrame:
    """Return the errors to report to senders: unreadable files, error cells and unusable files."""
    location = format_string(
        "sheet %d, row %d, column %d", "sheet_no", "row_no", "column_no"
    )
    error_rows = uploads.rows.where(size("error_columns") > 0)
    error_cells = explode_non_empty_cells(error_rows).dropna(subset="cell_error")
    errors = uploads.unreadable.select("file_id", lit(UNREADABLE_FILE), "damage").union(
        error_cells.select(
            "file_id", lit("ERROR_CELL"), concat_ws(" at ", "cell_error", location)
        )
    )
    if classified_files is not None:
        empty_lists = find_empty_lists(
            count_keys(extract_key_cells(uploads, classified_files))
        ).drop("key_kind")
        unusable_files = (
            classified_files.select("file_id", "fault").dropna().union(empty_lists)
        )
        error_message = first_matching_label(
            {text: col("fault") == code for code, text in _ERROR_MESSAGES.items()}
        )
        errors = errors.union(unusable_files.withColumn("advice", error_message))
    file_metadata = uploads.files.select("file_id", "dealer_code", "file_name")
    return file_metadata.join(errors.toDF("file_id", "error_code", "detail"), "file_id")


def _get_candidate_sheets(uploads: Uploads) -> DataFrame:
    """Return the number and headers of each file's `active` sheet and `WRITE_SHEET` (`named`)."""
    conditions = {
        "active": col("is_active"),
        "named": lower("sheet_name") == WRITE_SHEET.lower(),
    }
    rows = uploads.rows.where(conditions["active"] | conditions["named"])
    headers = parse_header_rows(rows.withColumn("cells", _nullify_error_cells()))
    sheet = struct("sheet_no", "column_of")
    return (
        rows.where(col("row_no") == 0)
        .join(
            headers.select("file_id", "sheet_no", "column_of"),
            ["file_id", "sheet_no"],
            "left",
        )
        .groupBy("file_id")
        .agg(
            *(
                F.min(when(condition, sheet)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _find_key_headers(uploads: Uploads, files: DataFrame) -> DataFrame:
    """Locate each file's `heading`: the first cell in its active sheet containing its key kind."""
    active_rows = uploads.rows.where("is_active")
    cells = explode_non_empty_cells(
        skew_join(active_rows, files.select("file_id", "key_kind"), ["file_id"])
    )
    return (
        cells.where(lower("cell_text").contains(col("key_kind")))
        .groupBy("file_id")
        .agg(F.min(struct("row_no", "column_no")).alias("heading"))
    )


def _get_selected_sheet_rows(
    uploads: Uploads, classified_files: DataFrame
) -> DataFrame:
    return skew_join(uploads.rows, classified_files, ["file_id", "sheet_no"])


def _nullify_error_cells() -> Column:
    return transform(
        "cells",
        lambda cell, index: when(~array_contains("error_columns", index + 1), cell),
    )
