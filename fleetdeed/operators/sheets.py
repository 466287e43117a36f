"""Parse dealers' add/update sheets, whose column order and header spelling vary.

A sheet is represented as rows of `sheet_id`, `row_no` and `cells`; row 1 is its header. Headers
are resolved to column indexes and joined to the data rows, so no sheet is ever collected in full.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    isnotnull,
    lit,
    lower,
    nullifzero,
    sequence,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from fleetdeed.error_codes import DCN_MISSING
from fleetdeed.functions.text import null_to_blank, clean_field
from fleetdeed.operators.merge.reports import outcome_counts

# Accepted normalised headers for each field, in order of preference.
HEADER_ALIASES = {
    "serial_number": ("serial", "serialnumber"),
    "make_code": ("makecode", "make"),
    "dealer_make_code": ("dealermakecode", "dealermake"),
    "dcn": ("dcn",),
    "ownership_type": ("ownershiptype", "ownershiptypecode", "type"),
    "model": ("model",),
    "model_year": ("modelyear", "year"),
    "product_family_code": ("productfamilycode", "pfcode"),
    "product_family_name": ("productfamilyname", "pfname"),
    "base_asset_name": ("baseassetname", "basename"),
    "custom_asset_name": ("customassetname", "customname"),
}
# Characters removed when normalising a header.
HEADER_IGNORED_CHARS = " _-/."
RESULT_HEADER = "Result"
NO_SERIAL_COLUMN = "NO_SERIAL_COLUMN"

# Result messages for a missing customer number, and for a missing or ambiguous make.
SKIPPED_FOR_DCN = "SKIPPED: Serial and DCN are required."
SKIPPED_FOR_MAKE = "SKIPPED: provide Make Code or Dealer Make Code."

ROW_KEY = ["sheet_id", "row_no"]


def parse_header_rows(rows: DataFrame) -> DataFrame:
    """Return header rows with normalised `headers` and each field's index, if any, in `column_of`."""
    headers = transform(
        "cells", lambda cell: translate(lower(cell), HEADER_IGNORED_CHARS, "")
    )
    indexes = (
        _find_column_index(aliases).alias(name)
        for name, aliases in HEADER_ALIASES.items()
    )
    header_rows = rows.where(col("row_no") == 1).withColumn("headers", headers)
    return header_rows.withColumn("column_of", struct(*indexes))


def last_non_empty_column() -> Column:
    """Return the 1-based index of a row's last non-null, non-empty cell."""
    return array_max(
        transform("cells", lambda cell, index: when(cell != "", index + 1))
    )


def layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return the 1-based field and result column indexes of each sheet with a serial column."""
    result_column = _find_column_index([RESULT_HEADER.lower()])
    return (
        parse_header_rows(sheet_rows)
        .select(
            "sheet_id",
            "column_of",
            coalesce(result_column, last_non_empty_column() + 1).alias("result_column"),
            result_column.isNull().alias("adds_result_column"),
        )
        .where(isnotnull("column_of.serial_number"))
    )


def find_unreadable_sheets(sheet_rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return an error row for each sheet that is missing its header row or serial column."""
    sheets = sheet_rows.select("sheet_id", *passthrough_cols).distinct()
    unreadable_sheets = sheets.join(layouts(sheet_rows), "sheet_id", "left_anti")
    return unreadable_sheets.withColumn("error_code", lit(NO_SERIAL_COLUMN))


def parse_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse each data row's cells into add/update fields, dropping rows without a serial."""
    fields = {
        name: clean_field(name, try_element_at("cells", col("column_of")[name]))
        for name in HEADER_ALIASES
    }
    fields["ownership_type"] = lower(fields["ownership_type"])
    passthrough_cols = [name for name in sheet_rows.columns if name != "cells"]
    return (
        sheet_rows.where(col("row_no") > 1)
        .join(layouts(sheet_rows), "sheet_id")
        .select(
            *passthrough_cols, *(value.alias(name) for name, value in fields.items())
        )
        .where(isnotnull("serial_number"))
    )


def to_upserts(parsed_rows: DataFrame) -> DataFrame:
    """Convert parsed rows to upserts with all normalised command columns except `seq`."""
    null_string = lit(None).cast("string")
    return parsed_rows.withColumns(
        {
            "op": lit("UPSERT"),
            "ownership_type": upper("ownership_type"),
            "ts": lit(None).cast("timestamp"),
            **dict.fromkeys(("principal", "decision", "reason"), null_string),
        }
    )


def result_text() -> Column:
    """Format a row's outcome for the Result column."""
    outcome = col("outcome")
    return (
        when(
            outcome == "OK",
            format_string("OK (%d) - %s", "status_code", "record_status"),
        )
        .when(
            outcome == "FAILED",
            format_string("FAILED %d: %s", "status_code", "error_code"),
        )
        .when(col("error_code") == DCN_MISSING, SKIPPED_FOR_DCN)
        .otherwise(SKIPPED_FOR_MAKE)
    )


def annotate_with_results(sheet_rows: DataFrame, results: DataFrame) -> DataFrame:
    """Return readable sheets with each processed row's result in `cells`, other cells unchanged."""
    column = col("result_column")
    new_header = when((col("row_no") == 1) & col("adds_result_column"), RESULT_HEADER)
    text = coalesce("result", new_header)
    updated_cells = transform(
        sequence(lit(1), greatest(size("cells"), column)),
        lambda index: when(index == column, text).otherwise(
            try_element_at("cells", index)
        ),
    )
    return (
        sheet_rows.join(layouts(sheet_rows), "sheet_id")
        .join(results.select(*ROW_KEY, "result"), ROW_KEY, "left")
        .withColumn("cells", when(text.isNull(), col("cells")).otherwise(updated_cells))
        .select(
            *sheet_rows.columns,
            "result_column",
            null_to_blank(try_element_at("cells", column)).alias("result_cell"),
        )
    )


def count_row_outcomes(sheet_rows: DataFrame, results: DataFrame) -> DataFrame:
    """Count each sheet's rows by outcome, and report why a sheet couldn't be processed."""
    dfs = (
        sheet_rows.select("sheet_id"),
        layouts(sheet_rows).select("sheet_id", "result_column"),
        results.select("sheet_id", "outcome", "record_status"),
    )
    state = (
        when(count("result_column") == 0, NO_SERIAL_COLUMN)
        .when(count("outcome") == 0, "NO_ROWS")
        .otherwise("RUN")
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return combined.groupBy("sheet_id").agg(
        state.alias("sheet_state"), *outcome_counts()
    )


def _find_column_index(aliases: Sequence[str]) -> Column:
    indexes = (nullifzero(array_position("headers", alias)) for alias in aliases)
    return coalesce(*indexes).cast("int")
