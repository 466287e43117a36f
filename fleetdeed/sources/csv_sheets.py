"""Read a folder of CSV sheets, each with its own header and column count."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    element_at,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    row_number,
    rtrim,
    when,
    xxhash64,
)

from fleetdeed.operators.joins import skew_join
from fleetdeed.sources.results import SPREADSHEET_CSV
from fleetdeed.sources.scratch import materialize

_INITIAL_COLUMN_LIMIT = 32


class CsvSheets(NamedTuple):
    """The parsed rows, plus the `sheet_id` and `file` of files renumbered after an ID collision."""

    rows: DataFrame
    renumbered: DataFrame


def read_csv_sheets(spark: SparkSession, folder: str) -> CsvSheets:
    """Read UTF-8 CSV files into rows of `file`, `sheet_id`, `row_no` and string `cells`.

    The header is read as row 1, because Spark's header handling would rename duplicate headers and
    force one schema on all files. Empty lines are skipped. Cells can contain line breaks, so each
    file is streamed by a single task; the next shuffle redistributes its rows.

    `sheet_id` is the file name if it is numeric. If several names parse to the same number, such as
    1.csv and 01.csv, the shortest path gets that ID. All other files use a hash of their path.
    """
    rows = _read_rows(spark, folder)
    file_number = regexp_extract("file", r"/(-?\d+)\.[^./]*$", 1).try_cast("bigint")
    preferred_id = coalesce(file_number, xxhash64("file"))
    path_hash = xxhash64("file")
    id_window = Window.partitionBy(preferred_id).orderBy(length("file"), "file")
    sheet_id = when(row_number().over(id_window) == 1, preferred_id).otherwise(
        path_hash
    )
    first_lines = rows.groupBy("file").agg(F.min("line").alias("first_line"))
    files = first_lines.withColumn("sheet_id", sheet_id)
    row_no = (col("line") - col("first_line") + 1).cast("int").alias("row_no")
    return CsvSheets(
        skew_join(rows, files, ["file"]).select("file", "sheet_id", row_no, "cells"),
        files.where(col("sheet_id") != preferred_id).select("sheet_id", "file"),
    )


def _read_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files, retrying with a higher column limit only for those with too-wide rows."""
    dfs = []
    column_limit = _INITIAL_COLUMN_LIMIT
    file_filter = lit(True)
    while True:
        rows = _read_cells(spark, folder, column_limit, file_filter)
        wide_files = rows.where(isnull("cells")).agg(collect_set("file")).first()[0]
        dfs.append(rows.where(~col("file").isin(wide_files)))
        if not wide_files:
            return reduce(DataFrame.union, dfs)
        column_limit = 4 * column_limit
        file_filter = col("_metadata.file_path").isin(wide_files)


def _read_cells(
    spark: SparkSession, folder: str, column_limit: int, file_filter: Column
) -> DataFrame:
    """Read each row into `cells`, which is null for rows with `column_limit` or more cells.

    Narrower rows never match the schema, so Spark also puts their raw text in the corrupt record
    column, which gives their actual column count.
    """
    cell_names = [f"cell_{index}" for index in range(column_limit)]
    schema = ", ".join(f"{name} string" for name in (*cell_names, "raw"))
    # Set lineSep explicitly, as a line break in a header cell would mislead auto-detection.
    rows = spark.read.options(**SPREADSHEET_CSV, lineSep="\n").csv(
        folder, schema, columnNameOfCorruptRecord="raw", pathGlobFilter="*.[cC][sS][vV]"
    )
    width = length(regexp_replace("raw", r'(?<![^,])(?:"[^"]*")++|[^,]+', "")) + 1
    cells = array(*cell_names)
    cell_count = col("width")
    last_cell = element_at(cells, cell_count)
    unquoted_cr = when(col("raw").rlike(r'"\r?\n?\z'), "").otherwise("\r")
    trimmed_cells = array_append(
        F.slice(cells, 1, cell_count - 1), rtrim(last_cell, unquoted_cr)
    )
    return materialize(
        rows.where(file_filter)
        .withColumn("width", width)
        .select(
            col("_metadata.file_path").alias("file"),
            monotonically_increasing_id().alias("line"),
            when(cell_count < column_limit, trimmed_cells).alias("cells"),
        )
    )
