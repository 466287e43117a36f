"""Read workbooks and CSV files uploaded by dealers, and write CSV files for them.

Neither format is splittable, so Spark distributes whole files across tasks, and each task streams
their rows as text. The next shuffle redistributes the rows of large files.
Errors are isolated per file: a file that fails is marked unreadable without affecting the others.
"""

import csv
import io
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, split_part, substring_index, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetdeed.operators.ordering import number_rows
from fleetdeed.sources import workbooks
from fleetdeed.sources.files import Folder
from fleetdeed.sources.scratch import input_bytes, materialize
from fleetdeed.sources.workbooks import SheetRow

# The purposes an uploader can specify for a file.
LOOKUP, WRITE = "lookup", "write"
# Spark and Arrow can't handle files or rows much larger than these limits.
MAX_FILE_BYTES = 1 << 30
MAX_ROW_CHARACTERS = 1 << 28

_ROW_SCHEMA = """file_id bigint, damage string, sheet_no int, sheet_name string, is_active boolean,
    row_no int, cells array<string>, error_columns array<int>"""
_ROWS_PER_BATCH = 10_000
_CHARACTERS_PER_BATCH = 1 << 24
_MAX_ERROR_LENGTH = 500
# Workbooks are compressed and slow to parse, so keep the input size per task small.
_BYTES_PER_TASK = 4 << 20
_UPLOAD_GLOB = "*.{[cC][sS][vV],[xX][lL][sS][xXmM]}"


class Uploads(NamedTuple):
    """The result of parsing uploaded files.

    Attributes:
        files: The input rows without `content`. Always includes a nullable `purpose` column.
        rows: Every non-empty row, as `file_id` plus the `SheetRow` fields. Each worksheet, even
            an empty one, also has a placeholder row 0 with no cells.
        unreadable: The `file_id` and error message (`damage`) of each missing or corrupt file.
            These files contribute no rows.
    """

    files: DataFrame
    rows: DataFrame
    unreadable: DataFrame


def read_upload_folder(
    spark: SparkSession,
    folder: str,
    key_kind: str | None = None,
    key_column: int | None = None,
) -> DataFrame:
    """Load files under `<folder>/<dealer code>/` in `dealer_files` format, numbered oldest first.

    A dealer sets a file's `purpose` by placing it in a `lookup` or `write` subfolder. Files that
    are too large to load, or are deleted before being read, have null content.
    """
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=_UPLOAD_GLOB, **options
    )
    listing = files.select("modificationTime", "path")
    file_ids = number_rows(listing, [], listing.columns, "file_id").select(
        "path", "file_id"
    )
    parent_dir, grandparent_dir = (
        split_part("path", lit("/"), lit(i)) for i in (-2, -3)
    )
    has_purpose = parent_dir.isin(LOOKUP, WRITE)
    loadable_files = files.where(col("length") <= MAX_FILE_BYTES)
    return loadable_files.join(materialize(file_ids), "path", "right").select(
        "file_id",
        when(has_purpose, grandparent_dir).otherwise(parent_dir).alias("dealer_code"),
        when(has_purpose, parent_dir).alias("purpose"),
        substring_index("path", "/", -1).alias("file_name"),
        lit(key_kind).cast("string").alias("key_kind"),
        lit(key_column).cast("int").alias("key_column"),
        "content",
    )


def read_uploads(files: DataFrame) -> Uploads:
    """Parse files (`file_id`, `content`), detecting the format by magic bytes rather than name.

    A CSV file is treated as one unnamed, active worksheet in UTF-8, falling back to Windows-1252.
    """
    schema = StructType.fromDDL(_ROW_SCHEMA)
    row_type = to_arrow_type(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in zip(*batch.columns))
        rows = chain.from_iterable(
            _rows(id_.as_py(), content.as_py()) for id_, content in records
        )
        for batch in _batch_by_size(rows):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    contents = files.select("file_id", "content")
    sc = files.sparkSession.sparkContext
    num_partitions = max(
        sc.defaultParallelism, input_bytes(contents) // _BYTES_PER_TASK
    )
    rows = materialize(
        contents.repartition(num_partitions, "file_id").mapInArrow(
            parse_partition, schema
        )
    )
    unreadable = rows.where(isnotnull("damage")).select("file_id", "damage")
    valid_rows = rows.drop("damage").join(unreadable, "file_id", "left_anti")
    if "purpose" not in files.columns:
        files = files.withColumn("purpose", lit(None).cast("string"))
    return Uploads(files.drop("content"), valid_rows, unreadable)


def write_csv(stream: BinaryIO, rows: Iterable[dict]) -> None:
    """Write each row's `cells` as spreadsheet-style CSV, filling `row_no` gaps with blank rows."""
    with io.TextIOWrapper(stream, encoding="utf-8-sig", newline="") as text_stream:
        writer, last_row_no = csv.writer(text_stream), 0
        for row in rows:
            writer.writerows([] for _ in range(last_row_no + 1, row["row_no"]))
            writer.writerow(row["cells"] or [])
            last_row_no = row["row_no"]


def write_files(df: DataFrame, folder: str) -> None:
    """Stream rows to one CSV per `file` value in a new folder, ordered by `row_no`.

    Spark's writers can't set file names or vary columns per file, so this uses Arrow filesystems.
    Each file is written to a temporary path and renamed when complete, and a retried task
    overwrites its own output. The `_files` manifest, which lists every file, is written last.
    """
    uri = Folder(df.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        partition_rows = chain.from_iterable(map(_iter_batch_rows, batches))
        for name, file_rows in groupby(partition_rows, itemgetter("file")):
            path = f"{root}/{name}"
            temp_path = f"{root}/_draft-{uuid4().hex}"
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(temp_path) as stream:
                write_csv(stream, file_rows)
            fs.move(temp_path, path)
            yield pa.record_batch({"file": [name]})

    sorted_df = df.repartition("file").sortWithinPartitions("file", "row_no")
    sorted_df.mapInArrow(write_partition, "file string").write.parquet(
        f"{folder}/_files"
    )


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's rows as dicts. Converting via NumPy is much faster than `to_pylist`."""
    columns = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("file", "row_no", "cells")
    )
    for file, row_no, cells in zip(*columns):
        yield {
            "file": file,
            "row_no": row_no,
            "cells": None if cells is None else cells.tolist(),
        }


def _rows(file_id: int, content: bytes | None) -> Iterator[tuple[tuple, int]]:
    """Yield a file's (row, size) pairs, ending with an error row if parsing fails.

    Zip readers, decompressors and XML parsers raise many exception types, so all are caught.
    """
    try:
        if content is None:
            raise ValueError("The file has no content, or is too large to load")
        is_workbook = content.startswith(workbooks.ZIP_SIGNATURE)
        for row in (
            workbooks.read_workbook_rows(content)
            if is_workbook
            else _read_csv_rows(content)
        ):
            char_count = sum(map(len, filter(None, row.cells)))
            if char_count > MAX_ROW_CHARACTERS:
                raise ValueError(f"Row {row.row_no} has {char_count} characters")
            if char_count or row.row_no == 0:
                yield (file_id, None, *row), char_count + len(row.cells) + len(
                    row.sheet_name
                )
    except Exception as error:
        yield (
            file_id,
            repr(error)[:_MAX_ERROR_LENGTH],
            *[None] * len(SheetRow._fields),
        ), 0


def _batch_by_size(sized_rows: Iterable[tuple[tuple, int]]) -> Iterator[list[tuple]]:
    batch, total_size = [], 0
    for row, size in sized_rows:
        batch.append(row)
        total_size += size
        if len(batch) == _ROWS_PER_BATCH or total_size > _CHARACTERS_PER_BATCH:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _read_csv_rows(content: bytes) -> Iterator[SheetRow]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("cp1252", "replace")
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    for row_no, cells in enumerate(
        chain([[]], csv.reader(io.StringIO(text, newline="")))
    ):
        yield SheetRow(1, "", True, row_no, cells, [])
