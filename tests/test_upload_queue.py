"""Tests for the upload queue: declared purposes, corrupt files, and lookups between writes.

All files are synthetic, and some are deliberately corrupted.
"""

import csv
import io
from collections import defaultdict
from operator import itemgetter
from random import Random
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnotnull, lit

from fleetdeed import Tables
from fleetdeed.cli import main
from fleetdeed.functions.records import RECORD_FIELDS
from fleetdeed.operators import worksheets
from fleetdeed.plans import uploads
from fleetdeed.plans.upload_queue import FILE_STATE_LOG, run_queue, run_upload_queue
from fleetdeed.schemas import RECORD_KEY, TABLE_SCHEMAS, UPSERT_FIELDS
from fleetdeed.settings import WRITING
from fleetdeed.sources.registry_store import registry_store
from fleetdeed.sources.uploads import read_uploads, read_upload_folder
from tests import expected
from tests.serial_registry import (
    SHEETS_AS_COMMANDS,
    SequentialRegistry,
    checked_commands,
)
from tests.small_network import write_large_network_folder, write_network_folder, record
from tests.support import (
    arrow_table,
    assert_same_rows,
    write_data_folder,
    project_rows,
    collect_rows,
    sql_rows,
    reference_sql_rows,
    table,
    collect_sorted_tuples,
)
from tests.upload_files import (
    SERIAL,
    read_csv_outputs,
    read_file_errors,
    text_rows,
    make_upload,
    write_csv,
    write_workbook,
)
from tests.work import QueryProfile, stored_reads

HEADER = ["Serial", "Make", "DCN", "Type", "Model", "Year"]


def csv_bytes(*rows: list) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode("utf-8-sig")


def claim_row(dcn: str, model: str = "M1") -> list[str]:
    return [SERIAL, "AA1", dcn, "owned", model, "2006"]


def with_purposes(spark, files: list[dict]):
    purposes = [(file["file_id"], file.get("purpose")) for file in files]
    purposes_df = spark.createDataFrame(purposes, "file_id long, purpose string")
    return table(spark, "dealer_files", files).join(purposes_df, "file_id")


def test_classifies_files_by_content_and_metadata(spark, tmp_path):
    def make_workbook(active_tab: int = 0, **sheets: str) -> bytes:
        renamed = {
            name.replace("named", "BATCH add-update"): rows
            for name, rows in sheets.items()
        }
        return write_workbook(tmp_path / "a.xlsx", renamed, active_tab=active_tab)

    full_csv = csv_bytes(HEADER)
    partial_csv = csv_bytes(HEADER[2::-1])
    template = make_workbook(
        keys=text_rows(["Note", "DCN"]), named=text_rows(["Serial"])
    )
    error_row = '<row><c t="e"><v>serial</v></c></row>'
    cases = [
        (full_csv, {}, ("add_update", 1, None, False, None)),
        (full_csv, {"purpose": " Write"}, ("add_update", 1, None, True, None)),
        (full_csv, {"purpose": "lookup"}, ("serial", 1, 1, False, None)),
        (full_csv, {"key_kind": "dcn"}, ("dcn", 1, 3, False, None)),
        (full_csv, {"key_kind": "dcn", "key_column": 0}, "NO_KEY_COLUMN"),
        (full_csv, {"key_kind": "dcn", "purpose": "write"}, "BAD_PURPOSE"),
        (
            partial_csv,
            {"key_kind": "vin", "key_column": 2},
            ("serial", 1, 3, False, None),
        ),
        (partial_csv, {"purpose": "write"}, ("add_update", 1, None, True, None)),
        (template, {}, ("add_update", 2, None, True, None)),
        (template, {"purpose": "lookup"}, ("dcn", 1, 2, False, None)),
        (
            template,
            {"key_kind": "serial", "key_column": 4},
            ("serial", 1, 4, False, None),
        ),
        (template, {"purpose": "look up"}, "BAD_PURPOSE"),
        (make_workbook(1, named="", adds=text_rows(HEADER)), {}, "NO_SERIAL_COLUMN"),
        (make_workbook(only=error_row), {}, "NO_KEY_COLUMN"),
        (csv_bytes(["S/N", *HEADER[1:]]), {}, "NO_SERIAL_COLUMN"),
        (
            b"Fleet\n,,SERIALS,serial\nserial",
            {"key_kind": "serial"},
            ("serial", 1, 3, False, None),
        ),
        (b"", {"key_kind": "serial", "key_column": 1}, ("serial", 1, 1, False, None)),
        (b"", {}, "NO_KEY_COLUMN"),
    ]
    files = [
        make_upload(n, content, **metadata)
        for n, (content, metadata, _) in enumerate(cases)
    ]
    classified_df = worksheets.classify(read_uploads(with_purposes(spark, files)))
    results = [
        row[3:] for row in collect_sorted_tuples(classified_df, *classified_df.columns)
    ]
    assert [r[-1] if r[0] == "unknown" else r for r in results] == [
        case[-1] for case in cases
    ]
    assert not any(
        is_confirmed and error_code for *_, is_confirmed, error_code in results
    )


def test_subfolder_sets_purpose_and_oversized_file_is_listed_without_content(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetdeed.sources.uploads.MAX_FILE_BYTES", 100)
    write_csv(tmp_path / "NORTH" / "large.csv", [HEADER] * 9)
    write_csv(tmp_path / "NORTH" / "lookup" / "a.csv", [HEADER])
    write_csv(tmp_path / "NORTH" / "write" / "b.csv", [HEADER])
    files_df = read_upload_folder(spark, str(tmp_path)).withColumn(
        "loaded", isnotnull("content")
    )
    assert collect_sorted_tuples(
        files_df, "file_name", "dealer_code", "purpose", "loaded"
    ) == [
        ("a.csv", "NORTH", "lookup", True),
        ("b.csv", "NORTH", "write", True),
        ("large.csv", "NORTH", None, False),
    ]


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory) -> tuple[str, list[int]]:
    """Write a valid sheet, a valid key list and corrupt workbooks to a data folder.

    Return the folder and the file IDs of the corrupt workbooks.
    """
    folder = tmp_path_factory.mktemp("damaged")
    rows = text_rows(HEADER, claim_row("a"))
    valid_xlsx = write_workbook(folder / "a.xlsx", {"Batch Add-Update": rows})
    contents = []
    for compression in (8, 12, 14, 99):
        offset = valid_xlsx.index(b"PK\x01\x02") + 10
        contents.append(
            valid_xlsx[:offset] + bytes([compression]) + valid_xlsx[offset + 1 :]
        )
    for bad_row in (
        '<row r="99999999999"><c><v>1</v></c></row>',
        '<row r="2"><c><v>1</v></c></row>',
        '<row><c r="ZZZZZZZZZ3"><v>1</v></c></row>',
        '<row><c t="s"><v>-1</v></c></row>',
        "<row><c><v>one</v></c></row>",
    ):
        contents.append(
            write_workbook(folder / "a.xlsx", {"Batch Add-Update": rows + bad_row})
        )
    with ZipFile(zip_bomb := io.BytesIO(valid_xlsx), "a", ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/SHAREDSTRINGS.xml", b"<sst>" + b" " * (129 << 20) + b"</sst>"
        )

    files = [
        make_upload(1, valid_xlsx),
        make_upload(2, csv_bytes(["Serial"], [SERIAL])),
    ]
    files += [
        make_upload(*file) for file in enumerate([*contents, zip_bomb.getvalue()], 3)
    ]
    return write_network_folder(folder, dealer_files=files), [
        file["file_id"] for file in files[2:]
    ]


@pytest.mark.parametrize(
    "job, served",
    [
        (uploads.read_file_cells, [1, 2]),
        (uploads.classify_files, [1, 2]),
        (uploads.read_workbook_files, [1, 2]),
        (uploads.add_update_from_files, [1]),
        (uploads.lookup_from_files, [2]),
    ],
)
def test_reports_corrupt_workbooks_and_processes_valid_files(
    spark, damaged, tmp_path, job, served
):
    data_dir, corrupt_ids = damaged
    assert {
        row["file_id"] for row in collect_rows(job(spark, data_dir, str(tmp_path)))
    } == set(served)
    assert read_file_errors(spark, tmp_path) == [
        (file_id, "UNREADABLE_FILE") for file_id in corrupt_ids
    ]


def test_bit_flip_errors_are_isolated_per_file(spark, tmp_path):
    valid_xlsx = write_workbook(tmp_path / "a.xlsx", {"Adds": text_rows(HEADER)})
    central_directory = range(valid_xlsx.index(b"PK\x01\x02"), len(valid_xlsx))
    flips = ((i, 1 << bit) for i in central_directory for bit in range(8))
    contents = [
        valid_xlsx[:i] + bytes([valid_xlsx[i] ^ mask]) + valid_xlsx[i + 1 :]
        for i, mask in flips
    ]
    parsed = read_uploads(
        table(spark, "dealer_files", [make_upload(*f) for f in enumerate(contents)])
    )
    assert (
        0
        < parsed.unreadable.count()
        == len(contents) - parsed.rows.where("row_no = 0").count()
    )


def test_queue_processes_writes_held_files_and_lookups_in_order(spark, tmp_path):
    keys_csv = csv_bytes(["Serial"], [SERIAL.lower()], ["N/A"])
    rows = text_rows(HEADER, claim_row("b", "M2"), claim_row("nobody"), [SERIAL])
    files = [
        make_upload(1, keys_csv),
        make_upload(2, write_workbook(tmp_path / "a.xlsx", {"Batch Add-Update": rows})),
        make_upload(3, csv_bytes(HEADER, claim_row("c")), dealer_code="SOUTH"),
        make_upload(4, keys_csv),
        make_upload(5, csv_bytes(HEADER)),
        make_upload(6, csv_bytes(["DCN"])),
        make_upload(7, csv_bytes(["S/N", *HEADER[1:]], claim_row("a"))),
        make_upload(8, b"Price\n9"),
        make_upload(9, None),
    ]
    data_dir = write_network_folder(
        tmp_path, dealer_files=files, ownership_records=[record("a")]
    )
    tables = Tables(spark, data_dir)
    inputs = tables.registry(), tables.master(), str(tmp_path)
    store = registry_store(spark, str(tmp_path))

    dry_run_df = run_queue(tables["dealer_files"], *inputs)
    assert collect_sorted_tuples(
        dry_run_df.where("file_state = 'HELD'"), "file_id"
    ) == [(2,), (3,)]
    assert store.latest().version == 0

    states_df = run_upload_queue(spark, tables.folder, str(tmp_path))
    assert [dtype for _, dtype in states_df.dtypes] == [
        "bigint",
        "string",
        *["bigint"] * 7,
    ]
    noop_states = [
        "NO_ROWS",
        "NO_ROWS",
        "NO_SERIAL_COLUMN",
        "NO_KEY_COLUMN",
        "UNREADABLE",
    ]
    assert collect_sorted_tuples(states_df, *states_df.columns) == [
        (1, "LOOKED_UP", 2, 0, 0, 0, 1, 1, 1),
        (2, "WRITTEN", 3, 1, 1, 1, 0, 0, 0),
        (3, "HELD", 1, 0, 0, 0, 0, 0, 0),
        (4, "LOOKED_UP", 2, 0, 0, 0, 1, 1, 1),
        *((file_id, state, *[0] * 7) for file_id, state in enumerate(noop_states, 5)),
    ]
    lookup_results = read_csv_outputs(tmp_path / "Lookup Files 2").values()
    assert [(sheet[1][4], sheet[1][9]) for sheet in lookup_results] == [
        ("", "a"),
        ("M2", "b"),
    ]
    (annotated,) = read_csv_outputs(tmp_path / "Annotated Files 2").values()
    assert [row[6][:6] for row in annotated] == ["Result", "OK (20", "FAILED", "SKIPPE"]
    error_codes = ["NO_KEYS", "NO_SERIAL_COLUMN", "NO_KEY_COLUMN", "UNREADABLE_FILE"]
    assert read_file_errors(spark, tmp_path) == list(enumerate(error_codes, 6))

    held_df = spark.read.parquet(str(tmp_path / "Held Files 2"))
    assert collect_sorted_tuples(held_df, "file_id", "row_count") == [(3, 1)]
    run_queue(held_df.withColumn("purpose", lit("write")), *inputs, WRITING)
    expected_statuses = [("a", "EXPIRED"), ("b", "ACTIVE"), ("c", "PENDING")]
    assert (
        collect_sorted_tuples(store.latest()["records"], "dcn", "status")
        == expected_statuses
    )


def test_streamed_uploads_are_processed_once_with_pruned_reads(spark, tmp_path):
    def make_upsert_file(file_id: int, dcn: str) -> dict:
        rows = text_rows(HEADER, claim_row(dcn))
        return make_upload(
            file_id, write_workbook(tmp_path / "a.xlsx", {"Batch Add-Update": rows})
        )

    def ingest_batch(name: str, *files: dict) -> None:
        pq.write_table(
            arrow_table("dealer_files", files), tmp_path / "dealer_files" / name
        )
        path_args = (
            "--data",
            data_dir,
            "--feed",
            str(tmp_path),
            "--output",
            str(tmp_path),
        )
        main(["follow", "uploads", *path_args, "--enable-writes"])

    data_dir = write_large_network_folder(tmp_path, 40_000)
    (tmp_path / "dealer_files").mkdir()
    first_file = make_upsert_file(1, "a")
    ingest_batch("1.parquet", first_file, make_upsert_file(2, "b"))
    with stored_reads() as reads:
        ingest_batch(
            "2.parquet", first_file, *[make_upload(3, csv_bytes(["DCN"], ["B"]))] * 2
        )

    snapshot = registry_store(spark, str(tmp_path)).latest()
    expected_states = [(1, "WRITTEN", 0), (2, "WRITTEN", 0), (3, "LOOKED_UP", 1)]
    assert (
        collect_sorted_tuples(
            snapshot[FILE_STATE_LOG], "file_id", "file_state", "record_rows"
        )
        == expected_states
    )
    records_df = snapshot["records"].where(col("serial_number") == SERIAL)
    assert collect_sorted_tuples(records_df, "dcn", "status") == [
        ("a", "EXPIRED"),
        ("b", "ACTIVE"),
    ]
    assert sum(QueryProfile(df).rows_read() for df in reads) < 4000


@pytest.fixture(scope="module")
def shuffled(spark, messy_dir, tmp_path_factory) -> tuple[str, list[dict]]:
    """Split the messy sheets and key lists into many files in random order.

    Return a data folder with their rows as tables, and the equivalent CSV uploads.
    """
    tables = {
        name: sql_rows(messy_dir, f"FROM {name} ORDER BY 1, 2")
        for name in TABLE_SCHEMAS
    }
    chunks = defaultdict(list)
    headers = ["Serial", "Make", "Dealer Make", *UPSERT_FIELDS[3:]]
    for n, row in enumerate(
        sorted(reference_sql_rows(messy_dir, "tidy_commands"), key=itemgetter("seq"))
    ):
        chunks[None, row["dealer_code"], n % 5].append(
            [row[name] for name in UPSERT_FIELDS]
        )
    for n, row in enumerate(tables["lookup_keys"]):
        if row["key_kind"] in ("serial", "dcn"):
            chunks[row["key_kind"], row["party_number"], n % 4].append([row["raw_key"]])

    files, tables["sheet_rows"], tables["lookup_keys"] = [], [], []
    queue = Random(4).sample([*chunks.items()], len(chunks))
    for file_id, ((key_kind, dealer, _), rows) in enumerate(queue):
        metadata = (
            {"key_kind": key_kind, "key_column": 1}
            if key_kind
            else {"purpose": "write"}
        )
        rows = rows if key_kind else [headers, *rows]
        files.append(
            make_upload(file_id, csv_bytes(*rows), dealer_code=dealer, **metadata)
        )
        for row_no, cells in enumerate(rows, 1):
            row = {
                "sheet_id": file_id,
                "row_no": row_no,
                "dealer_code": dealer,
                "cells": cells,
            }
            row |= {
                "list_id": file_id,
                "ordinal": 1000 * file_id + row_no,
                "raw_key": cells[0],
            }
            tables["lookup_keys" if key_kind else "sheet_rows"].append(
                row | {"key_kind": key_kind, "party_number": dealer}
            )
    return write_data_folder(tmp_path_factory.mktemp("shuffled"), **tables), files


def test_parsed_files_match_source_tables(spark, shuffled):
    data_dir, files = shuffled
    parsed = read_uploads(with_purposes(spark, files))
    rows = collect_rows(
        worksheets.extract_keys_and_upserts(parsed, worksheets.classify(parsed))
    )

    expected_rows = [
        row
        | {"file_id": row["sheet_id"], "sheet_kind": "add_update", "query_key": None}
        for row in reference_sql_rows(data_dir, "read_command_sheet")
    ]
    for key in reference_sql_rows(data_dir, "read_key_list"):
        sheet_fields = {"row_no": key["ordinal"] % 1000, "sheet_kind": key["key_kind"]}
        expected_rows.append(
            files[key["list_id"]] | key | sheet_fields | dict.fromkeys(UPSERT_FIELDS)
        )
    assert_same_rows(
        rows, project_rows((row | {"sheet_no": 1} for row in expected_rows), rows[0])
    )


def test_lookups_match_sequential_registry_after_preceding_files(
    spark, shuffled, tmp_path, scattered
):
    data_dir, files = shuffled
    tables = Tables(spark, data_dir)
    registry = SequentialRegistry(data_dir)
    inputs = tables.registry(), tables.master(), str(tmp_path), WRITING
    states = collect_rows(
        run_queue(with_purposes(spark, files), *inputs).orderBy("file_id")
    )
    lookup_results = read_csv_outputs(tmp_path / "Lookup Files")

    commands = checked_commands(data_dir, SHEETS_AS_COMMANDS)
    keys = sorted(
        reference_sql_rows(data_dir, "read_key_list"), key=itemgetter("ordinal")
    )
    for file, state in zip(files, states, strict=True):
        file_id, dealer, key_kind = (
            file["file_id"],
            file["dealer_code"],
            file.get("key_kind"),
        )
        file_commands = [
            row for row in commands if row["tracking_id"].startswith(f"{file_id} ")
        ]
        outcomes = [row["outcome"] for row in registry.apply(file_commands)]
        for outcome in ("OK", "FAILED", "SKIPPED"):
            assert state[f"{outcome.lower()}_rows"] == outcomes.count(outcome)

        live_records = sorted(
            expected.lookup_rows(data_dir, registry), key=itemgetter(*RECORD_KEY)
        )
        expected_rows = [
            [key["query_key"], *(masked_row[name] for name in RECORD_FIELDS), ""]
            for key in keys
            if key["list_id"] == file_id
            for row in live_records
            if row[f"{key_kind}_key"] == key["query_key"].lower()
            and (key_kind == "serial" or row["dealer_code"] == dealer)
            for masked_row in [
                row if row["dealer_code"] == dealer else row | {"dcn": ""}
            ]
        ]
        sheet = lookup_results.get(f"{file_id} ___M_rz_.csv", [])
        assert [row for row in sheet[1:] if not row[-1]] == expected_rows
        assert state["record_rows"] == len(expected_rows)
    assert (
        min(sum(state[name] for state in states) for name in ("ok_rows", "record_rows"))
        > 30
    )
