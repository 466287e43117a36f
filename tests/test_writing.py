"""Tests for the persisted output and settings of jobs that validate and apply commands."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from fleetdeed import Settings, Tables
from fleetdeed.operators.key_lists import read_keys
from fleetdeed.plans import commands, journals, merges, replies, reports, sheets
from fleetdeed.settings import WRITING
from fleetdeed.sources.registry_store import registry_store
from tests.small_network import (
    MACHINE,
    decision,
    feed,
    write_network_folder,
    record,
    upsert,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    reference_sql_rows,
    table,
    collect_sorted_tuples,
)

SHEET = [
    ["Serial", "Make", "DCN", "Type", "Model", "Year", ""],
    [MACHINE["serial_number"], "AA1", "a"],
    [MACHINE["serial_number"], "AA1", "a", "owned", "M1", "2006", "stale", "a note"],
    [MACHINE["serial_number"], "AA1"],
    None,
]


@pytest.fixture
def tables(spark, tmp_path):
    sheet_rows = [
        {"sheet_id": 1, "row_no": row_no, "dealer_code": "NORTH", "cells": cells}
        for row_no, cells in enumerate(SHEET, 1)
    ]
    command_rows = feed(
        upsert("a", tracking_id="t1"), upsert("c"), upsert("b", model_year=" 06 ")
    )
    return Tables(
        spark,
        write_network_folder(
            tmp_path, commands=command_rows * 2, sheet_rows=sheet_rows
        ),
    )


def test_normalization_generates_unique_deterministic_tracking_ids(spark, messy_dir):
    rows = collect_rows(commands.normalize_commands(spark, messy_dir))
    expected_rows = reference_sql_rows(messy_dir, "tidy_commands")
    supplied_ids = {row["tracking_id"] for row in expected_rows}
    generated_ids = [
        row["tracking_id"] for row in rows if row["tracking_id"] not in supplied_ids
    ]

    assert all(generated_ids) and len(set(generated_ids)) == len(generated_ids)
    null_id = {"tracking_id": None}
    masked_rows = [
        row | null_id if row["tracking_id"] in generated_ids else row for row in rows
    ]
    assert_same_rows(masked_rows, expected_rows)
    assert_same_rows(commands.normalize_commands(spark, messy_dir), rows)


def test_dealer_code_respects_default_and_forced_dealer_settings(spark, tmp_path):
    data_dir = write_network_folder(
        tmp_path, commands=feed(upsert("a"), upsert("a", party_number=" "))
    )

    def get_dealer_codes(**settings) -> list[str]:
        normalized_df = commands.normalize_commands(
            spark, data_dir, Settings(**settings)
        )
        return [row.dealer_code for row in normalized_df.orderBy("seq").collect()]

    assert get_dealer_codes(default_dealer="WEST") == ["NORTH", "WEST"]
    assert get_dealer_codes(forced_dealer="SOUTH") == ["SOUTH", "SOUTH"]
    with pytest.raises(SparkRuntimeException, match="PARTY_REQUIRED"):
        get_dealer_codes(default_dealer=None)
    validated_df = commands.validate_commands(
        spark, data_dir, settings=Settings(default_dealer=None)
    )
    assert collect_sorted_tuples(validated_df, "seq", "error_code") == [
        (1, None),
        (2, "PARTY_REQUIRED"),
    ]


def test_nothing_is_written_unless_writes_are_enabled(spark, tables, tmp_path):
    inputs = tables.registry(), tables.master(), str(tmp_path)
    run = merges.run_commands(tables["commands"], *inputs)
    assert (
        collect_sorted_tuples(run.outcomes, "status_code", "error_code")
        == [(403, "writes_disabled")] * 3
    )
    results_df = sheets.run_sheets(tables["sheet_rows"], *inputs)
    assert collect_sorted_tuples(results_df, "result")[0] == (
        "FAILED 403: writes_disabled",
    )
    assert registry_store(spark, str(tmp_path)).latest().version == 0


def test_run_commits_atomically_and_next_run_resumes_from_snapshot(spark, tables):
    merges.apply_commands(spark, tables.folder, tables.folder)
    snapshot = registry_store(spark, tables.folder).latest()
    assert collect_sorted_tuples(snapshot["outcomes"], "seq", "tracking_id")[0] == (
        1,
        "t1",
    )
    assert collect_sorted_tuples(
        snapshot["quarantine"], "model_year", "error_code"
    ) == [(" 06 ", "400.216")]
    assert collect_sorted_tuples(snapshot["tally"], *snapshot["tally"].columns) == [
        (3, 2, 1, 0, 1)
    ]
    assert collect_sorted_tuples(
        snapshot["requests"], "from_dealer_code", "to_dcn"
    ) == [("NORTH", "c")]

    updated_tables = Tables(spark, tables.folder)
    approval_df = table(
        spark, "commands", feed(decision("NORTH", "APPROVED"), first_seq=4)
    )
    merges.run_commands(
        approval_df,
        updated_tables.registry(),
        updated_tables.master(),
        tables.folder,
        WRITING,
    )
    assert collect_sorted_tuples(
        reports.current_owner(spark, tables.folder), "ccid"
    ) == [("C3",)]
    assert spark.read.parquet(f"{tables.folder}/ownership_records.parquet").isEmpty()


def test_sheets_are_annotated_and_out_of_order_rows_succeed_on_rerun(
    spark, tables, tmp_path
):
    sheets.rerun_add_update(spark, tables.folder, str(tmp_path))

    def read_cells(name: str) -> list:
        sheet_df = spark.read.parquet(str(tmp_path / name))
        return [
            cells for _, cells in collect_sorted_tuples(sheet_df, "row_no", "cells")
        ]

    assert read_cells("Annotated Sheets") == [
        [*SHEET[0][:6], "Result"],
        [*SHEET[1], None, None, None, "FAILED 400: NEW_RECORD_FIELDS"],
        [*SHEET[2][:6], "OK (200) - ACTIVE", "a note"],
        [*SHEET[3], None, None, None, None, "SKIPPED: Serial and DCN are required."],
        None,
    ]
    assert read_cells("Annotated Sheets 2")[1][6] == "OK (200) - ACTIVE"
    assert registry_store(spark, str(tmp_path)).latest().version == 3


def test_exports_commands_as_sparse_json_lines_partitioned_by_route(spark, tmp_path):
    data_dir = write_network_folder(
        tmp_path, commands=feed(decision("NORTH", "approved") | {"dcn": "a"})
    )
    commands.export_commands(spark, data_dir, str(tmp_path))
    (json_path,) = (tmp_path / "Change Feed" / "route=transfer").glob("*.json")
    payload = json.loads(json_path.read_text())
    assert payload.keys() == {"seq", "dealer_code", "tracking_id", "body"}
    assert payload["body"] == MACHINE | {"status": "APPROVED"}


def test_approved_proposals_resolve_reconciliation_mismatches(spark, tmp_path):
    sale = upsert("b") | {"entry_id": 1, "dealer_code": "NORTH", "movement": "SALE"}
    data_dir = write_network_folder(
        tmp_path, ownership_records=[record("a")], dealer_ledger=[sale]
    )
    journals.reconcile_proposals(spark, data_dir, str(tmp_path))

    tables = Tables(spark, data_dir)
    proposals_df = spark.read.parquet(str(tmp_path / "Proposals"))
    approved_df = proposals_df.withColumn("principal", lit("loader"))
    run = merges.run_commands(
        approved_df, tables.registry(), tables.master(), data_dir, WRITING
    )
    assert collect_sorted_tuples(run.outcomes, "op", "outcome") == [
        ("EXPIRE", "OK"),
        ("UPSERT", "OK"),
    ]
    assert collect_sorted_tuples(
        journals.reconcile(spark, data_dir), "dcn", "verdict"
    ) == [("b", "MATCH")]


def test_rerun_list_contains_keys_that_still_fail(spark, sample_dir, tmp_path):
    failed_df = replies.rerun_failed(spark, sample_dir, str(tmp_path)).where(
        "outcome = 'failed'"
    )
    keys_df = read_keys(spark.read.parquet(str(tmp_path / "Rerun Keys")))
    assert not failed_df.isEmpty()
    assert collect_sorted_tuples(
        keys_df, "ordinal", "query_key"
    ) == collect_sorted_tuples(failed_df, "call_id", "query_key")
