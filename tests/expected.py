"""Expected results of the jobs that modify the registry, from the sequential reference registry."""

from functools import cache

from fleetdeed.functions.records import RECORD_FIELDS
from fleetdeed.plans.sql import build_statement
from tests.serial_registry import (
    FIRST_DELIVERIES,
    NAMES,
    RECORD_KEY,
    SHEETS_AS_COMMANDS,
    SequentialRegistry,
    checked_commands,
)
from tests.support import sql_rows


def command_results(data_dir: str) -> dict[str, list[dict]]:
    """Return the expected rows of each command feed job, by name. Rows may have extra columns."""
    commands = checked_commands(data_dir)
    registry = SequentialRegistry(data_dir)

    def apply_single_op(op: str) -> list[dict]:
        results = SequentialRegistry(data_dir).apply(
            [row for row in commands if row["op"] == op]
        )
        return [row for row in results if row["valid"]]

    return {
        "apply_commands": registry.apply(commands),
        "registry_after_commands": registry.records(),
        "guard_metadata": registry.assets(),
        "refresh_lookup_table": lookup_rows(data_dir, registry),
        "transfer_audit_trail": registry.requests(),
        "ownership_history": registry.periods,
        "registry_change_feed": _diff_rows(SequentialRegistry(data_dir), registry),
        "add_update_records": apply_single_op("UPSERT"),
        "expire_records": apply_single_op("EXPIRE"),
        "decide_transfers": apply_single_op("TRANSFER"),
        "rerun_until_stable": SequentialRegistry(data_dir).retry(commands),
    }


def lookup_rows(data_dir: str, registry: SequentialRegistry) -> list[dict]:
    """Return the active and pending records with lowercased keys and all report columns."""
    assets_by_key = {
        (row["make_code"], row["serial_number"]): row for row in registry.assets()
    }
    rows = []
    for record in (
        row for row in registry.records() if row["status"] in ("ACTIVE", "PENDING")
    ):
        make, serial, dealer, dcn = map(record.get, RECORD_KEY)
        enriched = assets_by_key.get((make, serial), {}) | _load_rows_by_key(
            data_dir, "makes", 1
        ).get((make,), {})
        enriched |= _load_rows_by_key(data_dir, "dealers", 1).get((dealer,), {})
        enriched |= (
            _load_rows_by_key(data_dir, "dealer_customers", 2).get((dealer, dcn), {})
            | record
        )
        enriched["asset_name"] = (
            record["custom_asset_name"] or record["base_asset_name"]
        )
        keys = {"serial_key": serial.lower(), "dcn_key": dcn.lower()}
        rows.append(keys | {name: enriched.get(name) or "" for name in RECORD_FIELDS})
    return rows


def delivery_outcomes(data_dir: str, registry: SequentialRegistry) -> list[dict]:
    """Apply deliveries one at a time in arrival order, rejecting stale commands."""
    commands = {row["seq"]: row for row in checked_commands(data_dir, FIRST_DELIVERIES)}
    max_seqs, outcomes = {}, []
    for delivery in sql_rows(data_dir, f"{FIRST_DELIVERIES} ORDER BY delivery_id"):
        seq = delivery["seq"]
        command = commands[delivery["seq"]] | {"overtaken_by": None}
        if not (command["skipped_for"] or command["failed_for"]):
            machine_key = command["make_code"], command["serial_number"]
            max_seqs[machine_key] = max(seq, max_seqs.get(machine_key, seq))
            if max_seqs[machine_key] > seq:
                command |= {
                    "failed_for": "STALE_COMMAND",
                    "overtaken_by": max_seqs[machine_key],
                }
        outcomes += registry.apply([command])
    return outcomes


def sheet_results(data_dir: str) -> dict[str, list[dict]]:
    """Return the expected rows of each add/update sheet job, by name. Rows may have extra columns."""
    commands = checked_commands(data_dir, SHEETS_AS_COMMANDS)
    registry = SequentialRegistry(data_dir)
    first_run = [_as_sheet_row(row) for row in registry.apply(commands)]
    failed = [row for row in first_run if row["outcome"] == "FAILED"]
    merged = [row for row in first_run if row["outcome"] != "FAILED"] + registry.apply(
        failed
    )

    headers = {
        row["sheet_id"]: row
        for row in sql_rows(data_dir, build_statement("sheet_headers"))
    }
    sheet_rows = sql_rows(data_dir, "FROM sheet_rows")
    result_texts = {
        (row["sheet_id"], row["row_no"]): row["result"] for row in first_run
    }
    readable_rows = (row for row in sheet_rows if row["sheet_id"] in headers)
    sheet_ids = {row["sheet_id"] for row in sheet_rows}
    return {
        "batch_add_update": first_run,
        "rerun_add_update": merged,
        "annotate_rows": [
            _annotate_row(row, headers[row["sheet_id"]], result_texts)
            for row in readable_rows
        ],
        "write_tally": [
            _summarize_sheet(sheet_id, sheet_id in headers, first_run)
            for sheet_id in sheet_ids
        ],
    }


@cache
def _load_rows_by_key(data_dir: str, table: str, key_columns: int) -> dict[tuple, dict]:
    return {
        tuple(row.values())[:key_columns]: row
        for row in sql_rows(data_dir, f"FROM {table}")
    }


def _diff_rows(before: SequentialRegistry, after: SequentialRegistry) -> list[dict]:
    old_by_key = {tuple(map(row.get, RECORD_KEY)): row for row in before.records()}
    rows = []
    for new in after.records():
        old = old_by_key.get(tuple(map(new.get, RECORD_KEY)), {})
        changed_fields = [
            f
            for f in ("ccid", "ownership_type", "status", *NAMES)
            if new[f] != old.get(f)
        ]
        if changed_fields:
            change = {
                "change_kind": "UPDATE" if old else "INSERT",
                "old_status": old.get("status"),
            }
            change |= {
                "changed_fields": ",".join(changed_fields),
                "new_status": new["status"],
            }
            rows.append(new | change)
    return rows


def _as_sheet_row(row: dict) -> dict:
    sheet_id, row_no = map(int, row["tracking_id"].split())
    if row["outcome"] == "OK":
        text = f"OK (200) - {row['record_status']}"
    elif row["outcome"] == "FAILED":
        text = f"FAILED 400: {row['error_code']}"
    elif row["dcn"] is None:
        text = "SKIPPED: Serial and DCN are required."
    else:
        text = "SKIPPED: provide Make Code or Dealer Make Code."
    return dict(
        row, sheet_id=sheet_id, row_no=row_no, result=text, first_outcome=row["outcome"]
    )


def _annotate_row(row: dict, header: dict, result_texts: dict) -> dict:
    cells = dict(enumerate(row["cells"] or [], 1))
    if "result" in header["h"]:
        column = header["h"].index("result") + 1
    else:
        column = (
            max(index for index, title in enumerate(header["titles"], 1) if title) + 1
        )
        if row["row_no"] == 1:
            cells[column] = "Result"
    cell = result_texts.get((row["sheet_id"], row["row_no"]), cells.get(column) or "")
    return dict(row, result_column=column, result_cell=cell)


def _summarize_sheet(sheet_id: int, is_readable: bool, results: list[dict]) -> dict:
    result_texts = [row["result"] for row in results if row["sheet_id"] == sheet_id]
    return {
        "sheet_id": sheet_id,
        "sheet_state": (
            "RUN" if result_texts else "NO_ROWS" if is_readable else "NO_SERIAL_COLUMN"
        ),
        "processed_rows": len(result_texts),
        "ok_rows": sum(text.startswith("OK") for text in result_texts),
        "failed_rows": sum(text.startswith("FAILED") for text in result_texts),
        "skipped_rows": sum(text.startswith("SKIPPED") for text in result_texts),
        "pending_rows": sum(text.endswith("- PENDING") for text in result_texts),
    }
