"""Tests for validation, lookup and report jobs on small inputs with hand-computed results."""

import pytest

from fleetdeed.plans.catalog import JOBS
from tests.small_network import (
    MACHINE,
    expire,
    feed,
    write_network_folder,
    record,
    upsert,
)
from tests.support import collect_sorted_tuples

SERIAL = MACHINE["serial_number"]
MAKES = [
    {"make_code": "AA1", "make_name": "Alpha", "strict_serial": True},
    {"make_code": "BB2", "make_name": "Beta", "strict_serial": False},
]


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a job on the small network with the given tables.

    The function returns the job's rows as sorted tuples.
    """

    def run_job(job_name: str, **tables) -> list[tuple]:
        df = JOBS[job_name](
            spark, write_network_folder(tmp_path, makes=MAKES, **tables)
        )
        return collect_sorted_tuples(df, *df.columns)

    return run_job


def make_dealer(code: str, *make_aliases: tuple[str, str | None]) -> dict:
    mapping = [
        {"dealer_make_code": alias, "make_code": make} for alias, make in make_aliases
    ]
    return {"dealer_code": code, "dealer_makes": mapping}


def upsert_by_dealer_make(dcn: str, make_alias: str, **fields) -> dict:
    return upsert(dcn, make_code=None, dealer_make_code=make_alias, **fields)


def test_search_validation_reports_first_error(result):
    def equals_filter(name: str, *values: str) -> dict:
        return {
            "filter_type": "stringEquals",
            "property_name": name,
            "match_values": values,
        }

    cases = [
        ({"dcn": "a", "filters": [None]}, ("flat", 1, None)),
        ({"dcn": "\u200b "}, ("filters", 0, "NO_FILTER")),
        ({"dcn": "a", "asset_name": "b", "make_code": "c"}, ("flat", 3, "TOO_MANY")),
        ({"filters": [equals_filter("MAKECODE", "AA1")]}, ("filters", 1, "MAKE_ALONE")),
        (
            {"filters": [equals_filter("dcn", "a"), equals_filter("dcn", " ")]},
            ("filters", 2, "BAD_FILTER"),
        ),
        (
            {"filters": [equals_filter("DCN", "a")], "sort_by": ["x"]},
            ("filters", 1, "BAD_FILTER"),
        ),
        (
            {"dcn": "a", "sort_by": ["dcn"], "order_by": ["ASC", "ASC"]},
            ("flat", 1, "BAD_SORT"),
        ),
        (
            {"dcn": "a", "sort_by": ["dcn", "makeCode"], "order_by": ["DESC"]},
            ("flat", 1, None),
        ),
    ]
    requests = [request | {"request_id": n} for n, (request, _) in enumerate(cases)]
    rows = result("validate_searches", search_requests=requests)
    assert [row[1:] for row in rows] == [expected for _, expected in cases]


def test_field_validation_reports_every_invalid_upsert_field(result):
    commands = feed(
        upsert(
            "a", "hired", model_year="２００６", serial_number="AB-1", model="🚜" * 65
        ),
        upsert("a", make_code="BB2", serial_number="AB-1", base_asset_name="x" * 61),
        upsert("a", make_code="ZZZ", serial_number="?"),
        expire("a") | {"model_year": "06"},
    )
    assert result("validate_fields", commands=commands) == [
        (1, "model_year", "２００６", "400.216"),
        (1, "ownership_type", "HIRED", "BAD_TYPE"),
        (1, "serial_number", "AB-1", "BAD_SERIAL"),
        (2, "base_asset_name", "x" * 61, "TOO_LONG"),
    ]


def test_dealer_make_code_resolves_to_first_mapping_for_that_dealer(result):
    north = make_dealer("NORTH", ("A", "AA1"), ("A", "BB2"), ("N", None))
    commands = feed(
        *(upsert_by_dealer_make(*args) for args in ("aA", "cA", "dA", "aa", "aN")),
        upsert("a", dealer_make_code="A"),
        upsert("a", make_code=" "),
        upsert("a", make_code="aa1"),
    )
    rows = result(
        "resolve_make",
        commands=commands,
        dealers=[north, make_dealer("SOUTH", ("A", "BB2"))],
    )
    error_codes = [
        "400.208",
        "400.208",
        "400.209",
        "MAKE_AMBIGUOUS",
        "400.202",
        "400.209",
    ]
    assert rows[:2] == [(1, "AA1", "Alpha", None), (2, "BB2", "Beta", None)]
    assert rows[2:] == [
        (seq, None, None, code) for seq, code in enumerate(error_codes, 3)
    ]


def test_counts_commands_and_serials_per_invalid_account(result):
    north = {"dealer_code": "NORTH", "is_active": True}
    accounts = [north | {"dcn": "a", "is_active": False}, north | {"dcn": "b"}]
    commands = feed(
        expire("d"),
        upsert("a"),
        upsert("a"),
        upsert("b", serial_number=None),
        upsert("c"),
    )
    assert result("check_dcn", commands=commands * 2, dealer_customers=accounts) == [
        ("NORTH", "a", "INACTIVE", 2, 1, 2),
        ("NORTH", "b", "NO_CUSTOMER", 1, 0, 4),
        ("SOUTH", "c", "UNKNOWN", 1, 1, 5),
    ]


def test_new_record_requires_fields_unless_inserted_by_earlier_command(result):
    partial_upsert = upsert("b", None, model_year=None)
    commands = feed(
        upsert("a", model=None), partial_upsert, upsert("b"), upsert("b", model=None)
    )
    existing_records = [record("a", status="EXPIRED")]
    assert result(
        "check_new_record", commands=commands, ownership_records=existing_records
    ) == [
        (2, "ownership_type,model_year", False),
        (4, "model", True),
    ]


PASTED_KEY_TABLES = {
    "ownership_records": [
        record("c"),
        record("a", "SOLD"),
        record("b", status="EXPIRED"),
    ],
    "lookup_keys": [
        {
            "ordinal": n,
            "list_id": 1,
            "key_kind": kind,
            "party_number": "NORTH",
            "raw_key": key,
        }
        for n, (kind, key) in enumerate(
            [("serial", "Serials"), ("serial", 'x,"'), ("serial", SERIAL), ("dcn", "c")]
        )
    ],
}


def test_result_rows_preserve_input_key_order(result):
    assert result("input_order", **PASTED_KEY_TABLES) == [
        (1, "dcn", 2, 3, "", "", "", "NO ACTIVE RECORDS"),
        (1, "serial", 2, 1, "", "", "", "NOT IN REGISTRY"),
        (1, "serial", 3, 2, "AA1", SERIAL, "NORTH", ""),
        (1, "serial", 4, 2, "AA1", SERIAL, "SOUTH", ""),
    ]


def test_written_sheets_preserve_all_characters(result):
    machine_text = f"{SERIAL}{SERIAL}AA1Alpha"
    sheet_text = f'x,"NOT IN REGISTRY{machine_text}NORTHNorthaC1SOLDACTIVE{machine_text}SOUTHSouthC3OWNEDACTIVE'
    assert result("write_results", **PASTED_KEY_TABLES) == [
        ("Asset Lookup Results", 1, 3, 1, len(sheet_text)),
        ("Asset Lookup Results 2", 1, 3, 1, len(sheet_text)),
        ("DCN Lookup Results", 1, 1, 1, len("cNO ACTIVE RECORDS")),
    ]


SUBSCRIPTION_RECORDS = [
    record("b", has_subscription=False),
    record("d", has_subscription=True),
    record("b", serial_number="2", has_subscription=True),
    record("b", serial_number="3"),
    record("a", status="EXPIRED", serial_number="3", has_subscription=True),
]


def test_ownership_enrichment_adds_owner_and_preserves_row_count(result):
    entries = [
        MACHINE
        | {"entry_id": 1, "dealer_code": "WEST", "serial_number": f" {SERIAL}\ufeff"},
        *[MACHINE | {"entry_id": 2, "dealer_code": "SOUTH"}] * 2,
        MACHINE
        | {"entry_id": 3, "dealer_code": "WEST", "serial_number": SERIAL.lower()},
    ]
    assert result(
        "enrich_with_ownership",
        dealer_ledger=entries,
        ownership_records=SUBSCRIPTION_RECORDS,
    ) == [
        (1, "C2", "NORTH,WEST", True, True),
        *[(2, "C2", "NORTH,WEST", True, False)] * 2,
        (3, None, None, None, None),
    ]


def test_subscription_coverage_rolls_up_from_customer_to_network(result):
    assert result("subscription_coverage", ownership_records=SUBSCRIPTION_RECORDS) == [
        ("customer", "NORTH", "C2", 3, 1, 1, 1, 1 / 3),
        ("customer", "WEST", "C2", 1, 1, 0, 0, 1.0),
        ("dealer", "NORTH", "", 3, 1, 1, 1, 1 / 3),
        ("dealer", "WEST", "", 1, 1, 0, 0, 1.0),
        ("network", "", "", 4, 2, 1, 1, 0.5),
    ]


def test_subscription_gaps_flag_machines_covered_by_another_record(result):
    assert result("subscription_gaps", ownership_records=SUBSCRIPTION_RECORDS) == [
        ("AA1", SERIAL, "NORTH", "b", "C2", None, True, 1),
        ("AA1", "3", "NORTH", "b", "C2", None, False, 1),
    ]


def test_serials_with_multiple_makes_or_case_variants_are_ambiguous(result):
    records = [
        record("a", serial_number="X1"),
        record("c", serial_number="x1"),
        record("a", "SOLD", serial_number="Y1"),
        record("a", "SOLD", serial_number="y1", make_code="BB2"),
        record("a", serial_number="Z1"),
        record("a", status="EXPIRED", serial_number="z1"),
    ]
    assert result("ambiguous_serials", ownership_records=records) == [
        ("x1", 2, "AA1", True, 2),
        ("y1", 2, "AA1,BB2", False, 0),
    ]


def test_infers_dealer_makes_from_unambiguous_serials(result):
    machines = [("AA1", "1"), ("BB2", "2"), ("AA1", "3"), ("BB2", "3")]
    upsert_args = ["aA1", "aA2", "aA2", "aA3", "aB1", "cA2"]
    assert result(
        "infer_dealer_makes",
        assets=[
            {"make_code": make, "serial_number": serial} for make, serial in machines
        ],
        commands=feed(
            *(
                upsert_by_dealer_make(dcn, alias, serial_number=serial)
                for dcn, alias, serial in upsert_args
            )
        ),
        dealers=[make_dealer("NORTH", ("A", "AA1"), ("B", "BB2"))],
    ) == [
        ("NORTH", "A", "AA1", 1, 2, "AA1", "AGREES"),
        ("NORTH", "B", "AA1", 1, 1, "BB2", "CONFLICTS"),
        ("SOUTH", "A", "BB2", 1, 1, None, "UNMAPPED"),
    ]
