"""Example-based tests for text cleaning, key lists, single searches and SQL lookup functions."""

import json
from pathlib import Path

import pytest

from fleetdeed import Settings, Tables
from fleetdeed.functions.text import cleaned
from fleetdeed.operators.search import search_once
from fleetdeed.operators.sql_functions import register_lookups
from fleetdeed.plans import lookups, searches
from fleetdeed.sources.lookup_table import LookupTable, get_or_build_lookup_store
from tests.small_network import MACHINE, write_network_folder, record
from tests.support import make_timestamp, collect_sorted_tuples

SERIAL = MACHINE["serial_number"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    raw_keys = {
        1: ["Serial No", " ", SERIAL.lower(), "SERIAL1", SERIAL],
        2: [None, "serials"],
    }
    key_rows = [
        dict(ordinal=10 * list_id + n, list_id=list_id, key_kind="serial", raw_key=key)
        | {"party_number": "SOUTH"}
        for list_id, keys in raw_keys.items()
        for n, key in enumerate(keys)
    ]
    requests = [
        {"serial_number": SERIAL, "response_attributes": ["ownership.ccid"]},
        {"make_code": "AA1"},
    ]
    data_dir = write_network_folder(
        tmp_path_factory.mktemp("searching"),
        ownership_records=[
            record("a", base_asset_name="Loader", custom_asset_name="Bertha"),
            record("b", status="EXPIRED"),
            record("c", "RENTAL", base_asset_name="Loader", custom_asset_name=""),
        ],
        lookup_keys=key_rows,
        search_requests=[
            row | {"request_id": n, "ts": make_timestamp()}
            for n, row in enumerate(requests)
        ],
    )
    return Tables(spark, data_dir)


def read_json_lines(directory: Path) -> list[dict]:
    files = sorted(directory.glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_cleaning_removes_only_paste_artifacts_and_is_idempotent(spark):
    # These malformed identifiers are synthetic test data.
    cases = [
        ("\N{BOM}\N{NBSP}A\N{ZWSP}\N{ZWNJ}\N{ZWJ}B\tC-1\r\n", "AB C-1"),
        ("A\r\nb", "A  b"),
        ("\N{EM SPACE}007 ", "\N{EM SPACE}007"),
        (" \N{ZWSP} ", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, wanted string")
    result = df.select(cleaned("raw"), cleaned(cleaned("raw")), "wanted")
    for cleaned_once, cleaned_twice, expected in result.collect():
        assert cleaned_once == cleaned_twice == expected


def test_batch_lookup_writes_ordered_results_counts_and_errors(spark, tables, tmp_path):
    lookups.batch_lookup_serial(spark, tables.folder, str(tmp_path))

    files = sorted((tmp_path / "Asset Lookup Results").glob("*.parquet"))
    rows = [row for file in files for row in spark.read.parquet(str(file)).collect()]
    assert [(row.ordinal, row.asset_name, row.dcn, row.note) for row in rows] == [
        (12, "Bertha", "", ""),
        (12, "Loader", "c", ""),
        (13, "", "", "NOT IN REGISTRY"),
        (14, "Bertha", "", ""),
        (14, "Loader", "c", ""),
    ]
    counts_df = spark.read.parquet(str(tmp_path / "Lookup Tally"))
    assert collect_sorted_tuples(counts_df, *counts_df.columns) == [
        (1, "serial", 3, 2, 1, 4),
        (2, "serial", 0, 0, 0, 0),
    ]
    errors_df = spark.read.parquet(str(tmp_path / "List Errors"))
    assert collect_sorted_tuples(errors_df, "list_id", "error_code") == [(2, "NO_KEYS")]


NAME_FILTER = {"filter_type": "stringEquals", "property_name": "assetName"}
DCN_FILTER = {"filter_type": "stringEquals", "property_name": "dcn"}
FILLERS = [str(number) for number in range(20_000)]
LONG_FILTERS = [
    NAME_FILTER | {"match_values": ["Bertha", "Loader", *FILLERS]},
    DCN_FILTER | {"match_values": ["a", "c", *FILLERS]},
]


@pytest.mark.parametrize(
    "settings, arguments, wanted",
    [
        (
            Settings(),
            {"serial_number": SERIAL, "party_number": "SOUTH", "sort_by": ["dcn"]},
            [(1, "SOUTH", "c"), (2, "NORTH", "")],
        ),
        (
            Settings(default_dealer="NORTH"),
            {"filters": LONG_FILTERS},
            [(1, "NORTH", "a")],
        ),
        (Settings(forced_dealer="NORTH"), {"dcn": "c", "party_number": "SOUTH"}, []),
        (
            Settings(default_dealer="SOUTH"),
            {"filters": [NAME_FILTER | {"match_values": ["loader", "LOADER", None]}]},
            [(1, "SOUTH", "c")],
        ),
    ],
)
def test_search_once_returns_matching_records(tables, settings, arguments, wanted):
    result = search_once(tables.registry(), tables.master(), settings, **arguments)
    assert collect_sorted_tuples(result, "position", "dealer_code", "dcn") == wanted


@pytest.mark.parametrize(
    "arguments, code",
    [
        ({"serial_number": " "}, "NO_FILTER"),
        ({"make_code": "AA1"}, "MAKE_ALONE"),
        ({"dcn": "a", "serial_number": SERIAL, "make_code": "AA1"}, "TOO_MANY"),
        ({"filters": [NAME_FILTER]}, "BAD_FILTER"),
        ({"dcn": "a", "order_by": ["ASC"]}, "BAD_SORT"),
        ({"dcn": "a"}, "PARTY_REQUIRED"),
    ],
)
def test_search_once_raises_on_invalid_arguments(tables, arguments, code):
    with pytest.raises(ValueError, match=code):
        search_once(
            tables.registry(),
            tables.master(),
            Settings(default_dealer=None),
            **arguments,
        )


@pytest.mark.parametrize(
    "function, key, dealer, wanted",
    [
        (
            "lookup_serial",
            f"\N{BOM}{SERIAL.lower()}\t",
            "NORTH",
            [("NORTH", "a"), ("SOUTH", "")],
        ),
        ("lookup_serial", None, "NORTH", []),
        ("lookup_serial", "' OR true --", "NORTH", []),
        ("lookup_dcn", " C", "SOUTH", [("SOUTH", "c")]),
        ("lookup_dcn", "c", "NORTH", []),
    ],
)
def test_sql_lookup_functions_handle_arbitrary_input(
    spark, tables, function, key, dealer, wanted
):
    register_lookups(LookupTable(get_or_build_lookup_store(tables).latest()))
    result = spark.sql(f"SELECT * FROM {function}(?, ?)", [key, dealer])
    assert collect_sorted_tuples(result, "dealer_code", "dcn") == wanted


def test_select_attributes_omits_unselected_fields_from_output(spark, tables, tmp_path):
    searches.select_attributes(spark, tables.folder, str(tmp_path))
    assert sorted(read_json_lines(tmp_path / "Trimmed Records"), key=str) == [
        {"request_id": 0, "position": 1, "ownership": {"ccid": "C1"}},
        {"request_id": 0, "position": 2, "ownership": {"ccid": "C3"}},
    ]
    invalid_df = spark.read.parquet(str(tmp_path / "Invalid Searches"))
    assert collect_sorted_tuples(invalid_df, "request_id", "error_code") == [
        (1, "MAKE_ALONE")
    ]


def test_stored_responses_redact_other_dealers_customer_numbers(
    spark, tables, tmp_path
):
    searches.proxy_search(spark, tables.folder, str(tmp_path), dealer="SOUTH")
    searches.assemble_records(spark, tables.folder, str(tmp_path), dealer="SOUTH")
    for name in ("Records", "Published Records"):
        associations = [
            row["ownership"]["dealerAssociation"]
            for row in read_json_lines(tmp_path / name)
        ]
        dcn_by_dealer = {
            assoc["dealerCode"]: assoc.get("dcn") for assoc in associations
        }
        assert dcn_by_dealer == {"NORTH": None, "SOUTH": "c"}
    errors = [
        response
        for response in read_json_lines(tmp_path / "Replies")
        if "error" in response
    ]
    assert [
        (response["request_id"], response["status_code"]) for response in errors
    ] == [(1, 400)]


def test_lookup_output_is_sorted_by_customer_number_even_when_redacted(spark, tmp_path):
    dcns = [f"{n * 7 % 20:02}" for n in range(20)]
    records = [record("c", "RENTAL", ccid=dcn) | {"dcn": dcn} for dcn in dcns]
    key = dict(
        ordinal=1, list_id=1, key_kind="serial", party_number="NORTH", raw_key=SERIAL
    )
    data_dir = write_network_folder(
        tmp_path, ownership_records=records, lookup_keys=[key]
    )
    result = lookups.batch_lookup_serial(spark, data_dir).select(
        "dcn", "ccid", "_metadata"
    )
    stored_rows = result.orderBy("_metadata.file_name", "_metadata.row_index").collect()
    assert [(row.dcn, row.ccid) for row in stored_rows] == [
        ("", dcn) for dcn in sorted(dcns)
    ]
