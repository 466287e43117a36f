"""Tests for master data with a stored registry: name syncing and per-batch account filtering."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from fleetdeed import Tables
from fleetdeed.operators.commands import normalize
from fleetdeed.operators.validation import validate
from fleetdeed.plans import sheets
from fleetdeed.settings import WRITING
from fleetdeed.sources.lookup_names import NAME_CHANGES_TABLE, sync_names
from fleetdeed.sources.lookup_table import LookupTable, build_lookup_replacements
from fleetdeed.sources.registry_store import registry_store, read_stored_registry
from fleetdeed.sources.scratch import materialize
from fleetdeed.streaming.registry_feed import seed
from tests.small_network import (
    feed,
    write_large_network_folder,
    write_network_folder,
    record,
    upsert,
)
from tests.support import assert_same_rows, collect_rows, table, collect_sorted_tuples
from tests.work import QueryProfile, count_stored_rows

ACCOUNT_COUNT = 50_000


def test_sync_names_rewrites_only_affected_rows_and_matches_full_rebuild(
    spark, tmp_path
):
    records = [record("b"), record("c", "RENTAL"), record("d", make_code="BB2")]
    tables = Tables(spark, write_large_network_folder(tmp_path, 3000, records))
    store = registry_store(spark, str(tmp_path))
    master = tables.master()
    initial_snapshot = seed(store, tables.registry(), lookups_from=master)
    initial_row_count = count_stored_rows(store.root)
    # Add a missing make, remove its only dealer, and name a previously unnamed account.
    updated_master = replace(
        master,
        makes=master.makes.union(
            table(spark, "makes", [{"make_code": "BB2", "make_name": "B"}])
        ),
        dealers=master.dealers.where("dealer_code != 'WEST'"),
        accounts=master.accounts.withColumn("dcn_name", when(col("dcn") == "b", "Bo")),
    )

    assert sorted(map(tuple, sync_names(store, updated_master).collect())) == [
        ("dcn_name", None, "NORTH", "b", "", "Bo", 1),
        ("dealer_name", None, "WEST", None, "West", "", 1),
        ("make_name", "BB2", None, None, "", "B", 1),
    ]
    assert (
        count_stored_rows(store.root) - initial_row_count
        == 2 * 2 + store.latest()[NAME_CHANGES_TABLE].count()
        == 7
    )
    rebuilt_rows = collect_rows(
        build_lookup_replacements(
            read_stored_registry(initial_snapshot), updated_master
        )["by_serial"].rows
    )
    for key_kind in ("serial", "dcn"):
        assert_same_rows(LookupTable(store.latest()).records(key_kind), rebuilt_rows)

    assert sync_names(store, updated_master).isEmpty()
    assert store.latest().version == initial_snapshot.version + 1


@pytest.fixture(scope="module")
def many_accounts(spark, tmp_path_factory) -> Tables:
    accounts = [
        {
            "dealer_code": "NORTH",
            "dcn": f"K{n}",
            "ccid": f"C{n}",
            "is_active": n % 2 == 0,
        }
        for n in range(ACCOUNT_COUNT)
    ]
    return Tables(
        spark,
        write_network_folder(
            tmp_path_factory.mktemp("many"), dealer_customers=accounts
        ),
    )


@pytest.mark.parametrize("size", [3, 600])
def test_batch_validation_avoids_shuffling_all_accounts(
    spark, many_accounts, configure, size
):
    master = many_accounts.master()
    dcns = [None, "unknown", *(f"K{n}" for n in range(size))]
    command_rows = feed(*(upsert("a") | {"dcn": dcn} for dcn in dcns))
    commands_df = materialize(
        normalize(table(spark, "commands", command_rows)).coalesce(1)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})

    pruned_df, unpruned_df = (
        validate(commands_df, master_data)
        for master_data in (master.near(commands_df), master)
    )
    assert (
        QueryProfile(pruned_df).rows_shuffled()
        <= 3 * len(command_rows)
        < ACCOUNT_COUNT / 2
    )
    assert QueryProfile(unpruned_df).rows_shuffled() >= ACCOUNT_COUNT / 2
    assert_same_rows(pruned_df, collect_rows(unpruned_df))


@pytest.mark.parametrize("size", [4, 600])
def test_sheet_validation_uses_only_referenced_accounts(
    spark, many_accounts, tmp_path, configure, size
):
    header = ["Serial", "Make", "DCN", "Type", "Model", "Year"]
    data_rows = [
        [f"2AB{n:05}", "AA1", f" K{n} ", "owned", "M1", "2006"] for n in range(size)
    ]
    sheet_rows = [
        {"sheet_id": 1, "dealer_code": "NORTH", "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate([header, *data_rows], 1)
    ]
    inputs = (
        table(spark, "sheet_rows", sheet_rows),
        many_accounts.registry(),
        many_accounts.master(),
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})

    with patch.object(sheets, "screen", wraps=sheets.screen) as screen_spy:
        result_df = sheets.apply_sheets(*inputs, str(tmp_path), WRITING)
    assert screen_spy.call_args.args[1].accounts.count() == size
    assert collect_sorted_tuples(result_df, "row_no", "error_code") == [
        (n + 2, "400.210" if n % 2 else None) for n in range(size)
    ]
