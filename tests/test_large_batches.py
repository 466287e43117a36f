"""Test scan, shuffle and write volumes for batches that are large relative to the stored tables."""

from unittest.mock import patch

import pytest

from fleetdeed import Tables
from fleetdeed.settings import WRITING
from fleetdeed.sources import bucketed
from fleetdeed.sources.lookup_table import LookupTable, build_lookup_replacements
from fleetdeed.sources.registry_store import read_stored_registry
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Append, Replace, SnapshotStore, Upsert
from fleetdeed.streaming import registry_feed
from fleetdeed.streaming.feeds import filter_new_rows
from tests.small_network import (
    MACHINE,
    expire,
    feed,
    write_network_folder,
    record,
    upsert,
)
from tests.support import assert_same_rows, collect_rows, table, collect_sorted_tuples
from tests.work import QueryProfile, get_executed_plan, count_stored_rows


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def much_rented(spark, tmp_path) -> Tables:
    """Build input tables for a single machine with one owner and 300 rental records."""
    rentals = [record("b", "RENTAL") | {"dcn": f"K{n}"} for n in range(299)]
    records = [record("a"), record("b", "RENTAL"), *rentals]
    assets = [MACHINE | {"model": "M1", "model_year": "2006"}]
    return Tables(
        spark, write_network_folder(tmp_path, ownership_records=records, assets=assets)
    )


def test_only_changed_rows_are_written_and_refreshed(spark, store, much_rented):
    master = much_rented.master()
    registry_feed.seed(store, much_rented.registry(), lookups_from=master)
    commands_df = table(
        spark, "commands", feed(upsert("a"), expire("b"), upsert("c", "leased"))
    )
    snapshot = registry_feed.load_increment(store, commands_df, master, WRITING)

    for name, expected_count in {
        "assets": 0,
        "records": 2,
        "by_serial": 2,
        "by_account": 2,
    }.items():
        (part,) = snapshot.layouts[name].recent
        assert count_stored_rows(f"{store.root}/{part.folder}") == expected_count
    rebuilt_rows = collect_rows(
        build_lookup_replacements(read_stored_registry(snapshot), master)[
            "by_serial"
        ].rows
    )
    assert_same_rows(LookupTable(snapshot).records(), rebuilt_rows)


def test_replay_receives_claims_and_target_records_without_rescan(
    spark, store, much_rented
):
    registry_feed.seed(store, much_rented.registry())
    dcns = [f"K{n}" for n in range(10)]
    commands_df = table(
        spark, "commands", feed(*(expire("b") | {"dcn": dcn} for dcn in dcns))
    )
    replayed_dcns = []

    def replay_spy(working_set, *args, original=registry_feed.replay_working):
        assert not any(store.root in file for file in working_set.records.inputFiles())
        replayed_dcns.extend(
            dcn for (dcn,) in collect_sorted_tuples(working_set.records, "dcn")
        )
        return original(working_set, *args)

    with patch.object(registry_feed, "replay_working", replay_spy):
        snapshot = registry_feed.load_increment(
            store, commands_df, much_rented.master(), WRITING
        )
    assert replayed_dcns == [*dcns, "a"]
    assert snapshot["records"].where("status = 'EXPIRED'").count() == len(dcns)


def test_reading_deduplicated_batch_does_not_rescan_log(spark, store):
    snapshot = store.commit(
        store.latest(), {"log": Append(spark.range(100))}, high_water=99
    )
    new_df, high_water = filter_new_rows(spark.range(90, 103), "id", snapshot, "log")
    assert (collect_sorted_tuples(new_df, "id"), high_water) == (
        [(100,), (101,), (102,)],
        102,
    )
    assert not any(store.root in file for file in new_df.inputFiles())


def test_inbox_reuses_merged_rows_and_keeps_unchanged_owner(spark, store, much_rented):
    registry_feed.seed(store, much_rented.registry(), with_inbox=True)
    commands_df = table(spark, "commands", feed(upsert("c")))
    transfers = registry_feed.transfers

    def inbox_spy(requests, records, original=transfers.inbox):
        assert "max_by" not in get_executed_plan(records)
        return original(requests, records)

    with patch.object(transfers, "inbox", inbox_spy):
        snapshot = registry_feed.load_increment(
            store, commands_df, much_rented.master(), WRITING
        )
    inbox_rows = collect_sorted_tuples(snapshot["inbox"], "side", "dealer_code")
    assert inbox_rows == [("RECEIVED", "NORTH"), ("SENT", "SOUTH")]


def test_skips_account_pruning_when_batch_is_larger_than_accounts(
    spark, much_rented, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    master = much_rented.master()
    assert (
        master.near(materialize(spark.range(20_000).selectExpr("string(id) AS dcn")))
        is master
    )


def test_large_patches_are_applied_without_shuffling_base_table(
    spark, store, configure
):
    def make_df(start: int, stop: int, load_id: int):
        return spark.range(start, stop).selectExpr(
            "id", "id DIV 3 AS serial", f"{load_id} AS load"
        )

    key = ["id", "serial"]
    snapshot = store.commit(
        store.latest(), {"rows": Replace(make_df(0, 3000, 0), key, "serial")}
    )
    snapshot = store.commit(
        snapshot, {"rows": Upsert(make_df(0, 100, 1), key, "serial")}
    )
    final_upsert = Upsert(
        make_df(50, 70, 2), key, "serial", cleared=make_df(60, 110, 2)
    )
    snapshot = store.commit(snapshot, {"rows": final_upsert})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    expected = [(n, 1 + (n >= 50)) for n in range(70)] + [
        (n, 0) for n in range(110, 3000)
    ]
    assert collect_sorted_tuples(snapshot["rows"], "id", "load") == expected
    assert QueryProfile(snapshot["rows"]).rows_shuffled() == 100 + 20 + 50
    pruned_df = snapshot.near("rows", make_df(0, 1500, 0))
    assert collect_sorted_tuples(pruned_df, "id", "load") == [
        row for row in expected if row[0] < 1500
    ]


def test_skewed_table_shuffles_only_the_oversized_bucket(
    spark, store, configure, monkeypatch
):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 16 << 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) dcn", "md5(string(id)) note"
    )
    snapshot = store.commit(
        store.latest(), {"rows": Replace(skewed_df, ["id"], "dcn", size=500_000)}
    )

    profile = QueryProfile(snapshot.near("rows", skewed_df.where("id < 900")))
    assert profile.rows_out == 10_600 and profile.rows_shuffled() < 15_000
