"""Tests for the stored lookup table: scan pruning and incremental refresh."""

from dataclasses import dataclass
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetdeed import Tables
from fleetdeed.operators.sql_functions import register_lookups
from fleetdeed.plans import merges, searches, sheets
from fleetdeed.settings import WRITING
from fleetdeed.sources import bucketed
from fleetdeed.sources.lookup_table import LookupTable, get_or_build_lookup_store
from fleetdeed.sources.registry_store import registry_store
from fleetdeed.sources.snapshots import SnapshotStore
from fleetdeed.streaming import lookups, registry_feed
from tests.small_network import (
    MACHINE,
    expire,
    feed,
    write_large_network_folder,
    write_network_folder,
    nth_serial,
    record,
    upsert,
)
from tests.support import arrow_table, table, collect_sorted_tuples
from tests.work import QueryProfile, get_executed_plan, count_stored_rows, stored_reads

PAGE_ROWS = 1000


@dataclass
class BuiltLookupTable:
    records: int
    table: LookupTable

    @property
    def buckets(self) -> int:
        return self.table.snapshot.layouts["by_serial"].base[0].buckets


@pytest.fixture(scope="module")
def two_sizes(spark, tmp_path_factory) -> list[BuiltLookupTable]:
    """Build two lookup tables with small buckets, the second with four times as many records."""

    def build_lookup_table(record_count: int) -> BuiltLookupTable:
        tables = Tables(
            spark,
            write_large_network_folder(tmp_path_factory.mktemp("large"), record_count),
        )
        return BuiltLookupTable(
            record_count, LookupTable(get_or_build_lookup_store(tables).latest())
        )

    with patch.object(bucketed, "BUCKET_BYTES", 64 << 10):
        return [build_lookup_table(20_000), build_lookup_table(80_000)]


def test_serial_lookup_pushes_down_filter_and_scans_at_most_two_pages(
    spark, two_sizes, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    serial = nth_serial(4321)
    for lookup in two_sizes:
        register_lookups(lookup.table)
        result_df = spark.sql(
            "SELECT * FROM lookup_serial(?, 'WEST')", [f"\u200b{serial.lower()} "]
        )
        profile = QueryProfile(result_df)
        assert (profile.rows_out, len(profile.scans), profile.buckets_read()) == (
            1,
            1,
            1,
        )
        assert profile.rows_read() <= 2 * PAGE_ROWS
        assert f"EqualTo(serial_key,{serial.lower()})" in get_executed_plan(result_df)
        assert collect_sorted_tuples(
            result_df, "serial_number", "make_name", "dcn"
        ) == [(serial, "Alpha", "")]


def test_bloom_filters_skip_all_rows_for_unknown_serials(spark, two_sizes):
    register_lookups(two_sizes[1].table)
    unknown_serials = [f"{nth_serial(n)}x" for n in range(5)] + [None, " "]
    profiles = [
        QueryProfile(spark.sql("SELECT * FROM lookup_serial(?, 'WEST')", [key]))
        for key in unknown_serials
    ]
    assert {(profile.rows_out, profile.rows_read()) for profile in profiles} == {(0, 0)}


def test_dcn_lookup_prunes_pages_for_small_accounts_and_parallelizes_large_ones(
    spark, two_sizes, scattered, configure, tmp_path
):
    for lookup in two_sizes:
        register_lookups(lookup.table)
        profile = QueryProfile(spark.sql("SELECT * FROM lookup_dcn('k77', 'NORTH')"))
        assert (profile.rows_out, len(profile.scans)) == (
            8,
            1,
        ) and profile.rows_read() <= 2 * PAGE_ROWS
        profile = QueryProfile(spark.sql("SELECT * FROM lookup_dcn('A', 'WEST')"))
        assert profile.rows_out == profile.rows_read() == 0

    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2})
    fleet_df = searches.lookup_dcn(
        spark, write_large_network_folder(tmp_path, 30_000), "A", "NORTH"
    )
    partition_sizes = [
        count for _, count in fleet_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4000


@pytest.mark.parametrize("few_keys", [256, 2], ids=["as filters", "by dynamic pruning"])
def test_small_batch_reads_scale_sublinearly_with_table_size(
    spark, two_sizes, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr(bucketed, "FEW_KEYS", few_keys)
    common_fields = {"list_id": 1, "key_kind": "serial", "party_number": "NORTH"}
    key_rows = [
        common_fields | {"ordinal": n, "raw_key": nth_serial(n)} for n in range(4)
    ]
    rows_read = []
    for lookup in two_sizes:
        store = SnapshotStore(spark, str(tmp_path / str(lookup.records)))
        with stored_reads() as reads:
            outputs = lookups.load_lookups(
                store, table(spark, "lookup_keys", key_rows), lookup.table
            )
        assert collect_sorted_tuples(outputs["results"], "ordinal", "note") == [
            (n, "") for n in range(4)
        ]
        assert ("dynamicpruning" in get_executed_plan(reads[0].select("*"))) == (
            few_keys < len(key_rows)
        )
        profiles = list(map(QueryProfile, reads))
        assert (
            sum(profile.buckets_read() for profile in profiles)
            <= len(key_rows)
            < lookup.buckets
        )
        rows_read.append(sum(profile.rows_read() for profile in profiles))
    assert 0 < rows_read[1] < 2 * rows_read[0]


def test_refresh_rewrites_exactly_the_affected_records(spark, tmp_path):
    lowercase_machine = MACHINE | {"serial_number": MACHINE["serial_number"].lower()}
    records = [record("a"), record("b", "SOLD", "EXPIRED"), record("c", "RENTAL")]
    records += [record("d", "LEASED"), record("d") | lowercase_machine]
    assets = [
        MACHINE | {"model": "old", "factory": {"model_year": "1999"}},
        lowercase_machine | {"model": "T"},
    ]
    tables = Tables(spark, write_large_network_folder(tmp_path, 5000, records, assets))
    store = registry_store(spark, tables.folder)
    master = tables.master()
    registry_feed.seed(store, tables.registry(), lookups_from=master)
    command_rows = feed(
        upsert("a", model="new"), expire("c"), upsert("b", "sold", model=None)
    )
    run = partial(
        merges.run_commands,
        table(spark, "commands", command_rows),
        tables.registry(),
        master,
    )

    def get_lookup_rows() -> list[tuple]:
        result_df = searches.lookup_serial(
            spark, tables.folder, MACHINE["serial_number"], "NORTH"
        )
        return collect_sorted_tuples(
            result_df, "dealer_code", "dcn", "model", "model_year"
        )

    def failing_write_part(self, name, *args, original_write=SnapshotStore.write_part):
        if name == "by_account":
            raise OSError("stopped for the test")
        return original_write(self, name, *args)

    before = get_lookup_rows()
    with patch.object(SnapshotStore, "write_part", failing_write_part), pytest.raises(
        OSError
    ):
        run(tables.folder, WRITING)
    assert get_lookup_rows() == before

    initial_row_count = count_stored_rows(store.root)
    for _ in range(2):
        run(tables.folder, WRITING)
        assert get_lookup_rows() == [
            ("NORTH", "a", "new", "1999"),
            ("NORTH", "b", "new", "1999"),
            ("WEST", "", "T", ""),
            ("WEST", "", "new", "1999"),
        ]
    assert searches.lookup_dcn(spark, tables.folder, "c", "SOUTH").isEmpty()
    assert count_stored_rows(store.root) - initial_row_count < 20


def test_sheets_refresh_lookup_table_and_rebuild_applies_renames(spark, tmp_path):
    cells = [
        ["Serial", "Make", "DCN", "Custom Name"],
        [MACHINE["serial_number"], "AA1", "a", "Bo"],
    ]
    sheet_rows = [
        {"sheet_id": 1, "row_no": row_no, "dealer_code": "NORTH", "cells": row}
        for row_no, row in enumerate(cells, 1)
    ]
    data_dir = write_network_folder(
        tmp_path, ownership_records=[record("a")], sheet_rows=sheet_rows
    )

    def get_lookup_rows() -> list[tuple]:
        result_df = searches.lookup_dcn(spark, data_dir, "a", "NORTH")
        return collect_sorted_tuples(result_df, "make_name", "asset_name")

    merges.rebuild_lookup_table(spark, data_dir, data_dir)
    sheets.batch_add_update(spark, data_dir, data_dir)
    renamed_makes = arrow_table("makes", [{"make_code": "AA1", "make_name": "Omega"}])
    pq.write_table(renamed_makes, Path(data_dir, "makes.parquet"))
    assert get_lookup_rows() == [("Alpha", "Bo")]
    merges.rebuild_lookup_table(spark, data_dir, data_dir)
    assert get_lookup_rows() == [("Omega", "Bo")]


def test_lookup_table_is_reused_until_source_tables_change(spark, tmp_path):
    output_dir = tmp_path / "out put's 100%"

    def count_matches() -> int:
        return searches.lookup_dcn(
            spark, data_dir, "a", "NORTH", str(output_dir)
        ).count()

    data_dir = write_network_folder(tmp_path, ownership_records=[record("a")])
    assert (count_matches(), count_matches(), count_stored_rows(output_dir)) == (
        1,
        1,
        2,
    )
    write_network_folder(
        tmp_path, ownership_records=[record("a"), record("a", serial_number="2")]
    )
    assert count_matches() == 2
