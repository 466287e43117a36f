"""Tests for read, shuffle and write volumes of batch and streaming loads on a stored registry."""

from functools import partial

import pytest
from pyspark.sql.functions import col, expr, when

from fleetdeed import Tables
from fleetdeed.operators.commands import normalize
from fleetdeed.operators.merge.openings import get_working_set
from fleetdeed.operators.validation import filter_valid, validate
from fleetdeed.plans import merges
from fleetdeed.settings import WRITING
from fleetdeed.sources import bucketed
from fleetdeed.sources.registry_store import registry_store, read_stored_registry
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Replace, SnapshotStore
from fleetdeed.streaming import registry_feed
from tests.small_network import (
    decision,
    feed,
    write_large_network_folder,
    nth_serial,
    record,
    upsert,
)
from tests.support import table, collect_sorted_tuples
from tests.work import QueryProfile, get_executed_plan, count_stored_rows, stored_reads

RECORD_COUNT = 60_000


@pytest.fixture
def seeded(spark, tmp_path, monkeypatch) -> tuple[SnapshotStore, Tables]:
    """Return a store seeded with a registry and inbox in small buckets, plus its source tables."""
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 64 << 10)
    tables = Tables(
        spark, write_large_network_folder(tmp_path, RECORD_COUNT, [record("a")])
    )
    store = registry_store(spark, str(tmp_path))
    registry_feed.seed(store, tables.registry(), with_inbox=True)
    return store, tables


def test_interleaved_micro_batches_and_small_runs_read_and_write_few_rows(
    spark, seeded, tmp_path
):
    store, tables = seeded
    seed, master = store.latest(), tables.master()
    (num_buckets,) = {
        seed.layouts[name].base[0].buckets for name in ("assets", "records", "requests")
    }
    assert num_buckets > 8

    def run_batch_job(batch_df) -> None:
        merges.run_commands(batch_df, tables.registry(), master, str(tmp_path), WRITING)

    run_micro_batch = partial(
        registry_feed.load_increment, store, master=master, settings=WRITING
    )
    commands = feed(upsert("c"), decision("NORTH", "REJECTED", "ours"), upsert("d"))
    inboxes = []
    for load, command in zip(
        (run_micro_batch, run_batch_job, run_micro_batch), commands
    ):
        count_before = count_stored_rows(store.root)
        with stored_reads() as reads:
            load(table(spark, "commands", [command]))
        assert 0 < sum(QueryProfile(df).rows_read() for df in reads) < 2100
        assert count_stored_rows(store.root) - count_before < 10
        inboxes.append(
            collect_sorted_tuples(store.latest()["inbox"], "side", "dealer_code")
        )

    received = "RECEIVED", "NORTH"
    assert inboxes == [[received, ("SENT", "SOUTH")], [], [received, ("SENT", "WEST")]]
    assert store.latest()["records"].count() == RECORD_COUNT + 3


def test_large_run_uses_bucketed_join_without_shuffling_stored_tables(
    spark, seeded, configure
):
    store, tables = seeded
    upserts = feed(*(upsert("b", serial_number=nth_serial(n)) for n in range(2000)))
    validated_df = validate(
        normalize(table(spark, "commands", upserts)), tables.master()
    )
    commands = materialize(filter_valid(validated_df))
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 50}
    )

    registry_subset = read_stored_registry(store.latest(), commands)
    for profile in map(QueryProfile, (registry_subset.assets, registry_subset.records)):
        assert profile.rows_out == len(upserts) and profile.rows_read() >= RECORD_COUNT
        assert all(scan.bucketedScan() for scan in profile.stored_scans)
        assert profile.rows_shuffled() < 3 * len(upserts)
    assert (
        QueryProfile(get_working_set(registry_subset, commands).records).rows_shuffled()
        < 8 * len(upserts)
        < RECORD_COUNT
    )


def test_stored_table_lookup_uses_skew_join_for_hot_serial(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 16 << 10)
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    serial = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("serial")
    df = spark.range(30_000, numPartitions=8).select(
        "id", serial, expr("md5(string(id)) note")
    )
    store = SnapshotStore(spark, str(tmp_path))
    snapshot = store.commit(
        store.latest(), {"rows": Replace(df, ["id"], "serial", size=500_000)}
    )

    matched_df = snapshot.near("rows", df.where("id < 900"))
    assert "skew=true" in get_executed_plan(matched_df)
    assert matched_df.count() == 10_600
