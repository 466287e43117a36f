"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from fleetdeed.cli import STREAMS, main
from fleetdeed.plans.catalog import JOBS
from fleetdeed.sources.registry_store import registry_store
from fleetdeed.sources.snapshots import SnapshotStore
from tests.small_network import MACHINE, feed, write_network_folder, record, upsert
from tests.support import arrow_table, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on the small network and returns its stdout."""
    data_dir = write_network_folder(
        tmp_path, ownership_records=[record("a")], commands=feed(upsert("c"))
    )

    def run_command(*args: str) -> str:
        main([*args, "--data", data_dir, "--output", str(tmp_path / "out")])
        return capsys.readouterr().out.strip()

    return run_command


def test_every_job_is_listed_with_a_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_writes_are_disabled_by_default(spark, run):
    rejected_df = spark.read.parquet(run("run", "apply_commands"))
    assert collect_sorted_tuples(rejected_df, "error_code") == [("writes_disabled",)]
    applied_df = spark.read.parquet(run("run", "apply_commands", "--enable-writes"))
    assert collect_sorted_tuples(applied_df, "record_status") == [("PENDING",)]


def test_job_accepts_only_known_options(spark, run):
    result_df = spark.read.json(
        run("run", "lookup_dcn", "dcn=A", "dealer=NORTH", "--format", "json")
    )
    assert collect_sorted_tuples(result_df, "serial_number") == [
        (MACHINE["serial_number"],)
    ]
    with pytest.raises(SystemExit, match="no option"):
        run("run", "lookup_dcn", "colour=red")


def test_search_writes_matches_and_rejects_make_only_filter(spark, run):
    path = run("search", "--dcn", "a", "--force-dealer", "NORTH", "--format", "csv")
    assert collect_sorted_tuples(spark.read.csv(path, header=True), "ccid") == [("C1",)]
    with pytest.raises(SystemExit, match="MAKE_ALONE"):
        run("search", "--make-code", "AA1")


def test_follow_commands_requires_enable_writes_and_updates_inbox(spark, run, tmp_path):
    (tmp_path / "commands").mkdir()
    pq.write_table(
        arrow_table("commands", feed(upsert("c"))), tmp_path / "commands" / "1.parquet"
    )
    with pytest.raises(SystemExit, match="--enable-writes"):
        run("follow", "commands", "--feed", str(tmp_path))
    run("follow", "commands", "--feed", str(tmp_path), "--enable-writes")
    inbox_df = registry_store(spark, str(tmp_path / "out")).latest()["inbox"]
    assert collect_sorted_tuples(inbox_df, "dealer_code", "side") == [
        ("NORTH", "RECEIVED"),
        ("SOUTH", "SENT"),
    ]


def test_compaction_merges_patches_and_is_idempotent(spark, run, tmp_path):
    run("run", "apply_commands", "--enable-writes")
    store = registry_store(spark, str(tmp_path / "out"))
    for _ in range(2):
        main(["compact", store.root])
    snapshot = store.latest()
    assert snapshot.version == 3 and not snapshot.layouts["records"].recent
    assert collect_sorted_tuples(snapshot["records"], "dcn", "status") == [
        ("a", "ACTIVE"),
        ("c", "PENDING"),
    ]


@pytest.mark.parametrize(
    "stream, folder, table",
    [
        ("journal", "registry", "outcomes"),
        ("intake", "intake", "counts"),
        ("lookups", "lookups", "results"),
        ("drift", "drift", "scorecard"),
        ("failures", "failures", "hours"),
        ("receipts", "receipts", "receipts"),
    ],
)
def test_other_streams_commit_their_tables(spark, run, tmp_path, stream, folder, table):
    for name in STREAMS[stream]:
        (tmp_path / name).mkdir()
        pq.write_table(arrow_table(name, []), tmp_path / name / "1.parquet")
    run("follow", stream, "--feed", str(tmp_path), "--enable-writes")
    assert table in SnapshotStore(spark, str(tmp_path / "out" / folder)).latest()
