"""Tests that streams match batch results despite restarts, redeliveries and micro-batch replay."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetdeed import Tables
from fleetdeed.plans import merges
from fleetdeed.settings import WRITING
from fleetdeed.sources.lookup_table import get_or_build_lookup_store
from fleetdeed.sources.registry_store import registry_store
from fleetdeed.sources.snapshots import Snapshot, SnapshotStore
from fleetdeed.streaming import drift, intake, lookups, registry_feed, reply_log
from fleetdeed.streaming.feeds import read_feed
from fleetdeed.streaming.outcome_log import read_outcomes
from tests.expected import delivery_outcomes
from tests.serial_registry import (
    JOURNAL_AS_COMMANDS,
    SequentialRegistry,
    checked_commands,
)
from tests.small_network import expire, feed, write_network_folder, record, upsert
from tests.support import (
    arrow_table,
    assert_same_rows,
    make_timestamp,
    project_rows,
    sql_rows,
    reference_sql_rows,
    table,
    collect_sorted_tuples,
)
from tests.work import QueryProfile, count_stored_rows, stored_reads


class FailAfterCommitStore(SnapshotStore):
    """Snapshot store that fails after its first commit, forcing Spark to replay the micro-batch."""

    has_failed = False

    def commit(self, *args, **progress) -> Snapshot:
        snapshot = super().commit(*args, **progress)
        if not self.has_failed:
            self.has_failed = True
            raise ConnectionError("stopped for the test")
        return snapshot


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tables(spark, messy_dir):
    return Tables(spark, messy_dir)


@pytest.fixture
def stream(spark, messy_dir, store, tmp_path):
    """Stream tables in two overlapping deliveries, sorting each table by a SQL expression."""

    def run(start_query: Callable, **sort_exprs: str) -> Snapshot:
        failing_store = FailAfterCommitStore(spark, store.root)

        def process_available() -> None:
            feeds = (
                read_feed(spark, str(tmp_path / name), name) for name in sort_exprs
            )
            start_query(*feeds, store=failing_store).awaitTermination()

        for delivery in range(2):
            for name, sort_expr in sort_exprs.items():
                rows = sql_rows(messy_dir, f"FROM {name} ORDER BY {sort_expr}")
                first_half = rows[: len(rows) // 2]
                second_half = rows[len(rows) // 2 :]
                batch = (
                    second_half + Random(0).sample(first_half, 20)
                    if delivery
                    else first_half
                )
                Path(tmp_path, name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(name, batch), tmp_path / name / f"{delivery}.parquet"
                )
            if not failing_store.has_failed:
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    process_available()
            process_available()
        return store.latest()

    return run


def assert_stored_rows(stored_df, expected: list[dict], *columns: str) -> None:
    columns = columns or stored_df.columns
    assert_same_rows(stored_df.select(*columns), project_rows(expected, columns))


def test_streaming_lookups_match_reference_sql(stream, tables):
    start_query = partial(
        lookups.follow_lookups, source=get_or_build_lookup_store(tables)
    )
    snapshot = stream(start_query, lookup_keys="hash(ordinal)")
    assert_stored_rows(
        snapshot["results"], reference_sql_rows(tables.folder, "cell_lookups")
    )


def test_command_stream_updates_registry_and_inbox(stream, tables, store):
    registry_feed.seed(store, tables.registry(), with_inbox=True)
    start_query = partial(
        registry_feed.follow_commands, master=tables.master(), settings=WRITING
    )
    snapshot = stream(start_query, commands="seq")

    reference = SequentialRegistry(tables.folder)
    outcomes = reference.apply(checked_commands(tables.folder))
    assert snapshot.version == 3
    assert_stored_rows(read_outcomes(snapshot).drop("tracking_id"), outcomes)
    assert_stored_rows(
        snapshot["quarantine"], [row for row in outcomes if not row["valid"]], "seq"
    )
    assert_stored_rows(snapshot["assets"].drop("factory"), reference.assets())
    assert_stored_rows(snapshot["records"], reference.records())
    request_columns = (
        "transfer_id",
        "opened_seq",
        "request_state",
        "reason",
        "closed_seq",
    )
    assert_stored_rows(snapshot["requests"], reference.requests(), *request_columns)
    assert_stored_rows(snapshot["inbox"], reference.inbox())


def test_late_commands_are_rejected_only_if_superseded_for_same_machine(
    stream, tables, store
):
    registry_feed.seed(store, tables.registry())
    start_query = partial(
        registry_feed.follow_commands, master=tables.master(), settings=WRITING
    )
    snapshot = stream(start_query, command_deliveries="delivery_id")

    reference = SequentialRegistry(tables.folder)
    outcomes = delivery_outcomes(tables.folder, reference)
    assert sum(row["overtaken_by"] is not None for row in outcomes) > 5
    assert_stored_rows(snapshot["outcomes"].drop("tracking_id", "machine"), outcomes)
    assert_stored_rows(
        snapshot["quarantine"], [row for row in outcomes if not row["valid"]], "seq"
    )
    assert_stored_rows(snapshot["records"], reference.records())


def test_journal_entries_are_applied_as_commands(stream, tables, store):
    registry_feed.seed(store, tables.registry())
    start_query = partial(
        registry_feed.follow_journal, master=tables.master(), settings=WRITING
    )
    snapshot = stream(start_query, dealer_ledger="entry_id")

    reference = SequentialRegistry(tables.folder)
    outcomes = reference.apply(checked_commands(tables.folder, JOURNAL_AS_COMMANDS))
    assert_stored_rows(read_outcomes(snapshot).drop("tracking_id"), outcomes)
    assert_stored_rows(snapshot["records"], reference.records())


def test_intake_flags_out_of_order_commands(stream, tables):
    snapshot = stream(
        partial(intake.follow_intake, master=tables.master()), commands="seq"
    )

    commands = checked_commands(tables.folder)
    groups = {}
    for index, command in enumerate(commands):
        serial, ts = command["serial_number"], command["ts"]
        prior_ts = (
            row["ts"] for row in commands[:index] if row["serial_number"] == serial
        )
        command["is_late"] = bool(
            serial and ts and any(other and other > ts for other in prior_ts)
        )
        command["error_code"] = command["skipped_for"] or command["failed_for"] or ""
        groups.setdefault((command["dealer_code"], command["error_code"]), []).append(
            command
        )
    valid = [row for row in commands if not row["error_code"]]
    invalid = [row for row in commands if row["error_code"]]
    assert_stored_rows(snapshot["accepted"], valid, "seq", "make_code", "is_late")
    assert_stored_rows(snapshot["quarantine"], invalid, "seq", "error_code")
    assert collect_sorted_tuples(
        snapshot["counts"], *snapshot["counts"].columns
    ) == sorted(
        (*key, len(rows), sum(row["is_late"] for row in rows))
        for key, rows in groups.items()
    )


def test_drift_scorecard_is_independent_of_arrival_order(stream, tables):
    start_query = partial(drift.follow_drift, registry=tables.registry())
    scorecard_df = stream(start_query, dealer_ledger="hash(entry_id)")["scorecard"]

    reconciled_rows = reference_sql_rows(tables.folder, "reconcile")
    expected = sql_rows(tables.folder, "SELECT DISTINCT dealer_code FROM dealer_ledger")
    for dealer in expected:
        code = dealer["dealer_code"]
        verdicts = [
            row["verdict"] for row in reconciled_rows if row["dealer_code"] == code
        ]
        for verdict in ("MATCH", "DIFFERS", "LEDGER_ONLY", "REGISTRY_ONLY"):
            dealer[f"{verdict.lower()}_count"] = verdicts.count(verdict)
        dealer["drift_rate"] = (
            1 - dealer["match_count"] / len(verdicts) if verdicts else None
        )
    assert_stored_rows(scorecard_df, expected)


def test_failures_are_aggregated_by_event_hour(stream, tables):
    hourly_df = stream(reply_log.follow_failures, responses="reply_id")["hours"]

    failures = {
        row["reply_id"]: row
        for row in reference_sql_rows(tables.folder, "classify_failures")
    }
    counts_by_key = {}
    for response in sql_rows(tables.folder, "SELECT DISTINCT * FROM responses"):
        failure = failures.get(response["reply_id"], {})
        key = response["party_number"], response["ts"].replace(minute=0, second=0)
        counts = (
            1,
            bool(failure),
            failure.get("is_transient", 0),
            response["status_code"] == 429,
        )
        counts_by_key.setdefault(key, []).append(counts)
    expected = sorted(
        (*key, *map(sum, zip(*rows))) for key, rows in counts_by_key.items()
    )
    assert collect_sorted_tuples(hourly_df, *hourly_df.columns) == expected


def test_receipts_join_commands_and_responses_in_any_arrival_order(stream, tables):
    snapshot = stream(
        reply_log.follow_receipts, commands="hash(seq)", responses="hash(reply_id)"
    )

    responses = sql_rows(
        tables.folder, "SELECT DISTINCT * FROM responses ORDER BY reply_id"
    )
    expected = []
    for command in reference_sql_rows(tables.folder, "tidy_commands"):
        if command["ts"] and command["tracking_id"]:
            statuses = [
                response["status_code"]
                for response in responses
                if response["route"] != "search"
                and response["request_tracking_id"] == command["tracking_id"]
                and 0 <= (response["ts"] - command["ts"]).total_seconds() <= 600
            ]
            last_status = statuses[-1] if statuses else None
            failure = "FAILED" if statuses else "UNANSWERED"
            receipt = "ACCEPTED" if last_status in range(200, 300) else failure
            expected.append((command["seq"], len(statuses), last_status, receipt))
    receipts_df = snapshot["receipts"].drop("slot")
    assert collect_sorted_tuples(receipts_df, *receipts_df.columns) == sorted(expected)


def test_mirror_is_independent_of_load_order(tables, store):
    log_df = tables["responses"]
    for batch_df in (
        log_df.where("reply_id >= 200"),
        log_df.where("reply_id % 2 = 0"),
        log_df,
    ):
        snapshot = reply_log.load_mirror(store, batch_df)
    expected = reference_sql_rows(tables.folder, "mirror_from_responses")
    assert_stored_rows(snapshot["mirror"], expected, *expected[0])


def test_incremental_load_resumes_and_rejects_stale_command(spark, tmp_path):
    history = feed(upsert("a"), upsert("b"), expire("b"), upsert("d"))
    data_dir = write_network_folder(tmp_path, commands=history[:2] + history[3:])
    store = registry_store(spark, str(tmp_path))

    versions = []
    for _ in range(2):
        totals_df = merges.load_in_increments(
            spark, data_dir, str(tmp_path), increments=2
        )
        versions.append(store.latest().version)
    assert versions == [3, 3]
    assert collect_sorted_tuples(
        totals_df, "dealer_code", "status", "record_count"
    ) == [
        ("NORTH", "ACTIVE", 1),
        ("NORTH", "EXPIRED", 1),
        ("WEST", "ACTIVE", 1),
    ]

    history_df = table(spark, "commands", history)
    master = Tables(spark, data_dir).master()
    with pytest.raises(PermissionError):
        registry_feed.load_increment(store, history_df, master)
    outcomes_df = registry_feed.load_increment(store, history_df, master, WRITING)[
        "outcomes"
    ]
    codes = [
        code for _, code in collect_sorted_tuples(outcomes_df, "seq", "error_code")
    ]
    assert codes == [None, None, "STALE_COMMAND", None]


def test_streams_and_batch_runs_share_outcome_log(spark, tmp_path):
    history = feed(upsert("a"), expire("a"), upsert("c"), upsert("b", model_year="06"))
    tables = Tables(spark, write_network_folder(tmp_path))
    store = registry_store(spark, str(tmp_path))
    master = tables.master()
    registry_feed.seed(store, tables.registry())

    registry_feed.load_increment(
        store, table(spark, "commands", history[:2]), master, WRITING
    )
    overlapping_df = table(spark, "commands", [history[0], *history[2:]])
    run = merges.run_commands(
        overlapping_df, tables.registry(), master, str(tmp_path), WRITING
    )
    assert collect_sorted_tuples(run.outcomes, "seq", "outcome") == [
        (1, "OK"),
        (3, "OK"),
        (4, "FAILED"),
    ]
    latest = registry_feed.load_increment(
        store, table(spark, "commands", history), master, WRITING
    )

    assert latest.version == 3
    codes = [
        code
        for _, code in collect_sorted_tuples(latest["outcomes"], "seq", "error_code")
    ]
    assert codes == [None, None, None, "400.216"]
    assert collect_sorted_tuples(latest["quarantine"], "seq") == [(4,)]
    assert collect_sorted_tuples(latest["records"], "dcn", "status") == [
        ("a", "EXPIRED"),
        ("c", "ACTIVE"),
    ]


@pytest.fixture
def bucket_use(store):
    """Run a load, assert it writes under five rows, and return the max buckets read by any scan."""

    def run(load: Callable[[], Snapshot]) -> int:
        count_before = count_stored_rows(store.root)
        with stored_reads() as reads:
            load()
        assert count_stored_rows(store.root) - count_before < 5
        scans = (scan for df in reads for scan in QueryProfile(df).stored_scans)
        return max(scan.metrics().apply("numPartitions").value() for scan in scans)

    return run


def test_late_entry_reads_one_bucket_without_scanning_registry(
    spark, store, bucket_use, tmp_path
):
    records = [record("a", serial_number=f"{n * 7919:08}") for n in range(3000)]
    entries = [
        row | {"entry_id": n, "movement": "SALE"} for n, row in enumerate(records)
    ]
    registry = Tables(
        spark, write_network_folder(tmp_path, ownership_records=records)
    ).registry()
    for batch in (entries[2:], entries[1:2]):
        drift.load_entries(store, table(spark, "dealer_ledger", batch), registry)

    missing_registry = Tables(spark, str(tmp_path / "nowhere")).registry()
    late_df = table(spark, "dealer_ledger", entries[:1])
    load = partial(drift.load_entries, store, late_df, missing_registry)
    assert bucket_use(load) == 1
    counts = collect_sorted_tuples(
        store.latest()["scorecard"], "match_count", "registry_only_count"
    )
    assert counts == [(len(records), 0)]


def test_late_response_reads_only_adjacent_time_buckets(
    spark, store, bucket_use, tmp_path
):
    def ingest_batch(
        name: str, commands: list[dict], responses: list[dict]
    ) -> Snapshot:
        feeds = {"commands": commands, "responses": responses}
        for feed_name, rows in feeds.items():
            (tmp_path / feed_name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(feed_name, rows), tmp_path / feed_name / f"{name}.parquet"
            )
        streams = (
            read_feed(spark, str(tmp_path / feed_name), feed_name)
            for feed_name in feeds
        )
        reply_log.follow_receipts(*streams, store).awaitTermination()
        return store.latest()

    command_rows = [
        {"seq": n, "ts": make_timestamp(hours=n), "tracking_id": f"t{n}"}
        for n in range(1000)
    ]
    response_rows = [
        {
            "reply_id": n,
            "ts": make_timestamp(hours=n),
            "request_tracking_id": f"t{n}",
            "route": "expire",
        }
        for n in range(1000)
    ]
    ingest_batch("most", command_rows, response_rows[2:])
    ingest_batch("late", [], response_rows[1:2])
    assert bucket_use(partial(ingest_batch, "later", [], response_rows[:1])) <= 2
    assert store.latest()["receipts"].where("reply_count = 1").count() == 1000
