"""Test that merging a machine's history in segments matches the sequential result in few passes."""

import logging
from random import Random

import pytest

from fleetdeed import Settings, Tables
from fleetdeed.operators.merge.reports import build_ownership_periods
from fleetdeed.operators.merge.segments import MAX_PASSES
from fleetdeed.plans import merges
from tests.expected import command_results
from tests.small_network import (
    ACCOUNTS,
    MACHINE,
    decision,
    expire,
    feed,
    write_network_folder,
    record,
    upsert,
)
from tests.support import assert_same_rows, project_rows


@pytest.fixture
def settle(spark, caplog):
    """Provide a function that runs a segmented merge, verifies it and returns the pass count."""

    def run_merge(data_dir: str, segment_rows: int) -> int:
        tables = Tables(spark, data_dir)
        settings = Settings(True, segment_rows=segment_rows)
        with caplog.at_level(logging.INFO, "fleetdeed"):
            merged = merges.run_commands(
                tables["commands"],
                tables.registry(),
                tables.master(),
                settings=settings,
            )
        results = {
            "apply_commands": merged.outcomes.drop("tracking_id"),
            "registry_after_commands": merged.registry.records,
            "ownership_history": build_ownership_periods(
                tables["ownership_records"], merged.effects
            ),
        }
        expected = command_results(data_dir)
        for name, result_df in results.items():
            assert_same_rows(result_df, project_rows(expected[name], result_df.columns))
        return sum(entry.name.endswith("segments") for entry in caplog.records)

    return run_merge


def random_history(length: int) -> list[dict]:
    rng = Random(7)
    choices = [
        upsert(dcn, ownership_type)
        for dcn in ACCOUNTS
        for ownership_type in ("owned", "owned", "sold", None)
    ]
    choices += [expire(dcn) for dcn in ACCOUNTS]
    for outcome in ("APPROVED", "REJECTED"):
        choices += [
            decision(dealer, outcome, "why not")
            for dealer in ("NORTH", "SOUTH", "WEST")
        ]
    return feed(*rng.choices(choices, k=length))


def test_segmented_merge_handles_inconsistent_initial_registry(
    settle, messy_dir, scattered
):
    settle(messy_dir, segment_rows=25)


def test_hundred_random_segments_converge_quickly(settle, tmp_path):
    assert (
        settle(write_network_folder(tmp_path, commands=random_history(20_000)), 200)
        <= 3
    )


def test_converges_quickly_when_owner_spans_all_segments(settle, tmp_path):
    rejected_claims = [upsert("c"), decision("NORTH", "REJECTED", "still ours")] * 300
    history = feed(upsert("b"), *rejected_claims)
    data_dir = write_network_folder(
        tmp_path, ownership_records=[record("a")], commands=history
    )
    assert settle(data_dir, segment_rows=10) <= 3


def test_converges_quickly_when_write_loop_inherits_ownership_type(settle, tmp_path):
    history = feed(upsert("a", "rental"), *[expire("a"), upsert("a", None)] * 300)
    data_dir = write_network_folder(
        tmp_path, ownership_records=[record("a", "SOLD")], commands=history
    )
    assert settle(data_dir, segment_rows=10) <= 3


def test_permanent_owner_change_in_write_loop_needs_few_extra_passes(settle, tmp_path):
    loop = [upsert("a"), expire("a")]
    history = feed(*loop * 20, upsert("c"), *loop * 300)
    assert (
        settle(write_network_folder(tmp_path, commands=history), segment_rows=10) <= 6
    )


def test_stops_at_max_passes_when_state_depends_on_full_history(settle, tmp_path):
    request = MACHINE | {
        "to_dealer_code": "SOUTH",
        "to_dcn": "c",
        "request_state": "PENDING",
    }
    data_dir = write_network_folder(
        tmp_path,
        ownership_records=[record("a")],
        transfer_requests=[
            request | {"transfer_id": transfer_id} for transfer_id in range(290)
        ],
        commands=feed(
            *[decision("NORTH", "REJECTED", "one by one")] * 300, upsert("d")
        ),
    )
    assert settle(data_dir, segment_rows=10) == MAX_PASSES


def test_retries_switch_from_distributed_passes_to_single_task(spark, tmp_path):
    data_dir = write_network_folder(tmp_path, commands=random_history(300))
    result_df = merges.rerun_until_stable(spark, data_dir, Settings(segment_rows=160))
    expected = command_results(data_dir)["rerun_until_stable"]
    assert max(row["ok_round"] or 0 for row in expected) > 2
    assert_same_rows(result_df, project_rows(expected, result_df.columns))
