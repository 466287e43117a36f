"""Test that write loops and contested machines are detected without flagging benign activity."""

from itertools import groupby
from random import Random

import pytest

from fleetdeed.plans import commands
from tests.small_network import (
    ACCOUNTS,
    MACHINE,
    expire,
    feed,
    write_network_folder,
    upsert,
)
from tests.support import make_timestamp, collect_sorted_tuples

SERIAL = MACHINE["serial_number"]


def write_redelivery_folder(folder, *command_rows: dict) -> str:
    """Write a data directory in which the whole feed is delivered twice, in reverse order."""
    deliveries = feed(*command_rows)[::-1] * 2
    rows = [
        command | {"delivery_id": delivery_id}
        for delivery_id, command in enumerate(deliveries)
    ]
    return write_network_folder(folder, command_deliveries=rows)


def test_only_continuous_bursts_on_one_machine_are_write_loops(
    spark, scattered, tmp_path
):
    slow_loop = [upsert("a", ts=make_timestamp(minutes=3 + 10 * n)) for n in range(12)]
    fast_loop = [
        expire("a") | {"ts": make_timestamp(minutes=123, seconds=1 + n // 2)}
        for n in range(2000)
    ]
    invalid_loop = [
        upsert("a", ts=make_timestamp(), make_code="???", principal=None)
    ] * 12
    short_burst = [upsert("a", ts=make_timestamp(days=1))] * 11
    daily_edits = [upsert("a", ts=make_timestamp(days=2 + n)) for n in range(40)]
    bulk_load = [
        upsert("a", ts=make_timestamp(), serial_number=f"3CD{n:05}") for n in range(40)
    ]
    missing_ts_or_serial = [
        upsert("a"),
        upsert("a", ts=make_timestamp(), serial_number=" "),
    ] * 12
    benign_commands = [*short_burst, *daily_edits, *bulk_load, *missing_ts_or_serial]
    data_dir = write_redelivery_folder(
        tmp_path, *slow_loop, *fast_loop, *invalid_loop, *benign_commands
    )

    loops_df = commands.write_loops(spark, data_dir)
    assert collect_sorted_tuples(loops_df, *loops_df.columns) == [
        (None, None, SERIAL, make_timestamp(), make_timestamp(), 12),
        (
            "loader",
            "AA1",
            SERIAL,
            make_timestamp(minutes=3),
            make_timestamp(minutes=113),
            12,
        ),
        ("loader", "AA1", SERIAL, fast_loop[0]["ts"], fast_loop[-1]["ts"], 2000),
    ]


def test_only_reclaimed_machines_are_contested(spark, scattered, tmp_path):
    claimants = Random(0).choices("abcd", k=300)
    resales = [upsert(dcn, serial_number="3CD00001") for dcn in "aabbcc"]
    same_customer = [upsert(dcn, serial_number="3CD00002") for dcn in "bdbdbd"]
    rentals = [upsert(dcn, "rental", serial_number="3CD00003") for dcn in "acacac"]
    unauthorized = [
        upsert(dcn, serial_number="3CD00004", principal="nobody") for dcn in "acacac"
    ]
    benign_commands = [*resales, *same_customer, *rentals, *unauthorized]
    data_dir = write_redelivery_folder(
        tmp_path, *map(upsert, claimants), *benign_commands
    )

    customer_runs = [ccid for ccid, _ in groupby(ACCOUNTS[dcn][1] for dcn in claimants)]
    contested_df = commands.contested_machines(spark, data_dir)
    assert collect_sorted_tuples(contested_df, *contested_df.columns) == [
        (
            "AA1",
            SERIAL,
            300,
            3,
            len(customer_runs),
            len(customer_runs) - 3,
            customer_runs[-1],
        )
    ]


@pytest.mark.parametrize("job", [commands.write_loops, commands.contested_machines])
def test_empty_feed_has_no_churn(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
