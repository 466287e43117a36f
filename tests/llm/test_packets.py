"""Tests that packets reach their shards intact and are deterministic across task retries."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from fleetdeed.llm.packets import (
    Route,
    ShardingConfig,
    _grouped_totals,
    left_join,
    totals,
)

ROUTE = Route(
    ["word", "place"], ["word"], 3000, ShardingConfig(rows_per_shard=200, fan_out=3)
)
# Skewed key: a third of the rows share one word.
ROWS = pa.table(
    [np.maximum(np.arange(3000) * 7 % 300, 99), np.arange(3000)], ROUTE.columns
)


@pytest.fixture(scope="module")
def dealt() -> pa.Table:
    return pa.Table.from_batches(map(ROUTE.deal, ROWS.to_batches(100)))


def collect_packets(spark, packets: pa.Table) -> pa.Table:
    shuffled = ROUTE.deliver(spark.createDataFrame(packets).coalesce(1))
    return shuffled.toArrow().sort_by("packet")


def test_rows_are_delivered_exactly_once_and_each_key_maps_to_one_shard(spark, dealt):
    packets = collect_packets(spark, dealt)
    assert ROUTE.gather(packets["packet"]).sort_by("place") == ROWS
    key_shard_pairs = {
        (word, shard.as_py())
        for shard, packet in zip(packets["shard"], packets["packet"])
        for word in ROUTE.gather([packet])["word"].to_pylist()
    }
    assert len(key_shard_pairs) == len(ROWS["word"].unique())


@pytest.mark.parametrize(
    "known, found", [(0, [None, None]), (1, [7, None]), (2, [7, 8])]
)
def test_left_join_handles_hash_collisions(known, found):
    # Crafted hash collision: the second key has the hash multiplier instead of the first key's 1.
    rows = pa.table({"a": [1, 0], "b": [0, 0x9E3779B97F4A7C15 - 2**64]})
    lookup = rows.rename_columns(["x", "y"]).append_column("value", pa.array([7, 8]))[
        :known
    ]
    joined = left_join(rows, ["a", "b"], lookup, ["x", "y"]).sort_by(
        [("a", "descending")]
    )
    assert joined.to_pydict() == rows.to_pydict() | {"value": found}


def test_packets_are_deterministic_regardless_of_fetch_order(spark, dealt):
    assert collect_packets(spark, dealt) == collect_packets(spark, dealt[::-1])


def test_totals_are_exact_and_only_colliding_keys_fall_back_to_group_by():
    # These two keys are crafted to have the same hash.
    colliding_keys = [(1, 0), (0, 0x9E3779B97F4A7C15 - 2**64)]
    keys = [(n % 50 + 2, n % 7) for n in range(2000)] + colliding_keys * 3
    expected = Counter()
    for value, key in enumerate(keys, -1000):
        expected[key] += value
    rows = pa.table(
        [*map(list, zip(*keys)), np.arange(len(keys)) - 1000], ["a", "b", "value"]
    )

    with patch(
        "fleetdeed.llm.packets._grouped_totals", wraps=_grouped_totals
    ) as fallback_spy:
        aggregated = totals(rows, ["a", "b"])
    assert len(fallback_spy.call_args.args[0]) == 6
    actual = [((a, b), value) for a, b, value in zip(*aggregated.to_pydict().values())]
    assert sorted(actual) == sorted(expected.items())
