"""Test that sketches stay within their error bounds and injected write anomalies are detected."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fleetdeed.operators import sketches
from fleetdeed.plans import commands, lookups, reports
from tests.small_network import (
    decision,
    expire,
    feed,
    write_network_folder,
    record,
    upsert,
)
from tests.support import collect_rows, reference_sql_rows, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def serial_keys(data_dir: str) -> list[dict]:
    return [
        row
        for row in reference_sql_rows(data_dir, "read_key_list")
        if row["key_kind"] == "serial"
    ]


def test_dealer_reach_estimates_are_within_five_percent(spark, data_dir):
    rows_by_dealer = defaultdict(list)
    for row in reference_sql_rows(data_dir, "live_records"):
        for dealer in (row["dealer_code"], ""):
            rows_by_dealer[dealer].append(row)

    estimates = collect_rows(reports.approx_dealer_reach(spark, data_dir))
    assert sorted(row["dealer_code"] for row in estimates) == sorted(rows_by_dealer)
    for estimate in estimates:
        rows = rows_by_dealer[estimate["dealer_code"]]
        machine_count = len({(row["make_code"], row["serial_number"]) for row in rows})
        customer_count = len({row["ccid"] for row in rows})
        assert estimate["record_count"] == len(rows)
        assert estimate["asset_estimate"] == pytest.approx(machine_count, rel=0.05)
        assert estimate["customer_estimate"] == pytest.approx(customer_count, rel=0.05)


def test_fleet_quantiles_are_within_rank_error_bound(spark, data_dir):
    fleet_sizes_by_dealer = defaultdict(Counter)
    for row in reference_sql_rows(data_dir, "live_records"):
        fleet_sizes_by_dealer[row["dealer_code"]][row["dcn"]] += 1

    estimates = collect_rows(reports.approx_fleet_quantiles(spark, data_dir))
    assert sorted(row["dealer_code"] for row in estimates) == sorted(
        fleet_sizes_by_dealer
    )
    for estimate in estimates:
        sizes = sorted(fleet_sizes_by_dealer[estimate["dealer_code"]].values())
        assert (estimate["account_count"], estimate["max_size"]) == (
            len(sizes),
            sizes[-1],
        )
        for name, quantile in {
            "size_p50": 0.5,
            "size_p90": 0.9,
            "size_p99": 0.99,
        }.items():
            ranks = [
                rank for rank, size in enumerate(sizes, 1) if size == estimate[name]
            ]
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= 0.01 * len(sizes) + 1
            )


def test_reports_all_hot_keys_and_no_cold_keys(spark, data_dir):
    counts = Counter(row["query_key"].lower() for row in serial_keys(data_dir))
    total = counts.total()
    estimates = collect_rows(lookups.approx_hot_keys(spark, data_dir))
    hot_keys = {key for key, count in counts.items() if count >= 0.004 * total}
    assert hot_keys <= {row["serial_key"] for row in estimates}
    for row in estimates:
        assert counts[row["serial_key"]] >= 0.002 * total
        assert abs(row["count_estimate"] - counts[row["serial_key"]]) <= 0.001 * total
        assert row["total_keys"] == total


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    key = when(col("id") % 250 == 0, "N/A").otherwise(F.hex("id"))
    (row,) = collect_rows(
        sketches.find_hot_keys(spark.range(500_000).select(key.alias("query_key")))
    )
    assert row["serial_key"] == "n/a"
    assert row["count_estimate"] == pytest.approx(2_000, abs=500)


def test_serial_prefilter_has_no_false_negatives(spark, data_dir):
    known_serials = {
        row["serial_number"].lower()
        for row in reference_sql_rows(data_dir, "live_records")
    }
    results = collect_sorted_tuples(
        lookups.serial_prefilter(spark, data_dir), "ordinal", "maybe_known"
    )
    keys = {row["ordinal"]: row["query_key"].lower() for row in serial_keys(data_dir)}
    assert [ordinal for ordinal, _ in results] == sorted(keys)
    assert all(
        maybe_known
        for ordinal, maybe_known in results
        if keys[ordinal] in known_serials
    )
    false_positives = {
        keys[ordinal] for ordinal, maybe_known in results if maybe_known
    } - known_serials
    assert len(false_positives) <= 0.02 * len(set(keys.values()) - known_serials) + 3


def test_large_bloom_filter_is_compact_and_selective(spark, tmp_path):
    records_df = spark.range(100_000).select(F.hex("id").alias("serial_number"))
    sketches.build_serial_bloom_filter(
        records_df.withColumn("status", lit("ACTIVE"))
    ).write.parquet(filter_dir := str(tmp_path / "filter"))
    assert sum(file.stat().st_size for file in Path(filter_dir).iterdir()) < 3 * 100_000

    keys_df = spark.range(200_000).withColumn("query_key", F.hex("id"))
    candidates_df = sketches.probe_bloom_filter(
        keys_df, spark.read.parquet(filter_dir)
    ).where("maybe_known")
    assert candidates_df.where("id < 100000").count() == 100_000
    assert candidates_df.where("id >= 100000").count() < 500


def test_write_loop_and_contested_machine_rank_as_top_anomalies(spark, tmp_path):
    baseline = [
        upsert("a", serial_number=f"AAA{n:05}", principal=f"desk {n % 9}")
        for n in range(600)
    ]
    loop_fields = {"principal": "robot", "serial_number": "AAA00001"}
    loop = [upsert("d", "rental") | loop_fields, expire("d") | loop_fields] * 15
    dispute = [upsert("c"), decision("NORTH", "REJECTED", "still ours")] * 30
    dispute = [row | {"principal": f"desk {i % 9}"} for i, row in enumerate(dispute)]
    command_rows = feed(*baseline, *loop, *dispute, {"op": None})
    data_dir = write_network_folder(
        tmp_path, ownership_records=[record("a")], commands=command_rows * 2
    )

    ranked_df = commands.unusual_claims(spark, data_dir)
    columns = (
        "subject_kind",
        "rank",
        "subject",
        "command_count",
        "reversals",
        "contested_claims",
    )
    assert collect_sorted_tuples(ranked_df.where("is_flagged"), *columns) == [
        ("caller", 1, "robot", 30, 15, 0),
        ("machine", 1, "2AB12345", 60, 0, 30),
        ("machine", 2, "AAA00001", 31, 15, 0),
    ]
    assert ranked_df.count() == 11 + 601


def test_empty_feed_has_no_anomalies(spark, empty_dir):
    assert commands.unusual_claims(spark, empty_dir).isEmpty()
