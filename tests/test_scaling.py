"""Tests for the results and query plans of operators that handle skewed data."""

from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, md5, spark_partition_id, when

from fleetdeed import Registry, Tables
from fleetdeed.operators import key_lists, lookup, matching
from fleetdeed.operators.commands import normalize, filter_by_op
from fleetdeed.operators.components import find_connected_components
from fleetdeed.operators.joins import skew_join
from fleetdeed.operators.matching import build_name_signatures
from fleetdeed.operators.merge.expires import evaluate_expires
from fleetdeed.operators.merge.openings import build_initial_states
from fleetdeed.operators.merge.segments import assign_single_segment
from fleetdeed.operators.merge.tasks import evaluate_commands
from fleetdeed.operators.ordering import (
    split_into_ranges,
    first_per_key,
    number_rows,
    running,
    with_sequence_id,
)
from fleetdeed.operators.validation import filter_valid, validate
from fleetdeed.plans.catalog import JOBS
from fleetdeed.plans.merges import run_commands
from fleetdeed.schemas import TABLE_SCHEMAS
from fleetdeed.settings import WRITING
from fleetdeed.sources.scratch import materialize
from tests.serial_registry import SequentialRegistry, checked_commands
from tests.small_network import MACHINE, write_network_folder, record
from tests.support import (
    assert_same_rows,
    write_data_folder,
    project_rows,
    collect_rows,
    sql_rows,
    reference_sql_rows,
    table,
    collect_sorted_tuples,
)
from tests.work import get_executed_plan


@pytest.fixture
def lopsided(spark, scattered, configure):
    """Return a DataFrame with key 0 in a third of its rows, and lower the AQE skew thresholds."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


def test_running_aggregates_match_sequential_scan(spark, scattered):
    rng = Random(1)
    groups = rng.choices(["hot", "hot", None, "", *"abcdef"], k=500)
    rows = [
        (position, group, rng.randint(-9, 9)) for position, group in enumerate(groups)
    ]
    df = spark.createDataFrame(rows, "place int, group string, value int")
    value = col("value")
    result = running(
        df, ["group"], [desc("place")], total=(F.sum, value), top=(F.max, value)
    )

    expected = []
    for _, group_rows in groupby(
        sorted(rows[::-1], key=lambda row: repr(row[1])), itemgetter(1)
    ):
        positions, _, values = zip(*group_rows)
        expected += zip(positions, accumulate(values), accumulate(values, max))
    assert collect_sorted_tuples(result, "place", "total", "top") == sorted(expected)


def test_number_rows_spreads_hot_key_across_partitions(lopsided):
    numbered_df = number_rows(lopsided, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    rows = collect_sorted_tuples(numbered_df, "id", "key", "position", "task")
    assert [position for _, key, position, _ in rows if key == 0] == list(
        range(1, 10_001)
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < len(rows) / 16
    )


def test_skew_join_with_own_aggregate_splits_hot_key(lopsided, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": False})
    counts_df = lopsided.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(lopsided.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(
        skew_join(lopsided, counts_df, ["key"], "left")
    )


def test_lookup_uses_skew_join_for_hot_dcn(spark, lopsided, tiny_dir):
    tables = Tables(spark, tiny_dir)
    constants = {
        "make_code": "AA1",
        "dealer_code": "D000",
        "ccid": "C1",
        "status": "ACTIVE",
    }
    constants |= dict.fromkeys(
        ("ownership_type", "base_asset_name", "custom_asset_name"), ""
    )
    records_df = lopsided.select(
        md5(col("id").cast("string")).alias("serial_number"),
        when(col("key") == 0, "NAT0001").otherwise(F.hex("key")).alias("dcn"),
        *(lit(value).alias(name) for name, value in constants.items()),
    )
    registry = Registry.load(tables["assets"], records_df, tables["transfer_requests"])
    keys = key_lists.read_keys(tables["lookup_keys"].where("key_kind = 'dcn'"))
    plan = get_executed_plan(lookup.look_up(keys, registry, tables.master(), ["dcn"]))
    assert any("skew=true" in line and "Inner" in line for line in plan.splitlines())


def test_sql_search_uses_skew_join_for_hot_serial(spark, lopsided, tmp_path):
    rng = Random(8)
    serials = [MACHINE["serial_number"] if n % 3 == 0 else f"S{n}" for n in range(9000)]
    records = [
        record("a", serial_number=s) | {"dcn": rng.randbytes(8).hex()} for s in serials
    ]
    entries = [MACHINE | {"entry_id": 1, "dealer_code": "NORTH"}]
    data_dir = write_network_folder(tmp_path, dealer_ledger=entries)
    path = f"{data_dir}/ownership_records.parquet"
    table(spark, "ownership_records", records).repartition(8).write.parquet(
        path, "overwrite"
    )

    result = JOBS["sql_search"](spark, data_dir)
    assert any(
        "skew=true" in line and "Inner" in line
        for line in get_executed_plan(result).splitlines()
    )
    assert len(result.collect()) == 3000


def test_sql_search_joins_entries_to_records_once_with_compact_key(spark, tmp_path):
    criteria = [
        MACHINE,
        MACHINE | {"make_code": " "},
        MACHINE | {"make_code": "BB2"},
        {},
    ]
    entries = [
        row | {"entry_id": n, "dealer_code": "WEST"} for n, row in enumerate(criteria)
    ]
    data_dir = write_network_folder(
        tmp_path, ownership_records=[record("a")], dealer_ledger=entries
    )

    result = JOBS["sql_search"](spark, data_dir)
    assert collect_sorted_tuples(result, "entry_id", "is_found") == list(
        enumerate([True, True, False, False])
    )
    plan_lines = get_executed_plan(result).splitlines()
    assert (
        sum("Inner" in line and "lower(make_code" in line for line in plan_lines) == 1
    )
    assert len(spark.table("searchable_records").first().account_key) == 16


def test_candidate_pairs_scale_linearly_with_dealer_account_count(spark):
    def count_candidates(num_accounts: int) -> int:
        rng = Random(num_accounts)
        names = [
            "".join(rng.choices(ascii_lowercase, k=14)) + "ltd"
            for _ in range(num_accounts)
        ]
        misspelled = [f"{name[:5]}{name[6:]}" for name in names[::10]]
        dcns = [*names, *[None] * len(misspelled)]
        names_df = spark.createDataFrame(
            pa.table({"name": names + misspelled, "dcn": dcns})
        )
        queries_df, accounts_df = build_name_signatures(
            names_df.withColumn("dealer_code", lit("D000")), 0.7
        )
        pairs_df = queries_df.select("signature", "name").join(
            accounts_df.drop("name"), "signature"
        )
        return pairs_df.select("name", "dcn").distinct().count()

    assert (
        200 <= (baseline := count_candidates(2000))
        and count_candidates(8000) < 5 * baseline
    )


def test_name_trigrams_and_signatures_are_not_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(matching, "materialize", capture_plan_and_materialize)
    account = {
        "dealer_code": "D000",
        "dcn": "a",
        "dcn_name": "Northern Quarry",
        "is_active": True,
    }
    entry = {"entry_id": 1, "dealer_code": "D000", "customer_name": "Northern Quarrys"}
    matched_df = matching.fuzzy_match_accounts(
        table(spark, "dealer_ledger", [entry]),
        table(spark, "dealer_customers", [account]),
    )
    lines = "\n".join([*plans, get_executed_plan(matched_df)]).splitlines()
    joins = [
        line
        for line in lines
        if "Join" in line and ("gram#" in line or "signature#" in line)
    ]
    assert len(joins) == 2 and all("SortMergeJoin" in join for join in joins)
    assert collect_sorted_tuples(matched_df, "entry_id", "dcn") == [(1, "a")]


def test_fuzzy_match_finds_best_account_for_any_name_length(spark, tmp_path):
    rng = Random(9)
    names = ["".join(rng.choices("abcdefgh", k=length)) for length in range(3, 100)]
    typos = [
        name[:end] + "x" * pad
        for name in names
        for end, pad in ((-1, 0), (-9, 0), (99, 2))
    ]
    accounts = [
        {"dealer_code": "D", "dcn": name, "dcn_name": name, "is_active": True}
        for name in names
    ]
    ledger = [
        {"dealer_code": "D", "entry_id": n, "customer_name": name}
        for n, name in enumerate(typos)
    ]
    data_dir = write_data_folder(
        tmp_path, dealer_customers=accounts, dealer_ledger=ledger
    )
    expected = reference_sql_rows(data_dir, "match_customer_names")
    assert len(expected) > 200
    assert_same_rows(JOBS["match_customer_names"](spark, data_dir), expected)


def test_join_based_expires_match_rule_evaluation(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    validated_df = validate(
        normalize(filter_by_op(tables["commands"], "EXPIRE")), tables.master()
    )
    commands = materialize(filter_valid(validated_df))
    registry = tables.registry()
    join_df = evaluate_expires(registry, commands)
    rules_df = evaluate_commands(
        build_initial_states(registry), assign_single_segment(commands), generation=1
    )

    assert_same_rows(join_df, collect_rows(rules_df.select(*join_df.columns)))
    assert "Arrow" not in get_executed_plan(
        join_df
    ) and "Python" not in get_executed_plan(join_df)
    (udf_node,) = (
        line
        for line in get_executed_plan(rules_df).splitlines()
        if "ArrowEvalPython" in line
    )
    assert not [
        name
        for name in ("reason", "asset_name", "tracking_id", "family")
        if name in udf_node
    ]


@pytest.fixture(scope="module")
def dwarfed_dir(spark, sample_dir, tmp_path_factory):
    """Copy the sample data, downsampling lookup keys, searches and commands to 40 rows each."""
    tables = {name: sql_rows(sample_dir, f"FROM {name}") for name in TABLE_SCHEMAS}
    for name in ("lookup_keys", "search_requests", "commands"):
        tables[name] = Random(3).sample(tables[name], 40)
    return write_data_folder(tmp_path_factory.mktemp("dwarfed"), **tables)


def test_small_command_batch_matches_sequential_registry(spark, dwarfed_dir):
    tables = Tables(spark, dwarfed_dir)
    reference = SequentialRegistry(dwarfed_dir)
    reference.apply(checked_commands(dwarfed_dir))
    inputs = tables["commands"], tables.registry(), tables.master()
    merged = run_commands(*inputs, settings=WRITING).registry

    requests_df = merged.requests.select(
        "transfer_id", "opened_seq", "request_state", "closed_seq"
    )
    for result, expected in (
        (merged.assets.drop("factory"), reference.assets()),
        (merged.records, reference.records()),
        (requests_df, reference.requests()),
    ):
        assert_same_rows(result, project_rows(expected, result.columns))


def test_first_per_key_deduplicates_before_shuffle(lopsided):
    deduped_df = first_per_key(
        lopsided.select("key", (col("key") * 2).alias("value")), ["key"]
    )
    assert deduped_df.count() == 20_001
    assert any(
        "GroupLimit" in line and "Partial" in line
        for line in get_executed_plan(deduped_df).splitlines()
    )


def test_sequence_ids_follow_sort_order(lopsided):
    rows = collect_sorted_tuples(
        with_sequence_id(lopsided, ["key", desc("id")]), "seq", "key", "id"
    )
    assert [(key, -id_) for _, key, id_ in rows] == sorted(
        (key, -id_) for _, key, id_ in rows
    )


@pytest.mark.parametrize("size, count", [(0, 3), (1, 3), (100, 1), (100, 4)])
def test_split_into_ranges_covers_each_row_exactly_once(spark, size, count):
    ranges = split_into_ranges(spark.range(size), "id", count)
    assert len(ranges) == count
    assert [row for df in ranges for row in collect_sorted_tuples(df, "id")] == [
        (n,) for n in range(size)
    ]


def test_connected_components_of_chain_star_and_self_loop(spark, scattered):
    chain = Random(2).sample([f"chain {number:03}" for number in range(120)], 120)
    star_edges = [(f"spoke {number:02}", "the hub") for number in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *star_edges,
        ("loop", "loop"),
        ("é", "z"),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )

    expected = dict.fromkeys(chain, "chain 000")
    expected |= {node: "spoke 00" for edge in star_edges for node in edge}
    expected = {node: root for node, root in expected.items() if node != root} | {
        "é": "z"
    }
    assert collect_sorted_tuples(components_df, "node", "root") == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "name",
    [
        "sql_search",
        "claim_preview",
        "suggest_serials",
        "check_ownership",
        "lookup_tally",
    ],
)
def test_plans_avoid_cartesian_products_broadcasts_and_python_udfs(
    spark, tiny_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = JOBS[name](spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Cartesian", "Broadcast", "EvalPython") if node in plan
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    owner_plan = get_executed_plan(JOBS["current_owner"](spark, tiny_dir))
    assert "EqualTo(status,ACTIVE), EqualTo(ownership_type,OWNED)" in owner_plan
    entitlement_plan = get_executed_plan(JOBS["check_entitlement"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<seq:bigint,principal:string,party_number:string>"
        in entitlement_plan
    )
