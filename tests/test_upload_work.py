"""Tests for parallelism, early filtering and column pruning in upload processing."""

from unittest.mock import patch

from fleetdeed import Tables
from fleetdeed.operators import history, lookup
from fleetdeed.sources.lookup_table import LookupTable, get_or_build_lookup_store
from fleetdeed.sources.uploads import read_uploads
from tests.small_network import write_network_folder, record
from tests.support import collect_sorted_tuples
from tests.work import QueryProfile


def test_files_in_one_partition_are_parsed_in_parallel(spark):
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "id AS file_id", "binary('a,b') AS content"
    )
    parsed_df = read_uploads(files_df).rows
    assert len(parsed_df.inputFiles()) >= min(2, spark.sparkContext.defaultParallelism)
    assert [row.cells for row in parsed_df.where("row_no = 1").collect()] == [
        ["a", "b"]
    ] * 40


def test_as_of_lookup_filters_unchanged_keys_before_running_aggregation(spark):
    queries_df = spark.range(3000).selectExpr("id DIV 3 AS key", "id % 3 AS moment")
    changes_df = spark.createDataFrame(
        [
            (7, 0, 1, "first"),
            (7, 1, 2, "second"),
            (7, 1, 3, None),
            (7, 2, 4, "too late"),
        ],
        "key long, moment long, seq long, name string",
    )
    with patch.object(history, "running", wraps=history.running) as running_spy:
        patches_df = history.changed_by_then(
            queries_df, changes_df, ["key"], ["name"], "moment"
        )
    assert running_spy.call_args.args[0].count() == 7
    names = collect_sorted_tuples(
        patches_df.select("key", "moment", "patch.name"), "key", "moment", "name"
    )
    assert names == [(7, 0, None), (7, 1, "first"), (7, 2, "second")]


def test_get_matched_serials_prunes_detail_columns(spark, tmp_path):
    records = [record(dcn, serial_number=f"S{dcn}") for dcn in "abcd"]
    tables = Tables(spark, write_network_folder(tmp_path, ownership_records=records))
    keys_df = spark.createDataFrame(
        [("serial", "WEST", "sA"), ("dcn", "NORTH", "B"), ("dcn", "NORTH", "c")],
        "key_kind string, party_number string, query_key string",
    )
    serials_df = lookup.get_matched_serials(
        keys_df, LookupTable(get_or_build_lookup_store(tables).latest())
    )
    assert collect_sorted_tuples(serials_df, "serial_number") == [("Sa",), ("Sb",)]
    columns_read = {
        name
        for scan in QueryProfile(serials_df).scans
        for name in scan.requiredSchema().fieldNames()
    }
    assert columns_read == {
        "serial_key",
        "dcn_key",
        "serial_number",
        "dealer_code",
        "dcn",
        "is_cleared",
    }
