"""Build text summaries of a serial's ownership, for review before it is changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    format_string,
    inline,
    isnull,
    lit,
    lower,
    repeat,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from fleetdeed.functions.records import is_live
from fleetdeed.functions.text import cleaned, null_to_blank
from fleetdeed.operators.joins import semi_join, skew_join
from fleetdeed.operators.lookup import NO_SERIAL_NOTE
from fleetdeed.settings import READ_ONLY, Settings
from fleetdeed.sources.lookup_table import LookupTable

# Format strings for summaries with and without records, and for a single record's line.
FOUND_SUMMARY = "%d record(s):%s"
EMPTY_SUMMARY = f"{NO_SERIAL_NOTE} - no ownership records for %s"
RECORD_LINE = "\r\n - %s (%s)  %s / %s"

# A query matches a serial in one account, or in all accounts if both account columns are blank.
_QUERY_KEY = ["serial_key", "at_dealer", "dcn_key"]
_LINE_FIELDS = ["dealer_code", "ownership_type", "status"]


def build_ownership_summaries(
    requests: DataFrame,
    records: DataFrame | LookupTable,
    dealers: DataFrame,
    settings: Settings = READ_ONLY,
) -> DataFrame:
    """Return the record count and a line-per-record summary for each request with a serial.

    If `records` is a lookup table, only the requested serials are read.
    """
    queries = _build_query_keys(requests, settings)
    if isinstance(records, LookupTable):
        records = records.under(
            "serial", queries.select(col("serial").alias("query_key"))
        )
    results = _aggregate_summary_lines(
        semi_join(_explode_by_query_key(records), queries, _QUERY_KEY), dealers
    )
    summary = when(isnull("records"), format_string(EMPTY_SUMMARY, "serial")).otherwise(
        format_string(FOUND_SUMMARY, "records", "lines")
    )
    return skew_join(queries, results, _QUERY_KEY, "left").select(
        "request_id",
        zeroifnull("records").alias("record_count"),
        summary.alias("summary"),
    )


def _build_query_keys(requests: DataFrame, settings: Settings) -> DataFrame:
    serial = cleaned("serial_number")
    dcn = cleaned("dcn")
    dealer_key = when(dcn.isNull(), "").otherwise(
        settings.acting_dealer("party_number")
    )
    return requests.where(serial.isNotNull()).select(
        "request_id",
        serial.alias("serial"),
        lower(serial).alias("serial_key"),
        dealer_key.alias("at_dealer"),
        null_to_blank(lower(dcn)).alias("dcn_key"),
    )


def _explode_by_query_key(records: DataFrame) -> DataFrame:
    """Explode each live record into two query keys: serial only, and serial with account."""
    wildcard_key = struct(lit("").alias("at_dealer"), lit("").alias("dcn_key"))
    account_key = struct(
        col("dealer_code").alias("at_dealer"), lower("dcn").alias("dcn_key")
    )
    return records.where(is_live()).select(
        lower("serial_number").alias("serial_key"),
        inline(array_distinct(array(wildcard_key, account_key))),
        *_LINE_FIELDS,
    )


def _aggregate_summary_lines(records: DataFrame, dealers: DataFrame) -> DataFrame:
    """Build each query's lines, pre-aggregating to collect one entry per dealer, type and status."""
    line = format_string(RECORD_LINE, null_to_blank("dealer_name"), *_LINE_FIELDS)
    entries = sort_array(collect_list(struct(line.alias("line"), "copies")))
    lines = transform(
        entries, lambda entry: repeat(entry.line, entry.copies.cast("int"))
    )
    return (
        records.groupBy(*_QUERY_KEY, *_LINE_FIELDS)
        .agg(count("*").alias("copies"))
        .join(dealers.select("dealer_code", "dealer_name"), "dealer_code", "left")
        .groupBy(*_QUERY_KEY)
        .agg(F.sum("copies").alias("records"), array_join(lines, "").alias("lines"))
    )
