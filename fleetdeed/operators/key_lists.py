"""Parse pasted columns of serials or customer numbers into lists of lookup keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    when,
)

from fleetdeed.functions.text import blank_to_null, cleaned
from fleetdeed.operators.ordering import number_rows

KEY_KINDS = ("serial", "dcn")
LIST_KEY = ["list_id", "key_kind"]


def build_cleaning_report(cells: DataFrame) -> DataFrame:
    """Return each cell's cleaned value and whether cleaning changed it."""
    clean_key = cleaned("raw_key")
    is_changed = ~clean_key.eqNullSafe(blank_to_null("raw_key"))
    return cells.select(
        "ordinal", clean_key.alias("clean_key"), is_changed.alias("changed")
    )


def get_non_blank_cells(cells: DataFrame) -> DataFrame:
    """Return the non-blank cells, with their cleaned text as `query_key`."""
    return _clean_cells(cells).where(isnotnull("query_key"))


def read_keys(cells: DataFrame) -> DataFrame:
    """Return each list's keys, excluding blank cells and the header. Duplicates are kept.

    Only the first non-blank cell can be a header, so a later key such as SERIAL1 is kept.
    """
    headers = _summarize_lists(cells).where("has_heading").select(*LIST_KEY, "ordinal")
    return get_non_blank_cells(cells).join(headers, ["ordinal", *LIST_KEY], "left_anti")


def read_keys_with_blanks(cells: DataFrame) -> DataFrame:
    """Like `read_keys`, but keep headers and blanks as null keys to preserve empty lists."""
    headers = (
        _summarize_lists(cells)
        .where("has_heading")
        .select(*LIST_KEY, "ordinal", "has_heading")
    )
    return (
        _clean_cells(cells)
        .join(headers, ["ordinal", *LIST_KEY], "left")
        .withColumn("query_key", when(isnull("has_heading"), col("query_key")))
        .drop("has_heading")
    )


def read_numbered_keys(cells: DataFrame) -> DataFrame:
    """Return each list's keys with their 1-based position in the list."""
    return number_rows(read_keys(cells), LIST_KEY, ["ordinal"]).select(
        "ordinal", *LIST_KEY, col("position").cast("int"), "query_key"
    )


def count_keys(cells: DataFrame) -> DataFrame:
    """Count the keys in each list, including lists with none."""
    key_count = col("filled") - col("has_heading").cast("bigint")
    return _summarize_lists(cells).select(*LIST_KEY, key_count.alias("processed_keys"))


def find_empty_lists(counts: DataFrame) -> DataFrame:
    """Return an error row per empty list, given `count_keys` output or lookup result counts."""
    empty_lists = counts.where(col("processed_keys") == 0)
    return empty_lists.select(*LIST_KEY, lit("NO_KEYS").alias("error_code"))


def _clean_cells(cells: DataFrame) -> DataFrame:
    supported_cells = cells.where(col("key_kind").isin(*KEY_KINDS))
    return supported_cells.withColumn("query_key", cleaned("raw_key")).drop("raw_key")


def _summarize_lists(cells: DataFrame) -> DataFrame:
    """Return each list's non-blank cell count, first non-blank ordinal and header flag."""
    non_blank_ordinal = when(isnotnull("query_key"), col("ordinal"))
    contains_key_kind = lower("query_key").contains(col("key_kind"))
    return (
        _clean_cells(cells)
        .groupBy(*LIST_KEY)
        .agg(
            count("query_key").alias("filled"),
            F.min(non_blank_ordinal).alias("ordinal"),
            coalesce(min_by(contains_key_kind, non_blank_ordinal), lit(False)).alias(
                "has_heading"
            ),
        )
    )
