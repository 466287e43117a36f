"""Compute the processing state and row counts of each file in an upload queue."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from fleetdeed.operators.key_lists import KEY_KINDS

HELD = "HELD"
_OUTCOMES = ("OK", "FAILED", "SKIPPED")
_LOOKUP_COUNTS = ("found_keys", "empty_keys", "record_rows")


def file_states(
    files: DataFrame,
    kinds: DataFrame,
    held_rows: DataFrame,
    results: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Return one row per file with its `file_state`, `row_count`, and outcome and lookup counts.

    Args:
        files: All uploaded files.
        kinds: The classification of each readable file.
        held_rows: The parsed rows of sheets that were held instead of submitted.
        results: The per-row outcomes of sheets that were written.
        lookups: The lookup counts for each key list.
    """
    one = lit(1).alias("row_count")
    outcome_cols = [f"{outcome.lower()}_rows" for outcome in _OUTCOMES]
    flags = ((col("outcome") == outcome).cast("int") for outcome in _OUTCOMES)
    dfs = (
        held_rows.select("sheet_id", one),
        results.select("sheet_id", one, *flags).toDF(
            "sheet_id", "row_count", *outcome_cols
        ),
        lookups.selectExpr(
            "list_id AS sheet_id", "processed_keys AS row_count", *_LOOKUP_COUNTS
        ),
    )
    metrics = ["row_count", *outcome_cols, *_LOOKUP_COUNTS]
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(col("sheet_id").alias("file_id"))
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    state = (
        when(isnull("sheet_kind"), "UNREADABLE")
        .when(isnotnull("fault"), col("fault"))
        .when(zeroifnull("row_count") == 0, "NO_ROWS")
        .when(col("sheet_kind").isin(*KEY_KINDS), "LOOKED_UP")
        .when(isnotnull("ok_rows"), "WRITTEN")
        .otherwise(HELD)
    )
    return (
        files.select("file_id")
        .join(kinds, "file_id", "left")
        .join(totals, "file_id", "left")
        .select(
            "file_id",
            state.alias("file_state"),
            *(zeroifnull(n).alias(n) for n in metrics),
        )
    )
