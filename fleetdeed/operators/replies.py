"""Parse a log of captured replies from a remote registry.

The log can contain duplicate rows, and the body is by far the largest column. Most operators
therefore extract the fields they need before deduplicating, to avoid shuffling bodies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from fleetdeed.functions.records import (
    PUBLISHED_PATHS,
    RECORD_FIELDS,
    nest_fields,
    report_fields,
)
from fleetdeed.functions.replies import is_success, is_transient, format_result_message
from fleetdeed.functions.text import blank_to_null
from fleetdeed.operators.lookup import not_found_note
from fleetdeed.sources.reply_bodies import explode_body_records, summarize_body
from fleetdeed.sources.scratch import stored_bytes

# The note prefix for a failed lookup, and the reason given when a 200 has no record array.
LOOKUP_FAILED = "LOOKUP FAILED: "
UNEXPECTED_RESPONSE = "unexpected response"

# Duplicate reply ids are bucketed modulo this value, which bounds the broadcast size.
_ID_SLOTS = 1 << 22
# Below this log size, finding duplicate replies takes longer than shuffling every record.
SMALL_LOG_BYTES = 32 << 20


def build_envelopes(replies: DataFrame) -> DataFrame:
    """Normalize each reply to a success flag, tracking id, and data kind or structured error."""
    summary = col("summary")
    status = col("status_code")
    body = blank_to_null("body")
    ok = is_success()

    def get_error_field(name: str) -> Column:
        return when(summary.has_error_object, summary[f"error_{name}"]).otherwise(
            summary[name]
        )

    data_kind = (
        when((status == 204) | body.isNull(), "none")
        .when(summary.is_json, "json")
        .otherwise("text")
    )
    error_code = when(status.isNull(), "network_error").otherwise(
        get_error_field("code")
    )
    description = (
        when(status.isNull(), col("transport_error"))
        .when(summary.is_object, get_error_field("description"))
        .otherwise(body)
    )
    reply_tracking_id = when(status.isNotNull(), col("reply_tracking_id"))
    return (
        replies.withColumn("summary", summarize_body(col("body")))
        .select(
            "reply_id",
            ok.alias("ok"),
            "status_code",
            coalesce(reply_tracking_id, "request_tracking_id").alias("tracking_id"),
            when(ok, data_kind).alias("data_kind"),
            when(~ok, error_code).alias("error_code"),
            when(~ok, description).alias("error_description"),
        )
        .distinct()
    )


def build_messages(replies: DataFrame) -> DataFrame:
    """Build the short message that a spreadsheet user would see for each reply."""
    return _with_message(replies).select("reply_id", "message").distinct()


def failures(replies: DataFrame) -> DataFrame:
    """Return the failed replies with an `is_transient` flag."""
    return (
        replies.where(~is_success())
        .select(
            "reply_id", "call_id", "status_code", is_transient().alias("is_transient")
        )
        .distinct()
    )


def parse_search_replies(replies: DataFrame) -> DataFrame:
    """Parse successful searches into `shape`, `record_count` and records in one nested schema.

    Returns one row per record, starting at `position` 1, with null for malformed nodes. A reply
    without records gets one row at position 0, which keeps the `body` if it had no record array.
    """
    bodies = replies.where(_is_successful_search()).select("reply_id", "body")
    metadata_columns = "shape", "record_count", col("unusable_body").alias("body")
    return (
        _get_deduplicated_records(bodies, list(PUBLISHED_PATHS))
        .withColumn("has_subscription", col("has_subscription").try_cast("boolean"))
        .select(
            "reply_id", *metadata_columns, "position", *nest_fields(PUBLISHED_PATHS)
        )
    )


def flatten_reply_records(replies: DataFrame, *carried: str) -> DataFrame:
    """Flatten records from successful searches into report columns. Malformed nodes become ''."""
    passthrough_columns = ["reply_id", *carried]
    bodies = replies.where(_is_successful_search()).select(*passthrough_columns, "body")
    records = _get_deduplicated_records(bodies, RECORD_FIELDS).where("position > 0")
    return records.select(*passthrough_columns, "position", *report_fields())


def get_lookup_runs(replies: DataFrame) -> DataFrame:
    """Return the lookup result for each call and run, based on the run's last attempt.

    A failed call is never reported as empty, since a failure doesn't mean that no records exist.
    """
    attempt = struct(
        "route", "serial_number", "dcn", "status_code", "body", "transport_error"
    )
    last_attempts = _with_message(
        replies.where(col("route") == "search")
        .groupBy("call_id", "run_no")
        .agg(max_by(attempt, "reply_id").alias("last"))
        .select("call_id", "run_no", "last.*")
    )
    bodies = last_attempts.select(
        "call_id",
        "run_no",
        "message",
        coalesce("serial_number", "dcn").alias("query_key"),
        isnull("serial_number").alias("by_dcn"),
        when(_is_successful_search(), col("body")).alias("body"),
    )
    count = col("record_count")
    error_message = coalesce("message", lit(UNEXPECTED_RESPONSE))
    outcome_columns = {
        "outcome": when(count > 0, "found")
        .when(count == 0, "empty")
        .otherwise("failed"),
        "note": when(count > 0, "")
        .when(count == 0, not_found_note(col("by_dcn")))
        .otherwise(concat(lit(LOOKUP_FAILED), error_message)),
    }
    rows = explode_body_records(bodies, RECORD_FIELDS).withColumns(outcome_columns)
    return rows.select(
        "call_id",
        "position",
        "run_no",
        "query_key",
        "outcome",
        *report_fields(),
        "note",
    )


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Keep each call's first successful run from `get_lookup_runs`, or its last if all failed."""
    successful_run_no = when(col("outcome") != "failed", col("run_no"))
    best_runs = (
        runs.where("position <= 1")
        .groupBy("call_id")
        .agg(coalesce(F.min(successful_run_no), F.max("run_no")).alias("run_no"))
    )
    return runs.join(best_runs, ["call_id", "run_no"], "left_semi").select(
        *runs.columns
    )


def get_keys_to_rerun(results: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the keys of failed lookup calls as entries in one new key list per key kind."""
    failed_calls = results.where(col("outcome") == "failed").select("call_id")
    attempts = replies.where(col("route") == "search").join(
        failed_calls, "call_id", "left_semi"
    )
    return attempts.select(
        col("call_id").alias("ordinal"),
        lit(1).cast("bigint").alias("list_id"),
        when(isnull("serial_number"), "dcn").otherwise("serial").alias("key_kind"),
        "party_number",
        coalesce("serial_number", "dcn").alias("raw_key"),
    ).dropDuplicates(["ordinal"])


def count_lookup_outcomes(results: DataFrame) -> DataFrame:
    """Summarize a lookup result in one row: key counts by outcome and the number of record rows."""
    is_first_row = col("position") <= 1
    return results.agg(
        count_if(is_first_row).alias("processed_keys"),
        *(
            count_if(is_first_row & (col("outcome") == outcome)).alias(
                f"{outcome}_keys"
            )
            for outcome in ("found", "empty", "failed")
        ),
        count_if(col("position") > 0).alias("record_rows"),
    )


def _get_deduplicated_records(bodies: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode and deduplicate body records. Large logs shuffle only the possible duplicates."""
    if stored_bytes(bodies) < SMALL_LOG_BYTES:
        return explode_body_records(bodies, fields).distinct()
    bucketed = bodies.withColumn("slot", pmod("reply_id", _ID_SLOTS))
    duplicate_ids = bucketed.groupBy("slot", "reply_id").count().where("count > 1")
    duplicate_buckets = broadcast(duplicate_ids.select("slot").distinct())
    unique_records, possible_duplicates = (
        explode_body_records(
            bucketed.join(duplicate_buckets, "slot", how).drop("slot"), fields
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_records.union(possible_duplicates.distinct())


def _is_successful_search() -> Column:
    return (col("route") == "search") & (col("status_code") == 200)


def _with_message(replies: DataFrame) -> DataFrame:
    # Skip parsing successful searches: they have the largest bodies and produce no message.
    summary = summarize_body(when(~_is_successful_search(), col("body")))
    summarized = replies.withColumn("summary", summary)
    return summarized.withColumn("message", format_result_message(col("summary")))
