"""Metrics for calls to a remote registry: retries, throttling and write outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    struct,
    try_divide,
    unix_micros,
    when,
    window,
)

from fleetdeed.functions.replies import HTTP_TOO_MANY_REQUESTS, is_success, is_transient
from fleetdeed.functions.text import trimmed
from fleetdeed.operators.ordering import running

ATTEMPTS_PER_RUN = 3
LOAD_WINDOW = timedelta(seconds=60)
REPLY_WINDOW = timedelta(minutes=10)


def count_retry_outcomes(replies: DataFrame) -> DataFrame:
    """Count runs that recovered on retry, exhausted retries or were refused, by dealer and route."""
    group_keys = ["party_number", "route"]
    attempts = replies.select(
        *group_keys,
        "call_id",
        "run_no",
        "reply_id",
        is_success().alias("good"),
        is_transient().alias("transient"),
    ).distinct()
    runs = attempts.groupBy(*group_keys, "call_id", "run_no").agg(
        count("*").alias("attempts"),
        min_by("good", "reply_id").alias("began_good"),
        max_by("good", "reply_id").alias("ended_good"),
        max_by("transient", "reply_id").alias("ended_transient"),
    )
    succeeded = col("ended_good")
    transient = col("ended_transient")
    return runs.groupBy(*group_keys).agg(
        count_distinct("call_id").alias("call_count"),
        count("*").alias("run_count"),
        F.sum("attempts").alias("attempt_count"),
        count_if(succeeded & ~col("began_good")).alias("recovered_runs"),
        count_if(transient & (col("attempts") >= ATTEMPTS_PER_RUN)).alias(
            "exhausted_runs"
        ),
        count_if(~succeeded & ~transient).alias("refused_runs"),
    )


def compute_throttling_loads(replies: DataFrame) -> DataFrame:
    """Compute each dealer's peak load and the loads at which it was throttled.

    A reply's load is the dealer's reply count in the sliding window ending at that reply. Each
    reply contributes +1 on arrival and -1 one window later, so the load is a running sum.
    """
    ts_micros = unix_micros("ts")
    event_times = posexplode(array(ts_micros, ts_micros + _to_micros(LOAD_WINDOW)))
    is_throttled = col("status_code").eqNullSafe(HTTP_TOO_MANY_REQUESTS)
    is_arrival = col("leaves") == 0
    deltas = (
        replies.select(
            "reply_id", "party_number", "ts", is_throttled.alias("throttled")
        )
        .distinct()
        .select("*", event_times.alias("leaves", "moment"))
        .groupBy("party_number", "moment")
        .agg(
            count_if(is_arrival).alias("arrived"),
            F.sum("leaves").alias("left"),
            count_if(is_arrival & col("throttled")).alias("throttled"),
        )
    )
    load = col("load")
    throttled_count = col("throttled")
    mean_load = try_divide(
        F.sum(load.cast("double") * throttled_count), F.sum(throttled_count)
    )
    return (
        running(
            deltas,
            ["party_number"],
            ["moment"],
            load=(F.sum, col("arrived") - col("left")),
        )
        .groupBy("party_number")
        .agg(
            F.sum("arrived").alias("attempt_count"),
            F.sum(throttled_count).alias("throttled_count"),
            F.max(load).alias("peak_load"),
            F.min(when(throttled_count > 0, load)).alias("min_throttled_load"),
            mean_load.alias("mean_throttled_load"),
        )
    )


def count_hourly_failures(replies: DataFrame) -> DataFrame:
    """Count attempts and failures per dealer and UTC hour."""
    flags = {
        "failed": ~is_success(),
        "transient": is_transient(),
        "throttled": col("status_code") == HTTP_TOO_MANY_REQUESTS,
    }
    return (
        replies.withColumns(flags)
        .select("reply_id", "party_number", "ts", *flags)
        .distinct()
        .groupBy("party_number", window("ts", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("attempt_count"),
            *(count_if(flag).alias(f"{flag}_count") for flag in flags),
        )
    )


def get_sent_writes(raw_commands: DataFrame) -> DataFrame:
    """Return the seq, timestamp and tracking id of commands that can be matched to a reply."""
    writes = raw_commands.select(
        "seq", "ts", trimmed("tracking_id").alias("tracking_id")
    )
    return writes.dropna()


def get_write_replies(replies: DataFrame) -> DataFrame:
    """Return the id, timestamp, status and request tracking id of each reply to a write."""
    tracking_id = col("request_tracking_id").alias("tracking_id")
    write_replies = replies.where(col("route") != "search")
    return write_replies.select("reply_id", "ts", "status_code", tracking_id)


def time_bucket_start(offset: int = 0) -> Column:
    """Return the start, in microseconds, of the time bucket for `ts`, plus `offset` buckets."""
    ts_micros = unix_micros("ts")
    bucket_micros = _to_micros(REPLY_WINDOW)
    return ts_micros - pmod(ts_micros, lit(bucket_micros)) + offset * bucket_micros


def match_write_replies(writes: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each write's reply count and last reply status within the reply window.

    The inputs come from `get_sent_writes` and `get_write_replies`.

    If a client reuses a tracking id, a join would produce the Cartesian product of its commands and
    replies. Instead, time is split into buckets as long as the reply window. A command's window
    then spans the rest of its own bucket and the start of the next. Both parts are running totals:
    one scans backwards from the end of a bucket, the other forwards from its start. The output's
    `slot` column identifies the command's bucket.
    """
    offset = unix_micros("ts") - time_bucket_start()

    def explode_by_scan_direction(df: DataFrame, forward_bucket: Column) -> DataFrame:
        scan_positions = (
            struct(
                bucket.alias("slot"),
                lit(sign).alias("sign"),
                (offset * sign).alias("at"),
            )
            for bucket, sign in ((time_bucket_start(), -1), (forward_bucket, 1))
        )
        return df.distinct().select("*", inline(array(*scan_positions))).drop("ts")

    events = explode_by_scan_direction(writes, time_bucket_start(1)).unionByName(
        explode_by_scan_direction(replies, time_bucket_start()),
        allowMissingColumns=True,
    )
    is_reply = isnotnull("reply_id")
    running_totals = running(
        events,
        ["tracking_id", "slot", "sign"],
        ["at", asc_nulls_first("seq"), "reply_id"],
        replies=(F.sum, is_reply.cast("int")),
        last=(F.max, when(is_reply, struct("reply_id", "status_code"))),
    )
    receipt_status = (
        when(col("reply_count") == 0, "UNANSWERED")
        .when(is_success("last_status_code"), "ACCEPTED")
        .otherwise("FAILED")
    )
    return (
        running_totals.where(~is_reply)
        .groupBy("seq")
        .agg(
            F.sum("replies").alias("reply_count"),
            F.max("last").status_code.alias("last_status_code"),
            F.min("slot").alias("slot"),
        )
        .withColumn("receipt", receipt_status)
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
