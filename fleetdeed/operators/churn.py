"""Detect write loops and conflicting ownership claims from command timing and order.

Counts alone can't separate these from normal activity: weeks of edits to one asset can produce as
many commands as a short loop.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag, max_by, unix_micros

from fleetdeed.operators.ordering import number_rows
from fleetdeed.schemas import ASSET_KEY
from fleetdeed.sources.scratch import materialize

_CALLER_ASSET_KEY = ["principal", *ASSET_KEY]


def detect_write_loops(
    commands: DataFrame,
    max_gap: timedelta = timedelta(minutes=10),
    min_commands: int = 12,
) -> DataFrame:
    """Sessionize commands by caller and asset, and return sessions with at least `min_commands`.

    `commands` must be normalized, with resolved makes. Rejected commands are included, since a
    stuck caller often retries an invalid command. Those without a timestamp or serial are ignored.

    A gap longer than `max_gap` ends a session. Commands are pre-aggregated into time buckets of
    that length, which can't contain a session boundary. Each task therefore sorts one row per
    bucket, regardless of how many commands a caller has sent.
    """
    max_gap_micros = max_gap // timedelta(microseconds=1)
    time_buckets = (
        commands.dropna(subset=["ts", "serial_number"])
        .groupBy(*_CALLER_ASSET_KEY, floor(unix_micros("ts") / max_gap_micros))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("sent"),
        )
    )
    window = Window.partitionBy(*_CALLER_ASSET_KEY).orderBy("first_ts")
    gap_micros = unix_micros("first_ts") - unix_micros(lag("last_ts").over(window))
    return (
        time_buckets.withColumn("is_break", gap_micros > max_gap_micros)
        .withColumn("burst", count_if("is_break").over(window))
        .groupBy(*_CALLER_ASSET_KEY, "burst")
        .agg(
            F.min("first_ts").alias("started_at"),
            F.max("last_ts").alias("ended_at"),
            F.sum("sent").alias("command_count"),
        )
        .where(col("command_count") >= min_commands)
        .drop("burst")
    )


def find_contested_machines(upserts: DataFrame, min_reclaims: int = 2) -> DataFrame:
    """Find assets that customers repeatedly reclaim, given valid upserts with their `ccid`.

    A claim is an upsert of type OWNED. In `seq` order, `turns` counts runs of consecutive claims by
    the same customer, and `comebacks` counts reclaims: runs after that customer's first. An asset
    that is only ever resold to new customers has no reclaims.
    """
    claims = upserts.where(col("ownership_type") == "OWNED").select(
        *ASSET_KEY, "seq", "ccid"
    )
    numbered_claims = materialize(number_rows(materialize(claims), ASSET_KEY, ["seq"]))
    previous_claims = numbered_claims.select(
        *ASSET_KEY,
        (col("position") + 1).alias("position"),
        col("ccid").alias("earlier_ccid")
    )
    customer_count = count("*")
    run_count = F.sum("turns")
    return (
        numbered_claims.join(previous_claims, [*ASSET_KEY, "position"], "left")
        .groupBy(*ASSET_KEY, "ccid")
        .agg(
            count("*").alias("claims"),
            count_if(~col("ccid").eqNullSafe(col("earlier_ccid"))).alias("turns"),
            F.max("seq").alias("last_seq"),
        )
        .groupBy(*ASSET_KEY)
        .agg(
            F.sum("claims").alias("claims"),
            customer_count.alias("customers"),
            run_count.alias("turns"),
            (run_count - customer_count).alias("comebacks"),
            max_by("ccid", "last_seq").alias("last_ccid"),
        )
        .where(col("comebacks") >= min_reclaims)
    )
