"""Outcome log of every command submitted to a stored registry by a batch run or a stream.

The log is append-only and holds one outcome per `seq`. It is used to detect duplicate and stale
commands.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, struct, when

from fleetdeed.operators.joins import semi_join, skew_join
from fleetdeed.operators.merge.reports import outcomes
from fleetdeed.operators.ordering import running
from fleetdeed.operators.validation import quarantine
from fleetdeed.schemas import ASSET_KEY
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Append, Snapshot

STALE_COMMAND = "STALE_COMMAND"


def reject_stale_commands(
    validated: DataFrame, raw_commands: DataFrame, parent: Snapshot
) -> DataFrame:
    """Reject valid commands that arrived after a valid one with a higher `seq` for the same machine.

    Applying one would overwrite a newer decision. It fails with STALE_COMMAND, and `overtaken_by`
    holds the highest such `seq`. All valid commands, including stale ones, also get the `machine`
    key used in the log.

    With a `delivery_id` column, out-of-order arrivals are also detected within a batch. Without
    one, the batch is assumed to have arrived in order.
    """
    machine_key = when(col("outcome") == "VALID", struct(*ASSET_KEY))
    commands = validated.withColumns({"machine": machine_key, "newest": col("seq")})
    if "delivery_id" in raw_commands.columns:
        commands = materialize(
            commands.join(raw_commands.select("seq", "delivery_id"), "seq")
        )
        commands = running(
            commands, ["machine"], ["delivery_id"], newest=(F.max, col("seq"))
        )

    high_water = parent.progress.get("high_water")
    min_seq = None if high_water is None else raw_commands.agg(F.min("seq")).first()[0]
    if min_seq is not None and min_seq < high_water:
        later_outcomes = parent["outcomes"].where(col("seq") > min_seq)
        max_logged_seqs = later_outcomes.groupBy("machine").agg(
            F.max("seq").alias("logged")
        )
        commands = skew_join(commands, max_logged_seqs, ["machine"], "left")
        commands = commands.withColumn("newest", greatest("newest", "logged"))

    is_stale = isnotnull("machine") & (col("newest") > col("seq"))
    outcome_columns = {
        "outcome": when(is_stale, "FAILED").otherwise(col("outcome")),
        "error_code": when(is_stale, STALE_COMMAND).otherwise(col("error_code")),
        "overtaken_by": when(is_stale, col("newest")),
    }
    return commands.withColumns(outcome_columns).drop("newest", "logged", "delivery_id")


def build_log_appends(
    raw_commands: DataFrame, validated: DataFrame, effects: DataFrame
) -> dict[str, Append]:
    """Build the appends for `outcomes` (all new commands) and `quarantine` (raw rejected ones)."""
    new_outcomes = outcomes(
        validated, effects, "seq", "op", "tracking_id", "machine", "overtaken_by"
    )
    quarantined = quarantine(raw_commands.drop("delivery_id"), validated)
    return {"outcomes": Append(new_outcomes), "quarantine": Append(quarantined)}


def read_outcomes(snapshot: Snapshot, commands: DataFrame | None = None) -> DataFrame:
    """Return the outcomes logged across all runs, optionally filtered to `commands`."""
    logged = snapshot["outcomes"].drop("machine", "overtaken_by")
    return logged if commands is None else semi_join(logged, commands, ["seq"])
