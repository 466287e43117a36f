"""Validate an incoming command stream before it reaches the registry.

The store holds `accepted` (valid commands with a late-arrival flag), `quarantine` (the remaining
commands in raw form), `counts` (per dealer and error code), and the state tables `seen` and `newest`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from fleetdeed.functions.text import null_to_blank
from fleetdeed.operators.commands import normalize
from fleetdeed.operators.joins import semi_join, skew_join
from fleetdeed.operators.ordering import running
from fleetdeed.operators.validation import quarantine, filter_valid, validate
from fleetdeed.registry import MasterData
from fleetdeed.settings import READ_ONLY, Settings
from fleetdeed.sources.scratch import materialize
from fleetdeed.sources.snapshots import Append, Replace, Snapshot, SnapshotStore, Upsert
from fleetdeed.streaming.feeds import follow, filter_new_rows

_SERIAL_KEY = ["serial_number"]


def follow_intake(
    commands: DataFrame,
    store: SnapshotStore,
    master: MasterData,
    settings: Settings = READ_ONLY,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate commands as they arrive. First deliveries must arrive in `seq` order."""
    return follow(
        commands,
        store,
        lambda batch: load_intake(store, batch, master, settings),
        interval,
    )


def load_intake(
    store: SnapshotStore,
    raw_commands: DataFrame,
    master: MasterData,
    settings: Settings = READ_ONLY,
) -> Snapshot:
    """Validate the commands that have not been processed yet and commit the results."""
    parent = store.latest()
    raw_commands, high_water = filter_new_rows(raw_commands, "seq", parent, "seen")
    validated = materialize(
        _flag_late(validate(normalize(raw_commands, settings), master), parent)
    )

    counts = validated.select(
        "dealer_code",
        null_to_blank("error_code").alias("error_code"),
        lit(1).alias("command_count"),
        col("is_late").cast("int").alias("late_count"),
    )
    if "counts" in parent:
        counts = counts.unionByName(parent["counts"])
    sum_exprs = (F.sum(name).alias(name) for name in ("command_count", "late_count"))
    latest_ts = (
        validated.dropna(subset=_SERIAL_KEY)
        .groupBy(*_SERIAL_KEY)
        .agg(F.max("newest").alias("so_far"))
    )
    changes = {
        "accepted": Append(filter_valid(validated).drop("newest")),
        "quarantine": Append(quarantine(raw_commands, validated)),
        "counts": Replace(counts.groupBy("dealer_code", "error_code").agg(*sum_exprs)),
        "seen": Append(validated.select("seq")),
        "newest": Upsert(latest_ts, _SERIAL_KEY, by="serial_number"),
    }
    return store.commit(parent, changes, high_water=high_water)


def _flag_late(commands: DataFrame, parent: Snapshot) -> DataFrame:
    """Flag a command as late if an earlier arrival for the same serial has a later timestamp."""
    commands = running(commands, _SERIAL_KEY, ["seq"], newest=(F.max, col("ts")))
    if "newest" in parent:
        stored_latest_ts = semi_join(
            parent.near("newest", commands), commands, _SERIAL_KEY
        )
        commands = skew_join(commands, stored_latest_ts, _SERIAL_KEY, "left")
        commands = commands.withColumn("newest", greatest("newest", "so_far")).drop(
            "so_far"
        )
    is_late = isnotnull("serial_number") & (col("newest") > col("ts"))
    return commands.withColumn("is_late", coalesce(is_late, lit(False)))
