"""Replay valid commands in order against a registry."""

from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from fleetdeed.operators.joins import semi_join, anti_join
from fleetdeed.operators.merge.effects import merge
from fleetdeed.operators.merge.expires import evaluate_expires
from fleetdeed.operators.merge.openings import (
    materialize_registry,
    build_initial_states,
    get_working_set,
)
from fleetdeed.operators.merge.segments import (
    resolve_segment_states,
    split_hot_machines,
    assign_single_segment,
)
from fleetdeed.operators.merge.tasks import evaluate_commands, evaluate_until_stable
from fleetdeed.registry import Registry
from fleetdeed.schemas import ASSET_KEY
from fleetdeed.settings import READ_ONLY, Settings
from fleetdeed.sources.scratch import materialize, materialize_with_metrics


class FeedProfile(NamedTuple):
    """Statistics on a feed's valid commands, used to choose a plan, plus the feed's highest seq.

    `busiest`, if known, is an upper bound on the number of commands per machine.
    """

    count: int
    only_expires: bool
    highest_seq: int | None
    busiest: int | None = None


def profiled(checked: DataFrame) -> tuple[DataFrame, FeedProfile]:
    """Materialize checked commands and collect their profile in the same pass."""
    is_valid = col("outcome") == "VALID"
    materialized, metrics = materialize_with_metrics(
        checked,
        count=count_if(is_valid),
        only_expires=count_if(is_valid & (col("op") != "EXPIRE")) == 0,
        highest_seq=F.max("seq"),
    )
    return materialized, FeedProfile(**metrics)


def replay(
    registry: Registry,
    commands: DataFrame,
    settings: Settings = READ_ONLY,
    profile: FeedProfile | None = None,
) -> DataFrame:
    """Return the effects of valid commands: each with its `outcome` and `CommandResult` fields.

    The commands are read several times, so pass a stored or materialized DataFrame. The result is
    materialized. The registry is not modified; use `effects.merge` to get the updated one.
    """
    return replay_working(
        get_working_set(registry, commands), commands, settings, profile
    )


def replay_as_patch(
    registry: Registry,
    commands: DataFrame,
    settings: Settings = READ_ONLY,
    profile: FeedProfile | None = None,
) -> tuple[DataFrame, Registry]:
    """Return the effects of `replay` and the updated working set, ready to be upserted."""
    working = materialize_registry(get_working_set(registry, commands))
    effects = replay_working(working, commands, settings, profile)
    return effects, merge(working, effects)


def retry_until_stable(
    registry: Registry, commands: DataFrame, settings: Settings = READ_ONLY
) -> DataFrame:
    """Retry failed commands until a pass yields no new successes. No changes are persisted.

    Returns one row per initially failed command, with the pass in which it succeeded, if any.
    Machines are independent, so one whose remaining commands fit in a segment runs all its
    remaining passes in a single task. Only hot machines need a distributed replay for each pass.
    """
    remaining, attempt_logs = commands, []
    for completed_passes in count():
        normal_commands, hot_commands = split_hot_machines(
            remaining, settings.segment_rows
        )
        initial_states = build_initial_states(
            get_working_set(registry, normal_commands)
        )
        retry_results = evaluate_until_stable(
            initial_states, normal_commands, registry.generation + 1
        )
        attempt_logs.append(
            retry_results.withColumn("attempts", col("attempts") + completed_passes)
        )
        if hot_commands is None:
            break
        effects, registry = replay_as_patch(
            registry, hot_commands.select(*commands.columns), settings
        )
        attempt_logs.append(
            effects.select(
                "seq",
                col("error_code").alias("first_error_code"),
                lit(completed_passes + 1).alias("attempts"),
                col("error_code").alias("last_error_code"),
            )
        )
        failed, succeeded = (
            effects.where(col("outcome") == outcome) for outcome in ("FAILED", "OK")
        )
        remaining = semi_join(failed, succeeded, ASSET_KEY).select(*commands.columns)

    last_error = max_by("last_error_code", "attempts")
    return (
        reduce(DataFrame.unionByName, attempt_logs)
        .where((col("attempts") > 1) | isnotnull("first_error_code"))
        .groupBy("seq")
        .agg(
            min_by("first_error_code", "attempts").alias("first_error_code"),
            when(last_error.isNull(), F.max("attempts")).alias("ok_round"),
            last_error.alias("last_error_code"),
        )
    )


def replay_working(
    working: Registry,
    commands: DataFrame,
    settings: Settings,
    profile: FeedProfile | None,
) -> DataFrame:
    """Run `replay` on a registry that is already filtered to the commands' working set."""
    if profile and profile.only_expires:
        results = evaluate_expires(working, commands)
    elif profile and (profile.busiest or profile.count) <= settings.segment_rows:
        results = _evaluate_in_order(working, assign_single_segment(commands), None)
    else:
        results = _evaluate_in_order(
            working, *split_hot_machines(commands, settings.segment_rows)
        )
    outcome = when(isnull("error_code"), "OK").otherwise("FAILED")
    return materialize(results.withColumn("outcome", outcome))


def _evaluate_in_order(
    working: Registry, commands: DataFrame, hot_commands: DataFrame | None
) -> DataFrame:
    initial_states = build_initial_states(working)
    generation = working.generation + 1
    if hot_commands is not None:
        resolved_states, hot_commands = resolve_segment_states(
            initial_states, hot_commands, generation
        )
        initial_states = anti_join(initial_states, hot_commands, ASSET_KEY).unionByName(
            resolved_states
        )
        commands = commands.unionByName(hot_commands)
    return evaluate_commands(initial_states, commands, generation).drop(
        "segment", "ends_segment", "handover"
    )
