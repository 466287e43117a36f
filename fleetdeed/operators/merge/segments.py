"""Parallelize a hot machine's command history while preserving the exact sequential result.

The history is split into segments, which are evaluated in parallel from estimated initial states.
The results refine the estimates, and segments whose initial state changed are re-evaluated until a
fixed point is reached. Every segment then starts from the state produced by the preceding segments,
which is equivalent to a sequential replay.

The first segment is always correct and each pass corrects at least one more, so convergence is
guaranteed. It takes few passes in practice, regardless of the segment count, because a long run of
commands either overwrites a machine's owners (and likewise its request queue) or leaves them
unchanged. In the first case the estimate no longer matters; in the second, the next segment
inherits from an earlier one. See Maleki et al., "Parallelizing Dynamic Programming Through Rank
Convergence" (PPoPP 2014).

A history in which every segment depends on the previous one cannot be parallelized. After a fixed
number of passes, the remainder streams through a single task, so total work is always linear.
"""

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc_nulls_last,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    posexplode,
    when,
)

from fleetdeed.operators.joins import semi_join, anti_join, skew_join
from fleetdeed.operators.merge.effects import last_supplied
from fleetdeed.operators.merge.openings import (
    OWNING,
    WAITING,
    to_state_events,
    is_claim,
)
from fleetdeed.operators.merge.tasks import SEGMENT_KEY, evaluate_commands
from fleetdeed.operators.ordering import number_rows
from fleetdeed.schemas import ACCOUNT_KEY, ASSET_KEY, RECORD_KEY, RECORD_STATE
from fleetdeed.sources.scratch import materialize

logger = logging.getLogger(__name__)

# A pass has stalled if more than this fraction of its segments still need re-evaluation.
_STALL_RATIO = 0.75
MAX_PASSES = 6


def assign_single_segment(commands: DataFrame) -> DataFrame:
    """Assign all of each machine's commands to a single segment."""
    return commands.withColumns(
        {"segment": lit(0), "ends_segment": lit(None).cast("boolean")}
    )


def split_hot_machines(
    commands: DataFrame, segment_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split commands into those for machines that fit one segment and those for hot machines.

    The second result is None if there are no hot machines. Both get `segment` and `ends_segment`
    columns; `ends_segment` is null for single-segment machines.
    """
    command_counts = commands.groupBy(*ASSET_KEY).count()
    if (command_counts.agg(F.max("count")).first()[0] or 0) <= segment_rows:
        return assign_single_segment(commands), None

    hot_keys = materialize(
        command_counts.where(col("count") > segment_rows).drop("count")
    )
    position = col("position")
    segment_cols = {
        "segment": floor((position - 1) / segment_rows).cast("int"),
        "ends_segment": position % segment_rows == 0,
    }
    numbered = number_rows(
        commands.join(hot_keys, ASSET_KEY, "left_semi"), ASSET_KEY, ["seq"]
    )
    return (
        assign_single_segment(commands.join(hot_keys, ASSET_KEY, "left_anti")),
        materialize(numbered.withColumns(segment_cols).drop("position")),
    )


def resolve_segment_states(
    stored_states: DataFrame, commands: DataFrame, generation: int
) -> tuple[DataFrame, DataFrame]:
    """Return every segment's exact initial state, and the commands with their final segments."""
    target_keys = materialize(commands.select(*SEGMENT_KEY, *ACCOUNT_KEY).distinct())
    stored_states = materialize(semi_join(stored_states, target_keys, ASSET_KEY))

    def evaluate_segments(initial_states: DataFrame, segments: DataFrame) -> DataFrame:
        inputs = (
            semi_join(df, segments, SEGMENT_KEY) for df in (initial_states, commands)
        )
        return _get_segment_results(evaluate_commands(*inputs, generation))

    def estimate_states(results: DataFrame) -> DataFrame:
        return materialize(
            _estimate_initial_states(target_keys, stored_states, results)
        )

    # With no results yet, assume that every segment starts from the stored state.
    stale_segments = target_keys
    stale_count = math.inf
    results = evaluate_segments(stored_states, stale_segments).limit(0)
    initial_states = estimate_states(results)
    for pass_no in range(1, MAX_PASSES + 1):
        reusable_results = anti_join(results, stale_segments, SEGMENT_KEY)
        results = materialize(
            reusable_results.unionByName(
                evaluate_segments(initial_states, stale_segments)
            )
        )
        previous_states, initial_states = initial_states, estimate_states(results)
        stale_segments = materialize(
            _find_changed_segments(previous_states, initial_states)
        )
        previous_stale_count = stale_count
        stale_count = stale_segments.count()
        logger.info(
            "Pass %d leaves %d segments of busy machines to redo", pass_no, stale_count
        )
        if stale_count == 0:
            return initial_states, commands
        if stale_count > _STALL_RATIO * previous_stale_count:
            # Stale downstream results reinforce each other, so a persistent change propagates only
            # one segment per pass. Discarding them lets it reach all later segments at once.
            stale_segments = materialize(
                _get_segments_to_recompute(stale_segments, target_keys)
            )
            stale_count = math.inf
            initial_states = estimate_states(
                anti_join(results, stale_segments, SEGMENT_KEY)
            )

    commands = _join_first_stale_segment(commands, stale_segments, "left")
    commands = commands.withColumn("segment", least("segment", "first")).drop("first")
    target_keys = commands.select(*SEGMENT_KEY, *ACCOUNT_KEY).distinct()
    return estimate_states(results), commands


def _get_segment_results(effects: DataFrame) -> DataFrame:
    """Return each segment's output: one row per changed record, plus a null-account claims row.

    Record rows contain only the values that the segment set, so estimates are not propagated.
    """
    # The appended null element becomes the null-account row.
    output_records = when(isnull("handover"), col("changed_records")).otherwise(
        concat("changed_records", array(lit(None)))
    )
    record = col("record")
    is_target = (col("op") == "UPSERT") & (col("place") == 0)
    values = {
        "ccid": when(is_target, col("ccid")),
        "ownership_type": when(is_target, col("ownership_type")),
        "status": record.status,
        "handover": when(record.isNull(), col("handover")),
    }
    return (
        effects.select("*", posexplode(output_records).alias("place", "record"))
        .withColumns(values | {name: record[name] for name in ACCOUNT_KEY})
        .groupBy(*SEGMENT_KEY, *ACCOUNT_KEY)
        .agg(*map(last_supplied, values))
    )


def _forward_fill(
    target: DataFrame, source: DataFrame, key_cols: list[str], *value_cols: str
) -> DataFrame:
    """Fill target rows with the latest non-null source values from earlier segments, per key.

    Each window partition holds at most two rows per segment, rather than individual commands.
    """
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy("segment", desc_nulls_last("is_need"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        target.withColumn("is_need", lit(True))
        .unionByName(
            source.select(*key_cols, "segment", *value_cols), allowMissingColumns=True
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in value_cols
            }
        )
        .where("is_need")
    )


def _estimate_initial_states(
    target_keys: DataFrame, stored_states: DataFrame, results: DataFrame
) -> DataFrame:
    """Estimate each segment's initial state, taking each claims component from a single source."""
    component_key = [*ASSET_KEY, "load_order"]
    component_index = explode(lit([OWNING, WAITING]))
    components = (
        target_keys.select(*SEGMENT_KEY)
        .distinct()
        .withColumn("load_order", component_index)
    )
    final_claims = results.select(
        *SEGMENT_KEY, posexplode("handover").alias("load_order", "handover")
    )
    initial_claims = _forward_fill(components, final_claims, component_key, "handover")
    requests = initial_claims.select(*SEGMENT_KEY, inline("handover.requests"))
    records = initial_claims.select(
        *SEGMENT_KEY, inline("handover.records")
    ).unionByName(
        _get_referenced_records(target_keys, stored_states, results),
        allowMissingColumns=True,
    )
    unfilled_components = initial_claims.where(isnull("handover")).select(
        *component_key, "segment"
    )
    return to_state_events(
        records, requests, SEGMENT_KEY, col("owned_since")
    ).unionByName(
        skew_join(unfilled_components, stored_states.drop("segment"), component_key)
    )


def _get_referenced_records(
    target_keys: DataFrame, stored_states: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each segment's target records as of the start of that segment."""
    stored_records = stored_states.where(col("op") == "RECORD").withColumn(
        "segment", lit(-1)
    )
    versions = results.where(isnotnull("dcn")).unionByName(
        stored_records, allowMissingColumns=True
    )
    records = _forward_fill(target_keys, versions, RECORD_KEY, *RECORD_STATE).dropna()
    # Only inherited claims determine owner or pending status; they overwrite these rows on load.
    status = when(is_claim(), "EXPIRED").otherwise(col("status"))
    return records.withColumn("status", status)


def _find_changed_segments(old: DataFrame, new: DataFrame) -> DataFrame:
    symmetric_diff = (
        old.unionByName(new).groupBy(*old.columns).count().where(col("count") == 1)
    )
    return symmetric_diff.select(*SEGMENT_KEY).distinct()


def _get_segments_to_recompute(
    stale_segments: DataFrame, target_keys: DataFrame
) -> DataFrame:
    """Return each machine's first stale segment and all segments after it."""
    segments = _join_first_stale_segment(
        target_keys.select(*SEGMENT_KEY).distinct(), stale_segments, "inner"
    )
    return segments.where(col("segment") >= col("first")).drop("first")


def _join_first_stale_segment(
    df: DataFrame, stale_segments: DataFrame, how: str
) -> DataFrame:
    first_stale_segments = stale_segments.groupBy(*ASSET_KEY).agg(
        F.min("segment").alias("first")
    )
    return skew_join(df, first_stale_segments, ASSET_KEY, how)
