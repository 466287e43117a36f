"""Run the ownership rules on Spark over partitioned and sorted events.

A *segment* is a run of consecutive commands for one machine; most machines have only one. Its
*initial state* is the rows loaded before those commands. Tasks stream through their segments and
hold one machine's state in memory at a time.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, isnotnull, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetdeed.functions.fields import can_create_record
from fleetdeed.operators.merge.rules import Event, MachineState

# Put the serial number first: sorting is fastest with a high-cardinality leading column.
SEGMENT_KEY = ["serial_number", "make_code", "segment"]
_INPUT_COLUMNS = [*SEGMENT_KEY, *Event._fields]

_RECORDS_TYPE = """array<struct<dealer_code string, dcn string, ccid string, ownership_type string,
    status string, owned_since bigint, was_owning boolean>>"""
_REQUESTS_TYPE = (
    "array<struct<generation int, request_no bigint, dealer_code string, dcn string>>"
)
# Spark SQL types of the `CommandResult` fields.
COMMAND_RESULT_TYPES = {
    "error_code": "string",
    "previous_status": "string",
    "record_status": "string",
    "may_edit_asset": "boolean",
    "challenged_dealer": "string",
    "changed_records": _RECORDS_TYPE,
    "closed_requests": _REQUESTS_TYPE,
}
_HANDOVER_SCHEMA = (
    f"handover array<struct<records {_RECORDS_TYPE}, requests {_REQUESTS_TYPE}>>"
)
_ATTEMPTS_SCHEMA = (
    "seq bigint, first_error_code string, attempts int, last_error_code string"
)
_ROWS_PER_BATCH = 10_000


def evaluate_commands(
    initial_states: DataFrame, commands: DataFrame, generation: int
) -> DataFrame:
    """Evaluate commands in order and add the `CommandResult` fields to each.

    A command with `ends_segment` true also gets a `handover`: the components of the machine's
    claims after that command, each null if the segment left it untouched. Only the columns that
    the rules read are sent to Python; the rest stay in the JVM.
    """
    schema = StructType.fromDDL(
        ", ".join([*map(" ".join, COMMAND_RESULT_TYPES.items()), _HANDOVER_SCHEMA])
    )
    result_type = to_arrow_type(schema)

    def evaluate_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_key = evaluator = None
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            results = []
            for (key, event), ends_segment in zip(
                _iter_events(batch), _column_to_list(batch["ends_segment"])
            ):
                if key != current_key:
                    current_key, evaluator = key, _SegmentEvaluator()
                results.append(evaluator.take(event, ends_segment))
            yield pa.array(results, result_type)

    # Results depend on preceding rows, so Spark must not drop the sort or push down filters.
    evaluate_udf = arrow_udf(evaluate_partition, schema).asNondeterministic()
    return (
        _partition_and_sort_events(initial_states, commands, generation)
        .withColumn("verdict", evaluate_udf(struct(*_INPUT_COLUMNS, "ends_segment")))
        .where(isnotnull("verdict"))
        .select(*commands.columns, "verdict.*")
    )


def evaluate_until_stable(
    initial_states: DataFrame, commands: DataFrame, generation: int
) -> DataFrame:
    """Retry each machine's failed commands until a pass yields no new successes.

    Returns each command's first and last error codes and its attempt count. A task holds one
    machine's commands in memory, so they must form a single segment.
    """
    schema = StructType.fromDDL(_ATTEMPTS_SCHEMA)
    row_type = to_arrow_type(schema)

    def retry_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = groupby(
            chain.from_iterable(map(_iter_events, batches)), itemgetter(0)
        )
        results = (
            row
            for _, rows in segments
            for row in _retry_failed_events(map(itemgetter(1), rows))
        )
        while batch := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    events = _partition_and_sort_events(initial_states, commands, generation)
    return events.select(*_INPUT_COLUMNS).mapInArrow(retry_partition, schema)


class _SegmentEvaluator:
    """Evaluates one segment's events and, for hot machines, tracks changes to the claims."""

    def __init__(self) -> None:
        self._machine = MachineState()
        self._opening = None
        self._gained_owner = self._gained_request = False

    def take(self, event: Event, ends_segment: bool | None) -> tuple | None:
        """Return a command's result fields and its `handover`, or None for an initial state row."""
        if ends_segment is None:
            result = self._machine.take(event)
            return result and (*result, None)
        self._opening = self._opening or self._machine.claims()
        result = self._machine.take(event)
        self._gained_owner |= any(record.owning for record in result.changed_records)
        self._gained_request |= result.record_status == "PENDING"
        return *result, self._handover() if ends_segment else None

    def _handover(self) -> list:
        # A component that was populated and then emptied counts as changed: it may well end up
        # empty regardless of its initial state.
        populated_flags = self._gained_owner, self._gained_request
        return [
            final if final != initial or (was_populated and not any(final)) else None
            for initial, final, was_populated in zip(
                self._opening, self._machine.claims(), populated_flags
            )
        ]


def _retry_failed_events(events: Iterator[Event]) -> Iterator[tuple]:
    state = MachineState()
    remaining = ((event, None) for event in events)
    for attempt in count(1):
        failed, made_progress = [], False
        for event, first_error in remaining:
            result = state.take(event)
            if result and result.error_code:
                failed.append(
                    (event, first_error or result.error_code, result.error_code)
                )
            elif result:
                made_progress = True
                yield event.seq, first_error, attempt, None
        if not (failed and made_progress):
            yield from (
                (event.seq, first, attempt, last) for event, first, last in failed
            )
            return
        remaining = [(event, first_error) for event, first_error, _ in failed]


def _partition_and_sort_events(
    initial_states: DataFrame, commands: DataFrame, generation: int
) -> DataFrame:
    extra_cols = {"generation": lit(generation), "can_create": can_create_record()}
    events = commands.withColumns(extra_cols).unionByName(
        initial_states, allowMissingColumns=True
    )
    sort_cols = [*SEGMENT_KEY, asc_nulls_last("load_order"), "generation", "seq"]
    return events.repartition(*SEGMENT_KEY).sortWithinPartitions(*sort_cols)


def _iter_events(batch: pa.RecordBatch) -> Iterator[tuple[tuple, Event]]:
    return zip(_rows(batch, SEGMENT_KEY), map(Event._make, _rows(batch, Event._fields)))


def _rows(batch: pa.RecordBatch, column_names: Sequence[str]) -> Iterator[tuple]:
    return zip(*(_column_to_list(batch[name]) for name in column_names))


def _column_to_list(column: pa.Array) -> list:
    # NumPy converts faster, but would turn integers with nulls into inexact floats.
    if pa.types.is_integer(column.type) and column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
