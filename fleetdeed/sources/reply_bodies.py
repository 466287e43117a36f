"""Parse captured JSON reply bodies of any size.

Spark's built-in JSON functions are unsuitable: they cap a value at 128 MiB, which a national
fleet's reply exceeds; they normalize numbers, so model 3.10 becomes 3.1; and whether they accept
duplicate keys depends on the session. This parser preserves number literals, keeps the last value
of a duplicate key, and reads a body in one pass. It retains only the requested record fields.

A body is valid JSON only if it consists of exactly one value, which may be nested to any depth.
"""

import json
import marshal
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetdeed.functions.records import PUBLISHED_PATHS

# JSON paths of the string fields used in messages and envelopes.
_SUMMARY_PATHS = {
    "code": ("code",),
    "description": ("description",),
    "error_code": ("error", "code"),
    "error_description": ("error", "description"),
    "record_status": ("data", "status"),
}
# JSON paths of the record array in a search reply, in order of precedence.
_RECORD_ARRAYS = {
    "enveloped": ("data", "ownershipRecords"),
    "bare": ("ownershipRecords",),
}
# Maximum nesting depth of any field read from a record or a body.
_MAX_PATH_DEPTH = max(path.count(".") + 1 for path in PUBLISHED_PATHS.values())

_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_ROWS_PER_BATCH = 10_000

# Parses the value at a position in the text and returns it with its end position.
_Reader = Callable[[str, int], tuple[object, int]]


def summarize_body(body: Column) -> Column:
    """Summarize a body as a struct with `is_json`, `is_object` and `has_error_object` flags.

    The struct also has `code`, `description`, `error_code`, `error_description` and
    `record_status`, each null unless its value is a JSON string.
    """
    flags = "is_json boolean, is_object boolean, has_error_object boolean"
    schema = StructType.fromDDL(
        ", ".join([flags, *(f"{name} string" for name in _SUMMARY_PATHS)])
    )
    row_type = to_arrow_type(schema)

    def summarize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _Parser()
        for bodies in batches:
            yield _to_arrow([parser.summary(text.as_py()) for text in bodies], row_type)

    return arrow_udf(summarize_batches, schema)(body)


def explode_body_records(replies: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode the record array in `body` into one row per element, dropping `body`.

    Other columns pass through. Adds the body's `shape` and `record_count`, the element's 1-based
    `position`, and the requested `fields` as strings; a field that isn't a string, number or
    boolean is null. A body with no elements yields one row at position 0. If it has no record
    array, that row retains the raw body in `unusable_body`.
    """
    passthrough = replies.drop("body").schema
    added = StructType.fromDDL(
        "shape string, record_count int, position int, unusable_body string, "
        + ", ".join(f"{name} string" for name in fields)
    )
    added_type = to_arrow_type(added)
    paths = [PUBLISHED_PATHS[name].split(".") for name in fields]

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _Parser(paths)
        for batch in batches:
            bodies = enumerate(batch["body"])
            rows = (
                (index, row)
                for index, text in bodies
                for row in parser.records(text.as_py())
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                row_indices, values = zip(*chunk)
                columns = (
                    batch.select(passthrough.names).take(pa.array(row_indices)).columns
                )
                columns += _to_arrow(values, added_type).flatten()
                yield pa.record_batch(columns, passthrough.names + added.names)

    return replies.mapInArrow(
        explode_batches, StructType(passthrough.fields + added.fields)
    )


class _PackedRecords(list[bytes]):
    """The marshaled fields of each record in an array, which use less memory than its JSON text."""


class _Parser:
    """A JSON parser that keeps number literals as bytes and projects records to the given paths."""

    def __init__(self, paths: Sequence[Sequence[str]] = ()) -> None:
        number_hooks = {"parse_int": str.encode, "parse_float": str.encode}
        self._decode = json.JSONDecoder(
            **number_hooks, parse_constant=_reject_token
        ).raw_decode
        readers = {"ownershipRecords": self._record_array}
        self._body = partial(
            self._object, readers | {"data": partial(self._object, readers)}
        )
        self._width, self._places = len(paths), {}
        for index, (*branches, leaf) in enumerate(paths):
            node = self._places
            for branch in branches:
                node = node.setdefault(branch, {})
            node[leaf] = index

    def summary(self, text: str | None) -> tuple:
        is_json, document = self._document(text)
        flags = (
            is_json,
            isinstance(document, dict),
            isinstance(_get_at_path(document, ["error"]), dict),
        )
        return *flags, *(
            _get_at_path(document, path, str) for path in _SUMMARY_PATHS.values()
        )

    def records(self, text: str | None) -> Iterator[tuple]:
        is_json, document = self._document(text)
        null_fields = [None] * self._width
        for shape, array_path in _RECORD_ARRAYS.items():
            if (
                records := _get_at_path(document, array_path, _PackedRecords)
            ) is not None:
                break
        else:
            yield "no_array" if is_json else "malformed", None, 0, text, *null_fields
            return
        if not records:
            yield shape, 0, 0, None, *null_fields
        for position, fields in enumerate(records, 1):
            yield shape, len(records), position, None, *marshal.loads(fields)

    def _document(self, text: str | None) -> tuple[bool, object]:
        """Return whether the text is valid JSON, and its parsed value if so."""
        text = text or ""
        try:
            value, end = self._body(text, _skip_whitespace(text, 0))
        except ValueError:
            return False, None
        return (
            (True, value) if _skip_whitespace(text, end) == len(text) else (False, None)
        )

    def _value(
        self, text: str, pos: int, depth: int = _MAX_PATH_DEPTH
    ) -> tuple[object, int]:
        """Parse any value, keeping only its outer objects if it exceeds the recursion limit."""
        try:
            return self._decode(text, pos)
        except RecursionError:
            if depth and text.startswith("{", pos):
                return self._object({}, text, pos, depth - 1)
            return [], self._end_of(text, pos)

    def _object(
        self,
        readers: Mapping[str, _Reader],
        text: str,
        pos: int,
        depth: int = _MAX_PATH_DEPTH,
    ) -> tuple[object, int]:
        """Parse any value. For an object, use the custom `readers` for the members they name."""
        if not text.startswith("{", pos):
            return self._value(text, pos)
        members = {}
        default_reader = partial(self._value, depth=depth)

        def read_member(start: int) -> int:
            name, start = self._member_name(text, start)
            members[name], end = readers.get(name, default_reader)(text, start)
            return end

        return members, _read_items(text, pos, "}", read_member)

    def _record_array(self, text: str, pos: int) -> tuple[object, int]:
        """Parse any value, returning an array as `_PackedRecords`."""
        if not text.startswith("[", pos):
            return self._value(text, pos)
        records = _PackedRecords()

        def read_record(start: int) -> int:
            (record, end), fields = self._value(text, start), [None] * self._width
            _extract_fields(record, self._places, fields)
            records.append(marshal.dumps(fields))
            return end

        return records, _read_items(text, pos, "]", read_record)

    def _member_name(self, text: str, pos: int) -> tuple[str, int]:
        """Parse a member name and return it with the start position of its value."""
        if not text.startswith('"', pos):
            _reject_token(text[pos : pos + 1])
        name, end = self._decode(text, pos)
        return name, _consume_token(":", text, end)

    def _end_of(self, text: str, pos: int) -> int:
        """Validate and skip a value without recursion, and return its end position."""
        bracket_stack = []
        while True:
            closing_bracket = _CLOSING_BRACKETS.get(text[pos : pos + 1])
            pos = _skip_whitespace(
                text, pos + 1 if closing_bracket else self._decode(text, pos)[1]
            )
            if closing_bracket:
                bracket_stack.append(closing_bracket)
            if not closing_bracket or text.startswith(closing_bracket, pos):
                while bracket_stack and text.startswith(bracket_stack[-1], pos):
                    pos = _consume_token(bracket_stack.pop(), text, pos)
                if not bracket_stack:
                    return pos
                pos = _consume_token(",", text, pos)
            if bracket_stack[-1] == "}":
                _, pos = self._member_name(text, pos)


def _to_arrow(rows: Sequence[tuple], row_type: pa.DataType) -> pa.Array:
    """Convert rows to Arrow, replacing lone surrogates (which JSON escapes allow) with U+FFFD."""

    def replace_surrogates(value: object) -> object:
        return _LONE_SURROGATE.sub("\ufffd", value) if isinstance(value, str) else value

    try:
        return pa.array(rows, row_type)
    except UnicodeEncodeError:
        return pa.array([tuple(map(replace_surrogates, row)) for row in rows], row_type)


def _read_items(
    text: str, start: int, closing_bracket: str, read_item: Callable[[int], int]
) -> int:
    """Read the bracketed, comma-separated items at `start` and return the end position."""
    pos = _skip_whitespace(text, start + 1)
    if not text.startswith(closing_bracket, pos):
        while not text.startswith(
            closing_bracket, pos := _skip_whitespace(text, read_item(pos))
        ):
            pos = _consume_token(",", text, pos)
    return pos + 1


def _consume_token(token: str, text: str, pos: int) -> int:
    pos = _skip_whitespace(text, pos)
    if not text.startswith(token, pos):
        _reject_token(text[pos : pos + 1])
    return _skip_whitespace(text, pos + 1)


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _reject_token(token: object) -> None:
    raise ValueError(f"JSON doesn't allow {token!r} here")


def _get_at_path(
    value: object, path: Sequence[str], types: type | tuple[type, ...] = object
) -> object:
    """Return the value at `path` if it is an instance of `types`, otherwise None."""
    for name in path:
        if not isinstance(value, dict):
            return None
        value = value.get(name)
    return value if isinstance(value, types) else None


def _extract_fields(node: object, path_tree: dict, fields: list) -> None:
    """Copy scalars from `node` into `fields`, at the indices stored in the leaves of `path_tree`."""
    if not isinstance(node, dict):
        return
    for name, target in path_tree.items():
        value = node.get(name)
        if isinstance(target, dict):
            _extract_fields(value, target, fields)
        elif isinstance(value, (str, bytes)):
            fields[target] = value
        elif isinstance(value, bool):
            fields[target] = "true" if value else "false"
