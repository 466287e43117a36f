"""Parse Excel workbooks (.xlsx or .xlsm), for which Spark has no built-in data source.

A workbook is a zip archive of XML files, limited to about a million rows per worksheet. Rows are
streamed; only the archive and its shared strings are held in memory. Uploads are untrusted, so
format violations and zip bombs raise an error.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

ZIP_SIGNATURE = b"PK\x03\x04"

# Maximum worksheet dimensions.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
# Real workbooks expand about 20x. An archive that exceeds both limits is treated as a zip bomb.
_IMPLAUSIBLE_RATIO = 200
_IMPLAUSIBLE_BYTES = 128 << 20
# Spreadsheets display and compare numbers at this precision, but store more digits.
_SIGNIFICANT_DIGITS = 15
# The OOXML escape sequence for a UTF-16 code unit that XML can't represent.
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")
_CELL_ADDRESS = re.compile(r"([A-Z]*)(\d*)")


class SheetRow(NamedTuple):
    """A row's cells as text, starting at column 1. Cells in `error_columns` contain error codes."""

    sheet_no: int
    sheet_name: str
    is_active: bool
    row_no: int
    cells: list[str | None]
    error_columns: list[int]


def read_workbook_rows(content: bytes) -> Iterator[SheetRow]:
    """Yield an empty row 0 followed by the stored rows for each worksheet, in tab order.

    Formula cells return their cached values.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        _check_compression_ratio(archive, len(content))
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
        view = workbook.find("{*}bookViews/{*}workbookView")
        active_tab = 0 if view is None else int(view.get("activeTab", 0))
        string_parts = [
            name
            for name in archive.namelist()
            if name.lower() == "xl/sharedstrings.xml"
        ]
        shared_strings = [
            _extract_text(item)
            for part in string_parts
            for item in _iter_elements(archive, part, "si")
        ]

        for tab_index, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet")):
            (target,) = (
                targets[value] for name, value in sheet.items() if name.endswith("}id")
            )
            part = posixpath.normpath(posixpath.join("/xl", target))[1:]
            sheet_metadata = (
                tab_index + 1,
                sheet.get("name", ""),
                tab_index == active_tab,
            )
            yield SheetRow(*sheet_metadata, 0, [], [])
            for row_no, row in _number_rows(_iter_elements(archive, part, "row")):
                yield SheetRow(
                    *sheet_metadata, row_no, *_parse_cells(row, shared_strings)
                )


def _check_compression_ratio(archive: ZipFile, compressed_bytes: int) -> None:
    parts = archive.infolist()
    if any(part.compress_type not in (ZIP_STORED, ZIP_DEFLATED) for part in parts):
        raise ValueError("A part is compressed in a way that workbooks never are")
    uncompressed_bytes = sum(part.file_size for part in parts)
    if uncompressed_bytes > max(
        _IMPLAUSIBLE_RATIO * compressed_bytes, _IMPLAUSIBLE_BYTES
    ):
        raise ValueError(
            f"{compressed_bytes} bytes claim to unpack to {uncompressed_bytes}"
        )


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_children(element: Element, tag: str) -> list[Element]:
    """Return children with the tag in any namespace. Several times faster than a `{*}` path."""
    return [child for child in element if child.tag.rpartition("}")[2] == tag]


def _number_rows(rows: Iterator[Element]) -> Iterator[tuple[int, Element]]:
    """Yield (number, row) pairs, using the row or cell address, or else the previous number + 1."""
    row_no, seen = 0, set()
    for row in rows:
        address = next(
            (element.get("r") for element in (row, *row) if element.get("r")), ""
        )
        row_no = int(_CELL_ADDRESS.match(address)[2] or 0) or row_no + 1
        if row_no > _MAX_ROWS or row_no in seen:
            raise ValueError(
                f"Row {row_no} lies outside the worksheet, or is there twice"
            )
        seen.add(row_no)
        yield row_no, row


def _parse_cells(
    row: Element, shared_strings: list[str]
) -> tuple[list[str | None], list[int]]:
    """Return a row's values and error columns. A cell without an address uses the next column."""
    values, error_columns, column = {}, [], 0
    for cell in _find_children(row, "c"):
        parsed_column = 0
        for letter in _CELL_ADDRESS.match(cell.get("r", ""))[1]:
            parsed_column = min(
                26 * parsed_column + ord(letter) - ord("A") + 1, _MAX_COLUMNS + 1
            )
        column = parsed_column or column + 1
        if column > _MAX_COLUMNS or column in values:
            raise ValueError(
                f"Cell {cell.get('r')} lies outside the worksheet, or is there twice"
            )
        values[column] = _value(cell, shared_strings)
        if cell.get("t") == "e" and values[column]:
            error_columns.append(column)
    return [
        values.get(index + 1) for index in range(max(values, default=0))
    ], error_columns


def _value(cell: Element, shared_strings: list[str]) -> str | None:
    if inline_strings := _find_children(cell, "is"):
        return _extract_text(inline_strings[0])
    values = _find_children(cell, "v")
    if not (values and (raw_value := values[0].text)):
        return None
    match cell.get("t", "n"):
        case "s":
            if not 0 <= int(raw_value) < len(shared_strings):
                raise ValueError(f"There is no shared string {raw_value}")
            return shared_strings[int(raw_value)]
        case "b":
            return str(raw_value in ("1", "true"))
        case "n":
            return format(Decimal(f"{float(raw_value):z.{_SIGNIFICANT_DIGITS}g}"), "f")
    return _unescape_runs(raw_value)


def _extract_text(item: Element) -> str:
    """Concatenate a string item's rich text runs, excluding phonetic guides."""
    runs = [
        run
        for parent in (item, *_find_children(item, "r"))
        for run in _find_children(parent, "t")
    ]
    return _unescape_runs(*(run.text or "" for run in runs))


def _unescape_runs(*runs: str) -> str:
    if "_x" not in (text := "".join(runs)):
        return text
    unescaped = (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), run)
        for run in runs
    )
    return (
        "".join(unescaped)
        .encode("utf-16-le", "surrogatepass")
        .decode("utf-16-le", "replace")
    )
