"""Helpers for generating test workbooks and CSV files and for reading job outputs."""

import csv
from pathlib import Path
from zipfile import ZipFile

from tests.small_network import MACHINE
from tests.support import collect_sorted_tuples

SERIAL = MACHINE["serial_number"]
NAMESPACES = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def write_csv(
    path: Path, rows: list[list[str]], encoding: str = "utf-8", **dialect
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)


def write_workbook(
    path: Path,
    worksheets: dict[str, str],
    shared_strings: str = "",
    active_tab: int = 0,
) -> bytes:
    path.parent.mkdir(parents=True, exist_ok=True)
    sheets_xml = rels_xml = ""
    with ZipFile(path, "w") as archive:
        for n, (name, rows_xml) in enumerate(worksheets.items()):
            sheets_xml += f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
            rels_xml += f'<Relationship Id="r{n}" Target="{"/xl/" * (n % 2)}worksheets/{n}.xml"/>'
            worksheet_xml = (
                f"<worksheet {NAMESPACES}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/{n}.xml", worksheet_xml)
        views_xml = f'<bookViews><workbookView activeTab="{active_tab}"/></bookViews>'
        workbook_xml = f"<workbook {NAMESPACES}>{views_xml}<sheets>{sheets_xml}</sheets></workbook>"
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {NAMESPACES}>{shared_strings}</sst>"
        )
    return path.read_bytes()


def text_rows(*rows: list[str]) -> str:
    format_cell = '<c t="inlineStr"><is><t>{}</t></is></c>'.format
    return "".join(f"<row>{''.join(map(format_cell, row))}</row>" for row in rows)


def make_upload(file_id: int, content: bytes | None, **fields) -> dict:
    metadata = {"file_id": file_id, "dealer_code": "NORTH", "file_name": "../März*.csv"}
    return metadata | {"content": content} | fields


def read_csv_outputs(folder: Path) -> dict[str, list[list[str]]]:
    def read_rows(path: Path) -> list[list[str]]:
        assert path.read_bytes().startswith(b"\xef\xbb\xbf")
        with path.open(newline="", encoding="utf-8-sig") as file:
            return list(csv.reader(file))

    return {path.name: read_rows(path) for path in sorted(folder.glob("*.csv"))}


def read_file_errors(spark, folder: Path) -> list[tuple]:
    return collect_sorted_tuples(
        spark.read.parquet(str(folder / "File Errors")), "file_id", "error_code"
    )
