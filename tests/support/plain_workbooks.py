"""A pure-Python reference parser for the sample workbooks that shares no code with the library's parser."""

import io
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree

import pyarrow.parquet as pq
from recallkit.sources.tables import table_path
from tests.support.results import rows
from tests.support.xlsx_files import BUILT_IN_DATE, CUSTOM_DATE, RELATIONSHIPS_NS

type Sheet = tuple[list[str], dict[tuple[int, int], tuple[str, str]]]

_NARROW_TYPES = ("boolean", "timestamp", "bigint", "double")


@cache
def listings(data_dir: str) -> dict[int, dict[str, list[str]]]:
    """Return the manifest URIs grouped by snapshot and table, oldest snapshot first."""
    uris_by_snapshot = {}
    manifest = pq.read_table(table_path(data_dir, "source_manifest"))
    for uri, snapshot_id, table in rows(manifest.sort_by("snapshot_id")):
        uris_by_snapshot.setdefault(snapshot_id, {}).setdefault(table, []).append(uri)
    return uris_by_snapshot


@cache
def sheets(data_dir: str) -> dict[str, Sheet]:
    """Parse each readable file into its column names and a mapping from (row, column) to (kind, value)."""
    files = rows(pq.read_table(table_path(data_dir, "source_files")))
    content_by_uri = {uri: content for uri, status, content in files if status < 400}
    return {
        uri: _read(content)
        for uri, content in content_by_uri.items()
        if zipfile.is_zipfile(io.BytesIO(content))
    }


def get_loadable_snapshot_ids(data_dir: str) -> list[int]:
    uris = {
        snapshot_id: set(sum(tables.values(), []))
        for snapshot_id, tables in listings(data_dir).items()
    }
    return [
        snapshot_id
        for snapshot_id in uris
        if uris[snapshot_id] <= sheets(data_dir).keys()
    ]


def cast_cell(cell: tuple[str, str] | None, data_type: str):
    kind, value = cell or (None, None)
    if kind is None or data_type == "string":
        return value
    if data_type == "boolean":
        return value == "true" if kind == "boolean" else None
    if data_type.startswith("timestamp"):
        return datetime.fromisoformat(value) if kind == "timestamp" else None
    if data_type == "double":
        return (
            float(value)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
            else None
        )
    is_integer = re.fullmatch("[+-]?[0-9]+", value) or (
        kind == "number" and Decimal(value) == int(Decimal(value))
    )
    limit = 2**31 if data_type == "int" else 2**63
    return (
        int(Decimal(value)) if is_integer and -limit <= Decimal(value) < limit else None
    )


def _read(content: bytes) -> Sheet:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    workbook = parts["xl/workbook.xml"]
    relationship_id = workbook.find(".//{*}sheet").get(f"{{{RELATIONSHIPS_NS}}}id")
    target = (
        parts["xl/_rels/workbook.xml.rels"]
        .find(f"*[@Id='{relationship_id}']")
        .get("Target")
    )
    shared_strings = list(map(_extract_text, parts.get("xl/sharedStrings.xml", ())))
    epoch = (
        datetime(1904, 1, 1)
        if workbook.find("{*}workbookPr").get("date1904") == "1"
        else datetime(1899, 12, 30)
    )
    cells, row_no = {}, 0
    for row in parts["xl/" + target.removeprefix("/xl/")].findall(".//{*}row"):
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row:
            col_no = (
                " ABCDEFGHIJKLMNOPQRSTUVWXYZ".index(cell.get("r")[0])
                if cell.get("r")
                else col_no + 1
            )
            cells[row_no, col_no] = _cell(cell, shared_strings, epoch)
    cells = {position: cell for position, cell in cells.items() if cell[1]}
    names, name_counts = [], Counter()
    for column in range(max((column for _, column in cells), default=0)):
        _, name = cells.pop((1, column + 1), (None, f"Unnamed: {column}"))
        names.append(f"{name}.{name_counts[name]}" if name_counts[name] else name)
        name_counts[name] += 1
    return names, cells


def _cell(cell, shared_strings: list[str], epoch: datetime) -> tuple[str, str | None]:
    raw_value = cell.findtext("{*}v")
    match cell.get("t"):
        case "s":
            return "text", shared_strings[int(raw_value)]
        case "inlineStr":
            return "text", _extract_text(cell.find("{*}is"))
        case "str":
            return "text", raw_value
        case "b":
            return "boolean", str(raw_value == "1").lower()
        case None if raw_value and int(cell.get("s", 0)) in (
            BUILT_IN_DATE,
            CUSTOM_DATE,
        ):
            return "timestamp", str(
                epoch + timedelta(seconds=round(Decimal(raw_value) * 86400))
            )
        case None:
            return "number", raw_value
    return "error", None


def _extract_text(item) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
