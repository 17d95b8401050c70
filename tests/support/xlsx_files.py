"""Build small xlsx workbooks. All content is synthetic test data."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

BUILT_IN_DATE = 1
CUSTOM_DATE = 2
CUSTOM_NUMBER = 3
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy&quot;년&quot; m&quot;월&quot;"/>'
    '<numFmt numFmtId="165" formatCode="[Red]#,##0&quot; days&quot;\\s"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)
_SHARED_STRINGS = "<si><t> 공유 </t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"


def workbook(*rows: Sequence) -> bytes:
    """Build a workbook with one data sheet from rows of Python values. The first row is the header."""
    return build_workbook_from_xml(
        "".join(f"<row>{''.join(map(_cell, row))}</row>" for row in rows)
    )


def build_workbook_from_xml(rows_xml: str, from_1904: bool = False) -> bytes:
    """Build a workbook with `rows_xml` in its first sheet. A second, decoy sheet uses the first's usual name, sheet1.xml."""
    parts = {
        "_rels/.rels": _links(officeDocument=["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet r:id="worksheet0"/><sheet r:id="worksheet1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            worksheet=["/xl/worksheets/data.xml", "worksheets/sheet1.xml"],
            styles=["styles.xml"],
            sharedStrings=["sharedStrings.xml"],
        ),
        "xl/worksheets/data.xml": _build_sheet_xml(rows_xml),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            f"<row>{_cell('notes')}</row><row>{_cell('not data')}</row>"
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{_STYLES}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{_SHARED_STRINGS}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _links(**targets: list[str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_type}{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_type, paths in targets.items()
        for n, path in enumerate(paths)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def _cell(value) -> str:
    match value:
        case None:
            return "<c/>"
        case bool():
            return f'<c t="b"><v>{int(value)}</v></c>'
        case int() | float():
            return f"<c><v>{value}</v></c>"
        case datetime():
            return f'<c s="{BUILT_IN_DATE}"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v></c>'
    return f'<c t="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is></c>'
