"""Helpers for building small XLSX files, so tests can compare job output with known input."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles 1 and 2 are built-in and custom date formats; 3 is a number format with date characters in its literal text.
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="[$-40C]dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]&quot;day &quot;0\\h"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    "</styleSheet>"
)
_SECOND_SHEET_ROW_XML = (
    '<row r="6"><c r="A6" t="inlineStr"><is><t>second sheet</t></is></c></row>'
)


def build_workbook(rows: dict[int, list | None], shared: bool = True) -> bytes:
    """Build a workbook whose first sheet contains ``rows`` (keyed by row number) as shared or inline strings."""
    shared_strings, sheet_data = [], ""
    for row_no, cells in sorted(rows.items()):
        sheet_data += f'<row r="{row_no}">'
        for col_no, text in enumerate(cells or []):
            if text is None:
                continue
            escaped_text = "".join(
                f"_x{ord(c):04X}_" if c < " " and c not in "\t\n" else c
                for c in escape(text)
            )
            text_xml = f'<t xml:space="preserve">{escaped_text}</t>'
            cell_ref = (
                (chr(64 + col_no // 26) if col_no >= 26 else "")
                + chr(65 + col_no % 26)
                + str(row_no)
            )
            if shared:
                sheet_data += (
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si>{text_xml}</si>")
            else:
                sheet_data += f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        sheet_data += "</row>"
    return build_workbook_from_xml(sheet_data, "".join(shared_strings))


def build_corrupt_lzma_workbook(content: bytes) -> bytes:
    """Recompress a workbook with LZMA and deliberately corrupt it so that decompression fails."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_LZMA
    ) as archive:
        for name in source.namelist():
            archive.writestr(name, source.read(name))
    compressed = bytearray(buffer.getvalue())
    offset = compressed.index(b"xl/workbook.xml") + 30
    compressed[offset : offset + 20] = b"\xff" * 20
    return bytes(compressed)


def build_workbook_from_xml(
    sheet_data: str, shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build a workbook from XML fragments. Its second sheet is stored first in the archive, as ``sheet1.xml``."""
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    parts = {
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{_SECOND_SHEET_ROW_XML}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
        '<sheets><sheet name="A" r:id="rId2"/><sheet name="B" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
