"""The cells of an XLSX file's first sheet, as text (ECMA-376). Runs in tasks, one file at a time."""

import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# The built-in number formats that show dates or times, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Parts of a custom format that are shown as they are: quoted text, escaped characters, colours and locales.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')

# How a character that XML can't hold is written. Surrogates are left alone, as they aren't characters.
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

_MAX_COLUMNS = 16384
_MAX_ROWS = 2**31

Cells = list[str | None]


class UnreadableWorkbookError(Exception):
    """The bytes are missing, damaged or no XLSX workbook at all."""


def iter_first_sheet_rows(
    content: bytes | None, null_texts: Collection[str], header_row: int = 0
) -> Iterator[tuple[int, Cells]]:
    """Stream the number of every row that has a value, from 1, and its cells up to the last value.

    The ``null_texts`` are no values, except in the ``header_row``, where they stay as written.
    """
    if content is None:
        raise UnreadableWorkbookError("the file has no content")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, values = _open_workbook(archive)
            yield from _rows(archive, sheet_part, values, null_texts, header_row)
    except Exception as error:
        # Every decompressor and parser has errors of its own, and none of them may stop the other files.
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


@dataclass
class _CellDecoder:
    """What a workbook's cells refer to: its shared strings, its date styles and its date system."""

    strings: list[str]
    date_styles: set[str]
    from_1904: bool

    def text(self, cell: Element, namespace: str) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(namespace + "is")
            return None if inline is None else _join_text_runs(inline, namespace)
        stored = cell.findtext(namespace + "v")
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self.strings[int(stored)]
        if kind == "b":
            return str(stored in ("1", "true"))
        if kind == "d" or (kind == "n" and cell.get("s", "0") in self.date_styles):
            return self._date_text(stored, is_serial=kind == "n")
        return _unescape(stored)

    def _date_text(self, stored: str, is_serial: bool) -> str | None:
        try:
            moment = (
                self._from_serial(float(stored))
                if is_serial
                else datetime.fromisoformat(stored)
            )
            return (
                (moment + timedelta(seconds=0.5))
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        except (OverflowError, ValueError):
            return None

    def _from_serial(self, days: float) -> datetime:
        if self.from_1904:
            return datetime(1904, 1, 1) + timedelta(days)
        # The 1900 system counts a 29 February 1900, day 60, that never existed.
        return datetime(1899, 12, 31 if 0 < days < 60 else 30) + timedelta(days)


def _open_workbook(archive: zipfile.ZipFile) -> tuple[str, _CellDecoder]:
    """Find the first sheet in the workbook's own order, which needn't be the first in the archive."""
    workbook_part = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (relation,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    strings = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else []
    )
    values = _CellDecoder(
        strings=[_join_text_runs(item, namespace) for item, namespace in strings],
        date_styles=(
            _parse_date_styles(archive.read(parts["styles"]))
            if "styles" in parts
            else set()
        ),
        from_1904=any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        ),
    )
    return parts[relation], values


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The archive members that a part refers to, both by relationship id and by kind."""
    folder, name = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", f"{name}.rels")
    related = {}
    if listing in archive.namelist():
        for relation in ElementTree.fromstring(archive.read(listing)):
            target = posixpath.normpath(
                posixpath.join(folder, relation.attrib["Target"])
            ).lstrip("/")
            related[relation.attrib["Id"]] = related[
                posixpath.basename(relation.get("Type", ""))
            ] = target
    return related


def _parse_date_styles(styles_xml: bytes) -> set[str]:
    styles = ElementTree.fromstring(styles_xml)
    shows_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom.get("formatCode", ""))
        shows_date[custom.get("numFmtId")] = any(
            letter in code.lower() for letter in "dmyhs"
        )
    cell_styles = styles.findall("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if shows_date.get(style.get("numFmtId"))
    }


def _rows(
    archive: zipfile.ZipFile,
    part: str,
    values: _CellDecoder,
    null_texts: Collection[str],
    header_row: int,
) -> Iterator[tuple[int, Cells]]:
    row_no = 0
    for row, namespace in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        texts, col_no = {}, -1
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            col_no = _parse_column_index(address) if address else col_no + 1
            text = values.text(cell, namespace)
            if text and (row_no == header_row or text not in null_texts):
                texts[col_no] = text
        if texts:
            if not (0 < row_no < _MAX_ROWS and max(texts) < _MAX_COLUMNS):
                raise ValueError(f"row {row_no} reaches outside the sheet")
            yield row_no, list(map(texts.get, range(max(texts) + 1)))


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[Element, str]]:
    """Stream a part's elements of one name, each with its namespace, without keeping the whole tree."""
    suffix = "}" + name
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix) or element.tag == name:
                yield element, element.tag.removesuffix(name)
                element.clear()


def _join_text_runs(item: Element, namespace: str) -> str:
    """A string's text, joined from its formatted runs. Phonetic hints are not part of it."""
    runs = [item, *item.findall(namespace + "r")]
    return _unescape("".join([run.findtext(namespace + "t", "") for run in runs]))


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number - 1
