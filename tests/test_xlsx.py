import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradestar.sources.workbooks import NULL_VALUES, iter_sheet_chunks
from gradestar.sources.xlsx import UnreadableWorkbookError, iter_first_sheet_rows
from tests.xlsx_files import build_workbook_from_xml, build_workbook


def read_first_sheet(
    content: bytes | None, null_values: tuple[str, ...]
) -> dict[int, list]:
    return dict(iter_first_sheet_rows(content, null_values))


@pytest.mark.parametrize(
    "cell, expected",
    [
        ('<c t="s"><v>0</v></c>', "LC"),
        ('<c t="inlineStr"><is><r><t> P</t></r><r><t>C </t></r></is></c>', " PC "),
        ('<c t="str"><f>UPPER("c")</f><v>C</v></c>', "C"),
        ('<c t="str"><v>a_x000D__x005F_x000D_</v></c>', "a\r_x000D_"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ("<c><v>1.50</v></c>", "1.50"),
        ('<c s="3"><v>44197</v></c>', "44197"),
        ('<c s="1"><v>44197</v></c>', "2021-01-01 00:00:00"),
        ('<c s="2"><v>44197.99999999</v></c>', "2021-01-02 00:00:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c t="d"><v>2021-03-04T05:06:07.6Z</v></c>', "2021-03-04 05:06:08"),
        ('<c s="1" t="str"><v>44197</v></c>', "44197"),
        ('<c t="str"><v> NA</v></c>', " NA"),
        ('<c t="str"><v>NA</v></c>', None),
        ('<c s="1"><v>1e300</v></c>', None),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c s="1"/>', None),
    ],
)
def test_cell_values(cell, expected):
    shared_strings = "<si><r><t>L</t></r><r><t>C</t></r><rPh><t>hint</t></rPh></si>"
    content = build_workbook_from_xml(
        f'<row>{cell}<c r="C1"><v>1</v></c></row>', shared_strings
    )
    assert read_first_sheet(content, NULL_VALUES) == {1: [expected, None, "1"]}


def test_1904_date_system():
    content = build_workbook_from_xml(
        '<row r="7"><c s="1"><v>42735.5</v></c></row>', date1904=True
    )
    assert read_first_sheet(content, ()) == {7: ["2021-01-01 12:00:00"]}


@given(
    st.dictionaries(
        st.integers(1, 99), st.lists(st.text("a é<&\n\r\x1c𝔘", min_size=1), min_size=1)
    ),
    st.booleans(),
)
def test_strings_round_trip(rows, shared):
    assert read_first_sheet(build_workbook(rows, shared), ()) == rows


# The corrupt files are synthetic test data.
@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"<html>Please wait</html>",
        build_workbook({1: ["a"]})[:300],
        build_workbook_from_xml("<row>"),
        build_workbook_from_xml('<row><c t="s"><v>9</v></c></row>'),
        build_workbook_from_xml('<row><c r="ZZZZZZZ1"><v>9</v></c></row>'),
    ],
    ids=[
        "null",
        "empty",
        "web page",
        "cut short",
        "bad XML",
        "missing string",
        "outside the sheet",
    ],
)
def test_corrupt_files_raise_unreadable_workbook_error(content):
    with pytest.raises(UnreadableWorkbookError):
        read_first_sheet(content, ())


def test_single_byte_corruption_raises_only_unreadable_workbook_error():
    content = build_workbook({1: ["a", "b"]})
    unreadable_count = 0
    for offset in range(len(content)):
        try:
            read_first_sheet(
                content[:offset]
                + bytes([content[offset] ^ 0xFF])
                + content[offset + 1 :],
                (),
            )
        except UnreadableWorkbookError:
            unreadable_count += 1
    assert unreadable_count > len(content) / 2


@pytest.mark.parametrize("held_cells", [10, 10_000])
def test_sheet_load_is_atomic_regardless_of_buffer_size(held_cells):
    row_numbers = [*range(2, 1_202), 1, 7]
    rows_xml = "".join(
        f'<row r="{row_no}"><c><v>{i}</v></c></row>'
        for i, row_no in enumerate(row_numbers)
    )
    chunks = list(
        iter_sheet_chunks(build_workbook_from_xml(rows_xml), 1, (), held_cells)
    )
    assert [(chunk["chunk_no"], chunk["header_cells"]) for chunk in chunks] == [
        (i, ["1200"]) for i in range(3)
    ]
    loaded_rows = sorted(
        (row["row_no"], row["cells"]) for chunk in chunks for row in chunk["rows"]
    )
    assert loaded_rows == [
        (row_no, [str(1_201 if row_no == 7 else row_no - 2)])
        for row_no in range(2, 1_202)
    ]

    # Leave the last row tag unclosed to simulate a corrupt sheet.
    (error_chunk,) = iter_sheet_chunks(
        build_workbook_from_xml(rows_xml + "<row>"), 1, (), held_cells
    )
    assert error_chunk["problem"] and not error_chunk["rows"]


def test_large_sheet_is_not_fully_loaded_into_memory():
    num_rows, num_columns = 24_000, 256
    content = build_workbook_from_xml('<row><c r="IV1"><v>1</v></c></row>' * num_rows)
    tracemalloc.start()
    try:
        loaded_count = sum(
            len(chunk["rows"])
            for chunk in iter_sheet_chunks(content, 0, (), held_cells=1_000)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert loaded_count == num_rows and peak_bytes < 8 * num_rows * num_columns / 4
