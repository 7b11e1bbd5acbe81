"""Tests for the workbook jobs, using files generated from cell grids and expected ratings from reference SQL."""

import datetime
import html
import io
import itertools
import re
import zipfile
from collections import defaultdict
from pathlib import Path

import pytest

from gradestar.jobs.reload import (
    published_ratings_refresh,
    publisher_download_status,
    workbook_folder_to_star,
)
from gradestar.plans.workbooks import (
    read_lookup_workbooks,
    read_rating_workbooks,
    workbook_edition_changes,
)
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import (
    LOOKUP_WORKBOOKS,
    PUBLISHER_PAGES,
    RATING_WORKBOOKS,
    SHEET_ROWS,
)
from gradestar.sources.workbooks import NULL_VALUES
from gradestar.streaming.ratings import stream_workbook_ingest
from tests.support import (
    assert_same_rows,
    at,
    read_table,
    run_reference_query,
    to_tuples,
    write_table,
)
from tests.xlsx_files import build_corrupt_lzma_workbook, build_workbook

HEADER = ["Country", "Report date", "IO1", "R.1"]
SHEET_V1 = {
    5: HEADER,
    6: ["A", "2020", "HE", "C"],
    7: ["a", "2020", None, "PC"],
    8: ["B", "2020", "LE"],
}
SHEET_V2 = {
    5: ["Pays", "r.1", "Report Date"],
    6: [" A", "lc", "1/1/2020"],
    9: ["C", "NC", "2021"],
}
LONG_SHEET = {
    5: HEADER,
    **{row_no: [f"Land {row_no}", "2022", "SE"] for row_no in range(6, 1200)},
}

# Synthetic test data: a missing download and an HTML page saved in place of a workbook.
CORRUPT_FILES = {-1: None, -2: b"<html>Please wait</html>"}

LOOKUP_FILES = [
    (
        1,
        "main.xlsx",
        build_workbook(
            {
                1: ["No", " CONTINENT", "Pays ", "country"],
                2: ["1", "North", " HOTLAND"],
                3: ["2"],
            }
        ),
    ),
    (
        2,
        "more.xlsx",
        build_workbook(
            {
                1: ["Country", "Continent"],
                2: ["a", "NA"],
                4: ["A", "South "],
                5: [None, "East"],
            }
        ),
    ),
    (3, "draft.xlsx", build_workbook({1: ["Pays", "Zone"], 2: ["b", "West"]})),
    (4, "missing.xlsx", None),
]
LOOKUP_ROWS = [
    (1, 2, "hotland", "North"),
    (2, 2, "a", None),
    (2, 4, "a", "South "),
    (2, 5, None, "East"),
]


@pytest.fixture(scope="module")
def sheets(odd_dir) -> dict[int, dict]:
    grids = defaultdict(
        dict, {101: SHEET_V1, 102: SHEET_V2, 103: SHEET_V2, 104: LONG_SHEET}
    )
    for row in read_table(odd_dir, SHEET_ROWS):
        grids[row["sheet_id"]][row["row_no"]] = row["cells"]
    return grids


@pytest.fixture(scope="module")
def grid(sheets) -> list[tuple]:
    """Return the expected parsed rows, with empty strings and null markers replaced by None."""
    return [
        (
            file_id,
            row_no,
            [None if text in ("", *NULL_VALUES) else text for text in cells or []],
        )
        for file_id, rows in sheets.items()
        for row_no, cells in rows.items()
    ]


@pytest.fixture(scope="module")
def files(sheets) -> dict[int, bytes | None]:
    return CORRUPT_FILES | {
        file_id: build_workbook(rows, shared=file_id % 2 == 0)
        for file_id, rows in sheets.items()
    }


@pytest.fixture(scope="module")
def books_dir(tmp_path_factory, files, grid) -> str:
    """Write all files as downloads from one URL, giving higher IDs earlier download times."""
    input_dir = tmp_path_factory.mktemp("workbooks")
    downloads = [
        (file_id, "https://a.example/f", at(f"{2000 - file_id}-01-01"), content)
        for file_id, content in files.items()
    ]
    write_table(input_dir, RATING_WORKBOOKS, downloads)
    write_table(input_dir, LOOKUP_WORKBOOKS, LOOKUP_FILES)
    write_table(input_dir, SHEET_ROWS, grid)
    return str(input_dir)


@pytest.fixture(scope="module")
def ratings(books_dir) -> list[tuple]:
    return sorted(to_tuples(run_reference_query("sheet_ratings", books_dir)))


@pytest.fixture(scope="module")
def date_columns(books_dir) -> dict[int, int]:
    """Return the date column index of each file that passes layout validation."""
    return {
        row[0]: row[2]
        for row in to_tuples(run_reference_query("sheet_layout_validation", books_dir))
        if row[1] == "ok"
    }


@pytest.fixture(scope="module")
def reports(books_dir, grid, date_columns) -> list[tuple]:
    valid_dates = {
        text
        for text, _ in to_tuples(run_reference_query("valid_date_texts", books_dir))
    }
    return [
        (file_id, cells[0].strip().lower())
        for file_id, row_no, cells in sorted(grid)
        if file_id in date_columns and row_no > 5 and len(cells) > date_columns[file_id]
        if cells[0] is not None and cells[date_columns[file_id]] in valid_dates
    ]


def build_expected_view(reports, ratings, file_ids) -> list[tuple]:
    countries = list(
        dict.fromkeys(country for file_id, country in reports if file_id in file_ids)
    )
    rows = []
    for file_id, _, _, country, *rating in ratings:
        continents = [
            continent for _, _, name, continent in LOOKUP_ROWS if name == country
        ] or [None]
        if file_id in file_ids:
            country_id = countries.index(country) + 1
            rows += [
                (country_id, country, continent, *rating)
                for continent in set(continents)
            ] * len(continents)
    return rows


def test_rating_workbook_cells_round_trip(spark, books_dir, grid, output_dir):
    headers = {
        file_id: dict(enumerate(cells))
        for file_id, row_no, cells in grid
        if row_no == 5
    }
    expected = [
        (file_id, row_no, col_no, headers.get(file_id, {}).get(col_no), text)
        for file_id, row_no, cells in grid
        for col_no, text in enumerate(cells)
        if row_no > 5 and text is not None
    ]
    assert_same_rows(read_rating_workbooks(spark, books_dir, output_dir), expected)
    assert {
        row.file_id
        for row in TableStore(spark, output_dir).read("unreadable_workbooks").collect()
    } == {-1, -2}


def read_cells_with_reference_parser(content: bytes) -> dict[tuple[int, int], str]:
    """Read cells with a minimal, independent parser that supports only the XML in the sample workbooks."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall("<[tv](?: [^>]*)?>([^<]*)<", xml)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    epoch = at(
        "1904-01-01" if 'date1904="1"' in parts["xl/workbook.xml"] else "1899-12-30"
    )
    sheet_xml = parts[
        "xl/"
        + re.search(
            'Id="rId1"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    cells = {}
    for col_letters, row_no, attributes, xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml
    ):
        text = (
            shared_strings[int(extract_text(xml))]
            if 't="s"' in attributes
            else extract_text(xml)
        )
        if re.search('s="[1-4]"', attributes):
            text = str(epoch + datetime.timedelta(seconds=round(float(text) * 86400)))
        if 't="e"' not in attributes and text not in ("", *NULL_VALUES):
            cells[
                int(row_no),
                sum((ord(c) - 64) * 26**i for i, c in enumerate(col_letters[::-1])) - 1,
            ] = text
    return cells


def test_sample_workbooks_match_reference_parser(spark, medium_dir):
    expected = []
    for workbook in read_table(medium_dir, RATING_WORKBOOKS):
        if zipfile.is_zipfile(io.BytesIO(workbook["file_bytes"])):
            cells = read_cells_with_reference_parser(workbook["file_bytes"])
            expected += [
                (workbook["file_id"], *key, cells.get((5, key[1])), cells[key])
                for key in cells
                if key[0] > 5
            ]
    assert_same_rows(read_rating_workbooks(spark, medium_dir), expected)


def test_reads_directory_with_custom_preamble_and_null_values(spark, tmp_path):
    (tmp_path / "My Book.XLSX").write_bytes(
        build_workbook({2: ["Name", "Grade"], 3: ["NA", "-"]})
    )
    (tmp_path / "notes.txt").write_text("not a workbook")
    cells_df = read_rating_workbooks(
        spark, "", workbook_dir=str(tmp_path), preamble_rows=1, null_texts=["-"]
    )
    ((file_id, *cell),) = to_tuples(cells_df)
    assert file_id.endswith("Book.XLSX") and cell == [3, 0, "Name", "NA"]


def test_lookup_workbooks(spark, books_dir, output_dir):
    assert_same_rows(read_lookup_workbooks(spark, books_dir, output_dir), LOOKUP_ROWS)
    rejected_df = TableStore(spark, output_dir).read("rejected_lookup_workbooks")
    assert_same_rows(
        rejected_df.drop("problem"), [(3, "no_continent_column"), (4, "unreadable")]
    )


def test_loads_all_valid_workbooks_into_star_schema(
    spark, as_if_large, books_dir, output_dir, files, date_columns, reports, ratings
):
    assert_same_rows(
        workbook_folder_to_star(spark, books_dir, output_dir),
        build_expected_view(reports, ratings, files),
    )
    store = TableStore(spark, output_dir)
    reject_reasons = dict(to_tuples(store.read("rejected_workbooks").drop("problem")))
    assert reject_reasons.keys() == files.keys() - date_columns.keys()
    assert (reject_reasons[-2], reject_reasons[0], reject_reasons[99]) == (
        "unreadable",
        "header_collision",
        "no_header",
    )
    metrics = to_tuples(store.read("dim_metric").orderBy("metric_id"))
    assert [metric_id for *_, metric_id in metrics] == list(range(1, len(metrics) + 1))
    assert [
        metric_type
        for metric_type, _ in itertools.groupby(metric[1] for metric in metrics)
    ] == ["TC", "EFF"]


def test_directory_input_matches_binary_table_input(
    spark, tmp_path, files, reports, ratings
):
    contents = {f"books/{file_id}.xlsx": files[file_id] for file_id in (-2, 101, 102)}
    contents |= {
        f"lookups/{name}": content for _, name, content in LOOKUP_FILES if content
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    view_df = workbook_folder_to_star(
        spark, "", workbook_dir=f"{tmp_path}/books", lookup_dir=f"{tmp_path}/lookups"
    )
    assert_same_rows(view_df, build_expected_view(reports, ratings, {101, 102}))


def test_refresh_loads_latest_download_of_latest_link(
    spark, data_dir, output_dir, files, reports, ratings
):
    old, new = at("2024-01-01"), at("2025-01-01")
    downloads = [
        (104, "one", old),
        (101, "one", new),
        (102, "two", new),
        (103, "two", new),
    ]
    downloads += [(1, "bad", old), (-2, "bad", new), (3, "undated", new)]
    pages = [
        (9, "p1", old, "two"),
        (1, "p1", new, "one"),
        (2, "p2", new, "one"),
        (3, "p3", new, "bad"),
    ]
    pages += [
        (4, "p3", new, "two"),
        (5, "p4", old, "one"),
        (6, "p4", new, None),
        (7, "p5", new, "gone"),
    ]
    pages += [(8, "p6", new, "bad"), (10, "p7", new, "undated")]
    base_url = "https://a.example/"
    write_table(
        data_dir,
        RATING_WORKBOOKS,
        [(n, base_url + name, ts, files[n]) for n, name, ts in downloads],
    )
    page_rows = [
        (n, base_url + name, ts, target and f"<a class=get href={target}>")
        for n, name, ts, target in pages
    ]
    write_table(data_dir, PUBLISHER_PAGES, page_rows)
    write_table(data_dir, LOOKUP_WORKBOOKS, LOOKUP_FILES)

    view_df = published_ratings_refresh(spark, data_dir, output_dir, link_class="get")
    assert_same_rows(view_df, build_expected_view(reports, ratings, {101, 103}))
    ledger_df = TableStore(spark, output_dir).read("publisher_ledger")
    assert_same_rows(
        ledger_df.select("page_id", "file_id", "status"),
        [
            (1, 101, "ok"),
            (2, 101, "ok"),
            (4, 103, "ok"),
            (6, None, "no_link"),
            (7, None, "not_downloaded"),
            (8, -2, "unreadable"),
            (10, 3, "no_date_column"),
        ],
    )
    assert_same_rows(
        publisher_download_status(spark, data_dir, "get"), to_tuples(ledger_df)
    )


def test_editions_are_compared_in_download_order(
    spark, as_if_large, books_dir, date_columns, ratings
):
    scores = defaultdict(dict)
    for file_id, _, _, country, date, metric, _, score in ratings:
        scores[file_id][country, date, metric] = score
    expected = []
    for previous_id, current_id in itertools.pairwise(
        sorted(date_columns, reverse=True)
    ):
        for key in scores[previous_id].keys() | scores[current_id].keys():
            old_score = scores[previous_id].get(key)
            new_score = scores[current_id].get(key)
            if old_score != new_score:
                change_type = (
                    "regraded"
                    if old_score and new_score
                    else "added" if new_score else "removed"
                )
                expected.append(
                    (current_id, *key, previous_id, change_type, old_score, new_score)
                )
    assert (101, "a", at("2020-01-01"), "R.1", 102, "regraded", 3.0, 2.0) in expected
    assert_same_rows(workbook_edition_changes(spark, books_dir), expected)


def test_workbooks_are_ingested_once_across_restarts(
    spark, books_dir, data_dir, output_dir, date_columns, reports, ratings
):
    downloads = read_table(books_dir, RATING_WORKBOOKS)
    for batch_rows in (downloads[::2], downloads[1::2]):
        write_table(data_dir, RATING_WORKBOOKS, batch_rows)
        ledger_df = stream_workbook_ingest(spark, data_dir, output_dir)
    expected = []
    for file_id in (download["file_id"] for download in downloads):
        status = (
            "loaded"
            if file_id in date_columns
            else "unreadable" if file_id in CORRUPT_FILES else "bad_layout"
        )
        scores = [rating[-1] for rating in ratings if rating[0] == file_id]
        expected.append(
            (
                file_id,
                status,
                [report[0] for report in reports].count(file_id),
                len(scores),
                sum(scores),
            )
        )
    assert_same_rows(ledger_df, expected)
    assert TableStore(spark, output_dir).read("workbook_ratings").count() == len(
        ratings
    )


def test_stream_ingests_new_files_from_directory(spark, data_dir, output_dir, files):
    Path(data_dir).mkdir()
    assert stream_workbook_ingest(
        spark, "", output_dir, workbook_dir=data_dir
    ).isEmpty()
    Path(data_dir, "new.xlsx").write_bytes(files[101])
    ledger_df = stream_workbook_ingest(spark, "", output_dir, workbook_dir=data_dir)
    assert to_tuples(ledger_df.drop("file_id")) == [("loaded", 3, 4, 11.0)]


def test_corrupt_workbook_does_not_block_other_files(spark, data_dir, output_dir):
    ratings = build_workbook(SHEET_V1)
    lookup = build_workbook({1: ["pays", "continent"], 2: ["A", "North"]})
    metadata = "https://a.example/ratings.xlsx", at("2024-01-01")
    write_table(
        data_dir,
        RATING_WORKBOOKS,
        [(1, *metadata, build_corrupt_lzma_workbook(ratings)), (2, *metadata, ratings)],
    )
    write_table(
        data_dir,
        LOOKUP_WORKBOOKS,
        [(1, "damaged", build_corrupt_lzma_workbook(lookup)), (2, "intact", lookup)],
    )
    for job, table_prefix in (
        (read_rating_workbooks, "unreadable"),
        (read_lookup_workbooks, "rejected_lookup"),
    ):
        assert to_tuples(
            job(spark, data_dir, output_dir).select("file_id").distinct()
        ) == [(2,)]
        (rejected_row,) = (
            TableStore(spark, output_dir).read(f"{table_prefix}_workbooks").collect()
        )
        assert rejected_row.file_id == 1 and rejected_row.problem.startswith(
            "LZMAError"
        )
    ingested_df = stream_workbook_ingest(spark, data_dir).select("file_id", "status")
    assert_same_rows(ingested_df, [(1, "unreadable"), (2, "loaded")])


def test_null_markers_are_preserved_only_in_headers(spark, data_dir):
    content = build_workbook({5: ["NA", "", "null"], 6: ["a", "b", "NA"]})
    write_table(
        data_dir,
        RATING_WORKBOOKS,
        [(1, "https://a.example/ratings.xlsx", at("2024-01-01"), content)],
    )
    assert_same_rows(
        read_rating_workbooks(spark, data_dir),
        [(1, 6, 0, "NA", "a"), (1, 6, 1, None, "b")],
    )


def test_workbook_load_accepts_additional_date_formats(spark, data_dir):
    content = build_workbook({5: HEADER, 6: ["A", "Sept 2021", "HE"]})
    write_table(
        data_dir,
        RATING_WORKBOOKS,
        [(1, "https://a.example/ratings.xlsx", at("2024-01-01"), content)],
    )
    write_table(data_dir, LOOKUP_WORKBOOKS, [])
    assert workbook_folder_to_star(spark, data_dir).isEmpty()
    assert workbook_folder_to_star(
        spark, data_dir, date_formats=["sept=9"]
    ).first().report_date == at("2021-09-01")
