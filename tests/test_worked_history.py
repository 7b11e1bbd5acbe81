"""Tests on one small sheet, with expected results calculated by hand independently of the reference SQL."""

import pytest

from gradestar.plans.dashboard import dashboard_summary_cube
from gradestar.plans.history import (
    deficiency_recovery_time,
    grade_transitions,
    rating_history,
    year_end_standings,
)
from gradestar.plans.quality import load_reconciliation
from gradestar.plans.standings import country_rank_in_continent
from gradestar.sources.tables import CONTINENT_LOOKUP, RATING_SHEET
from tests.support import assert_same_rows, at, make_report_row, write_table

# A's R.1 scores over time are 1, 2, 2, 4, 2. Row 4 is superseded by row 5, which has the same date.
SHEET = [
    make_report_row(1, "A", "2019-01-01", r_1="NC"),
    make_report_row(2, "A", "2019-01-11", r_1="PC"),
    make_report_row(3, " a", "2019-01-21", r_1="pc", io1="HE"),
    make_report_row(4, "A", "2019-01-31", r_1="NC"),
    make_report_row(5, "A", "01/31/2019", r_1="C"),
    make_report_row(6, "A", "2021-01-01", r_1="PC"),
    make_report_row(7, "B", "2021-01-06", r_1="LC", r_2="NC"),
    make_report_row(8, "B", "2021-01-01", r_1="NC"),
    make_report_row(9, "C", "2021-01-01", r_1="NC"),
    make_report_row(10, "D", "2021-01-01", r_1="C", r_2="HE"),
    make_report_row(11, None, None),
    make_report_row(12, None, "2021", r_1="C"),
    make_report_row(13, "A", "soon", r_1="C"),
    make_report_row(14, "A", None, r_1="C"),
]
# C is a duplicate join key mapped to two continents; D has no lookup entry.
LOOKUP = [(1, "A", "North"), (2, "b ", "North"), (3, "C", "North"), (4, "c", "South")]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("worked")
    write_table(input_dir, RATING_SHEET, SHEET)
    write_table(input_dir, CONTINENT_LOOKUP, LOOKUP)
    return str(input_dir)


def test_rating_history(spark, tables):
    periods = [
        ("a", "R.1", "2019-01-01", "2019-01-11", 1.0, None),
        ("a", "R.1", "2019-01-11", "2019-01-31", 2.0, 1.0),
        ("a", "R.1", "2019-01-31", "2021-01-01", 4.0, 2.0),
        ("a", "R.1", "2021-01-01", None, 2.0, 4.0),
        ("a", "IO1", "2019-01-21", None, 4.0, None),
        ("b", "R.1", "2021-01-01", "2021-01-06", 1.0, None),
        ("b", "R.1", "2021-01-06", None, 3.0, 1.0),
        ("b", "R.2", "2021-01-06", None, 1.0, None),
        ("c", "R.1", "2021-01-01", None, 1.0, None),
        ("d", "R.1", "2021-01-01", None, 4.0, None),
    ]
    expected = [
        (*row[:2], at(row[2]), row[3] and at(row[3]), *row[4:]) for row in periods
    ]
    assert_same_rows(rating_history(spark, tables), expected)


def test_year_end_standings(spark, tables):
    expected = [
        ("a", "TC", 2019, 1, 4.0),
        ("a", "TC", 2020, 1, 4.0),
        ("a", "TC", 2021, 1, 2.0),
    ]
    expected += [("a", "EFF", year, 1, 4.0) for year in (2019, 2020, 2021)]
    expected += [
        ("b", "TC", 2021, 2, 2.0),
        ("c", "TC", 2021, 1, 1.0),
        ("d", "TC", 2021, 1, 4.0),
    ]
    assert_same_rows(year_end_standings(spark, tables), expected)


def test_grade_transitions(spark, tables):
    expected = [
        (1, 2, 1, 0.5),
        (1, 3, 1, 0.5),
        (2, 2, 1, 0.5),
        (2, 4, 1, 0.5),
        (4, 2, 1, 1.0),
    ]
    assert_same_rows(
        grade_transitions(spark, tables), [("R.1", *row) for row in expected]
    )


def test_deficiency_recovery_time(spark, tables):
    """A recovers after 30 days and B after 5; A's second deficiency period and C's first remain open."""
    assert_same_rows(
        deficiency_recovery_time(spark, tables),
        [("R.1", 4, 2, 17.5), ("R.2", 1, 0, None)],
    )


def test_country_rank_in_continent(spark, tables):
    expected = [
        ("North", "TC", "a", 2.0, 1, 3, 5 / 3),
        ("North", "TC", "b", 2.0, 1, 3, 5 / 3),
        ("North", "TC", "c", 1.0, 3, 3, 5 / 3),
        ("North", "EFF", "a", 4.0, 1, 1, 4.0),
        ("South", "TC", "c", 1.0, 1, 1, 1.0),
        (None, "TC", "d", 4.0, 1, 1, 4.0),
    ]
    assert_same_rows(country_rank_in_continent(spark, tables), expected)


def test_dashboard_summary_cube(spark, tables):
    """The view has seven scores for A, three for B and one for D; C's single score appears twice per continent."""
    cube_df = dashboard_summary_cube(spark, tables)
    expected = [
        (0, "North", 2019, "TC", 5, 1, 2.0),
        (0, "North", 2019, "EFF", 1, 1, 4.0),
        (0, "North", 2021, "TC", 6, 3, 1.5),
        (0, "South", 2021, "TC", 2, 1, 1.0),
        (0, None, 2021, "TC", 1, 1, 4.0),
        (3, "North", None, None, 12, 3, 23 / 12),
        (3, "South", None, None, 2, 1, 1.0),
        (3, None, None, None, 1, 1, 4.0),
        (5, None, 2019, None, 6, 1, 14 / 6),
        (5, None, 2021, None, 9, 4, 15 / 9),
        (6, None, None, "TC", 14, 4, 25 / 14),
        (6, None, None, "EFF", 1, 1, 4.0),
        (7, None, None, None, 15, 4, 29 / 15),
    ]
    assert_same_rows(cube_df.filter("rolled_up IN (0, 3, 5, 6, 7)"), expected)
    assert_same_rows(
        cube_df.filter("rolled_up IN (1, 2, 4)").groupBy("rolled_up").count(),
        [(1, 4), (2, 4), (4, 3)],
    )


def test_load_reconciliation(spark, tables):
    assert_same_rows(
        load_reconciliation(spark, tables),
        [(14, 1, 1, 2, 10, 12, 51 * 10 - 12, 13, 15, 1)],
    )
