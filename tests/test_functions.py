import pytest
from pyspark.sql import functions as F

from gradestar.functions.dates import parse_mixed_date
from gradestar.functions.grades import COMPLIANCE, EFFECTIVENESS, score_grade
from gradestar.functions.headers import (
    LayoutError,
    detect_layout,
    normalize_header,
    normalize_headers,
)
from gradestar.functions.text import (
    WHITESPACE,
    fold_wording,
    normalize_key,
    normalize_label,
)
from gradestar.session import session_setting
from tests.support import at, to_tuples


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def run(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(
            to_tuples(df.select("text", column_fn(F.col("text")).alias("result")))
        )

    return run


VALID_DATES = {
    "2020-03-04": "2020-03-04",
    "\xa02020-3-4\n": "2020-03-04",
    "2020-03-04 05:06": "2020-03-04 05:06",
    "2020-03-04T05:06+02:00": "2020-03-04 05:06",
    "2020-03-04T05:06:07.123456Z": "2020-03-04 05:06:07.123456",
    "2018-11-04 00:30:00": "2018-11-04 00:30",
    "2020-3": "2020-03-01",
    "2020": "2020-01-01",
    "03/04/2020": "2020-03-04",
    "13/04/2020": "2020-04-13",
    "2020/3/4": "2020-03-04",
    "3-4-2020": "2020-03-04",
    "29-02-2020": "2020-02-29",
    "3.4.2020": "2020-03-04",
    "31.12.2020": "2020-12-31",
    "SEP 2021": "2021-09-01",
    "september 2021": "2021-09-01",
    "May 5, 2021": "2021-05-05",
    "5 june 2021": "2021-06-05",
    "01-APR-2017": "2017-04-01",
    "20140129": "2014-01-29",
    "1-2015": "2015-01-01",
    "12/2015": "2015-12-01",
    "1/2/68": "2068-01-02",
    "1/2/69": "1969-01-02",
    "1677-09-22": "1677-09-22",
    "2262-04-11 23:59:59": "2262-04-11 23:59:59",
}
INVALID_DATES = [
    *[
        None,
        "",
        "pending",
        "today",
        "44197",
        "202003",
        "Sept 2021",
        "5 août 2018",
        "Dec-18",
        "May  5, 2021",
    ],
    *[
        "2021-02-29",
        "31/02/2020",
        "13/13/2020",
        "0/1/2020",
        "2020-13",
        "20201301",
        "13/04/20",
        "2020-01-00",
    ],
    *[
        "2020-03-04 24:00:00",
        "2020-03-04 10:60",
        "2020-03-04 10",
        "2020-03-04 05:06:07.1234567",
        "2020-03-04Z",
    ],
    *[
        "03/04/2020 10:00",
        "1677-09-21",
        "2262-04-12",
        "10/04/2262",
        "0000",
        "２０２０",
        "2020\n2021",
        "2020;1;1",
    ],
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_dates_and_returns_null_for_invalid(spark, evaluate, ansi):
    expected = {
        text: at(timestamp) for text, timestamp in VALID_DATES.items()
    } | dict.fromkeys(INVALID_DATES)
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        assert evaluate(parse_mixed_date, expected) == expected


def test_date_formats_and_pivot_year_are_configurable(evaluate):
    expected = {
        "03/04/2020": at("2020-04-03"),
        "Dec-18": at("1918-12-01"),
        "May 2020": None,
    }
    assert (
        evaluate(
            lambda col: parse_mixed_date(col, ["d/M/yyyy", "MMM-yy"], pivot=10),
            expected,
        )
        == expected
    )


def test_text_normalization_matches_python(evaluate):
    texts = [
        f"{WHITESPACE}Île  X{WHITESPACE}",
        "\u200bA\u200b",
        "ΟΔΟΣ",
        "İstanbul",
        "Straße",
        "",
        WHITESPACE,
        "à\x85",
    ]
    assert evaluate(normalize_key, texts) == {
        text: text.strip().lower() for text in texts
    }
    assert evaluate(normalize_label, texts) == {
        text: text.strip().upper() for text in texts
    }
    assert evaluate(fold_wording, [f"Où{WHITESPACE}?"]) == {f"Où{WHITESPACE}?": "où ?"}


def test_grades_outside_scale_score_zero(evaluate):
    texts = ["C", " lc ", "HE", "le\n", "N/A", "", None]
    compliance = evaluate(lambda col: score_grade(col, COMPLIANCE), texts)
    effectiveness = evaluate(lambda col: score_grade(col, EFFECTIVENESS), texts)
    assert [compliance[text] for text in texts] == [4, 3, 0, 0, 0, 0, 0]
    assert [effectiveness[text] for text in texts] == [0, 0, 4, 1, 0, 0, 0]


def test_python_and_spark_header_normalization_match(evaluate):
    expected = {
        " Report\nDate ": "report date",
        "A   b": "a  b",
        "X \nY": "x y",
        "R.1\xa0": "r.1",
    }
    assert normalize_headers(list(expected)) == expected
    assert evaluate(normalize_header, expected) == expected


def test_detects_wide_sheet_layout():
    layout = detect_layout(
        ["io name", "Iota", "Report\nDate", "Next report date", "R1", "R.2", "r_1"]
    )
    assert (layout.country, layout.report_date) == ("io name", "Report\nDate")
    codes = [(metric.column, metric.code) for metric in layout.metrics]
    assert codes == [("R.2", "R.2"), ("r_1", "R.1"), ("Iota", "IOTA")]


@pytest.mark.parametrize(
    "columns, message",
    [
        (["Country", "Date", "R.1"], "no date column"),
        (["Country", "Report date", "R1"], "no metric column"),
        (["Country", "Report date", "R.1", "r.1 "], "header collision"),
    ],
)
def test_invalid_layout_raises_layout_error(columns, message):
    with pytest.raises(LayoutError, match=message):
        detect_layout(columns)
