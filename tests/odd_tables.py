"""Small input tables of edge-case rows. All names, questions, replies and malformed strings are synthetic."""

import datetime
import json
import random
from pathlib import Path

from gradestar.sources import tables
from tests.support import at, make_report_row, write_table

COUNTRIES = [
    *["Hotland"] * 8,
    " hotland\t",
    "HOTLAND\xa0",
    "hotlands",
    "hötland",
    "\u200bHotland",
    "Élan",
    "\x1cÉLAN\u3000",
    "elan",
    "Twice Listed",
    "two  homes",
    "No Continent",
    "Unlisted 𝔘",
    "a",
    "",
    "  ",
    None,
]
DATES = [
    "2018-11-04",
    "11/04/2018",
    "2018-11-04 00:30:00",
    "2018-11-04T00:30:00.25+02:00",
    "13/04/2020",
    "Apr 2020\n",
    "1.2.2021",
    "2021",
    "3/3/22",
    "20230704",
    "31 DECEMBER 2023",
    "2024-01",
    "May 5, 2025",
    "10/11/98",
    "31/02/2020",
    "9999-12-31",
    "44197",
    " ",
    None,
]
GRADES = {
    "r_": [
        "C",
        "LC",
        "PC",
        "NC",
        " lc\n",
        "Pc\xa0",
        None,
        None,
        None,
        "HE",
        "N/A",
        "",
        "LC*",
        "\u0421",
        "C,LC",
    ],
    "io": ["HE", "SE", "ME", "LE", "he ", None, None, None, "C", "ME\u200b", " "],
}
GRADED_COLUMNS = ["r_1", "r_2", "r_10", "r_21", "r_22", "r_40", "io1", "io11"]

LOOKUP = [
    (" HOTLAND", "North"),
    ("élan", "NA"),
    ("Twice Listed", "South"),
    ("twice listed ", "South"),
    ("Two  Homes", "South"),
    ("two  homes", "South "),
    ("two  homes", None),
    ("no continent", None),
    ("", "Nowhere"),
    (None, "North"),
    (None, "North"),
    ("Never Rated", "East"),
    ("never rated", "West"),
    ("unlisted", "East"),
]

HEADER_ROWS = [
    [" Jurisdiction ", "Report\nDate", "IO1", "R.1", "r.1 "],
    [
        "Report date",
        "Next report  date",
        "Report Date",
        "R.1",
        "R.1",
        None,
        "",
        "Iota   ref",
        "R1",
        "IO\n2",
    ],
    [None, "r. report date", "io"],
    ["Country", "Date", "R.1"],
    ["Country", "Report date", "R1"],
    ["Country", "Report date", "R.1", "R.1", "R.1.1"],
    [None, None],
    [],
    None,
]

REQUEST_BODIES = [
    '{"question": "Mean grade?"}',
    '{"question": " MEAN \\u00a0 grade?\\n"}',
    '{"question": "first", "question": "Two\\nlines \\"quoted\\" \\ud83d\\ude00"}',
    '{"other": {"question": 1, "question": 2}, "question": "nested"}',
    json.dumps({"question": "é" * 500}),
    json.dumps({"question": "é" * 501}),
    '{"question": "ok", "question": null}',
    '{"question": "\\u001c\\u2003"}',
    '{"Question": "wrong case"}',
    '{"question": 12}',
    '{"question": "12"}',
    '{"question": ["x"]}',
    '{"question": "x"} trailing',
    '{"question": "x"}, 1',
    '{"question": "x"}] [',
    "{'question': 'x'}",
    '{"question": "raw\ttab"}',
    *[
        "null",
        "false",
        "0",
        '""',
        " [ ] ",
        "{}",
        "",
        None,
        "true",
        "1",
        '"text"',
        "[1]",
    ],
]


def completion(content: object, **extra_fields) -> str:
    return json.dumps(
        {
            "choices": [{"message": {"content": content}, "finish_reason": "stop"}],
            **extra_fields,
        }
    )


REPLIES = [
    (
        200,
        None,
        completion(
            "SELECT 1 FROM vw_ratings_dashboard",
            model="m1",
            usage={"total_tokens": 5000},
        ),
    ),
    (
        200,
        None,
        completion(
            "```sql\nselect 2 -- why\n```", model="m1", usage={"total_tokens": "7"}
        ),
    ),
    (
        200,
        None,
        completion("```SQL\nWITH x /* y */```", model=3, usage={"total_tokens": 7.5}),
    ),
    (None, None, completion("``````sql\xa0", usage=[1])),
    (
        302,
        None,
        '{"choices": [{"message": {"content": "SELECT cou"}, "finish_reason": "length"}]}',
    ),
    *((200, None, completion(content)) for content in (None, 12, ["x"])),
    *(
        (200, None, f'{{"choices": {choices}}}')
        for choices in ("[]", "{}", "null", '"x"', "[1]", "[{}]", "[null]")
    ),
    *(
        (200, None, f'{{"choices": [{{"message": {message}}}]}}')
        for message in ("{}", "null", '"x"', "[]")
    ),
    *(
        (200, None, body)
        for body in (
            "{}",
            "[]",
            "null",
            "<html>",
            completion("x")[:-3],
            completion("x") + "}",
            None,
        )
    ),
    *((status, None, completion("x")) for status in (400, 401, 429, 599, 600)),
    *((None, failure, None) for failure in ("timeout", "connection", "redirects", "")),
    (200, "timeout", completion("x")),
]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write tables sampled from the values above with a fixed seed. IDs include negative, huge and unsorted values."""
    rng = random.Random(7)
    write_table(data_dir, tables.RATING_SHEET, _generate_sheet_rows(rng))
    write_table(
        data_dir,
        tables.CONTINENT_LOOKUP,
        [(-n * 2**40, *entry) for n, entry in enumerate(LOOKUP)],
    )
    write_table(data_dir, tables.SHEET_ROWS, _random_sheet_rows(rng))
    requests, calls = _random_requests_and_calls(rng)
    write_table(data_dir, tables.QUESTION_REQUESTS, requests)
    write_table(data_dir, tables.MODEL_REPLIES, calls)


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    arrival_times = [
        "2018-11-04 00:30",
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-07-01",
        "2025-01-01",
    ]
    rows = [
        make_report_row(
            rng.randrange(-(2**63), 2**63),
            rng.choice(COUNTRIES),
            rng.choice(DATES),
            rng.choice(arrival_times),
            **{column: rng.choice(GRADES[column[:2]]) for column in GRADED_COLUMNS},
        )
        for _ in range(400)
    ]
    duplicates = [row | {"row_ord": row_ord} for row_ord, row in enumerate(rows[:20])]
    edge_cases = [
        make_report_row(100, None, None),
        make_report_row(101, None, None, remarks="a footnote"),
        make_report_row(2**63 - 1, "Never Graded", "2020"),
        make_report_row(-(2**63), "Late Comer", "2025", "2025-06-01", r_3="C"),
    ]
    return rows + duplicates + edge_cases


def _random_sheet_rows(rng: random.Random) -> list[tuple]:
    rows = [(99, 6, ["No Header Row", "2020", "C"])]
    for sheet_id, header in enumerate(HEADER_ROWS):
        rows += [(sheet_id, 4, ["Preamble", "2020", "C"]), (sheet_id, 5, header)]
        data_rows = [None, [], [None, None], ["N/A", "2020", "HE", "C"]]
        for _ in range(30):
            grades = rng.choices(GRADES["r_"] + GRADES["io"], k=rng.randrange(11))
            data_rows.append([rng.choice(COUNTRIES), rng.choice(DATES), *grades])
        rows += [(sheet_id, row_no, cells) for row_no, cells in enumerate(data_rows, 6)]
    return rows


def _random_requests_and_calls(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    # The hour after this midnight falls in a DST gap in the test session's time zone.
    start = at("2018-11-03 23:59")
    requests = [
        (i * 2**50, start + datetime.timedelta(seconds=2 * i), body)
        for i, body in enumerate(REQUEST_BODIES + REQUEST_BODIES[:2] * 20)
    ]
    calls = []
    for call_id, reply in enumerate(REPLIES + REPLIES[:3] * 30):
        request_id, received_at, _ = rng.choice([*requests, (-1, start, None)])
        finished_at = received_at + datetime.timedelta(
            seconds=rng.choice([-1e-6, 0, 1.0009, 2.5, 30, 30.000001])
        )
        calls.append((-call_id, request_id, received_at, finished_at, *reply))
    return requests + requests[:3] * 2, calls
