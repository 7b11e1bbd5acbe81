"""Mixed-format date parsing and timestamp helpers, independent of the session's time zone and ANSI mode."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind, nested_literal
from gradestar.functions.text import strip_text

# Accepted formats in order of precedence: month-first is preferred, with day-first as the fallback.
DATE_FORMATS = (
    "yyyy-M-d[time]",
    "yyyy-M",
    "yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "M-d-yyyy",
    "d-M-yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
    "MMM yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "yyyyMMdd",
    "M-yyyy",
    "M/yyyy",
    "M/d/yy",
)

# Day-first variants of the numeric formats that start with month and day.
DAY_FIRST_FORMATS = ("d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "d/M/yy")

# The date range of a nanosecond timestamp. Anything outside it is a typo or a placeholder.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"

# Two-digit years below the pivot belong to the 2000s, the others to the 1900s.
YEAR_PIVOT = 69

# Format name and epoch for spreadsheet serial dates.
SERIAL_FORMAT = "serial"
_SERIAL_EPOCH = "1899-12-30"

_PLAIN_ISO_PATTERN = r"\A\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

# Maps each format token to its date field and regex. Every pattern has exactly one capturing group.
_TOKENS = {
    "yyyy": ("year", r"(\d{4})"),
    "yy": ("year", r"(\d{2})"),
    "MMM": ("month", f"((?i:{'|'.join(_SHORT_MONTHS + _MONTHS)}))"),
    "MM": ("month", r"(0[1-9]|1[0-2])"),
    "M": ("month", r"(0?[1-9]|1[0-2])"),
    "dd": ("day", r"(\d{2})"),
    "d": ("day", r"(\d{1,2})"),
    "HH:mm": ("time", r"(\d\d:\d\d)"),
    "[time]": (
        "time",
        r"(?:[ T](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?)?",
    ),
}
_TOKEN_PATTERN = re.compile("(" + "|".join(map(re.escape, _TOKENS)) + ")")


def parse_mixed_date(
    text: Column, formats: Sequence[str] = DATE_FORMATS, pivot: int = YEAR_PIVOT
) -> Column:
    """Parse a report date to ``timestamp_ntz``, returning null for invalid or out-of-range values.

    Plain ISO dates, which is how spreadsheets export date-typed cells, are accepted regardless of ``formats``.
    """
    parsed = F.when(
        text.rlike(_PLAIN_ISO_PATTERN), text.try_cast("timestamp_ntz")
    ).otherwise(parse_date(text, formats, pivot))
    return bind(
        parsed,
        lambda timestamp: F.when(
            timestamp.cast("date").between(EARLIEST_DATE, LATEST_DATE), timestamp
        ),
    )


def parse_date(text: Column, formats: Sequence[str], pivot: int = YEAR_PIVOT) -> Column:
    """Parse the stripped text with the first format that fully matches, returning null for invalid dates.

    Formats are written with ``yyyy``, ``yy``, ``M``, ``MM``, ``MMM`` (an English month name, short or
    full), ``d``, ``dd``, ``HH:mm`` and ``[time]`` (an optional time of day, whose UTC offset is discarded).
    A missing month or day defaults to 1. The format ``serial`` is a five-digit spreadsheet serial date, and an
    entry such as ``août=8`` adds a case-insensitive month alias for ``MMM``.
    """
    alias_entries = (entry.split("=") for entry in formats if "=" in entry)
    month_aliases = {name.lower(): str(int(number)) for name, number in alias_entries}
    patterns = [
        entry for entry in formats if "=" not in entry and entry != SERIAL_FORMAT
    ]
    stripped = strip_text(text)
    fields = F.split(
        F.regexp_replace(stripped, *_build_format_regex(patterns, month_aliases)), ";"
    )

    def resolve_month_alias(raw_month: Column) -> Column:
        month_no = F.try_element_at(
            nested_literal(month_aliases, "map<string, string>"), F.lower(raw_month)
        )
        return F.coalesce(month_no, raw_month) if month_aliases else raw_month

    timestamp = bind(
        fields,
        lambda parts: _build_timestamp(
            parts[0], resolve_month_alias(parts[1]), parts[2], parts[3], pivot
        ),
    )
    if SERIAL_FORMAT not in formats:
        return timestamp
    serial_days = F.regexp_extract(stripped, r"\A\d{5}\z", 0).try_cast("int")
    return F.coalesce(
        timestamp,
        F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), serial_days).cast(
            "timestamp_ntz"
        ),
    )


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in milliseconds, as a decimal."""
    return (end - start).cast("decimal(20, 6)") * 1000


def start_of_minute(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the minute. Avoids ``date_trunc``, which uses the session's time zone."""
    return start_of_day(timestamp) + F.make_dt_interval(
        hours=F.hour(timestamp), mins=F.minute(timestamp)
    )


def start_of_day(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def _build_format_regex(
    formats: Sequence[str], month_aliases: Mapping[str, str]
) -> tuple[str, str]:
    """Build a regex and replacement string that rewrite any text as ``year;month;day;time``.

    Every format is one alternative, so a value is scanned once instead of once per format. The groups
    of the alternatives that did not match are empty, and all four fields are empty if no format matches.
    """
    backreferences = {"year": "", "month": "", "day": "", "time": ""}
    alternatives, group_count = [], 0
    for date_format in formats:
        alternative = ""
        for token in _TOKEN_PATTERN.split(date_format):
            if token in _TOKENS:
                field, pattern = _TOKENS[token]
                if token == "MMM" and month_aliases:
                    pattern = f"{pattern.removesuffix(')')}|(?iu:{'|'.join(map(re.escape, month_aliases))}))"
                group_count += 1
                backreferences[field] += f"${group_count}"
                alternative += pattern
            else:
                alternative += re.escape(token)
        alternatives.append(alternative)
    return rf"(?s)\A(?:{'|'.join(alternatives)}|.*)\z", ";".join(
        backreferences.values()
    )


def _build_timestamp(
    year: Column, month: Column, day: Column, time: Column, pivot: int
) -> Column:
    century = (
        F.when(F.length(year) != 2, "").when(year < f"{pivot:02}", "20").otherwise("19")
    )
    month_from_name = F.find_in_set(
        F.lower(F.substring(month, 1, 3)), F.lit(",".join(_SHORT_MONTHS))
    )
    month_no = (
        F.when(month == "", "1")
        .when(F.length(month) <= 2, month)
        .otherwise(month_from_name.cast("string"))
    )
    date = F.concat_ws(
        "-", F.concat(century, year), month_no, F.when(day == "", "1").otherwise(day)
    )
    return F.when(year != "", F.concat_ws(" ", date, time).try_cast("timestamp_ntz"))
