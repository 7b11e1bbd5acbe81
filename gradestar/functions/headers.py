"""Detect the country, date and metric columns of a sheet from its headers.

The rules are implemented twice: in Python for the column names of one wide DataFrame, and as column expressions
for the header rows of many sheets at once.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind
from gradestar.functions.grades import FAMILIES, MetricFamily, Metric
from gradestar.functions.text import normalize_key

# The date column is the first whose header contains this substring.
DATE_HEADER = "report date"


class LayoutError(ValueError):
    """Raised when an input can't be loaded because a required column is missing or ambiguous."""


@dataclass(frozen=True)
class WideLayout:
    """The names of the columns to load from a wide sheet."""

    country: str
    report_date: str
    metrics: tuple[Metric, ...]


def detect_layout(
    columns: Sequence[str], families: Sequence[MetricFamily] = FAMILIES
) -> WideLayout:
    """Assign roles to a wide sheet's columns. The first column is the country, regardless of its header.

    Tables avoid spaces and dots in column names, so ``report_date`` and ``r_1`` are also accepted.
    """
    country_entry, *other_entries = normalize_headers(columns).items()
    date_columns = [
        column
        for column, header in other_entries
        if DATE_HEADER in header.replace("_", " ")
    ]
    if not date_columns:
        raise LayoutError(
            f"no date column: none of the headers {list(columns)} contains {DATE_HEADER!r}"
        )
    metrics = tuple(
        Metric(column, (family.prefix + header[len(family.prefix) :]).upper(), family)
        for family in families
        for column, header in other_entries
        if column != date_columns[0]
        and header.startswith((family.prefix, family.prefix.replace(".", "_")))
    )
    if not metrics:
        prefixes = " or ".join(repr(family.prefix) for family in families)
        raise LayoutError(
            f"no metric column: none of the headers {list(columns)} starts with {prefixes}"
        )
    return WideLayout(country_entry[0], date_columns[0], metrics)


def normalize_headers(columns: Sequence[str]) -> dict[str, str]:
    """Map column names to headers normalized as in :func:`normalize_header`. Raise ``LayoutError`` on collisions."""
    headers = [
        column.strip().lower().replace("\n", " ").replace("  ", " ")
        for column in columns
    ]
    duplicates = [header for header, count in Counter(headers).items() if count > 1]
    if duplicates:
        raise LayoutError(
            f"header collision: several columns are called {duplicates} once normalized"
        )
    return dict(zip(columns, headers))


def normalize_header(name: Column) -> Column:
    """Strip and lower-case a header, replacing a wrapped cell's line breaks and double spaces with single spaces."""
    single_line = F.replace(normalize_key(name), F.lit("\n"), F.lit(" "))
    return F.replace(single_line, F.lit("  "), F.lit(" "))


def classify_headers(
    cells: Column, families: Sequence[MetricFamily] = FAMILIES
) -> Column:
    """Classify the cells of a header row, returning an array of ``(col_no, header, role, metric_code)``.

    The role is ``country``, ``report_date``, a family's type or ``other``. Only metrics have a code.
    """

    def classify_header(header: Column, col_no: Column, date_col_no: Column) -> Column:
        role = F.when(col_no == 0, "country").when(col_no == date_col_no, "report_date")
        for family in families:
            role = role.when(header.startswith(family.prefix), family.type)
        role = role.otherwise("other")
        code = F.when(role.isin([family.type for family in families]), F.upper(header))
        return F.struct(
            col_no.alias("col_no"),
            header.alias("header"),
            role.alias("role"),
            code.alias("metric_code"),
        )

    def classify_row(headers: Column) -> Column:
        is_date = F.transform(
            headers, lambda header, col_no: (col_no > 0) & header.contains(DATE_HEADER)
        )
        return bind(
            F.array_position(is_date, True) - 1,
            lambda date_col_no: F.transform(
                headers,
                lambda header, col_no: classify_header(header, col_no, date_col_no),
            ),
        )

    return bind(
        F.transform(_deduplicate_headers(cells), lambda name: normalize_header(name)),
        classify_row,
    )


def get_layout_status(roles: Column) -> Column:
    """Validate the output of :func:`classify_headers`, returning ``ok`` or the code of the first failed check."""
    return (
        F.when(F.coalesce(F.array_size(roles), F.lit(0)) == 0, "no_header")
        .when(
            F.array_size(F.array_distinct(roles["header"])) < F.array_size(roles),
            "header_collision",
        )
        .when(~F.array_contains(roles["role"], "report_date"), "no_date_column")
        .when(
            F.array_size(F.array_compact(roles["metric_code"])) == 0, "no_metric_column"
        )
        .otherwise("ok")
    )


def _deduplicate_headers(cells: Column) -> Column:
    """Rename blank headers to ``Unnamed: <col_no>``, and append ``.1``, ``.2`` and so on to duplicates."""

    def fill_blank_header(cell: Column, col_no: Column) -> Column:
        return F.when(cell != "", cell).otherwise(
            F.concat(F.lit("Unnamed: "), col_no.cast("string"))
        )

    def suffix_duplicates(headers: Column) -> Column:
        def suffix_if_duplicate(header: Column, col_no: Column) -> Column:
            prior_count = F.array_size(
                F.filter(F.slice(headers, 1, col_no), lambda other: other == header)
            )
            is_first = F.array_position(headers, header) == col_no + 1
            return F.when(is_first, header).otherwise(
                F.concat_ws(".", header, prior_count.cast("string"))
            )

        return F.transform(headers, suffix_if_duplicate)

    return bind(F.transform(cells, fill_blank_header), suffix_duplicates)
