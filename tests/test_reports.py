"""Tests for report behaviour not covered by the reference SQL: stored tables, estimates and validation errors."""

import pytest

from gradestar.plans.coverage import approx_country_coverage, merge_yearly_sketches
from gradestar.plans.quality import (
    DuplicateLookupKeyError,
    lookup_key_conflicts,
    rejected_reports,
)
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import RATING_SHEET
from tests.support import (
    read_table,
    make_report_row,
    run_reference_query,
    to_tuples,
    write_table,
)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_coverage_is_within_tolerance_per_year_overall_and_for_year_range(
    spark, request, tables, output_dir
):
    input_dir = request.getfixturevalue(tables)
    ratings = run_reference_query("long_ratings", input_dir).to_pandas()
    ratings["year"] = ratings.report_date.dt.year

    def assert_close(estimates: list[tuple], groups) -> None:
        exact = {key: (len(group), group.country.nunique()) for key, group in groups}
        assert sorted(row[:-2] for row in estimates) == sorted(exact)
        for *key, count, countries in estimates:
            exact_count, exact_countries = exact[tuple(key)]
            assert (
                count == exact_count
                and abs(countries - exact_countries) <= 0.03 * exact_countries
            )

    coverage = approx_country_coverage(spark, input_dir, output_dir)
    assert_close(to_tuples(coverage.dropna()), ratings.groupby(["metric_code", "year"]))
    assert_close(
        to_tuples(coverage.where("report_year IS NULL").drop("report_year")),
        ratings.groupby(["metric_code"]),
    )
    recent_sketches = (
        TableStore(spark, output_dir)
        .read("coverage_sketches")
        .where("report_year > 2021")
    )
    assert_close(
        to_tuples(merge_yearly_sketches(recent_sketches)),
        ratings[ratings.year > 2021].groupby(["metric_code"]),
    )


def test_duplicates_and_row_order_do_not_change_coverage_estimates(spark, data_dir):
    estimates = []
    for direction in (1, -1):
        reports = [
            make_report_row(direction * i, f"land {i}", "2020", r_1="C")
            for i in range(1, 5001)
        ]
        write_table(data_dir, RATING_SHEET, reports)
        estimates += [
            row.countries for row in approx_country_coverage(spark, data_dir).collect()
        ]
    assert len(set(estimates)) == 1 and abs(estimates[0] - 5000) < 150


def test_quarantine_preserves_all_source_values(spark, odd_dir, output_dir):
    reasons = dict(
        to_tuples(
            rejected_reports(spark, odd_dir, output_dir).select("row_ord", "reason")
        )
    )
    sheet = {row["row_ord"]: row for row in read_table(odd_dir, RATING_SHEET)}
    quarantined = TableStore(spark, output_dir).read("quarantine").toArrow().to_pylist()
    assert {row["row_ord"]: row for row in quarantined} == {
        key: sheet[key] | {"reason": reasons[key]} for key in reasons
    }


def test_strict_mode_raises_on_duplicate_lookup_keys(spark, odd_dir, empty_dir):
    with pytest.raises(DuplicateLookupKeyError, match="twice listed"):
        lookup_key_conflicts(spark, odd_dir, strict=True)
    assert lookup_key_conflicts(spark, empty_dir, strict=True).isEmpty()
