"""Tests for building, publishing, exporting and merging the star schema."""

import pytest
from gradestar.jobs.merge import (
    ChangedBatchError,
    incremental_star_merge,
    read_denormalized_facts,
)
from gradestar.jobs.published import dashboard_query
from gradestar.jobs.reload import star_schema_reload
from gradestar.plans.standings import current_ratings
from gradestar.sinks.store import Release, TableStore
from gradestar.sources.tables import CONTINENT_LOOKUP, RATING_SHEET
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_report_row,
    get_rewritten_fraction,
    to_tuples,
    write_table,
)

HEADERS = [
    "row_ord",
    " Jurisdiction ",
    "Report Type",
    "Report\nDate",
    "IO1",
    "IO2",
    "R.1",
    "R.2",
    "R.10",
]
SHEET = [
    (1, " Zéta ", "MER", "2021-03-04", "HE", "se", "C", "N/A", " lc "),
    (2, None, None, None, None, None, None, None, None),
    (3, "Alpha", "MER", "03/04/2020", "ME", None, None, "N/A", "NC"),
    (4, "ZÉTA\t", "FUR", "13/04/2022", None, "C", "PC", None, None),
    (5, None, "MER", "2021-01-01", "HE", "HE", "C", "C", "C"),
    (6, "Gamma", "MER", "pending", "HE", "HE", "C", "C", "C"),
    (7, " ", "MER", "2018-11-04 00:30", "LE", None, "LC", None, None),
    (8, "Delta", "MER", "2018-06-01", None, None, None, None, None),
]
LOOKUP = [
    (" zéta", "Europe"),
    ("ALPHA", "Afrique"),
    ("Gamma", "Asie"),
    ("Delta", "Asie"),
]


def test_merge_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, data_dir, output_dir, monkeypatch
):
    original_upsert = Release.upsert

    def interrupt_second_batch(release, *args):
        original_upsert(release, *args)
        if release.number == 1:
            raise KeyboardInterrupt

    store = TableStore(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Release, "upsert", interrupt_second_batch)
        incremental_star_merge(spark, odd_dir, output_dir)
    assert to_tuples(read_denormalized_facts(store).select("batch_no").distinct()) == [
        (1,)
    ]

    assert_matches_sql(
        incremental_star_merge(spark, odd_dir, output_dir), "merged_facts", odd_dir
    )
    last_release_no = store.current().number
    incremental_star_merge(spark, odd_dir, output_dir)
    assert store.current().number == last_release_no

    countries = set(to_tuples(store.read("dim_country")))
    batch_rows = [
        make_report_row(1, "Brand New", "2026", r_1="C"),
        make_report_row(2, "Late Comer", "2025", r_3="NC"),
    ]
    write_table(data_dir, RATING_SHEET, batch_rows)
    write_table(data_dir, CONTINENT_LOOKUP, [(1, "brand new", "West")])
    facts_df = incremental_star_merge(
        spark, data_dir, output_dir, batch_starts=[], first_batch_no=4
    )
    next_id = max(country_id for _, _, country_id in countries) + 1
    assert_same_rows(
        store.read("dim_country"), [*countries, ("brand new", "West", next_id)]
    )
    changed_df = facts_df.filter("country IN ('brand new', 'late comer')").select(
        "country", "score_numeric", "batch_no"
    )
    assert_same_rows(changed_df, [("brand new", 4.0, 4), ("late comer", 1.0, 4)])


def test_includes_metric_column_missing_from_first_file(spark, data_dir):
    write_table(
        data_dir,
        RATING_SHEET,
        [make_report_row(1, "A", "2020", r_1="C")],
        without=["r_40"],
    )
    write_table(
        data_dir,
        RATING_SHEET,
        [make_report_row(2, "A", "2021", r_40="PC")],
        without=["r_1"],
    )
    grades_df = current_ratings(spark, data_dir).select("metric_code", "score_numeric")
    assert_same_rows(grades_df, [("R.1", 4.0), ("R.40", 2.0)])


def test_merge_accepts_changes_to_latest_batch_only(spark, data_dir, output_dir):
    write_table(data_dir, CONTINENT_LOOKUP, [])
    write_table(data_dir, RATING_SHEET, [make_report_row(1, "A", "2020", r_1="C")])
    incremental_star_merge(spark, data_dir, output_dir)
    write_table(
        data_dir,
        RATING_SHEET,
        [make_report_row(2, "B", "2025", received="2025-03-01", r_1="C")],
    )
    facts_df = incremental_star_merge(spark, data_dir, output_dir)
    assert_same_rows(facts_df.select("country", "batch_no"), [("a", 1), ("b", 3)])
    write_table(data_dir, RATING_SHEET, [make_report_row(3, "C", "2020", r_1="C")])
    with pytest.raises(ChangedBatchError, match="batch 1 has 2 reports .* as batch 4"):
        incremental_star_merge(spark, data_dir, output_dir)


def test_small_merge_rewrites_small_fraction_of_fact_table(spark, tmp_path, output_dir):
    history = [
        make_report_row(n, "Hot Land", f"{1700 + n // 12}-{n % 12 + 1}", r_1="C")
        for n in range(5_000)
    ]
    corrections = [
        make_report_row(n, "Hot Land", f"2020-{n % 5 + 1}", r_1="NC")
        for n in range(100)
    ]
    releases = []
    for batch_no, batch_rows in enumerate([history, corrections]):
        batch_dir = str(tmp_path / str(batch_no))
        write_table(batch_dir, CONTINENT_LOOKUP, [])
        write_table(batch_dir, RATING_SHEET, batch_rows)
        facts_df = incremental_star_merge(
            spark, batch_dir, output_dir, [], batch_no, part_rows=100
        )
        releases.append(TableStore(spark, output_dir).current())
    assert_same_rows(
        facts_df.groupBy("score_numeric").count(), [(4.0, 4_995), (1.0, 5)]
    )
    assert 0 < get_rewritten_fraction(*releases, "fact_ratings") <= 0.1
