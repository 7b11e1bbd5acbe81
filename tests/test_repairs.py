"""Tests for repairing a stored star schema: replaying quarantined reports and correcting country names."""

import pytest
from pyspark.sql import functions as F

from gradestar.files import SharedPath
from gradestar.jobs.corrections import (
    ConflictingCorrectionsError,
    apply_country_corrections,
)
from gradestar.jobs.reload import star_schema_reload
from gradestar.jobs.replay import EXTRA_DATE_FORMATS, quarantined_reports_replay
from gradestar.plans.cleaning import parse_report_dates
from gradestar.plans.quality import rejected_reports
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import CONTINENT_LOOKUP, RATING_SHEET
from tests.support import assert_same_rows, at, make_report_row, to_tuples, write_table


def interrupt_and_rerun(job, monkeypatch, *args, **kwargs):
    """Interrupt a job just before it publishes, then rerun it."""

    def raise_interrupt(path, text):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "create_text", raise_interrupt)
        job(*args, **kwargs)
    return job(*args, **kwargs)


def test_extra_date_formats_are_parsed_only_when_provided(spark, data_dir):
    dates = {
        "03/04/2020 10:30": "2020-03-04 10:30",
        " 13/4/2020 00:05\t": "2020-04-13 00:05",
        "11/04/2018 00:30": "2018-11-04 00:30",
        "SEPT 2021": "2021-09-01",
        "3 AOÛT 2019": "2019-08-03",
        "Juillet 14, 2022": "2022-07-14",
        "2-mai-2020": "2020-05-02",
        "mars 2020": "2020-03-01",
        " 44197": "2021-01-01",
        "00001": "1899-12-31",
        **dict.fromkeys(
            [
                "fevrier 2020",
                "30 février 2020",
                "03/04/2020 24:00",
                "03/04/2020 9:30",
                "441970",
                "４４１９７",
            ]
        ),
    }
    write_table(
        data_dir,
        RATING_SHEET,
        [make_report_row(row_ord, "A", text) for row_ord, text in enumerate(dates)],
    )
    expected = [
        (row_ord, date and at(date)) for row_ord, date in enumerate(dates.values())
    ]
    assert_same_rows(parse_report_dates(spark, data_dir, EXTRA_DATE_FORMATS), expected)
    assert parse_report_dates(spark, data_dir).dropna().isEmpty()


def test_replay_loads_expected_rows_and_is_idempotent(
    spark, data_dir, output_dir, monkeypatch
):
    sheet = [
        make_report_row(1, "Ungraded", "44197"),
        make_report_row(2, "Known", "2020", r_2="C"),
        make_report_row(3, " NEW", "mai 2021", io1="HE", r_1="NC"),
        make_report_row(4, "known", "Sept 2021", r_2="PC"),
        make_report_row(5, "known", "Sept 2021", r_2="PC"),
        make_report_row(6, "Known ", "soon", r_2="C"),
        make_report_row(7, "Known", None, r_2="C"),
        make_report_row(8, None, "44197", r_2="C"),
    ]
    write_table(data_dir, RATING_SHEET, sheet)
    write_table(data_dir, CONTINENT_LOOKUP, [(1, "new", "East"), (2, "New", "West")])
    star_schema_reload(spark, data_dir, output_dir)
    expected = [
        (1, "ungraded", at("2021-01-01"), 2, 0),
        (3, "new", at("2021-05-01"), 3, 4),
        (4, "known", at("2021-09-01"), 1, 1),
        (5, "known", at("2021-09-01"), 1, 1),
        (6, "known", None, None, 0),
    ]
    store = TableStore(spark, output_dir)
    for _ in range(2):
        rejected_reports(spark, data_dir, output_dir)
        assert_same_rows(
            interrupt_and_rerun(
                quarantined_reports_replay, monkeypatch, spark, data_dir, output_dir
            ),
            expected,
        )
        assert_same_rows(
            store.read("dim_metric"),
            [("R.2", "TC", 1), ("R.1", "TC", 2), ("IO1", "EFF", 3)],
        )
        assert_same_rows(store.read("quarantine").select("row_ord"), [(6,), (7,), (8,)])
        continent_counts = (
            spark.table("vw_ratings_dashboard")
            .groupBy("country_id", "continent")
            .count()
        )
        assert_same_rows(
            continent_counts, [(1, None, 3), (3, "East", 4), (3, "West", 4)]
        )


def test_replay_matches_full_reload_with_same_date_formats(
    spark, medium_dir, output_dir
):
    assert (
        quarantined_reports_replay(spark, medium_dir, output_dir)
        .filter("facts_added > 0")
        .count()
        > 10
    )
    replayed = to_tuples(
        spark.table("vw_ratings_dashboard")
        .drop("country_id")
        .groupBy("country")
        .agg(F.sum(F.hash("*")))
    )
    star_schema_reload(spark, medium_dir, output_dir, date_formats=EXTRA_DATE_FORMATS)
    rejected_reports(spark, medium_dir, output_dir)
    assert (
        quarantined_reports_replay(spark, medium_dir, output_dir)
        .filter("facts_added > 0")
        .isEmpty()
    )
    reloaded = (
        spark.table("vw_ratings_dashboard")
        .drop("country_id")
        .groupBy("country")
        .agg(F.sum(F.hash("*")))
    )
    assert_same_rows(reloaded, replayed)


def test_corrections_apply_idempotently_and_reject_conflicts(
    spark, as_if_large, data_dir, output_dir, monkeypatch
):
    names = ["Frnace", "Spian", "France", "Sapin", "Itlay", "Peru"]
    grades = ["C", "C", "NC", "PC", None, "LC"]
    write_table(
        data_dir,
        RATING_SHEET,
        [
            make_report_row(n, name, "2020", r_1=grades[n])
            for n, name in enumerate(names)
        ],
    )
    lookup = [("frnace", "X")] * 3 + [
        ("france", "Europe"),
        ("spain", "Europe"),
        ("spain", None),
    ]
    write_table(
        data_dir, CONTINENT_LOOKUP, [(i, *entry) for i, entry in enumerate(lookup)]
    )
    star_schema_reload(spark, data_dir, output_dir)
    store = TableStore(spark, output_dir)

    def apply_corrections(*pairs):
        corrections = spark.createDataFrame(
            pairs, "wrong_name string, right_name string"
        )
        return interrupt_and_rerun(
            apply_country_corrections,
            monkeypatch,
            spark,
            data_dir,
            output_dir,
            None,
            corrections,
        )

    pairs = [
        ("FRNACE ", "France"),
        ("sapin", "spain"),
        ("spian", "spain"),
        ("spian", "spain"),
        ("itlay", "italy"),
    ]
    pairs += [("peru", "peru"), ("peru", None), ("never stored", "chile")]
    expected = [
        ("france", "Europe", 3, 1, 2, 2.5),
        ("spain", "Europe", 2, 2, 4, 3.0),
        ("spain", None, 2, 2, 4, 3.0),
        ("italy", None, 5, 1, 0, None),
        ("peru", None, 6, 0, 1, 3.0),
    ]
    for _ in range(2):
        assert_same_rows(apply_corrections(*pairs), expected)
    assert_same_rows(
        spark.table("vw_ratings_dashboard").groupBy("country_id").count(),
        [(2, 8), (3, 2), (6, 1)],
    )

    apply_corrections(("italy", "peru"))
    audit_log = [
        ("frnace", 1, "france", 3),
        ("spian", 2, "spain", 2),
        ("sapin", 4, "spain", 2),
    ]
    assert_same_rows(
        store.read("country_corrections"),
        [*audit_log, ("itlay", 5, "peru", 6), ("italy", 5, "peru", 6)],
    )
    for conflicting in ([("a", "b"), ("a", "c")], [("c", "a"), ("a", "b")]):
        with pytest.raises(ConflictingCorrectionsError, match="'a'"):
            apply_corrections(*conflicting)


def test_retired_country_id_is_not_reused(spark, data_dir, output_dir):
    sheet = [
        make_report_row(1, "Peru", "2020"),
        make_report_row(2, "Perú", "2020"),
        make_report_row(3, "Chad", "44197"),
    ]
    write_table(data_dir, RATING_SHEET, sheet)
    write_table(data_dir, CONTINENT_LOOKUP, [(1, "peru", "South")])
    assert to_tuples(apply_country_corrections(spark, data_dir, output_dir)) == [
        ("peru", "South", 1, 1, 0, None)
    ]
    assert (
        quarantined_reports_replay(spark, data_dir, output_dir).first().country_id == 3
    )
