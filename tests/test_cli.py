import pytest

from gradestar.cli import JOBS, build_parser, main


def test_job_writes_to_result_dir(spark, odd_dir, output_dir):
    main(
        [
            "top_countries_by_max_score",
            "--data-dir",
            odd_dir,
            "--k",
            "2",
            "--result-dir",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_options_match_job_parameters():
    parser = build_parser()
    merge_args = parser.parse_args(
        [
            "incremental_star_merge",
            "--data-dir",
            "in",
            "--batch-starts",
            "--first-batch-no",
            "4",
        ]
    )
    assert (
        merge_args.batch_starts,
        merge_args.first_batch_no,
        merge_args.output_dir,
    ) == ([], 4, None)
    assert parser.parse_args(
        ["lookup_key_conflicts", "--data-dir", "in", "--strict"]
    ).strict
    reload_args = parser.parse_args(
        [
            "star_schema_reload",
            "--data-dir",
            "in",
            "--date-formats",
            "d/M/yyyy HH:mm",
            "mai=5",
        ]
    )
    assert reload_args.date_formats == ["d/M/yyyy HH:mm", "mai=5"]
    assert all(job.__name__ in parser.format_help() for job in JOBS)


def test_secrets_are_read_only_from_env_vars(monkeypatch, capsys):
    monkeypatch.delenv("GRADESTAR_API_KEY", raising=False)
    base_argv = [
        "generate_sql_live",
        "--data-dir",
        "in",
        "--output-dir",
        "out",
        "--endpoint",
        "https://model.example",
    ]
    for argv, message in (
        (base_argv, "needs $GRADESTAR_API_KEY"),
        ([*base_argv, "--api-key", "x"], "unrecognized"),
    ):
        with pytest.raises(SystemExit):
            main(argv)
        assert message in capsys.readouterr().err
