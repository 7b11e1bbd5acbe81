"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import os
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gradestar.jobs import corrections, export, merge, published, reload, replay
from gradestar.models import clusters, correlations, imputation, linear, peers, recovery
from gradestar.plans import (
    cleaning,
    continents,
    coverage,
    dashboard,
    downloads,
    history,
    quality,
    sheets,
    spellings,
    standings,
    star,
    workbooks,
)
from gradestar.questions import (
    answers,
    completion,
    intake,
    prompts,
    quota,
    replies,
    resends,
    usage,
)
from gradestar.session import build_session
from gradestar.streaming import questions as question_streams
from gradestar.streaming import ratings as rating_streams

Job = Callable[..., DataFrame]

_SUMMARY = "Spark jobs for assessment ratings."

JOBS: tuple[Job, ...] = (
    reload.star_schema_reload,
    reload.workbook_folder_to_star,
    reload.published_ratings_refresh,
    reload.publisher_download_status,
    merge.incremental_star_merge,
    replay.quarantined_reports_replay,
    corrections.apply_country_corrections,
    export.star_database_export,
    export.published_star_export,
    published.dashboard_query,
    downloads.first_download_link,
    downloads.download_link_changes,
    workbooks.read_rating_workbooks,
    workbooks.read_lookup_workbooks,
    workbooks.workbook_edition_changes,
    sheets.sheet_header_roles,
    sheets.sheet_layout_validation,
    sheets.mixed_layout_sheets_load,
    cleaning.parse_report_dates,
    cleaning.clean_reports,
    cleaning.scored_wide_sheet,
    cleaning.long_ratings,
    continents.reports_with_continent,
    star.country_dimension,
    star.metric_dimension,
    star.ratings_fact,
    dashboard.avg_score_by_country,
    dashboard.top_countries_by_max_score,
    dashboard.avg_compliance_score,
    dashboard.dashboard_summary_cube,
    dashboard.continent_yearly_trend,
    coverage.approx_country_coverage,
    standings.current_ratings,
    standings.top_countries_per_type,
    standings.metric_grade_distribution,
    standings.weakest_metrics_by_continent,
    standings.country_rank_in_continent,
    standings.country_scorecard,
    history.rating_history,
    history.year_end_standings,
    history.grade_transitions,
    history.deficiency_recovery_time,
    quality.rejected_reports,
    quality.load_reconciliation,
    quality.lookup_key_conflicts,
    quality.ungraded_label_audit,
    quality.ambiguous_report_dates,
    quality.conflicting_ratings,
    quality.report_date_shapes,
    quality.repeated_reports,
    spellings.unmatched_country_suggestions,
    spellings.country_alias_groups,
    correlations.metric_correlations,
    peers.peer_countries,
    clusters.country_profile_clusters,
    linear.difficulty_adjusted_scores,
    linear.composite_rating_index,
    linear.effectiveness_from_compliance,
    imputation.missing_rating_estimates,
    recovery.deficiency_recovery_forecast,
    intake.validate_questions,
    prompts.build_prompts,
    completion.complete_prompts,
    replies.interpret_replies,
    replies.reply_rule_audit,
    answers.generate_sql_batch,
    answers.generate_sql_live,
    resends.failed_question_recovery,
    quota.quota_dispatch_schedule,
    usage.daily_question_outcomes,
    usage.question_answer_cache,
    usage.frequent_questions,
    usage.approx_reply_latency,
    rating_streams.stream_workbook_ingest,
    rating_streams.stream_dashboard_averages,
    rating_streams.stream_current_ratings_upsert,
    rating_streams.stream_downgrade_alerts,
    question_streams.stream_question_answers,
    question_streams.stream_quota_monitor,
)

# Secrets come from the environment, because other users of a machine can see a command's arguments.
SECRET_ENV_VARS = {
    "password": "GRADESTAR_DATABASE_PASSWORD",
    "api_key": "GRADESTAR_API_KEY",
}


def build_parser(
    jobs: Sequence[Job] = JOBS, summary: str = _SUMMARY
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gradestar", description=summary)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in SECRET_ENV_VARS:
                subparser.epilog = f"The {parameter.name} is read from ${SECRET_ENV_VARS[parameter.name]}."
            else:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet, instead of a preview",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    summary: str = _SUMMARY,
) -> None:
    parser = build_parser(jobs, summary)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    for name, parameter in inspect.signature(job).parameters.items():
        if name in SECRET_ENV_VARS:
            options[name] = os.environ.get(SECRET_ENV_VARS[name], parameter.default)
            if options[name] is parameter.empty:
                parser.error(f"{job.__name__} needs ${SECRET_ENV_VARS[name]}")
    result = job(build_session(job.__name__), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, skipping unsupported types such as ``SparkSession``."""
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    kwargs = {"required": True} if required else {"default": parameter.default}
    if not required and parameter.default is not None:
        kwargs["help"] = "default: %(default)s"
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if typing.get_origin(parameter.annotation) is Sequence:
        subparser.add_argument(flag, nargs="*", type=value_type, **kwargs)
    elif value_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif value_type in (str, int, float):
        subparser.add_argument(flag, type=value_type, **kwargs)
