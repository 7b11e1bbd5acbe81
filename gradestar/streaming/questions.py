"""Streaming jobs that match questions to model calls and monitor quota usage."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.dates import (
    milliseconds_between,
    start_of_day,
    start_of_minute,
)
from gradestar.functions.strict_json import as_integer, get_json_field, with_parsed_json
from gradestar.operators.joins import skew_safe_join
from gradestar.questions.completion import TIMEOUT_SECONDS
from gradestar.questions.intake import validate_requests, filter_valid_questions
from gradestar.questions.outcomes import ERROR_STATUS
from gradestar.questions.quota import Quota
from gradestar.questions.replies import parse_replies
from gradestar.scratch import checkpoint
from gradestar.sinks.store import Release, TableStore, overwrite_by_key
from gradestar.sources.tables import MODEL_REPLIES, QUESTION_REQUESTS, Table
from gradestar.streaming.runner import run_stream

_QUESTION_COLUMNS = {"request_id": "bigint", "received_at": "timestamp_ntz"}
_REPLY_COLUMNS = {"call_id": "bigint", "status": "int", "sql": "string"}

QUESTION_RESULTS = Table(
    "question_results", {**_QUESTION_COLUMNS, **_REPLY_COLUMNS, "wait_ms": "bigint"}
)
PENDING_QUESTIONS = Table("waiting_questions", _QUESTION_COLUMNS)
UNMATCHED_CALLS = Table(
    "unclaimed_calls",
    {"request_id": "bigint", "finished_at": "timestamp_ntz", **_REPLY_COLUMNS},
)

# Each state partition writes files in every micro-batch, and a year of usage is only half a million rows.
_USAGE_PARTITIONS = 4


def build_question_events(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Union valid questions and parsed calls into one event stream. Only calls have a ``call_id``."""
    questions = filter_valid_questions(validate_requests(requests)).select(
        *PENDING_QUESTIONS.columns
    )
    return questions.unionByName(
        parse_replies(calls).select(*UNMATCHED_CALLS.columns), allowMissingColumns=True
    )


def pair_events(release: Release, events: DataFrame, lateness_hours: float) -> None:
    """Append this micro-batch's question-call matches and new timeouts to ``question_results``.

    Spark's built-in stream-stream join would drop late rows behind the watermark and process all calls for a
    request in one task. Instead, unmatched rows from both sides are kept in tables indefinitely. A question
    times out once event time is ``lateness_hours`` past the end of its reply window. If its reply is logged even
    later, the release that adds the answer also retracts the timeout. Results and unmatched calls are partitioned
    by day, and each micro-batch reads only the partitions its events can match.
    """
    events = checkpoint(events)
    timeout = F.make_dt_interval(secs=F.lit(TIMEOUT_SECONDS))
    join_days, max_event_time = _get_join_days_and_max_event_time(events, timeout)

    pending = release.read_or_empty(PENDING_QUESTIONS.name, PENDING_QUESTIONS.schema)
    existing_questions = (
        _read_log(release, QUESTION_RESULTS, join_days)
        .select(*PENDING_QUESTIONS.columns)
        .distinct()
        .union(pending)
    )
    batch_questions = (
        events.filter(F.col("call_id").isNull())
        .select(*PENDING_QUESTIONS.columns)
        .distinct()
    )
    new_questions = checkpoint(
        batch_questions.join(existing_questions, "request_id", "anti")
    )
    new_calls = events.filter(F.col("call_id").isNotNull()).select(
        *UNMATCHED_CALLS.columns
    )
    calls = checkpoint(
        _join_new_events(
            new_calls,
            _read_log(release, UNMATCHED_CALLS, join_days),
            new_questions,
            existing_questions,
        )
    )

    wait_ms = milliseconds_between(F.col("received_at"), F.col("finished_at"))
    answers = calls.filter(wait_ms.between(0, TIMEOUT_SECONDS * 1000)).withColumn(
        "wait_ms", F.floor(wait_ms).cast("long")
    )
    unanswered = checkpoint(_filter_unanswered(pending.union(new_questions), answers))
    deadline = (
        F.col("received_at")
        + timeout
        + F.make_dt_interval(secs=F.lit(lateness_hours * 3600))
    )
    is_expired = F.coalesce(deadline < max_event_time, F.lit(False))

    _retract_timeouts(release, answers, join_days)
    results = answers.select(*QUESTION_RESULTS.columns).union(
        _build_timeout_results(unanswered.filter(is_expired))
    )
    _append_log(release, QUESTION_RESULTS, results, "received_at")
    _append_log(
        release,
        UNMATCHED_CALLS,
        calls.filter(F.col("received_at").isNull()),
        "finished_at",
    )
    release.replace(PENDING_QUESTIONS.name, unanswered.filter(~is_expired))


def time_out_pending_questions(store: TableStore) -> None:
    """Mark all pending questions as timed out once the input has ended."""
    with store.release() as release:
        _append_log(
            release,
            QUESTION_RESULTS,
            _build_timeout_results(release.take(PENDING_QUESTIONS.name)),
            "received_at",
        )


def compute_quota_usage(calls: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Aggregate calls and tokens per calendar minute and day, and flag windows that exceed the quota."""
    sent_at = F.col("sent_at")
    windows = F.array(
        F.struct(
            F.lit("minute").alias("span"), start_of_minute(sent_at).alias("span_start")
        ),
        F.struct(F.lit("day").alias("span"), start_of_day(sent_at).alias("span_start")),
    )
    tokens = F.coalesce(
        as_integer(get_json_field(F.col("document"), "$.usage.total_tokens")), F.lit(0)
    )
    windowed_calls = (
        with_parsed_json(calls, "body", "document")
        .withColumn("tokens", tokens)
        .select("tokens", F.inline(windows))
    )
    usage = windowed_calls.groupBy("span", "span_start").agg(
        F.count("*").alias("calls"), F.sum("tokens").alias("tokens")
    )
    is_minute = F.col("span") == "minute"
    return usage.withColumns(
        {
            "over_calls": F.col("calls")
            > F.when(is_minute, quota.calls_per_minute).otherwise(quota.calls_per_day),
            "over_tokens": is_minute & (F.col("tokens") > quota.tokens_per_minute),
        }
    )


def stream_question_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    lateness_hours: float = 24,
) -> DataFrame:
    """Match questions to model calls that finish within 30 seconds, and time out unmatched questions."""
    store = TableStore(spark, output_dir)
    requests = QUESTION_REQUESTS.stream(spark, data_dir, files_per_batch)
    events = build_question_events(
        requests, MODEL_REPLIES.stream(spark, data_dir, files_per_batch)
    )
    run_stream(
        events,
        store,
        "question_results",
        partial(pair_events, lateness_hours=lateness_hours),
        poll_seconds,
    )
    if not poll_seconds:
        time_out_pending_questions(store)
    return store.read(QUESTION_RESULTS.name).drop("received_at")


def stream_quota_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert model call and token counts into ``quota_usage``, checked against the per-minute and daily quotas.

    There is no watermark because late rows must be counted; the state is one small row per minute with calls.
    """

    def upsert_usage(release: Release, usage_updates: DataFrame) -> None:
        month_key = F.year("span_start") * 100 + F.month("span_start")
        release.upsert(
            "quota_usage",
            checkpoint(usage_updates),
            month_key,
            overwrite_by_key("span", "span_start"),
        )

    store = TableStore(spark, output_dir)
    usage = compute_quota_usage(MODEL_REPLIES.stream(spark, data_dir, files_per_batch))
    run_stream(
        usage,
        store,
        "quota_usage",
        upsert_usage,
        poll_seconds,
        state_partitions=_USAGE_PARTITIONS,
    )
    return store.read("quota_usage")


def _to_epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _get_join_days_and_max_event_time(
    events: DataFrame, timeout: Column
) -> tuple[set[int], Column]:
    """Return the day partitions that may contain matches for the events, and the maximum event time."""
    event_time = F.coalesce("received_at", "finished_at")
    day_ranges = (
        events.groupBy(
            _to_epoch_day(event_time - timeout), _to_epoch_day(event_time + timeout)
        )
        .agg(F.max(event_time))
        .collect()
    )
    max_event_time = max((row[2].isoformat() for row in day_ranges), default=None)
    return {day for row in day_ranges for day in row[:2]}, F.lit(max_event_time).cast(
        "timestamp_ntz"
    )


def _append_log(
    release: Release, log_table: Table, df: DataFrame, time_column: str
) -> None:
    release.append(
        log_table.name,
        df.select(*log_table.columns),
        part=_to_epoch_day(F.col(time_column)),
    )


def _read_log(release: Release, log_table: Table, days: set[int]) -> DataFrame:
    return release.read_or_empty(log_table.name, log_table.schema, days)


def _retract_timeouts(release: Release, answers: DataFrame, days: set[int]) -> None:
    """Remove timeouts superseded by late-arriving answers, rewriting the affected day partitions (usually none)."""
    is_timeout = F.col("call_id").isNull()
    stale_timeouts = (
        _read_log(release, QUESTION_RESULTS, days)
        .filter(is_timeout)
        .join(_answered_request_ids(answers), "request_id", "semi")
    )
    if affected_days := [
        day
        for (day,) in stale_timeouts.select(_to_epoch_day(F.col("received_at")))
        .distinct()
        .collect()
    ]:
        results = release.take(QUESTION_RESULTS.name, affected_days)
        valid_results = results.filter(~is_timeout).unionByName(
            _filter_unanswered(results.filter(is_timeout), answers)
        )
        _append_log(release, QUESTION_RESULTS, valid_results, "received_at")


def _join_new_events(
    new_calls: DataFrame,
    existing_calls: DataFrame,
    new_questions: DataFrame,
    existing_questions: DataFrame,
) -> DataFrame:
    """Left-join calls to their question's ``received_at``, keeping rows where the call or the question is new."""

    def union_with_flag(
        new_df: DataFrame, existing_df: DataFrame, flag_column: str
    ) -> DataFrame:
        return new_df.withColumn(flag_column, F.lit(True)).union(
            existing_df.withColumn(flag_column, F.lit(False))
        )

    calls = union_with_flag(new_calls, existing_calls, "new_call")
    questions = union_with_flag(new_questions, existing_questions, "new_question")
    return skew_safe_join(
        calls, questions, ["request_id"], "left", salt_by=["call_id"]
    ).filter("new_call OR new_question")


def _answered_request_ids(answers: DataFrame) -> DataFrame:
    return answers.select("request_id").distinct()


def _filter_unanswered(questions: DataFrame, answers: DataFrame) -> DataFrame:
    return questions.join(_answered_request_ids(answers), "request_id", "anti")


def _build_timeout_results(questions: DataFrame) -> DataFrame:
    timeout_values = {"status": ERROR_STATUS["timeout"]}
    result_columns = [
        F.lit(timeout_values.get(name)).cast(data_type).alias(name)
        for name, data_type in QUESTION_RESULTS.columns.items()
        if name not in _QUESTION_COLUMNS
    ]
    return questions.select(*_QUESTION_COLUMNS, *result_columns)
