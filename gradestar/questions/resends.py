"""Retry questions that failed with a transient error.

An outage can fail every request, so failures use a shuffle join instead of a broadcast, as requests do in ``answers``.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.questions.answers import (
    ANSWERS_TABLE,
    FAILED,
    REVIEWED,
    generate_sql_batch,
    select_nth_calls,
    extract_reply_outcomes,
)
from gradestar.questions.clients import Model
from gradestar.questions.completion import (
    RETRIED_COMPLETIONS_TABLE,
    CallLimits,
    send_prompts,
)
from gradestar.questions.dispatch import (
    Spent,
    to_epoch_minute,
    schedule_calls,
    estimate_reserved_tokens,
)
from gradestar.questions.outcomes import TRANSIENT_ERRORS
from gradestar.questions.prompts import MODEL_NAME, build_chat_prompts
from gradestar.questions.quota import Quota
from gradestar.scratch import checkpoint
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import MODEL_REPLIES, QUESTION_REQUESTS

# Minimum backoff between a failure and its retry.
RETRY_DELAY_SECONDS = 60

_OUTCOME_FIELDS = ("status", "error_kind", "sql", "message")


def failed_question_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    model_name: str = MODEL_NAME,
    calls_per_minute: int = Quota.calls_per_minute,
    calls_per_day: int = Quota.calls_per_day,
    tokens_per_minute: int = Quota.tokens_per_minute,
) -> DataFrame:
    """Retry questions that hit a rate limit, timeout or connection error, once each and within the quotas.

    Requests missing from ``sql_answers`` are processed first. Stored failures are then replaced with their final
    outcome and error message, and returned; successful requests are unchanged. Without a ``model``, logged second
    attempts are replayed without waiting. A restart skips persisted retries and accounts for the quota already used.
    """
    store = TableStore(spark, output_dir)
    quota = Quota(calls_per_minute, calls_per_day, tokens_per_minute)
    limits = CallLimits(**asdict(quota))
    generate_sql_batch(spark, data_dir, store.root, model, model_name, limits)
    snapshot = store.current()
    failures = snapshot.read(ANSWERS_TABLE, [FAILED]).drop("tokens", "send_minute")
    retryable = failures.filter(F.col("error_kind").isin(*TRANSIENT_ERRORS))
    if model is None:
        retries = _replay_logged_retries(
            retryable,
            data_dir,
            quota,
            Spent.by(snapshot.read(ANSWERS_TABLE, [REVIEWED])),
        )
    else:
        retries = _send_retries(retryable, model, model_name, store, limits)

    outcome = F.coalesce("reply", F.struct(*_OUTCOME_FIELDS))
    with_retries = failures.join(retries.hint("merge"), "request_id", "left")
    reviewed = with_retries.withColumns(
        {name: outcome[name] for name in _OUTCOME_FIELDS}
    )
    with store.release() as release:
        release.take(ANSWERS_TABLE, [FAILED])
        release.append(
            ANSWERS_TABLE,
            reviewed.select(*release.schema(ANSWERS_TABLE).names),
            part=F.lit(REVIEWED),
        )
    return release.read(ANSWERS_TABLE, [REVIEWED]).select(
        "request_id", *_OUTCOME_FIELDS, "tokens", "send_minute"
    )


def _earliest_retry_minute(failed_at: Column) -> Column:
    """Return the first epoch minute that starts at least ``RETRY_DELAY_SECONDS`` after the failure."""
    return (
        to_epoch_minute(
            failed_at
            + F.expr(f"INTERVAL {RETRY_DELAY_SECONDS} SECONDS - INTERVAL 1 MICROSECOND")
        )
        + 1
    )


def _replay_logged_retries(
    failures: DataFrame, data_dir: str, quota: Quota, initial_usage: Spent
) -> DataFrame:
    """Schedule the retries and take each ``reply`` from the request's second logged call, if there is one."""
    spark = failures.sparkSession
    arrivals = (
        QUESTION_REQUESTS.read(spark, data_dir)
        .select("request_id", "received_at")
        .distinct()
    )
    ready_minute = _earliest_retry_minute(
        F.coalesce("finished_at", "received_at")
    ).alias("ready")
    tokens = estimate_reserved_tokens("question").alias("tokens")
    pending = failures.join(arrivals.hint("merge"), "request_id").select(
        "request_id", tokens, ready_minute
    )
    replies = extract_reply_outcomes(
        select_nth_calls(MODEL_REPLIES.read(spark, data_dir), 2)
    ).drop("finished_at")
    return schedule_calls(checkpoint(pending), quota, initial_usage).join(
        replies.hint("merge"), "request_id", "left"
    )


def _send_retries(
    failures: DataFrame,
    model: Model,
    model_name: str,
    store: TableStore,
    limits: CallLimits,
) -> DataFrame:
    first_minute = (
        failures.agg(F.max(_earliest_retry_minute(F.col("finished_at")))).first()[0]
        or 0
    )
    calls = send_prompts(
        build_chat_prompts(failures, model_name),
        model,
        store,
        limits,
        RETRIED_COMPLETIONS_TABLE,
        first_minute,
    )
    return extract_reply_outcomes(calls, "tokens", "send_minute").drop("finished_at")
