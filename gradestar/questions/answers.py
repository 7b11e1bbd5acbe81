"""End-to-end text-to-SQL pipeline. The generated SQL is returned as is and never executed.

Both sides of a join on ``request_id`` scale with request volume, so these joins force a sort-merge join. Questions
and replies compress so well that Spark, estimating from their on-disk size, would broadcast millions of rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.operators.ranking import top_k_per_group
from gradestar.questions.clients import HostedModel, Model
from gradestar.questions.completion import CallLimits, send_prompts
from gradestar.questions.intake import read_requests, filter_valid_questions
from gradestar.questions.outcomes import HTTP_OK, error_message, status_for_error
from gradestar.questions.prompts import MODEL_NAME, build_chat_prompts
from gradestar.questions.quota import Quota
from gradestar.questions.replies import parse_replies
from gradestar.scratch import checkpoint
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import MODEL_REPLIES

ANSWERS_TABLE = "sql_answers"

# Partitions of the answers table, so that a retry rewrites only the failures that have not been reviewed yet.
ANSWERED, FAILED, REVIEWED = range(3)


def select_nth_calls(calls: DataFrame, n: int) -> DataFrame:
    """Return each request's nth logged call (1-based). ``error_text`` is null because the log omits it."""
    nth_calls = top_k_per_group(calls, ["request_id"], [F.asc("call_id")], n).filter(
        F.col("place") == n
    )
    return nth_calls.drop("place").withColumn("error_text", F.lit(None).cast("string"))


def extract_reply_outcomes(calls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each call's ``request_id``, ``finished_at`` and ``reply`` (status, error kind, SQL and message)."""
    cause = F.coalesce(
        "failure", F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))
    )
    message = error_message(F.col("error_kind"), cause, F.col("error_text")).alias(
        "message"
    )
    reply = F.struct("status", "error_kind", "sql", message).alias("reply")
    return parse_replies(calls).select(
        "request_id", "finished_at", reply, *passthrough_cols
    )


def with_answers(validated_requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``sql``, or an error and its ``message``, to validated requests. Expects at most one reply each.

    Rejected requests keep their validation error, and valid requests without a reply are marked as timed out.
    """
    is_answered = F.col("error_kind").isNull() & F.col("reply").isNotNull()
    fallback_error = F.coalesce("error_kind", F.lit("timeout"))
    error_kind = F.when(is_answered, F.col("reply.error_kind")).otherwise(
        fallback_error
    )
    return validated_requests.join(
        extract_reply_outcomes(replies).hint("merge"), "request_id", "left"
    ).select(
        *(
            name
            for name in validated_requests.columns
            if name not in ("status", "error_kind")
        ),
        F.when(is_answered, F.col("reply.sql")).alias("sql"),
        status_for_error(error_kind).alias("status"),
        error_kind.alias("error_kind"),
        F.when(is_answered, F.col("reply.message"))
        .otherwise(error_message(fallback_error))
        .alias("message"),
        "finished_at",
    )


def generate_sql(
    validated_requests: DataFrame,
    get_replies: Callable[[DataFrame], DataFrame],
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Build a prompt for each valid request and parse the replies; ``get_replies`` maps prompts to replies."""
    validated_requests = checkpoint(validated_requests)
    return with_answers(
        validated_requests,
        get_replies(
            build_chat_prompts(filter_valid_questions(validated_requests), model_name)
        ),
    )


def replay_calls(prompts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the first logged call for each prompt instead of calling a model."""
    return select_nth_calls(calls, 1).join(prompts.hint("merge"), "request_id", "semi")


def generate_sql_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    model_name: str = MODEL_NAME,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Generate SQL for the requests and append it to ``sql_answers``, replaying logged replies if no model is given.

    Requests that already have a stored answer are skipped, so a restart processes only the pending ones. The stored
    table also includes each failure's ``message``.
    """
    store = TableStore(spark, output_dir)
    if model is None:
        get_replies = partial(replay_calls, calls=MODEL_REPLIES.read(spark, data_dir))
    else:
        get_replies = partial(send_prompts, model=model, store=store, limits=limits)
    existing_answers = store.current().read_or_empty(ANSWERS_TABLE, "request_id bigint")
    pending_requests = (
        read_requests(spark, data_dir)
        .drop("received_at")
        .join(existing_answers.hint("merge"), "request_id", "anti")
    )
    null_retry_columns = {
        "tokens": F.lit(None).cast("bigint"),
        "send_minute": F.lit(None).cast("timestamp_ntz"),
    }
    answers = generate_sql(pending_requests, get_replies, model_name).withColumns(
        null_retry_columns
    )
    with store.release() as release:
        release.append(
            ANSWERS_TABLE,
            answers,
            part=F.when(F.col("status") == HTTP_OK, ANSWERED).otherwise(FAILED),
        )
    return store.read(ANSWERS_TABLE).select(
        "request_id", "question", "sql", "status", "error_kind"
    )


def generate_sql_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    endpoint: str,
    api_key: str,
    model_name: str = MODEL_NAME,
    concurrent_calls: int = 1,
    calls_per_minute: int = Quota.calls_per_minute,
    prompts_per_wave: int = 100,
    calls_per_day: int = Quota.calls_per_day,
    tokens_per_minute: int = Quota.tokens_per_minute,
) -> DataFrame:
    """Generate SQL for the requests by calling a hosted chat-completions endpoint within its rate limits."""
    limits = CallLimits(
        concurrent_calls,
        calls_per_minute,
        prompts_per_wave,
        calls_per_day,
        tokens_per_minute,
    )
    return generate_sql_batch(
        spark, data_dir, output_dir, HostedModel(endpoint, api_key), model_name, limits
    )
