"""Send prompts to a model from Spark tasks and persist the replies.

Model calls are billed and not idempotent, but Spark recomputes a DataFrame on every action. Replies are
therefore committed in batches (waves), and downstream steps read only persisted replies. An interrupted
job repeats at most one wave of calls, and a lost executor only the calls of its tasks in that wave. Keep
``spark.speculation`` disabled, as it would duplicate calls.
"""

import math
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gradestar.questions.clients import Model, echo_model, error_text
from gradestar.questions.dispatch import Spent, estimate_reserved_tokens
from gradestar.questions.prompts import build_prompts
from gradestar.questions.quota import Quota
from gradestar.scratch import checkpoint, stage
from gradestar.sinks.store import TableStore

TIMEOUT_SECONDS = 30

COMPLETIONS_TABLE = "completions"
RETRIED_COMPLETIONS_TABLE = "resent_completions"

_REPLY_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "failure": pa.string(),
        "error_text": pa.string(),
        "tokens": pa.int64(),
        "send_minute": pa.timestamp("us"),
        "finished_at": pa.timestamp("us"),
    }
)
_MICROSECONDS_PER_SECOND = 10**6
_UNLIMITED = 2**50

# Approximate cap on prompts per task, because a write partitioned by wave sorts them in memory first.
_FILED_PER_TASK = 25_000


@dataclass(frozen=True)
class CallLimits:
    """Concurrency, wave size (the calls a restart may repeat) and provider quotas (unlimited by default)."""

    concurrent_calls: int = 8
    calls_per_minute: int = _UNLIMITED
    prompts_per_wave: int = 1_000
    calls_per_day: int = _UNLIMITED
    tokens_per_minute: int = _UNLIMITED

    @property
    def quota(self) -> Quota:
        return Quota(self.calls_per_minute, self.calls_per_day, self.tokens_per_minute)


# Calls to the offline stub model are free, so its replies can be committed less often.
_OFFLINE_LIMITS = CallLimits(prompts_per_wave=250_000)


def send_prompts(
    prompts: DataFrame,
    model: Model,
    store: TableStore,
    limits: CallLimits = CallLimits(),
    table: str = COMPLETIONS_TABLE,
    first_minute: int = 0,
) -> DataFrame:
    """Call the model once for every prompt without a reply in ``table``, and return that table.

    Calls are rate-limited in UTC windows and start no earlier than ``first_minute``. The whole prompt counts against
    the token quota, and calls already in the store count toward quota usage.
    """
    schema = from_arrow_schema(_REPLY_SCHEMA, prefer_timestamp_ntz=True)
    tokens = estimate_reserved_tokens("system_message", "user_message").alias("tokens")
    existing_replies = store.current().read_or_empty(table, schema)
    pending = prompts.select("request_id", "payload", tokens).join(
        existing_replies.hint("merge"), "request_id", "anti"
    )
    for wave in _split_into_waves(pending, limits.prompts_per_wave):
        with store.release() as release:
            num_callers, usage = limits.concurrent_calls, Spent()
            if min(astuple(limits.quota)) < _UNLIMITED:
                first_attempts, retries = (
                    release.read_or_empty(name, schema)
                    for name in (COMPLETIONS_TABLE, RETRIED_COMPLETIONS_TABLE)
                )
                num_callers, usage = _max_callers_within_quota(wave, limits), Spent.by(
                    first_attempts.union(retries)
                )
            # Each task makes one call at a time, so the partition count caps concurrency.
            process_partition = _make_rate_limited_caller(
                model, limits.quota, usage.at(first_minute), num_callers
            )
            release.append(
                table,
                wave.repartition(num_callers, "request_id").mapInArrow(
                    process_partition, schema
                ),
            )
    return store.current().read_or_empty(table, schema)


def complete_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = echo_model,
    limits: CallLimits | None = None,
) -> DataFrame:
    """Send each prompt once to a model (the offline stub by default), recording failures as rows."""
    limits = limits or (_OFFLINE_LIMITS if model is echo_model else CallLimits())
    replies = send_prompts(
        build_prompts(spark, data_dir), model, TableStore(spark, output_dir), limits
    )
    return replies.select("request_id", "http_status", "body", "failure")


def _max_callers_within_quota(wave: DataFrame, limits: CallLimits) -> int:
    """Return the highest allowed concurrency at which an equal share of the quotas still fits the largest prompt."""
    token_limited_callers = limits.tokens_per_minute // (
        wave.agg(F.max("tokens")).first()[0] or 1
    )
    return max(
        min(
            limits.concurrent_calls,
            limits.calls_per_minute,
            limits.calls_per_day,
            token_limited_callers,
        ),
        1,
    )


def _make_rate_limited_caller(
    model: Model, quota: Quota, initial_usage: Spent, num_callers: int
) -> Callable:
    """Build a ``mapInArrow`` function that calls the model, splitting quotas and prior usage evenly across tasks."""
    task_quota = Quota(*(limit // num_callers for limit in astuple(quota)))
    initial_task_usage = Spent(
        initial_usage.minute,
        *(math.ceil(used / num_callers) for used in astuple(initial_usage)[1:]),
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        usage, next_start = initial_task_usage, 0.0
        for batch in batches:
            replies = []
            for prompt in batch.to_pylist():
                usage = _wait_for_quota(usage, task_quota, prompt["tokens"], next_start)
                next_start = time.time() + 60 / task_quota.calls_per_minute
                reply = prompt | _call_model(model, prompt["payload"])
                timestamps = {
                    "send_minute": usage.minute * 60,
                    "finished_at": time.time(),
                }
                replies.append(
                    reply
                    | {
                        name: int(seconds * _MICROSECONDS_PER_SECOND)
                        for name, seconds in timestamps.items()
                    }
                )
            yield pa.RecordBatch.from_pylist(replies, _REPLY_SCHEMA)

    return process_partition


def _wait_for_quota(
    usage: Spent, quota: Quota, tokens: int, earliest_start: float
) -> Spent:
    """Sleep until a call of this size may start, and return the quota usage including that call."""
    while True:
        now = time.time()
        updated_usage = usage.at(int(now // 60)).after(quota, tokens)
        if (wait_seconds := max(updated_usage.minute * 60, earliest_start) - now) <= 0:
            return updated_usage
        time.sleep(wait_seconds)


def _call_model(model: Model, payload: str) -> dict:
    """Call the model once, without retrying. An exception raised by the model fails only this row."""
    try:
        with _enforce_timeout(TIMEOUT_SECONDS):
            http_status, body = model(payload, TIMEOUT_SECONDS)
    except Exception as error:
        failure_names = {TimeoutError: "timeout", ConnectionError: "connection"}
        failure = next(
            (
                name
                for error_type, name in failure_names.items()
                if isinstance(error, error_type)
            ),
            type(error).__name__,
        )
        return {"failure": failure, "error_text": error_text(error, model) or None}
    return {"http_status": http_status, "body": body}


@contextmanager
def _enforce_timeout(seconds: float) -> Iterator[None]:
    """Raise ``TimeoutError`` if the block exceeds ``seconds``. A no-op without ``SIGALRM`` or off the main thread."""
    if (
        not hasattr(signal, "SIGALRM")
        or threading.current_thread() is not threading.main_thread()
    ):
        yield
        return

    def raise_timeout(signal_number: int, frame: object) -> None:
        raise TimeoutError

    signal.signal(signal.SIGALRM, raise_timeout)
    signal.setitimer(signal.ITIMER_REAL, seconds)
    try:
        yield
    finally:
        signal.setitimer(signal.ITIMER_REAL, 0)


def _split_into_waves(pending: DataFrame, wave_size: int) -> Iterator[DataFrame]:
    """Split the prompts into independently readable batches of about ``wave_size`` rows."""
    pending = checkpoint(pending)
    num_waves = math.ceil(pending.count() / wave_size)
    if num_waves == 1:
        yield pending
    elif num_waves > 1:
        num_partitions = num_waves * math.ceil(wave_size / _FILED_PER_TASK)
        partition_id = F.pmod(F.xxhash64("request_id"), F.lit(num_partitions)).cast(
            "int"
        )
        # Explicit partition IDs limit each task to one wave. Hash partitioning would mix waves in some tasks.
        staged = stage(
            pending.repartitionById(num_partitions, partition_id).withColumn(
                "wave", partition_id % num_waves
            ),
            partition_by=["wave"],
        )
        for wave_id in range(num_waves):
            yield staged.where(F.col("wave") == wave_id).drop("wave")
