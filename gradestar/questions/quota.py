"""Schedule questions so that they stay within the model provider's quotas."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradestar.operators.joins import skew_safe_join
from gradestar.operators.ordering import assign_row_numbers
from gradestar.questions.intake import read_requests, filter_valid_questions
from gradestar.scratch import checkpoint

MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class Quota:
    """The provider's rate limits. The defaults match its free tier."""

    calls_per_minute: int = 30
    calls_per_day: int = 14_400
    tokens_per_minute: int = 6_000

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every quota must be at least 1")


def assign_send_minutes(questions: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Assign each question the earliest send minute that the call quotas allow, in FIFO order.

    To avoid iterating over the queue, each send minute is computed from the question's queue position, the
    number of questions sent on earlier days, and the largest backlog ahead of it on the same day. The last
    two are running minima and maxima over daily and per-minute aggregates, respectively.
    """
    per_minute = quota.calls_per_minute
    slots_per_day = per_minute * MINUTES_PER_DAY
    per_day = min(quota.calls_per_day, slots_per_day)

    arrivals = checkpoint(questions.select("request_id", "received_at"))
    queue = assign_row_numbers(
        arrivals, ["received_at", "request_id"], "place", start=0
    ).select(
        "request_id",
        "place",
        F.unix_date(F.col("received_at").cast("date")).cast("long").alias("day"),
        (F.hour("received_at") * 60 + F.minute("received_at"))
        .cast("long")
        .alias("minute"),
    )
    minute_stats = _aggregate_arrivals_by_minute(queue, per_minute)
    daily_progress = _compute_daily_progress(minute_stats, slots_per_day, per_day)
    with_stats = skew_safe_join(
        queue,
        minute_stats.join(daily_progress, "day"),
        ["day", "minute"],
        "inner",
        salt_by=["place"],
    )

    position, day = F.col("place"), F.col("day")
    same_day_slot = F.greatest(
        position - F.col("sent_before"), position + F.col("lead")
    )
    # Questions not sent on their arrival day stay at the head of the queue, which drains at the full daily quota.
    overflow = position - F.col("sent_through")
    overflow_day = day + 1 + _integer_divide(overflow, per_day)
    send_minute = F.when(
        overflow < 0, day * MINUTES_PER_DAY + _integer_divide(same_day_slot, per_minute)
    ).otherwise(
        overflow_day * MINUTES_PER_DAY + _integer_divide(overflow % per_day, per_minute)
    )
    return with_stats.withColumn("send", send_minute).select(
        "request_id",
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + send * INTERVAL 1 MINUTE").alias(
            "send_minute"
        ),
        (F.col("send") - day * MINUTES_PER_DAY - F.col("minute")).alias("wait_minutes"),
    )


def quota_dispatch_schedule(
    spark: SparkSession,
    data_dir: str,
    calls_per_minute: int = Quota.calls_per_minute,
    calls_per_day: int = Quota.calls_per_day,
) -> DataFrame:
    """Return the scheduled send minute and the wait time for each valid question."""
    return assign_send_minutes(
        filter_valid_questions(read_requests(spark, data_dir)),
        Quota(calls_per_minute, calls_per_day),
    )


def _aggregate_arrivals_by_minute(queue: DataFrame, per_minute: int) -> DataFrame:
    """Compute each arrival minute's range of queue positions and ``lead``, the offset from position to send slot.

    A day has ``per_minute`` slots for each minute. No question is sent before its arrival minute's first slot,
    and later questions follow at least one slot apart, so the offset is a running maximum within the day.
    """
    minute_stats = queue.groupBy("day", "minute").agg(
        F.min("place").alias("first"), (F.max("place") + 1).alias("end")
    )
    running_window = Window.partitionBy("day").orderBy("minute")
    return minute_stats.withColumn(
        "lead",
        F.max(F.col("minute") * per_minute - F.col("first")).over(running_window),
    )


def _compute_daily_progress(
    minute_stats: DataFrame, slots_per_day: int, per_day: int
) -> DataFrame:
    """Compute the cumulative number of questions sent at the start and end of each day with arrivals.

    The end-of-day total is capped by ``reachable``, where the day's slots run out, and by the start-of-day
    total plus ``per_day``. This recurrence unrolls to a minimum over all earlier days.
    """
    daily_stats = minute_stats.groupBy("day").agg(
        F.min("first").alias("first"),
        F.least(
            F.max("end"), slots_per_day - F.max("lead"), F.min("first") + per_day
        ).alias("reachable"),
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of the number of questions.
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    max_sent_before = (
        F.min(F.col("reachable") - (F.col("day") + 1) * per_day).over(prior_days_window)
        + F.col("day") * per_day
    )
    with_sent_before = daily_stats.withColumn(
        "sent_before", F.least("first", max_sent_before)
    )
    sent_through = F.least("reachable", F.col("sent_before") + per_day)
    return with_sent_before.select(
        "day", "sent_before", sent_through.alias("sent_through")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
