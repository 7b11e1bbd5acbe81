"""Schedule calls of different sizes within three quotas: calls per minute, tokens per minute and calls per day.

Calls are scheduled in FIFO order. The schedule advances when the next call doesn't fit in the current minute, and a
call that alone exceeds the token quota gets its own minute. Minutes are counted from the Unix epoch.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.operators.joins import skew_safe_join
from gradestar.operators.ordering import assign_row_numbers
from gradestar.questions.prompts import MAX_TOKENS
from gradestar.questions.quota import MINUTES_PER_DAY, Quota

_CHARACTERS_PER_TOKEN = 4

# SQL equivalent of :meth:`QuotaCapacity.minute_of`.
_SEND_MINUTE_SQL = f"""
    IF(number < today,
       minute + (number - fits + per_minute) DIV per_minute,
       minute - pmod(minute, {MINUTES_PER_DAY}) + (1 + (number - today) DIV per_day) * {MINUTES_PER_DAY}
           + (number - today) % per_day DIV per_minute)
"""


@dataclass(frozen=True)
class QuotaCapacity:
    """Capacity for equal-sized calls in ``minute`` (``fits``), the rest of its day (``today``) and later windows."""

    minute: int
    fits: int
    today: int
    per_minute: int
    per_day: int

    def minute_of(self, call_index: int) -> int:
        """Return the send minute of the call at this zero-based index."""
        if call_index < self.today:
            return (
                self.minute
                + (call_index - self.fits + self.per_minute) // self.per_minute
            )
        days, index_in_day = divmod(call_index - self.today, self.per_day)
        return (
            self.minute // MINUTES_PER_DAY + 1 + days
        ) * MINUTES_PER_DAY + index_in_day // self.per_minute


@dataclass(frozen=True)
class Spent:
    """Quota usage as of the latest ``minute`` with a call."""

    minute: int = -(2**40)
    calls: int = 0
    tokens: int = 0
    calls_today: int = 0

    @classmethod
    def by(cls, calls: DataFrame) -> "Spent":
        """Compute quota usage from calls with ``send_minute`` and ``tokens`` columns."""
        calls_by_minute = calls.dropna(subset="send_minute").groupBy(
            to_epoch_minute(F.col("send_minute")).alias("minute")
        )
        recent_usage = (
            calls_by_minute.agg(F.count("*"), F.sum("tokens"))
            .orderBy(F.desc("minute"))
            .take(MINUTES_PER_DAY)
        )
        if not recent_usage:
            return cls()
        latest_day = recent_usage[0].minute // MINUTES_PER_DAY
        return cls(
            *recent_usage[0],
            sum(
                count
                for minute, count, _ in recent_usage
                if minute // MINUTES_PER_DAY == latest_day
            ),
        )

    def at(self, minute: int) -> "Spent":
        """Return the usage advanced to ``minute``, resetting the counters of expired windows."""
        if minute <= self.minute:
            return self
        same_day = minute // MINUTES_PER_DAY == self.minute // MINUTES_PER_DAY
        return Spent(minute, calls_today=self.calls_today if same_day else 0)

    def room(self, quota: Quota, tokens: int) -> QuotaCapacity:
        per_minute = max(
            min(quota.calls_per_minute, quota.tokens_per_minute // tokens), 1
        )
        remaining_calls = min(
            quota.calls_per_minute - self.calls,
            (quota.tokens_per_minute - self.tokens) // tokens,
        )
        minute_capacity = max(remaining_calls, 0) if self.calls else per_minute
        remaining_minutes = -(self.minute + 1) % MINUTES_PER_DAY
        day_capacity = max(
            min(
                quota.calls_per_day - self.calls_today,
                minute_capacity + per_minute * remaining_minutes,
            ),
            0,
        )
        return QuotaCapacity(
            self.minute,
            minute_capacity,
            day_capacity,
            per_minute,
            min(quota.calls_per_day, per_minute * MINUTES_PER_DAY),
        )

    def after(self, quota: Quota, tokens: int, count: int = 1) -> "Spent":
        """Return the usage after ``count`` more equal-sized calls, each scheduled as early as possible."""
        capacity = self.room(quota, tokens)
        if count <= min(capacity.fits, capacity.today):
            return Spent(
                self.minute,
                self.calls + count,
                self.tokens + count * tokens,
                self.calls_today + count,
            )
        if count <= capacity.today:
            calls_in_day = self.calls_today + count
            overflow_calls = count - capacity.fits
        else:
            calls_in_day = overflow_calls = (
                count - capacity.today - 1
            ) % capacity.per_day + 1
        calls_in_minute = (overflow_calls - 1) % capacity.per_minute + 1
        return Spent(
            capacity.minute_of(count - 1),
            calls_in_minute,
            calls_in_minute * tokens,
            calls_in_day,
        )


def estimate_reserved_tokens(*text_columns: str) -> Column:
    """Estimate a call's token quota usage: the tokens in its text columns plus the maximum reply length."""
    return MAX_TOKENS + F.ceil(
        sum(map(F.char_length, text_columns)) / _CHARACTERS_PER_TOKEN
    )


def to_epoch_minute(timestamp: Column) -> Column:
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return days * MINUTES_PER_DAY + F.hour(timestamp) * 60 + F.minute(timestamp)


def from_epoch_minute(epoch_minute: Column) -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_minute * F.expr(
        "INTERVAL 1 MINUTE"
    )


def schedule_calls(
    calls: DataFrame, quota: Quota, initial_usage: Spent = Spent()
) -> DataFrame:
    """Add ``send_minute`` to calls with ``request_id``, ``tokens`` and ``ready`` (the earliest allowed epoch minute).

    Calls ready in the same minute are ordered by size and then by ID; all sizes above the token quota count as equal.
    To avoid iterating over individual calls, those with the same ready minute and size are grouped, and their send
    minutes are computed from the capacity at the start of the group. A single task carries that state across groups.
    The number of groups is bounded by the time range and the token quota, regardless of the number of calls.
    """
    size = F.least("tokens", F.lit(quota.tokens_per_minute + 1)).cast("bigint")
    queue = assign_row_numbers(
        calls.withColumn("size", size), ["ready", "size", "request_id"], "place"
    )
    groups = queue.groupBy("ready", "size").agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )

    def compute_capacities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        usage = initial_usage
        for batch in batches:
            capacity_rows = []
            for group in batch.to_pylist():
                usage = usage.at(group["ready"])
                capacity_rows.append(group | asdict(usage.room(quota, group["size"])))
                usage = usage.after(quota, group["size"], group["count"])
            yield pa.RecordBatch.from_pylist(capacity_rows)

    schema = ", ".join(
        f"{name} bigint" for name in [*groups.columns, *QuotaCapacity.__annotations__]
    )
    capacities = (
        groups.repartition(1)
        .sortWithinPartitions("ready", "size")
        .mapInArrow(compute_capacities, schema)
    )
    with_capacity = skew_safe_join(
        queue, capacities, ["ready", "size"], "inner", salt_by=["place"]
    )
    numbered = with_capacity.withColumn("number", F.col("place") - F.col("first"))
    return numbered.select(
        *calls.columns, from_epoch_minute(F.expr(_SEND_MINUTE_SQL)).alias("send_minute")
    )
