"""Tests for retries and rate limits. All questions, API keys and URLs here are synthetic test data."""

import datetime
import json
import random
from collections import Counter

import pytest

from gradestar.questions.clients import HostedModel, error_text
from gradestar.questions.dispatch import Spent, schedule_calls
from gradestar.questions.prompts import system_message
from gradestar.questions.quota import Quota
from gradestar.questions.resends import failed_question_recovery
from gradestar.sinks.store import Release, TableStore
from gradestar.sources.tables import MODEL_REPLIES, QUESTION_REQUESTS
from tests.odd_tables import completion
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    to_tuples,
    write_table,
)

NOON = at("2026-03-02 12:00")
EPOCH = at("1970-01-01")
MINUTE = datetime.timedelta(minutes=1)


def write_question_requests(data_dir: str, questions: dict[int, str]) -> None:
    rows = [
        (request_id, NOON, json.dumps({"question": text}))
        for request_id, text in questions.items()
    ]
    write_table(data_dir, QUESTION_REQUESTS, rows)


def simulate_rate_limited_schedule(
    calls: list[tuple[int, int, int]], quota: Quota
) -> list[tuple[int, datetime.datetime]]:
    """Schedule (ready, tokens, request_id) calls sequentially, each in the earliest minute the quota allows."""
    schedule = []
    calls_by_minute = Counter()
    tokens_by_minute = Counter()
    calls_by_day = Counter()
    minute = 0
    for ready_minute, tokens, request_id in calls:
        minute = max(minute, ready_minute)
        while (
            calls_by_day[minute // 1440] >= quota.calls_per_day
            or calls_by_minute[minute] >= quota.calls_per_minute
            or (
                calls_by_minute[minute]
                and tokens_by_minute[minute] + tokens > quota.tokens_per_minute
            )
        ):
            minute += 1
        calls_by_day[minute // 1440] += 1
        calls_by_minute[minute] += 1
        tokens_by_minute[minute] += tokens
        schedule.append((request_id, EPOCH + minute * MINUTE))
    return schedule


@pytest.mark.parametrize(
    "quota",
    [Quota(), Quota(3, 700, 6_000), Quota(30, 9_000, 1_100), Quota(5, 3, 2_000)],
    ids=str,
)
def test_schedule_matches_sequential_simulation_across_restart(
    spark, as_if_large, quota
):
    rng = random.Random(quota.calls_per_day)
    burst_sizes = {540: 40, 1_430: 900, 1_460: 30, 2_879: 3_000, 9_000: 200}
    ready_minutes = [
        start + rng.randrange(4)
        for start, size in burst_sizes.items()
        for _ in range(size)
    ]
    calls = [
        (minute, rng.choice([501, 501, 520, 3_100, 9_000]), n)
        for n, minute in enumerate(ready_minutes)
    ]
    calls.sort(
        key=lambda call: (call[0], min(call[1], quota.tokens_per_minute + 1), call[2])
    )
    schema = "ready bigint, tokens bigint, request_id bigint"
    initial_df = schedule_calls(spark.createDataFrame(calls[:1_001], schema), quota)
    resumed_df = schedule_calls(
        spark.createDataFrame(calls[1_001:], schema), quota, Spent.by(initial_df)
    )
    assert_same_rows(
        initial_df.union(resumed_df).select("request_id", "send_minute"),
        simulate_rate_limited_schedule(calls, quota),
    )


def test_recovery_matches_expected_rows_across_restart(spark, data_dir, output_dir):
    write_question_requests(
        data_dir, {1: "fine", 2: " ", 3: "limited", 4: "no call", 5: "key", 6: "twice"}
    )
    just_after_noon = NOON + datetime.timedelta(microseconds=1)
    calls = [
        (1, NOON, 200, None, completion("SELECT 1")),
        (1, NOON, 500, None, None),
        (2, NOON, 429, None, None),
        (3, just_after_noon, 429, None, None),
        (3, just_after_noon, 200, None, completion("SELECT 3")),
        (5, NOON, 401, None, None),
        (5, NOON, 200, None, completion("SELECT 5")),
        (6, NOON, None, "connection", None),
        (6, NOON, 502, None, None),
    ]
    write_table(
        data_dir,
        MODEL_REPLIES,
        [(i, call[0], NOON, *call[1:]) for i, call in enumerate(calls)],
    )
    expected = [
        (2, 400, "empty_question", None, "The request holds no question", None, None),
        (3, 200, None, "SELECT 3", None, 502, NOON + 2 * MINUTE),
        (4, 504, "timeout", None, "No reply came in time", 502, NOON + MINUTE),
        (
            5,
            401,
            "bad_credentials",
            None,
            "The provider refused the API key: HTTP 401",
            None,
            None,
        ),
        (
            6,
            500,
            "upstream_http",
            None,
            "The provider reported an error: HTTP 502",
            502,
            NOON + MINUTE,
        ),
    ]
    assert_same_rows(
        failed_question_recovery(spark, data_dir, output_dir, calls_per_day=3), expected
    )

    write_question_requests(data_dir, {7: "late"})
    next_day_row = (
        7,
        504,
        "timeout",
        None,
        "No reply came in time",
        501,
        at("2026-03-03"),
    )
    assert_same_rows(
        failed_question_recovery(spark, data_dir, output_dir, calls_per_day=3),
        [*expected, next_day_row],
    )
    stored_df = (
        TableStore(spark, output_dir).read("sql_answers").select("request_id", "status")
    )
    assert_same_rows(
        stored_df, [(1, 200), *(row[:2] for row in [*expected, next_day_row])]
    )


def test_requests_and_replies_are_never_broadcast(
    spark, data_dir, output_dir, monkeypatch, capsys
):
    def with_explain(func, df_arg_index):
        def wrapper(*args, **kwargs):
            args[df_arg_index].explain()
            return func(*args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", with_explain(df_class.checkpoint, 0))
    monkeypatch.setattr(Release, "append", with_explain(Release.append, 2))
    for request_id in (1, 2):
        write_question_requests(data_dir, {request_id: "limited"})
        write_table(
            data_dir,
            MODEL_REPLIES,
            [(request_id, request_id, NOON, NOON, 429, None, None)],
        )
        assert (
            failed_question_recovery(spark, data_dir, output_dir).count() == request_id
        )
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join [request_id" in line
    ]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_recovery_covers_all_sample_failures_within_quotas(spark, medium_dir):
    failed_statuses = {
        row[0]: row[3]
        for row in to_tuples(run_reference_query("sql_answers", medium_dir))
        if row[3] != 200
    }
    rows = failed_question_recovery(spark, medium_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(failed_statuses)
    for row in rows:
        assert (row.send_minute is not None) == (
            failed_statuses[row.request_id] in (429, 503, 504)
        )
        assert (row.message is None) == (row.sql is not None) == (row.status == 200)
    for minute in {row.send_minute for row in rows} - {None}:
        tokens = [row.tokens for row in rows if row.send_minute == minute]
        assert len(tokens) == 1 or sum(tokens) <= 6_000


def test_model_calls_respect_quotas_and_preserve_error_messages(
    spark, data_dir, output_dir, monkeypatch
):
    class FakeClock:
        """Fake ``time`` module whose ``sleep`` advances the clock without blocking."""

        now = (NOON - EPOCH).total_seconds()

        def time(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    def fake_model(payload: str, timeout: float) -> tuple[int, str]:
        if "unlucky" in payload:
            raise ConnectionError("reset by https://model.example/?key=made-up-key")
        return 200, json.dumps({"choices": [{"message": {"content": "SELECT 1"}}]})

    monkeypatch.setattr("gradestar.questions.completion.time", FakeClock())
    write_question_requests(
        data_dir,
        {
            request_id: "unlucky" if request_id < 3 else "the usual"
            for request_id in range(8)
        },
    )
    for _ in range(2):
        result_df = failed_question_recovery(
            spark,
            data_dir,
            output_dir,
            fake_model,
            calls_per_day=6,
            tokens_per_minute=1_500,
        )
        message = "The provider could not be reached: connection: reset by https://model.example/?key=***"
        assert_same_rows(
            result_df.select("request_id", "status", "message"),
            [(n, 503, message) for n in range(3)],
        )

    store = TableStore(spark, output_dir)
    initial_calls, retries = (
        store.read(name).collect() for name in ("completions", "resent_completions")
    )
    assert (len(initial_calls), len(retries)) == (8, 3)
    assert min(call.tokens for call in initial_calls) > 500 + len(system_message()) / 4
    assert (
        min(call.send_minute for call in retries)
        >= max(call.finished_at for call in initial_calls if call.failure) + MINUTE
    )
    assert (
        max(Counter(call.send_minute for call in initial_calls + retries).values()) <= 2
    )
    assert (
        max(
            Counter(
                call.send_minute.date() for call in initial_calls + retries
            ).values()
        )
        <= 6
    )


def test_credentials_are_redacted_from_error_messages():
    error = ValueError(
        "made-up-key at https://user:pw@model.example/a with {'api_key': 'abc'} and Bearer x.y failed"
    )
    expected = "*** at https://***@model.example/a with {'api_key': '***'} and Bearer *** failed"
    assert (
        error_text(error, HostedModel("https://model.example", "made-up-key"))
        == expected
    )
