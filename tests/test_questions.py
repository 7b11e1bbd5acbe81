"""Tests for the question jobs. All questions, API keys, URLs and SQL statements here are synthetic."""

import datetime
import json
import random
import time
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
import requests
from pyspark import TaskContext
from pyspark.sql import functions as F
from gradestar.questions.answers import generate_sql_batch, generate_sql_live
from gradestar.questions.clients import HostedModel
from gradestar.questions.completion import CallLimits, complete_prompts
from gradestar.questions.prompts import build_prompts
from gradestar.questions.quota import Quota, quota_dispatch_schedule
from gradestar.questions.usage import approx_reply_latency
from gradestar.scratch import stage
from gradestar.sinks.store import Release
from gradestar.sources.tables import MODEL_REPLIES, QUESTION_REQUESTS, Table
from tests.odd_tables import completion
from tests.support import (
    assert_same_rows,
    at,
    read_table,
    run_reference_query,
    to_tuples,
    write_table,
)

NOON = at("2026-03-02 12:00")


def write_question_requests(data_dir: str, questions: dict[int, str]) -> None:
    rows = [
        (request_id, NOON, json.dumps({"question": text}))
        for request_id, text in questions.items()
    ]
    write_table(data_dir, QUESTION_REQUESTS, rows)


def make_logging_model(log_path: Path):
    """Return a fake model that logs each call to a file and raises on the question "crash"."""

    def model(payload: str, timeout: float) -> tuple[int, str]:
        question = json.loads(payload)["messages"][1]["content"]
        with open(log_path, "a") as log_file:
            log_file.write(f"{question} {timeout} {TaskContext.get().partitionId()}\n")
        if question == "crash":
            raise ValueError("unexpected")
        return 200, json.dumps(
            {"choices": [{"message": {"content": f"```sql\nSELECT '{question}'```"}}]}
        )

    return model


def test_prompts_include_every_valid_question_unchanged(spark, odd_dir):
    questions = {
        row[0]: row[1]
        for row in to_tuples(run_reference_query("validate_questions", odd_dir))
        if row[2] == 200
    }
    prompts = build_prompts(spark, odd_dir, model_name="some-model").collect()
    assert_same_rows(
        [(prompt.request_id, prompt.user_message) for prompt in prompts],
        questions.items(),
    )
    for prompt in prompts:
        messages = [
            {"role": role, "content": prompt[f"{role}_message"]}
            for role in ("system", "user")
        ]
        payload = {
            "model": "some-model",
            "messages": messages,
            "temperature": 0.1,
            "max_tokens": 500,
        }
        assert json.loads(prompt.payload) == payload
        assert (prompt.model, prompt.temperature, prompt.max_tokens) == (
            "some-model",
            0.1,
            500,
        )


def test_each_prompt_is_sent_once_across_restarts(
    spark, data_dir, output_dir, tmp_path, monkeypatch
):
    questions = {i: f"q{i}" for i in range(30)} | {30: "crash"}
    write_question_requests(data_dir, questions | {31: " "})
    write_question_requests(data_dir, {1: "q1"})
    log_path = tmp_path / "calls.txt"
    original_append = Release.append

    def interrupt_before_second_batch(release, *args):
        if release.number == 1:
            raise KeyboardInterrupt
        return original_append(release, *args)

    def run():
        limits = CallLimits(concurrent_calls=2, prompts_per_wave=12)
        return complete_prompts(
            spark, data_dir, output_dir, make_logging_model(log_path), limits
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Release, "append", interrupt_before_second_batch)
        run()
    assert 0 < len(log_path.read_text().splitlines()) < len(questions)

    run().collect()
    assert_same_rows(
        run().drop("body"),
        [*((i, 200, None) for i in range(30)), (30, None, "ValueError")],
    )
    sent_questions, timeouts, partition_ids = zip(
        *(line.split() for line in log_path.read_text().splitlines())
    )
    assert sorted(sent_questions) == sorted(questions.values())
    assert set(timeouts) == {"30"} and set(partition_ids) <= {"0", "1"}


@pytest.mark.parametrize("prompts_per_wave", [100, 400])
def test_each_task_stages_bounded_row_count_from_one_batch(
    spark, data_dir, monkeypatch, prompts_per_wave
):
    assignments = []

    def stage_spy(df, partition_by):
        assignments.extend(
            df.select(F.spark_partition_id().alias("task"), "wave").collect()
        )
        return stage(df, partition_by)

    monkeypatch.setattr("gradestar.questions.completion.stage", stage_spy)
    monkeypatch.setattr(
        "gradestar.questions.completion._FILED_PER_TASK", 100, raising=False
    )
    write_question_requests(data_dir, {i: f"q{i}" for i in range(800)})
    replies = complete_prompts(
        spark, data_dir, limits=CallLimits(2, prompts_per_wave=prompts_per_wave)
    )
    assert_same_rows(replies, [(i, 200, f"q{i}", None) for i in range(800)])
    rows_per_task = Counter(task for task, _ in assignments)
    assert (
        len(rows_per_task) == len(set(assignments))
        and max(rows_per_task.values()) < 150
    )


def test_unresponsive_model_times_out(spark, data_dir, monkeypatch):
    monkeypatch.setattr("gradestar.questions.completion.TIMEOUT_SECONDS", 0.2)
    write_question_requests(data_dir, {1: "anyone there?"})
    replies = complete_prompts(
        spark, data_dir, model=lambda payload, timeout: time.sleep(60)
    )
    assert to_tuples(replies) == [(1, None, None, "timeout")]


def test_calls_are_rate_limited(spark, data_dir):
    write_question_requests(data_dir, dict.fromkeys(range(4), "what time is it?"))
    limits = CallLimits(concurrent_calls=1, calls_per_minute=600)
    replies = complete_prompts(
        spark, data_dir, model=lambda *_: (200, str(time.monotonic())), limits=limits
    )
    call_times = sorted(float(reply.body) for reply in replies.collect())
    assert call_times[-1] - call_times[0] > 0.25


def test_restart_processes_only_pending_requests(spark, data_dir, output_dir, tmp_path):
    write_question_requests(data_dir, {1: "logged", 2: ""})
    write_table(
        data_dir, MODEL_REPLIES, [(1, 1, NOON, NOON, 200, None, completion("SELECT 1"))]
    )
    generate_sql_batch(spark, data_dir, output_dir)

    write_question_requests(data_dir, {3: "new", 4: "crash"})
    answers = generate_sql_batch(
        spark, data_dir, output_dir, make_logging_model(tmp_path / "calls.txt")
    )
    expected = [
        (1, "logged", "SELECT 1", 200, None),
        (2, None, None, 400, "empty_question"),
        (3, "new", "SELECT 'new'", 200, None),
        (4, "crash", None, 500, "other"),
    ]
    assert_same_rows(answers, expected)
    assert len((tmp_path / "calls.txt").read_text().splitlines()) == 2


def test_hosted_model_posts_payload_and_hides_api_key(monkeypatch):
    response = SimpleNamespace(status_code=429, content="é".encode())
    outcomes = [response, requests.ReadTimeout(), requests.ConnectionError()]

    def fake_post(session, url, data, headers, timeout):
        assert (url, data, timeout) == ("https://model.example/chat", b"{}", 30)
        assert headers["Authorization"] == "Bearer made-up-key"
        if isinstance(outcomes[0], Exception):
            raise outcomes.pop(0)
        return outcomes.pop(0)

    monkeypatch.setattr(requests.Session, "post", fake_post)
    model = HostedModel("https://model.example/chat", "made-up-key")
    assert model("{}", 30) == (429, "é") and "made-up-key" not in repr(model)
    for error_type in (TimeoutError, ConnectionError):
        with pytest.raises(error_type):
            model("{}", 30)


def test_live_run_with_malformed_endpoint_returns_row_level_errors(
    spark, data_dir, output_dir
):
    write_question_requests(data_dir, {1: "anyone there?"})
    answers = generate_sql_live(
        spark, data_dir, output_dir, "not an address", "made-up-key"
    )
    assert to_tuples(answers) == [(1, "anyone there?", None, 500, "other")]


@pytest.mark.parametrize(
    "quota",
    [Quota(), Quota(2, 150), Quota(1, 10_000), Quota(3, 700), Quota(5, 3)],
    ids=str,
)
def test_schedule_matches_sequential_queue_simulation(
    spark, as_if_large, data_dir, quota
):
    rng = random.Random(quota.calls_per_day)
    bursts = {
        "03 09:00": 40,
        "03 23:50": 900,
        "04 00:20": 30,
        "04 23:59": 2000,
        "05 12:00": 1,
        "07 10:00": 200,
        "30 23:58": 70,
    }
    arrivals = [
        at(f"2018-11-{start}") + datetime.timedelta(seconds=rng.randrange(0, 200, 7))
        for start, size in bursts.items()
        for _ in range(size)
    ]
    queue = sorted(zip(arrivals, rng.sample(range(10**6), len(arrivals))))
    valid_rows = [
        (request_id, arrival, '{"question": "q"}') for arrival, request_id in queue
    ]
    write_table(
        data_dir,
        QUESTION_REQUESTS,
        [*valid_rows, *valid_rows[:9], (-1, arrivals[0], "{}")],
    )

    expected = []
    call_counts = Counter()
    minute = datetime.timedelta(minutes=1)
    send_at = datetime.datetime.min
    for arrival, request_id in queue:
        send_at = max(send_at, arrival.replace(second=0))
        while (
            call_counts[send_at] >= quota.calls_per_minute
            or call_counts[send_at.date()] >= quota.calls_per_day
        ):
            send_at += minute
        call_counts.update([send_at, send_at.date()])
        expected.append(
            (request_id, send_at, (send_at - arrival.replace(second=0)) // minute)
        )
    assert_same_rows(
        quota_dispatch_schedule(
            spark, data_dir, quota.calls_per_minute, quota.calls_per_day
        ),
        expected,
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_latency_quantiles_are_within_rank_error_bound(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    latencies = defaultdict(list)
    for call in read_table(input_dir, MODEL_REPLIES):
        latency = (call["finished_at"] - call["sent_at"]) / datetime.timedelta(
            milliseconds=1
        )
        if call["http_status"] == 200 and call["failure"] is None and latency >= 0:
            latencies[call["sent_at"].date()].append(latency)
    daily_stats = to_tuples(approx_reply_latency(spark, input_dir))
    assert sorted(day for day, *_ in daily_stats) == sorted(latencies)
    for day, call_count, slow_count, *estimates in daily_stats:
        assert (call_count, slow_count) == (
            len(latencies[day]),
            sum(latency > 2000 for latency in latencies[day]),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, latency in enumerate(sorted(latencies[day]), 1)
                if latency == estimate
            ]
            assert any(
                abs(rank - quantile * call_count) <= 0.005 * call_count + 1
                for rank in ranks
            )
