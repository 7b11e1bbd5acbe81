"""Usage and service quality metrics for the question helper."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradestar.functions.dates import milliseconds_between
from gradestar.functions.text import fold_wording
from gradestar.questions.answers import select_nth_calls, with_answers
from gradestar.questions.intake import read_requests, filter_valid_questions
from gradestar.questions.outcomes import HTTP_OK
from gradestar.scratch import checkpoint
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import MODEL_REPLIES

# Upper bound of the response time that users are told to expect.
EXPECTED_LATENCY_MS = 2000

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def count_daily_outcomes(answers: DataFrame) -> DataFrame:
    """Count requests by day and outcome (``ok`` or the error kind), with each outcome's share of the daily total."""
    day = F.col("received_at").cast("date").alias("request_day")
    counts = answers.groupBy(
        day, F.coalesce("error_kind", F.lit("ok")).alias("outcome")
    ).agg(F.count("*").alias("requests"))
    return counts.withColumn(
        "share",
        F.col("requests") / F.sum("requests").over(Window.partitionBy("request_day")),
    )


def find_most_frequent_answers(answers: DataFrame) -> DataFrame:
    """Return the most frequent SQL for each normalized question, breaking ties lexicographically."""
    question_key = fold_wording(F.col("question")).alias("question_key")
    sql_counts = answers.filter(F.col("sql") != "").groupBy(question_key, "sql").count()
    return sql_counts.groupBy("question_key").agg(
        F.min(F.struct(-F.col("count"), "sql"))["sql"].alias("sql"),
        F.max("count").alias("votes"),
        F.sum("count").alias("answers"),
        F.count("*").alias("variants"),
    )


def find_frequent_questions(questions: DataFrame, min_share: float) -> DataFrame:
    """Return the normalized questions that make up at least ``min_share`` of the total, with exact counts."""
    question_key = fold_wording(F.col("question")).alias("question_key")
    counts = checkpoint(
        questions.groupBy(question_key).agg(F.count("*").alias("asked"))
    )
    return counts.filter(
        F.col("asked") / counts.agg(F.sum("asked")).scalar() >= min_share
    )


def compute_daily_latency(calls: DataFrame) -> DataFrame:
    """Compute daily latency statistics for successful calls. Quantiles use mergeable sketches to avoid a sort."""
    successful_calls = calls.filter(
        (F.col("http_status") == HTTP_OK) & F.col("failure").isNull()
    )
    latency_ms = milliseconds_between(F.col("sent_at"), F.col("finished_at")).cast(
        "double"
    )
    calls_by_day = successful_calls.filter(
        F.col("finished_at") >= F.col("sent_at")
    ).groupBy(F.col("sent_at").cast("date").alias("call_day"))
    summary = calls_by_day.agg(
        F.count("*").alias("calls"),
        F.count_if(latency_ms > EXPECTED_LATENCY_MS).alias("over_2s"),
        F.percentile_approx(
            latency_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")


def daily_question_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question helper's daily success and failure rates, by error kind."""
    return count_daily_outcomes(_read_logged_answers(spark, data_dir))


def question_answer_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each question's most frequent SQL to ``answer_cache``, so that repeated questions need no model call."""
    return TableStore(spark, output_dir).publish(
        "answer_cache",
        find_most_frequent_answers(_read_logged_answers(spark, data_dir)),
    )


def frequent_questions(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return frequently asked questions, which are candidates for a prebuilt dashboard chart."""
    return find_frequent_questions(
        filter_valid_questions(read_requests(spark, data_dir)), min_share
    )


def approx_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of model latency and the number of calls slower than expected."""
    return compute_daily_latency(MODEL_REPLIES.read(spark, data_dir))


def _read_logged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_answers(
        read_requests(spark, data_dir),
        select_nth_calls(MODEL_REPLIES.read(spark, data_dir), 1),
    )
