"""Extract SQL from model replies and classify failed calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind
from gradestar.functions.strict_json import (
    as_string,
    is_object,
    get_json_field,
    with_parsed_json,
)
from gradestar.functions.text import strip_text
from gradestar.operators.spreading import repartition_if_small
from gradestar.plans.star import DASHBOARD_VIEW
from gradestar.questions.outcomes import status_for_error
from gradestar.sources.tables import MODEL_REPLIES

# Markdown code fences, in removal order. Models add them even though the prompt forbids it.
FENCES = ("```sql", "```")

_CONTENT_PATH = "$.choices[0].message.content"


def classify_failures(document: Column) -> Column:
    """Derive a call's ``error_kind`` from ``failure``, ``http_status`` and the parsed body; null on success."""
    failure = F.col("failure")
    http_status = F.col("http_status")

    def is_missing_field(path: str, name: str) -> Column:
        return get_json_field(document, f"{path}.{name}").isNull() & is_object(
            get_json_field(document, path)
        )

    has_unexpected_schema = (
        is_missing_field("$", "choices")
        | is_object(get_json_field(document, "$.choices"))
        | is_missing_field("$.choices[0]", "message")
        | is_missing_field("$.choices[0].message", "content")
    )
    return (
        F.when(failure == "timeout", "timeout")
        .when(failure == "connection", "unreachable")
        .when(failure.isNotNull(), "other")
        .when(http_status == 401, "bad_credentials")
        .when(http_status == 429, "rate_limited")
        .when(http_status.between(400, 599), "upstream_http")
        .when(extract_reply_content(document).isNotNull(), F.lit(None))
        .when(has_unexpected_schema, "bad_response")
        .otherwise("other")
    )


def extract_reply_content(document: Column) -> Column:
    """Return the text of the reply's first choice, or null if there is none."""
    return as_string(get_json_field(document, _CONTENT_PATH))


def extract_sql(content: Column) -> Column:
    """Remove all literal code fence markers and strip surrounding whitespace. Any prose is preserved."""
    for fence in FENCES:
        content = F.replace(content, F.lit(fence))
    return bind(content, strip_text)


def parse_replies(calls: DataFrame) -> DataFrame:
    """Add ``sql``, ``status``, ``error_kind`` and ``document`` (the parsed body) to model calls."""
    document = F.col("document")
    error_kind = F.col("error_kind")
    classified = with_parsed_json(calls, "body", "document").withColumn(
        "error_kind", classify_failures(document)
    )
    sql = F.when(error_kind.isNull(), extract_sql(extract_reply_content(document)))
    return classified.withColumns({"sql": sql, "status": status_for_error(error_kind)})


def filter_successful_calls(parsed_calls: DataFrame) -> DataFrame:
    """Return the parsed calls that produced SQL text."""
    return parsed_calls.filter(F.col("error_kind").isNull())


def read_parsed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``model_replies`` table and apply :func:`parse_replies`."""
    return parse_replies(
        repartition_if_small(MODEL_REPLIES.read(spark, data_dir), "call_id")
    )


def count_rule_violations(parsed_calls: DataFrame) -> DataFrame:
    """Count the successful replies that violate each prompt rule, per model, using string matching only."""
    document, sql = F.col("document"), F.lower("sql")
    violations = {
        "fenced": extract_reply_content(document).contains(FENCES[-1]),
        "commented": sql.contains("--") | sql.contains("/*"),
        "not_query": ~(sql.startswith("select") | sql.startswith("with")),
        "off_view": ~sql.contains(DASHBOARD_VIEW.name),
        "truncated": as_string(get_json_field(document, "$.choices[0].finish_reason"))
        == "length",
    }
    return (
        filter_successful_calls(parsed_calls)
        .groupBy(as_string(get_json_field(document, "$.model")).alias("model"))
        .agg(
            F.count("*").alias("replies"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def interpret_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL text or the error classification for every logged model call."""
    return read_parsed_calls(spark, data_dir).select(
        "call_id", "request_id", "sql", "status", "error_kind"
    )


def reply_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's replies that contain Markdown or comments, aren't queries, omit the view or are truncated."""
    return count_rule_violations(read_parsed_calls(spark, data_dir))
