"""Extract and validate the question in each request body."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind
from gradestar.functions.strict_json import (
    as_string,
    is_object,
    get_json_field,
    with_parsed_json,
)
from gradestar.functions.text import strip_text
from gradestar.questions.outcomes import status_for_error
from gradestar.sources.tables import QUESTION_REQUESTS

# Falsy JSON values that are treated as an empty request.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with the stripped ``question`` and the validation result in ``status`` and ``error_kind``.

    Invalid JSON is classified as ``empty_question``, and valid JSON with the wrong structure as ``other``.
    """
    document = F.col("document")
    question_field = get_json_field(document, "$.question")
    text = bind(as_string(question_field), strip_text)
    is_empty = (is_object(document) & question_field.isNull()) | F.to_json(
        document
    ).isin(*_EMPTY_VALUES)
    error_kind = (
        F.when(text != "", F.lit(None))
        .when((text == "") | document.isNull() | is_empty, "empty_question")
        .otherwise("other")
    )
    passthrough_columns = [name for name in requests.columns if name != "body"]
    validated = with_parsed_json(requests, "body", "document").select(
        *passthrough_columns,
        F.when(text != "", text).alias("question"),
        error_kind.alias("error_kind")
    )
    return validated.select(
        *passthrough_columns,
        "question",
        status_for_error(F.col("error_kind")).alias("status"),
        "error_kind"
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate and validate ``question_requests``."""
    return validate_requests(QUESTION_REQUESTS.read(spark, data_dir).distinct())


def filter_valid_questions(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation and can be sent to the model."""
    return validated.filter(F.col("question").isNotNull()).drop("status", "error_kind")


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's question, or the rejection reason if the request is blank or malformed."""
    return read_requests(spark, data_dir).drop("received_at")
