"""Status codes and error messages for questions. Failures are recorded per row and never fail the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradestar.functions.expressions import nested_literal

HTTP_OK = 200

# HTTP status returned to the client for each error kind.
ERROR_STATUS = {
    "empty_question": 400,
    "bad_credentials": 401,
    "rate_limited": 429,
    "upstream_http": 500,
    "bad_response": 500,
    "other": 500,
    "unreachable": 503,
    "timeout": 504,
}

# Errors for which a retry may succeed.
TRANSIENT_ERRORS = ("rate_limited", "unreachable", "timeout")

_ERROR_MESSAGES = {
    "empty_question": "The request holds no question",
    "bad_credentials": "The provider refused the API key",
    "rate_limited": "The provider's rate limit was reached",
    "upstream_http": "The provider reported an error",
    "bad_response": "The reply had an unexpected format",
    "other": "The request or its reply could not be processed",
    "unreachable": "The provider could not be reached",
    "timeout": "No reply came in time",
}


def error_message(error_kind: Column, *details: Column) -> Column:
    """Return a user-facing error message followed by any non-null ``details``, or null if there is no error."""
    message = F.try_element_at(
        nested_literal(_ERROR_MESSAGES, "map<string, string>"), error_kind
    )
    return F.when(error_kind.isNotNull(), F.concat_ws(": ", message, *details))


def status_for_error(error_kind: Column) -> Column:
    """Return the HTTP status for an error kind, or 200 if there is no error."""
    return F.coalesce(
        F.try_element_at(nested_literal(ERROR_STATUS, "map<string, int>"), error_kind),
        F.lit(HTTP_OK),
    )
