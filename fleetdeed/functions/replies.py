"""Column expressions for the response log. Response bodies may be JSON, other text or empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    lower,
    trim,
    when,
)

from fleetdeed.functions.text import blank_to_null, null_to_blank

HTTP_TOO_MANY_REQUESTS = 429

# Lowercase phrases that mark a transport error as retryable.
TRANSIENT_ERROR_PHRASES = (
    "429",
    "api 5",
    "timed out",
    "timeout",
    "could not be resolved",
    "cannot connect",
    "connection",
    "winhttp",
)

# Truncation limits for unstructured bodies and search error details in result messages.
MAX_BODY_EXCERPT_CHARS = 200
MAX_SEARCH_DETAIL_CHARS = 300


def is_success(status_col: str = "status_code") -> Column:
    """Check whether a response has a 2xx status. Never null."""
    return coalesce(col(status_col).between(200, 299), lit(False))


def is_transient() -> Column:
    """Check whether a response is a retryable failure. Never null.

    The status code takes precedence, so a rejection that happens to contain "429" is not retried.
    """
    status = col("status_code")
    has_retryable_status = (status == HTTP_TOO_MANY_REQUESTS) | status.between(500, 599)
    has_retryable_error = lower("transport_error").rlike(
        "|".join(TRANSIENT_ERROR_PHRASES)
    )
    return coalesce(has_retryable_status, has_retryable_error, lit(False))


def format_result_message(summary: Column) -> Column:
    """Format a result sheet message using `summarize_body` output; null for a successful search."""
    status = col("status_code")
    route = col("route")
    transport_error = null_to_blank("transport_error")
    detail = _extract_error_detail(summary)

    search_message = when(status.isNull(), transport_error).when(
        status != 200,
        format_string("API %d: %s", status, left(detail, lit(MAX_SEARCH_DETAIL_CHARS))),
    )
    is_accepted = (status == 200) | (
        status == when(route == "ownership", 201).otherwise(204)
    )
    record_status = blank_to_null(summary.record_status)
    write_message = (
        when(status.isNull(), concat(lit("FAILED: "), transport_error))
        .when(
            is_accepted,
            concat_ws(" - ", format_string("OK (%d)", status), record_status),
        )
        .otherwise(format_string("FAILED %d: %s", status, detail))
    )
    return when(route == "search", search_message).otherwise(write_message)


def _extract_error_detail(summary: Column) -> Column:
    code_prefix = concat(summary.error_code, lit(" "))
    parsed_error = concat_ws("", code_prefix, summary.error_description)
    body_excerpt = left(null_to_blank("body"), lit(MAX_BODY_EXCERPT_CHARS))
    return when(trim(parsed_error) != "", parsed_error).otherwise(body_excerpt)
