"""Filter and deduplicate landed responses. Each row is one response for one company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.merge import latest_per_key

# Responses arrive late and out of order, so response_id is only a tiebreaker for equal timestamps.
RESPONSE_ORDER = ("fetched_at", "response_id")

# HTTP status codes indicating that a source has no data for a company.
NOT_FOUND_CODES = (404, 410)


def is_successful() -> Column:
    """Whether a response has a 2xx status and no transport error, so its body can be read."""
    return F.col("transport_error").isNull() & F.col("http_status").between(200, 299)


def is_http_error() -> Column:
    """Whether the HTTP status is neither 2xx nor a not-found code."""
    return ~F.col("http_status").between(200, 299) & ~F.col("http_status").isin(
        *NOT_FOUND_CODES
    )


def answers(responses: DataFrame, source: str) -> DataFrame:
    """Return the successful responses from a source, including duplicate deliveries."""
    return responses.filter((F.col("source") == source) & is_successful()).select(
        "response_id", "org_id", "fetched_at", "body"
    )


def get_latest_responses(
    sample: DataFrame, responses: DataFrame, source: str
) -> DataFrame:
    """Left join each sampled company to the ``body`` and ``http_error`` of its latest response.

    If the latest response failed, ``body`` is null; there is no fallback to an older response.
    """
    sampled = responses.filter(F.col("source") == source).join(
        sample, "org_id", "left_semi"
    )
    attempts = sampled.select(
        "org_id",
        *RESPONSE_ORDER,
        F.when(is_successful(), F.col("body")).alias("body"),
        F.when(is_http_error(), F.col("http_status")).alias("http_error"),
    )
    latest = latest_per_key(attempts, ["org_id"], RESPONSE_ORDER).drop(*RESPONSE_ORDER)
    # Force a sort-merge join: JSON bodies are far larger in memory than on disk and must never
    # be broadcast.
    return sample.select("org_id", "stratum").join(
        latest.hint("merge"), "org_id", "left"
    )
